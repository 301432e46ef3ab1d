"""The stored dimension, the live report view and a stale build."""

from ledgerspark.plans import models
from ledgerspark.schema import LEDGER_SCHEMA


def ledger_rows(*rows):
    return [(y, m, 1, "x", t, c, None, None, None, 1) for y, m, t, c in rows]


def test_view_reads_ledger_and_dimension_stays_until_rebuilt(spark, scratch):
    path = f"{scratch}/raw_data.parquet"
    spark.createDataFrame(ledger_rows((2023, 1, "SALARY", 100.0), (2023, 1, "BILLS", 30.0)), LEDGER_SCHEMA).write.parquet(path)
    models.register_ledger(spark, "reload.raw_data", path)
    first = models.build(spark, "reload", "reload.raw_data")
    assert [tuple(r) for r in first.collect()] == [(2023, 1, 30.0, 100.0, 70.0)]
    again = models.build(spark, "reload", "reload.raw_data")
    assert [tuple(r) for r in again.collect()] == [(2023, 1, 30.0, 100.0, 70.0)]
    assert spark.table("reload.binary_type").count() == 2

    # New rows: a known type shows at once, a listed type unknown to the
    # stored dimension stays out until the next build.
    spark.createDataFrame(ledger_rows((2023, 1, "SALARY", 20.0), (2023, 1, "TAX", 10.0)), LEDGER_SCHEMA).write.mode(
        "append"
    ).parquet(path)
    spark.sql("REFRESH TABLE reload.raw_data")
    assert [tuple(r) for r in spark.table("reload.monthly_pnl").collect()] == [(2023, 1, 30.0, 120.0, 90.0)]
    models.build(spark, "reload", "reload.raw_data")
    assert [tuple(r) for r in spark.table("reload.monthly_pnl").collect()] == [(2023, 1, 40.0, 120.0, 80.0)]


def test_stale_dimension_report(spark, scratch):
    rows = ledger_rows(
        (2023, 1, "EXPENSES", 5.0), (2023, 1, "SALARY", 50.0), (2023, 2, "EXPENSES", 7.0), (2023, 2, "TAX", 3.0),
        (2023, 2, "BONUS", 4.0), (2023, 2, "salary", 9.0),
    )
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.parquet(f"{scratch}/raw_data.parquet")
    got = {(r.year, r.month): r for r in models.stale_dimension_report(spark, scratch).collect()}
    jan, feb = got[(2023, 1)], got[(2023, 2)]
    assert (jan.expenses, jan.income, jan.dropped_rows, jan.dropped_types) == (5.0, 50.0, 0, "")
    assert (feb.expenses, feb.income, feb.savings) == (7.0, 0.0, -7.0)
    assert (feb.fresh_expenses, feb.fresh_income, feb.dropped_rows, feb.dropped_types) == (10.0, 4.0, 2, "BONUS,TAX")


def test_whole_run_reports_the_refreshed_ledger(spark, data_root, scratch):
    from ledgerspark.plans import ingest, reports

    data_dir = f"{data_root}/sf0.001"
    for _ in range(2):
        got = models.sheets_to_report(spark, data_dir, f"{scratch}/s", "whole_run").collect()
        assert {t.name for t in spark.catalog.listTables("whole_run") if not t.isTemporary} == {"raw_data", "binary_type", "monthly_pnl"}
    ingest.ledger_full_refresh(spark, data_dir, f"{scratch}/t", "whole_run_ledger.raw_data").write.parquet(f"{scratch}/raw_data.parquet")
    assert got and sorted(map(str, got)) == sorted(map(str, reports.monthly_pnl(spark, scratch).collect()))
