"""The monthly report against totals worked out row by row, and jobs on rows that the shared tables lack."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import categories as C
from ledgerspark.plans import estimates, ingest, models, reports, runs, steps
from ledgerspark.schema import LOAD_RUN_SCHEMA
from ledgerspark.sources.csv_text import parse_csv_text
from ledgerspark.sources.tables import read_ledger


def cents(values):
    return float(sum(values, Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def expected_report(rows, keys):
    """Both sides of each period; sides without a full period stay apart unless they show the same."""
    sides = defaultdict(lambda: {"EXPENSES": [], "INCOME": []})
    seen = defaultdict(set)
    for r in rows:
        label = "EXPENSES" if r.type in C.EXPENSE_TYPES else "INCOME" if r.type in C.INCOME_TYPES else None
        if label:
            period = tuple(r[k] for k in keys)
            seen[period].add(label)
            if r.cost is not None:
                sides[period][label].append(Decimal(repr(r.cost)))
    report = set()
    for period, labels in seen.items():
        for part in [labels] if None not in period else [{label} for label in labels]:
            spent, earned = (cents(sides[period][s]) if s in part else 0.0 for s in ("EXPENSES", "INCOME"))
            report.add((*period, spent, earned, round(earned - spent, 2) + 0.0))
    return sorted(report, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [reports.monthly_pnl, reports.monthly_pnl_by_book, models.build_models, steps.materialize_view])
def test_report_equals_plain_totals(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    keys = ["book_id", "year", "month"] if job is reports.monthly_pnl_by_book else ["year", "month"]
    got = job(spark, data_dir).select(*keys, "expenses", "income", "savings").collect()
    assert sorted((tuple(v + 0.0 if isinstance(v, float) else v for v in r) for r in got), key=str) == expected_report(
        read_ledger(spark, data_dir).collect(), keys
    )


LEDGER = "year long, month long, day long, item string, type string, cost double, `to` string, store string, source string, book_id long"


@pytest.fixture()
def ledger_dir(spark, scratch):
    def write(rows):
        full = [(2024, m, 1, "i", t, c, to, "s", "w", b) for b, m, t, c, to in rows]
        spark.createDataFrame(full, LEDGER).write.mode("overwrite").parquet(f"{scratch}/raw_data.parquet")
        return scratch

    return write


def test_stale_dimension_drops_types_first_seen_later(spark, data_root, ledger_dir):
    rows = [(1, 1, "BILLS", 10.0, "x"), (1, 2, "TAX", 5.0, "x"), (2, 1, "TAX", 1.0, "x"), (2, 2, "TAX", 2.0, "x")]
    got = [(r.month, r.expenses, r.fresh_expenses, r.dropped_types) for r in models.stale_dimension_report(spark, ledger_dir(rows)).collect()]
    assert got == [(1, 11.0, 11.0, ""), (2, 2.0, 7.0, "TAX")]
    real = models.stale_dimension_report(spark, os.path.join(data_root, "sf0.01"))
    assert real.agg(F.sum("dropped_rows")).first()[0] > 0


def test_empty_payees_and_missing_costs_count(spark, ledger_dir):
    rows = [(1, 1, "SALARY", 10.0, ""), (1, 1, "BONUS", None, "x"), (1, 1, "TAX", None, "x"), (1, 1, "BILLS", 4.0, "x")]
    folder = ledger_dir(rows)
    assert estimates.approx_distinct_payees(spark, folder).first().payees == 2
    assert {r.type: r.share for r in reports.income_mix_by_book(spark, folder).collect()} == {"SALARY": 1.0, "BONUS": 0.0}
    assert {r.type: r.share for r in reports.expense_share_by_type(spark, folder).collect()} == {"BILLS": 1.0, "TAX": 0.0}


def test_different_records_of_one_run_both_count(spark, scratch):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [(1, 7, "table_load", "COMPLETED", t, t, n, "d.t") for n in (5, 5, 6)]
    spark.createDataFrame(rows, LOAD_RUN_SCHEMA).write.parquet(f"{scratch}/load_runs.parquet")
    assert [(r.runs, r.rows_written) for r in runs.load_run_summary(spark, scratch).collect()] == [(2, 11)]


def test_long_fields_and_header_only_snapshots(spark, scratch):
    note = "x" * 200_000
    assert parse_csv_text(f"a,b\n1,{note}\n") == [["a", "b"], ["1", note]]
    row = [(1, 1, "k", "a,b\n")]
    df = spark.createDataFrame(row, "snapshot_id long, book_id long, object_key string, body string")
    df = df.withColumn("written_at", F.timestamp_seconds(F.lit(0))).withColumn("chunk", F.lit(0).cast("long"))
    df.write.parquet(f"{scratch}/csv_snapshots.parquet")
    got = sorted(tuple(r) for r in ingest.csv_column_types(spark, scratch).collect())
    assert got == [("k", "a", "STRING", 0, 0), ("k", "b", "STRING", 0, 0)]


def test_rejected_grids_add_no_rows(spark):
    from ledgerspark.schema import LEDGER_COLUMNS
    from ledgerspark.sources import sheets

    record = ["1"] * len(LEDGER_COLUMNS)
    grids = [(1, 1, [LEDGER_COLUMNS, record]), (2, 1, [[*LEDGER_COLUMNS, ""], [*record, ""]]), (3, 1, [LEDGER_COLUMNS[1:], record[1:]])]
    df = spark.createDataFrame(grids, "export_id long, book_id long, `values` array<array<string>>")
    assert [r.export_id for r in sheets.grid_records(df, on_bad_header="skip").collect()] == [1]
