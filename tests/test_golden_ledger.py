"""A small hand-written ledger with hand-computed reports.

The rows are made up for this test; they cover exact matching, CASH IN and
CASH OUT, repeats, refunds, NULL periods and costs, and rounding order.
"""

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import pnl as P
from ledgerspark.schema import LEDGER_SCHEMA

ROWS = [
    (2023, 1, 2, "Groceries", "EXPENSES", 1200.50, None, "Market", "cash"),
    (2023, 1, 2, "Groceries", "EXPENSES", 1200.50, None, "Market", "cash"),
    (2023, 1, 5, "Power", "BILLS", 800.25, "Utility", None, "bank"),
    (2023, 1, 15, "Payroll", "SALARY", 30000.0, None, None, "bank"),
    (2023, 1, 20, "Wallet top-up", "CASH IN", 500.0, "Wallet", None, "bank"),
    (2023, 1, 21, "Wallet withdrawal", "CASH OUT", 200.0, None, None, "wallet"),
    (2023, 2, 1, 'Flowers, "red"', "GIFT", 350.0, "Friend", "Florist", "card"),
    (2023, 2, 3, "Allowance", "FAMILY SUPPORT", 2000.0, "Parents", None, "bank"),
    (2023, 2, 4, "Refund", "EXPENSES", -100.0, None, "Market", "cash"),
    (2023, 3, 1, "Award", "BONUS", 5000.0, None, None, "bank"),
    (2023, 3, 31, "Deposit", "INTEREST", 0.10, None, None, "bank"),
    (2023, 3, 31, "Rebate", "CASHBACK", 0.20, None, None, "card"),
    (2023, 4, 1, "Unlisted type", "TRANSFER", 999.0, None, None, "bank"),
    (2023, 4, 2, "Lower case", "salary", 999.0, None, None, "bank"),
    (2023, 4, 3, "Trailing space", "BILLS ", 999.0, None, None, "bank"),
    (2023, 4, 4, "No type", None, 999.0, None, None, "bank"),
    (2023, 5, 1, "No cost", "TAX", None, None, None, "bank"),
    (2023, 10, 1, "Rounds down", "DONATION", 0.004, "Charity", None, "cash"),
    (2023, 10, 2, "Rounds up", "INTEREST", 0.006, None, None, "bank"),
    (2023, None, None, "No month", "SALARY DEDUCTION", 40.0, None, None, "bank"),
    (2023, None, None, "No month", "SALARY", 100.0, None, None, "bank"),
    (None, None, None, "No date", "TAX", 0.0, None, None, "bank"),
    (None, None, None, "No date", "BONUS", 0.0, None, None, "bank"),
]

EXPECTED = [
    (None, None, 0.0, 0.0, 0.0),
    (2023, None, 0.0, 100.0, 100.0),
    (2023, None, 40.0, 0.0, -40.0),
    (2023, 1, 3701.25, 30200.0, 26498.75),
    (2023, 2, 2250.0, 0.0, -2250.0),
    (2023, 3, 0.0, 5000.3, 5000.3),
    (2023, 5, 0.0, 0.0, 0.0),
    (2023, 10, 0.0, 0.01, 0.01),
]


@pytest.fixture()
def ledger(spark):
    rows = [r + (1,) for r in ROWS]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_monthly_report(ledger):
    got = [tuple(r) for r in P.monthly_pnl(ledger).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED, key=str)
    # Sorted by period with NULLs first; the two (2023, NULL) rows may come in either order.
    assert [r[:2] for r in got] == [r[:2] for r in EXPECTED]


def test_dimension(ledger):
    dim = P.type_dimension(ledger)
    labels = {r["type"]: r["binary_type"] for r in dim.collect()}
    assert len(labels) == 17
    assert sum(1 for v in labels.values() if v == "EXPENSES") == 8
    assert sum(1 for v in labels.values() if v == "INCOME") == 5
    assert {k for k, v in labels.items() if v == "UNASSIGNED"} == {"TRANSFER", "salary", "BILLS ", None}
    assert labels["CASH IN"] == "EXPENSES" and labels["CASH OUT"] == "INCOME"


def test_report_through_dimension_equals_direct(ledger):
    direct = P.monthly_pnl(ledger).collect()
    through = P.monthly_pnl(ledger, P.type_dimension(ledger)).collect()
    assert sorted(map(tuple, direct), key=str) == sorted(map(tuple, through), key=str)


def test_stale_dimension_drops_new_types(spark, ledger):
    stale = P.type_dimension(ledger.where(F.col("type") != "TAX"))
    report = {(r.year, r.month): r for r in P.monthly_pnl(ledger, stale).collect() if r.month == 5}
    # May holds only a TAX row, unknown to the stale dimension, so May vanishes.
    assert report == {}


def test_step_by_step_composition(ledger):
    """The one-pass report equals two monthly totals joined left and right and unioned."""
    labelled = P.classified_rows(ledger)
    exp = labelled.where(F.col("binary_type") == "EXPENSES").groupBy("year", "month").agg(
        F.round(F.sum(F.col("cost").cast("decimal(24,6)")), 2).alias("e")
    )
    inc = labelled.where(F.col("binary_type") == "INCOME").groupBy("year", "month").agg(
        F.round(F.sum(F.col("cost").cast("decimal(24,6)")), 2).alias("i")
    ).select(F.col("year").alias("iy"), F.col("month").alias("im"), "i")
    cond = (F.col("year") == F.col("iy")) & (F.col("month") == F.col("im"))

    def side(df, y, m):
        e = F.coalesce(F.col("e"), F.lit(0))
        i = F.coalesce(F.col("i"), F.lit(0))
        return df.select(
            F.col(y).alias("year"), F.col(m).alias("month"), e.cast("double").alias("expenses"),
            i.cast("double").alias("income"), F.round(i - e, 2).cast("double").alias("savings"),
        )

    left = side(exp.join(inc, cond, "left"), "year", "month")
    right = side(exp.join(inc, cond, "right"), "iy", "im")
    composed = left.unionByName(right).distinct().collect()
    assert sorted(map(tuple, composed), key=str) == sorted(EXPECTED, key=str)


def test_empty_ledger(spark):
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    report = P.monthly_pnl(empty)
    assert report.collect() == []
    assert report.columns == ["year", "month", "expenses", "income", "savings"]


def test_repartitioning_changes_nothing(ledger):
    base = sorted(map(tuple, P.monthly_pnl(ledger).collect()), key=str)
    again = sorted(map(tuple, P.monthly_pnl(ledger.repartition(7)).collect()), key=str)
    assert base == again
