"""Spending against budget sheets, on rows made up for the test."""

import datetime as dt

from ledgerspark.plans import budgets
from ledgerspark.schema import LEDGER_SCHEMA, SHEET_EXPORT_SCHEMA

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def test_budget_vs_actual(spark, scratch):
    grids = [
        (1, 1, "wb", "budget", OLD, [["category", "limit"], ["BILLS", "5"]]),
        (2, 1, "wb", "budget", NEW, [["limit", "note", "category"], ["12,300", "", "BILLS"], ["0.5", "", "BILLS"], ["none", "", "TAX"], ["7"]]),
        (3, 1, "wb", "budget", NEW + dt.timedelta(1), [["category", "limit", "limit"], ["BILLS", "1", "2"]]),
        (4, 1, "wb", "Budget", NEW, [["category", "limit"], ["BILLS", "9"]]),
        (5, 2, "wb", "budget", NEW, [["category", "limit"], ["BILLS", "1"], ["SALARY", "1"]]),
        (6, 4, "wb", "budget", NEW, [["category", "limit"], ["BILLS", "2e18"], ["BILLS", "1000000000000000000"], ["TAX", "0.12345678"]]),
    ]
    spark.createDataFrame(grids, SHEET_EXPORT_SCHEMA).write.parquet(f"{scratch}/sheet_exports.parquet")
    spent = [(1, 1, "BILLS", 300.255), (1, 1, "BILLS", None), (1, 1, "TAX", 4.0), (1, 13, "BILLS", 1.0), (1, None, "BILLS", 1.0), (2, 2, "BILLS", None), (2, 2, "SALARY", 3.0), (3, 1, "BILLS", 1.0), (4, 1, "BILLS", 1.0), (4, 1, "TAX", 0.1)]
    rows = [(2024, month, 1, "x", kind, cost, None, None, None, book) for book, month, kind, cost in spent]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.parquet(f"{scratch}/raw_data.parquet")
    got = sorted(map(tuple, budgets.budget_vs_actual(spark, scratch).collect()))
    assert got == [(1, 2024, 1, "BILLS", 12300.5, 300.26, 12000.24), (2, 2024, 2, "BILLS", 1.0, 0.0, 1.0),
                   (4, 2024, 1, "BILLS", 3e18, 1.0, 3e18), (4, 2024, 1, "TAX", 0.12345678, 0.1, 0.02)]
