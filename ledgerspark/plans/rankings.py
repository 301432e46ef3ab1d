"""Who the money goes to: stores, payees and accounts, and the largest items.

Top-k lists rank aggregated rows, never raw rows, except for the largest
expenses per month; there ``rank() <= 3`` lets Spark keep only each task's
top rows per month before the shuffle, so a busy month never ships all its
rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import categories as C
from ledgerspark.functions import money as M
from ledgerspark.plans.sql_common import EXPENSE_LIST
from ledgerspark.sources.tables import read_ledger

TOP_STORES = 20
TOP_PAYEES = 5
LARGEST_PER_MONTH = 3


def top_stores_by_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty stores with the largest total expenses, ranked."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("store").isNotNull())
    totals = rows.groupBy("store").agg(M.rounded_sum("cost").alias("expenses"), F.count(F.lit(1)).alias("rows"))
    order = [F.col("expenses").desc(), F.col("store").asc()]
    top = totals.orderBy(*order).limit(TOP_STORES)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "store", "expenses", "rows")


TOP_STORES_BY_EXPENSE_SQL = f"""
WITH t AS (
  SELECT store, CAST(IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS DOUBLE) AS expenses,
         COUNT(*) AS rows
  FROM raw_data WHERE type IN ({EXPENSE_LIST}) AND store IS NOT NULL GROUP BY store)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY expenses DESC, store COLLATE "binary" ASC) AS INTEGER) AS rank,
       store, expenses, rows
FROM t QUALIFY rank <= {TOP_STORES}
"""


def top_payees_by_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, the five payees that received the most expense money."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("to").isNotNull())
    totals = rows.groupBy("book_id", F.col("to").alias("payee")).agg(M.rounded_sum("cost").alias("expenses"))
    window = Window.partitionBy("book_id").orderBy(F.col("expenses").desc(), F.col("payee").asc())
    ranked = totals.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= TOP_PAYEES)
    return ranked.select("book_id", "rank", "payee", "expenses")


TOP_PAYEES_BY_EXPENSE_SQL = f"""
WITH t AS (
  SELECT book_id, "to" AS payee, CAST(IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS DOUBLE) AS expenses
  FROM raw_data WHERE type IN ({EXPENSE_LIST}) AND "to" IS NOT NULL GROUP BY book_id, "to")
SELECT book_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY expenses DESC, payee COLLATE "binary" ASC) AS INTEGER)
         AS rank,
       payee, expenses
FROM t QUALIFY rank <= {TOP_PAYEES}
"""


def largest_expenses_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest expense rows of each month, ties kept."""
    rows = read_ledger(spark, data_dir).where(
        C.is_expense("type") & F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("cost").isNotNull()
    )
    window = Window.partitionBy("year", "month").orderBy(F.col("cost").desc())
    ranked = rows.withColumn("rank", F.rank().over(window)).where(F.col("rank") <= LARGEST_PER_MONTH)
    return ranked.select("year", "month", "rank", "book_id", "item", "type", "cost", "store")


LARGEST_EXPENSES_PER_MONTH_SQL = f"""
SELECT year, month, CAST(RANK() OVER (PARTITION BY year, month ORDER BY cost DESC) AS INTEGER) AS rank,
       book_id, item, type, cost, store
FROM raw_data
WHERE type IN ({EXPENSE_LIST}) AND year IS NOT NULL AND month IS NOT NULL AND cost IS NOT NULL
QUALIFY rank <= {LARGEST_PER_MONTH}
"""


def store_monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses per store and month across all books."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("store").isNotNull())
    return rows.groupBy("store", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), M.rounded_sum("cost").alias("expenses")
    )


STORE_MONTHLY_EXPENSES_SQL = f"""
SELECT store, year, month, COUNT(*) AS rows,
       CAST(IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS DOUBLE) AS expenses
FROM raw_data WHERE type IN ({EXPENSE_LIST}) AND store IS NOT NULL GROUP BY store, year, month
"""


def payee_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, payee and month, the expense money paid to that payee."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("to").isNotNull())
    return rows.groupBy("book_id", F.col("to").alias("payee"), "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), M.rounded_sum("cost").alias("expenses")
    )


PAYEE_MONTHLY_TOTALS_SQL = f"""
SELECT book_id, "to" AS payee, year, month, COUNT(*) AS rows,
       CAST(IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS DOUBLE) AS expenses
FROM raw_data WHERE type IN ({EXPENSE_LIST}) AND "to" IS NOT NULL GROUP BY book_id, "to", year, month
"""


def account_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, how much money moved from each account to each payee."""
    rows = read_ledger(spark, data_dir).where(F.col("source").isNotNull() & F.col("to").isNotNull())
    return rows.groupBy("book_id", "source", "to").agg(
        F.count(F.lit(1)).alias("rows"), M.rounded_sum("cost").alias("total")
    )


ACCOUNT_FLOW_TOTALS_SQL = """
SELECT book_id, source, "to", COUNT(*) AS rows,
       CAST(IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS DOUBLE) AS total
FROM raw_data WHERE source IS NOT NULL AND "to" IS NOT NULL GROUP BY book_id, source, "to"
"""
