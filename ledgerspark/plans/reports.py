"""Profit-and-loss reports over the loaded ledger (``raw_data``).

All amounts are exact sums of ``decimal(24,6)`` costs rounded to cents half
away from zero.  Reports that compare periods (previous month, previous year,
rolling windows, running totals) do so on the aggregated table, whose size is
bounded by books x periods, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import calendar as K
from ledgerspark.functions import categories as C
from ledgerspark.functions import money as M
from ledgerspark.operators import pnl as P
from ledgerspark.plans.sql_common import EXPENSE_LIST, INCOME_LIST, LABELLED, LISTED_LIST
from ledgerspark.schema import BOOK_LEDGER_COLUMNS
from ledgerspark.sources.tables import read_ledger, read_table

# ---------------------------------------------------------------------------
# Row-level views of the ledger


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its EXPENSES / INCOME / UNASSIGNED label."""
    return P.label_rows(read_ledger(spark, data_dir)).select(*BOOK_LEDGER_COLUMNS, "binary_type")


CLASSIFY_TRANSACTIONS_SQL = f"""
SELECT year, month, day, item, type, cost, "to", store, source, book_id,
       CASE WHEN type IN ({EXPENSE_LIST}) THEN 'EXPENSES'
            WHEN type IN ({INCOME_LIST}) THEN 'INCOME' ELSE 'UNASSIGNED' END AS binary_type
FROM raw_data
"""


def expense_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose type is exactly an expense word."""
    return read_ledger(spark, data_dir).where(C.is_expense("type")).select(*BOOK_LEDGER_COLUMNS)


EXPENSE_TRANSACTIONS_SQL = f"""
SELECT year, month, day, item, type, cost, "to", store, source, book_id
FROM raw_data WHERE type IN ({EXPENSE_LIST})
"""


def income_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose type is exactly an income word."""
    return read_ledger(spark, data_dir).where(C.is_income("type")).select(*BOOK_LEDGER_COLUMNS)


INCOME_TRANSACTIONS_SQL = f"""
SELECT year, month, day, item, type, cost, "to", store, source, book_id
FROM raw_data WHERE type IN ({INCOME_LIST})
"""

# ---------------------------------------------------------------------------
# Period totals


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses, income and savings per year and month, sorted by period."""
    return P.monthly_pnl(read_ledger(spark, data_dir))


def monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded expense total per year and month; NULL when all costs are NULL."""
    return P.side_totals(read_ledger(spark, data_dir), ["year", "month"], C.EXPENSES, "expenses")


MONTHLY_EXPENSES_SQL = f"""
SELECT year, month, CAST(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2) AS DOUBLE) AS expenses
FROM raw_data WHERE type IN ({EXPENSE_LIST}) GROUP BY year, month
"""


def monthly_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded income total per year and month; NULL when all costs are NULL."""
    return P.side_totals(read_ledger(spark, data_dir), ["year", "month"], C.INCOME, "income")


MONTHLY_INCOME_SQL = f"""
SELECT year, month, CAST(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2) AS DOUBLE) AS income
FROM raw_data WHERE type IN ({INCOME_LIST}) GROUP BY year, month
"""


def monthly_pnl_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report for every book, computed in one pass."""
    labelled = P.classified_rows(read_ledger(spark, data_dir))
    return P.pnl(labelled, ["book_id", "year", "month"], split_null=["year", "month"])


def _pnl_sql(keys: str, where: str = "TRUE", select_keys: str | None = None) -> str:
    """Reference SQL of a P&L grouped by ``keys`` with NULL keys as values."""
    select_keys = select_keys or keys
    return f"""
WITH {LABELLED}
SELECT {select_keys},
  CAST(IFNULL(ROUND(SUM(amount) FILTER (WHERE label = 'EXPENSES'), 2), 0) AS DOUBLE) AS expenses,
  CAST(IFNULL(ROUND(SUM(amount) FILTER (WHERE label = 'INCOME'), 2), 0) AS DOUBLE) AS income,
  CAST(ROUND(IFNULL(ROUND(SUM(amount) FILTER (WHERE label = 'INCOME'), 2), 0)
           - IFNULL(ROUND(SUM(amount) FILTER (WHERE label = 'EXPENSES'), 2), 0), 2) AS DOUBLE) AS savings
FROM labelled WHERE label IS NOT NULL AND ({where})
GROUP BY {keys}
"""


def yearly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses, income and savings per year; NULL year is one group."""
    return P.pnl(P.classified_rows(read_ledger(spark, data_dir)), ["year"])


YEARLY_PNL_SQL = _pnl_sql("year")


def yearly_pnl_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses, income and savings per book and year."""
    return P.pnl(P.classified_rows(read_ledger(spark, data_dir)), ["book_id", "year"])


YEARLY_PNL_BY_BOOK_SQL = _pnl_sql("book_id, year")


def quarterly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses, income and savings per calendar quarter of valid periods."""
    rows = P.classified_rows(read_ledger(spark, data_dir)).where(K.valid_period())
    return P.pnl(rows.withColumn("quarter", K.quarter()), ["year", "quarter"])


QUARTERLY_PNL_SQL = _pnl_sql(
    "year, CAST((month - 1) // 3 + 1 AS INTEGER)",
    where="year IS NOT NULL AND month BETWEEN 1 AND 12",
    select_keys="year, CAST((month - 1) // 3 + 1 AS INTEGER) AS quarter",
)


def monthly_pnl_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly expenses, income and savings per paying account."""
    return P.pnl(P.classified_rows(read_ledger(spark, data_dir)), ["source", "year", "month"])


MONTHLY_PNL_BY_SOURCE_SQL = _pnl_sql("source, year, month")


def monthly_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and listed type: label, row count and rounded total."""
    rows = P.classified_rows(read_ledger(spark, data_dir))
    return rows.groupBy("year", "month", "type", "binary_type").agg(
        F.count(F.lit(1)).alias("rows"), M.rounded_sum("cost").alias("total")
    )


MONTHLY_TYPE_TOTALS_SQL = f"""
WITH {LABELLED}
SELECT year, month, type, label AS binary_type, COUNT(*) AS rows,
       CAST(IFNULL(ROUND(SUM(amount), 2), 0) AS DOUBLE) AS total
FROM labelled WHERE label IS NOT NULL GROUP BY year, month, type, label
"""


def wallet_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book and period: money into the wallet against money taken out."""
    rows = read_ledger(spark, data_dir).where(F.col("type").isin("CASH IN", "CASH OUT"))
    totals = rows.groupBy("book_id", "year", "month").agg(
        F.coalesce(M.cents(M.exact_sum("cost", F.col("type") == "CASH IN")), F.lit(0).cast(M.MONEY)).alias("_in"),
        F.coalesce(M.cents(M.exact_sum("cost", F.col("type") == "CASH OUT")), F.lit(0).cast(M.MONEY)).alias("_out"),
    )
    return totals.select(
        "book_id",
        "year",
        "month",
        F.col("_in").cast("double").alias("cash_in"),
        F.col("_out").cast("double").alias("cash_out"),
        M.difference("_in", "_out").alias("net"),
    )


WALLET_NET_FLOW_SQL = """
WITH t AS (
  SELECT book_id, year, month,
    IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))) FILTER (WHERE type = 'CASH IN'), 2), 0) AS cash_in,
    IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))) FILTER (WHERE type = 'CASH OUT'), 2), 0) AS cash_out
  FROM raw_data WHERE type IN ('CASH IN', 'CASH OUT') GROUP BY book_id, year, month)
SELECT book_id, year, month, CAST(cash_in AS DOUBLE) AS cash_in, CAST(cash_out AS DOUBLE) AS cash_out,
       CAST(ROUND(cash_in - cash_out, 2) AS DOUBLE) AS net
FROM t
"""

# ---------------------------------------------------------------------------
# Reports derived from period totals


def savings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's income that was saved."""
    report = P.pnl(
        P.classified_rows(read_ledger(spark, data_dir)).where(F.col("year").isNotNull() & F.col("month").isNotNull()),
        ["year", "month"],
    )
    return report.where(F.col("income") > 0).select(
        "year", "month", "income", "savings", (F.col("savings") / F.col("income")).alias("savings_rate")
    )


SAVINGS_RATE_SQL = f"""
WITH p AS ({_pnl_sql("year, month", where="year IS NOT NULL AND month IS NOT NULL")})
SELECT year, month, income, savings, savings / income AS savings_rate FROM p WHERE income > 0
"""


def _valid_monthly(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact monthly sums of valid periods, with a month index."""
    return (
        rows.where(K.valid_period())
        .groupBy(*keys, "year", "month")
        .agg(M.exact_sum("cost").alias("_sum"))
        .withColumn("_idx", K.month_index())
    )


def month_over_month_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's expenses beside the previous calendar month's."""
    ledger = read_ledger(spark, data_dir).where(C.is_expense("type"))
    monthly = _valid_monthly(ledger, []).select(
        "year", "month", "_idx", F.coalesce(M.cents("_sum"), F.lit(0).cast(M.MONEY)).alias("_exp")
    )
    previous = monthly.select((F.col("_idx") + 1).alias("_idx"), F.col("_exp").alias("_prev"))
    joined = monthly.join(previous, "_idx", "left")
    return joined.select(
        "year",
        "month",
        F.col("_exp").cast("double").alias("expenses"),
        F.col("_prev").cast("double").alias("previous_expenses"),
        M.difference("_exp", "_prev").alias("change"),
    )


MONTH_OVER_MONTH_EXPENSES_SQL = f"""
WITH m AS (
  SELECT year, month, year * 12 + month - 1 AS idx,
         IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS expenses
  FROM raw_data WHERE type IN ({EXPENSE_LIST}) AND year IS NOT NULL AND month BETWEEN 1 AND 12
  GROUP BY year, month)
SELECT a.year, a.month, CAST(a.expenses AS DOUBLE) AS expenses, CAST(b.expenses AS DOUBLE) AS previous_expenses,
       CAST(ROUND(a.expenses - b.expenses, 2) AS DOUBLE) AS change
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
"""


def rolling_three_month_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, each month's expenses and the sum over it and the two months before."""
    ledger = read_ledger(spark, data_dir).where(C.is_expense("type"))
    monthly = _valid_monthly(ledger, ["book_id"])
    window = Window.partitionBy("book_id").orderBy("_idx").rangeBetween(-2, 0)
    return monthly.select(
        "book_id",
        "year",
        "month",
        M.as_amount(F.coalesce(F.col("_sum"), F.lit(0).cast(M.MONEY))).alias("expenses"),
        M.as_amount(F.coalesce(F.sum("_sum").over(window), F.lit(0).cast(M.MONEY))).alias("rolling_expenses"),
    )


ROLLING_THREE_MONTH_EXPENSES_SQL = f"""
WITH m AS (
  SELECT book_id, year, month, year * 12 + month - 1 AS idx, SUM(CAST(cost AS DECIMAL(24,6))) AS s
  FROM raw_data WHERE type IN ({EXPENSE_LIST}) AND year IS NOT NULL AND month BETWEEN 1 AND 12
  GROUP BY book_id, year, month)
SELECT a.book_id, a.year, a.month, CAST(IFNULL(ROUND(a.s, 2), 0) AS DOUBLE) AS expenses,
       CAST(IFNULL(ROUND((SELECT SUM(b.s) FROM m b WHERE b.book_id = a.book_id
                           AND b.idx BETWEEN a.idx - 2 AND a.idx), 2), 0) AS DOUBLE) AS rolling_expenses
FROM m a
"""


def cumulative_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, monthly savings and their running total in calendar order."""
    rows = P.classified_rows(read_ledger(spark, data_dir)).where(K.valid_period())
    zero = F.lit(0).cast(M.MONEY)
    totals = rows.groupBy("book_id", "year", "month").agg(
        F.coalesce(M.cents(M.exact_sum("cost", F.col("binary_type") == C.EXPENSES)), zero).alias("_exp"),
        F.coalesce(M.cents(M.exact_sum("cost", F.col("binary_type") == C.INCOME)), zero).alias("_inc"),
    )
    savings = totals.select("book_id", "year", "month", M.cents(F.col("_inc") - F.col("_exp")).alias("_sav"))
    window = Window.partitionBy("book_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return savings.select(
        "book_id",
        "year",
        "month",
        F.col("_sav").cast("double").alias("savings"),
        M.as_amount(F.sum("_sav").over(window)).alias("cumulative_savings"),
    )


CUMULATIVE_SAVINGS_SQL = f"""
WITH {LABELLED},
t AS (SELECT book_id, year, month,
        ROUND(IFNULL(ROUND(SUM(amount) FILTER (WHERE label = 'INCOME'), 2), 0)
            - IFNULL(ROUND(SUM(amount) FILTER (WHERE label = 'EXPENSES'), 2), 0), 2) AS savings
      FROM labelled WHERE label IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
      GROUP BY book_id, year, month)
SELECT book_id, year, month, CAST(savings AS DOUBLE) AS savings,
       CAST(ROUND(SUM(savings) OVER (PARTITION BY book_id ORDER BY year, month
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_savings
FROM t
"""


def yoy_type_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed type and year, its total beside the previous year's."""
    rows = read_ledger(spark, data_dir).where(C.is_listed("type") & F.col("year").isNotNull())
    totals = rows.groupBy("type", "year").agg(
        F.coalesce(M.cents(M.exact_sum("cost")), F.lit(0).cast(M.MONEY)).alias("_total")
    )
    previous = totals.select("type", (F.col("year") + 1).alias("year"), F.col("_total").alias("_prev"))
    joined = totals.join(previous, ["type", "year"], "left")
    return joined.select(
        "type",
        "year",
        F.col("_total").cast("double").alias("total"),
        F.col("_prev").cast("double").alias("previous_total"),
        M.difference("_total", "_prev").alias("change"),
    )


YOY_TYPE_CHANGE_SQL = f"""
WITH t AS (
  SELECT type, year, IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS total
  FROM raw_data WHERE type IN ({LISTED_LIST}) AND year IS NOT NULL GROUP BY type, year)
SELECT a.type, a.year, CAST(a.total AS DOUBLE) AS total, CAST(b.total AS DOUBLE) AS previous_total,
       CAST(ROUND(a.total - b.total, 2) AS DOUBLE) AS change
FROM t a LEFT JOIN t b ON a.type = b.type AND b.year = a.year - 1
"""


def expense_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expense type's share of its year's total expenses."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("year").isNotNull())
    totals = rows.groupBy("year", "type").agg(M.exact_sum("cost").alias("_sum"))
    year_sum = F.sum("_sum").over(Window.partitionBy("year"))
    return totals.select(
        "year",
        "type",
        M.as_amount(F.coalesce(F.col("_sum"), F.lit(0).cast(M.MONEY))).alias("total"),
        F.when(year_sum != 0, F.coalesce(F.col("_sum"), F.lit(0)).cast("double") / year_sum.cast("double")).alias("share"),
    )


EXPENSE_SHARE_BY_TYPE_SQL = f"""
WITH t AS (
  SELECT year, type, SUM(CAST(cost AS DECIMAL(24,6))) AS s
  FROM raw_data WHERE type IN ({EXPENSE_LIST}) AND year IS NOT NULL GROUP BY year, type)
SELECT year, type, CAST(IFNULL(ROUND(s, 2), 0) AS DOUBLE) AS total,
       CASE WHEN SUM(s) OVER (PARTITION BY year) <> 0
            THEN CAST(IFNULL(s, 0) AS DOUBLE) / CAST(SUM(s) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM t
"""


def income_mix_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, how its income splits across the income types."""
    rows = read_ledger(spark, data_dir).where(C.is_income("type"))
    totals = rows.groupBy("book_id", "type").agg(M.exact_sum("cost").alias("_sum"))
    book_sum = F.sum("_sum").over(Window.partitionBy("book_id"))
    return totals.select(
        "book_id",
        "type",
        M.as_amount(F.coalesce(F.col("_sum"), F.lit(0).cast(M.MONEY))).alias("income"),
        F.when(book_sum != 0, F.coalesce(F.col("_sum"), F.lit(0)).cast("double") / book_sum.cast("double")).alias("share"),
    )


INCOME_MIX_BY_BOOK_SQL = f"""
WITH t AS (
  SELECT book_id, type, SUM(CAST(cost AS DECIMAL(24,6))) AS s
  FROM raw_data WHERE type IN ({INCOME_LIST}) GROUP BY book_id, type)
SELECT book_id, type, CAST(IFNULL(ROUND(s, 2), 0) AS DOUBLE) AS income,
       CASE WHEN SUM(s) OVER (PARTITION BY book_id) <> 0
            THEN CAST(IFNULL(s, 0) AS DOUBLE) / CAST(SUM(s) OVER (PARTITION BY book_id) AS DOUBLE) END AS share
FROM t
"""


def average_monthly_expense_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each expense type, its spend per month over the months it occurs in."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & K.valid_period())
    monthly = rows.groupBy("type", "year", "month").agg(M.exact_sum("cost").alias("_sum"))
    per_type = monthly.groupBy("type").agg(F.count(F.lit(1)).alias("months"), F.sum("_sum").alias("_sum"))
    return per_type.select(
        "type",
        "months",
        M.as_amount(F.coalesce(F.col("_sum"), F.lit(0).cast(M.MONEY)) / F.col("months")).alias("average_monthly"),
    )


AVERAGE_MONTHLY_EXPENSE_BY_TYPE_SQL = f"""
SELECT type, COUNT(DISTINCT (year, month)) AS months,
       CAST(ROUND(IFNULL(SUM(CAST(cost AS DECIMAL(24,6))), 0) / COUNT(DISTINCT (year, month)), 2) AS DOUBLE)
         AS average_monthly
FROM raw_data WHERE type IN ({EXPENSE_LIST}) AND year IS NOT NULL AND month BETWEEN 1 AND 12
GROUP BY type
"""


def spend_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses by day of the week over rows with a real calendar date."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & K.valid_date())
    dated = rows.withColumn("weekday", K.weekday_name(K.to_date()))
    return dated.groupBy("weekday").agg(F.count(F.lit(1)).alias("rows"), M.rounded_sum("cost").alias("expenses"))


SPEND_BY_WEEKDAY_SQL = f"""
SELECT dayname(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))) AS weekday,
       COUNT(*) AS rows, CAST(IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS DOUBLE) AS expenses
FROM raw_data
WHERE type IN ({EXPENSE_LIST}) AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1
  AND day <= CASE WHEN month IN (4, 6, 9, 11) THEN 30
                  WHEN month = 2 THEN CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0
                                           THEN 29 ELSE 28 END
                  ELSE 31 END
GROUP BY 1
"""


def book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per configured book, books without rows included."""
    ledger = read_ledger(spark, data_dir)
    books = read_table(spark, data_dir, "ledger_books").select("book_id")
    label = C.listed_label("type")
    period = F.when(K.valid_period(), F.col("year") * 100 + F.col("month"))
    zero = F.lit(0).cast(M.MONEY)
    per_book = ledger.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("classified_rows"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.coalesce(M.cents(M.exact_sum("cost", label == C.EXPENSES)), zero).alias("_exp"),
        F.coalesce(M.cents(M.exact_sum("cost", label == C.INCOME)), zero).alias("_inc"),
    )
    joined = books.join(per_book, "book_id", "left")
    return joined.select(
        "book_id",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("classified_rows", F.lit(0)).alias("classified_rows"),
        "first_period",
        "last_period",
        F.coalesce(F.col("_exp"), zero).cast("double").alias("expenses"),
        F.coalesce(F.col("_inc"), zero).cast("double").alias("income"),
        M.difference(F.coalesce(F.col("_inc"), zero), F.coalesce(F.col("_exp"), zero)).alias("savings"),
    )


BOOK_SUMMARY_SQL = f"""
WITH {LABELLED},
t AS (SELECT book_id, COUNT(*) AS rows, COUNT(label) AS classified_rows,
        MIN(CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 THEN year * 100 + month END) AS first_period,
        MAX(CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 THEN year * 100 + month END) AS last_period,
        IFNULL(ROUND(SUM(amount) FILTER (WHERE label = 'EXPENSES'), 2), 0) AS e,
        IFNULL(ROUND(SUM(amount) FILTER (WHERE label = 'INCOME'), 2), 0) AS i
      FROM labelled GROUP BY book_id)
SELECT b.book_id, IFNULL(t.rows, 0) AS rows, IFNULL(t.classified_rows, 0) AS classified_rows,
       t.first_period, t.last_period,
       CAST(IFNULL(t.e, 0) AS DOUBLE) AS expenses, CAST(IFNULL(t.i, 0) AS DOUBLE) AS income,
       CAST(ROUND(IFNULL(t.i, 0) - IFNULL(t.e, 0), 2) AS DOUBLE) AS savings
FROM ledger_books b LEFT JOIN t ON b.book_id = t.book_id
"""


# ---------------------------------------------------------------------------
# Totals at every level

ROLLUP_KEYS = ["book_id", "year", "month", "type"]
ROLLUP_LEVELS = ["all", "book", "year", "month", "type"]


def spending_levels(ledger: DataFrame) -> DataFrame:
    """Expense rows and totals of the whole ledger, and per book, year, month and type, from one scan.

    ``level`` tells a NULL year or month in the data from a level that has
    none.  A row that counts for nothing gives the whole ledger its total even
    where there are no expenses.
    """
    rows = ledger.where(C.is_expense("type")).select(*ROLLUP_KEYS, "cost", F.lit(1).alias("_rows"))
    nothing = ledger.sparkSession.range(1).select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in [*ROLLUP_KEYS, "cost"]], F.lit(0).alias("_rows"))
    sets = [ROLLUP_KEYS[:n] for n in range(len(ROLLUP_LEVELS))]
    totals = rows.unionByName(nothing).groupingSets(sets, *ROLLUP_KEYS).agg(
        F.grouping_id().alias("_absent"), F.sum("_rows").alias("rows"), M.rounded_sum("cost").alias("expenses")
    )
    # The absent keys are the last ones, and each sets a bit.
    level = F.element_at(F.array(*map(F.lit, ROLLUP_LEVELS)), len(ROLLUP_LEVELS) - F.bit_count("_absent"))
    return totals.where("rows > 0 OR _absent = 15").select(level.alias("level"), *ROLLUP_KEYS, "rows", "expenses")


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending totals at every level, from the whole ledger down to a type in one month of a book."""
    return spending_levels(read_ledger(spark, data_dir))


SPENDING_ROLLUP_SQL = f"""
SELECT CASE GROUPING_ID(book_id, year, month, type) WHEN 15 THEN 'all' WHEN 7 THEN 'book' WHEN 3 THEN 'year' WHEN 1 THEN 'month' ELSE 'type' END AS level,
       book_id, year, month, type, COUNT(*) AS rows,
       CAST(ROUND(IFNULL(SUM(CAST(cost AS DECIMAL(24,6))), 0), 2) AS DOUBLE) AS expenses
FROM raw_data WHERE type IN ({EXPENSE_LIST})
GROUP BY GROUPING SETS ((), (book_id), (book_id, year), (book_id, year, month), (book_id, year, month, type))
"""
