"""Data-quality reports on the loaded ledger.

They show what the profit-and-loss reports silently leave out or count
twice: unassigned and misspelt types, repeated rows, missing values,
impossible dates, refunds and outlying amounts.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions import calendar as K
from ledgerspark.functions import categories as C
from ledgerspark.functions import money as M
from ledgerspark.operators import pnl as P
from ledgerspark.operators.joins import bounded_broadcast, materialise
from ledgerspark.operators.quantiles import exact_median
from ledgerspark.plans.sql_common import LABELLED, LISTED_LIST
from ledgerspark.schema import BOOK_LEDGER_COLUMNS, LEDGER_COLUMNS
from ledgerspark.sources.tables import read_ledger

OUTLIER_MIN_ROWS = 10
OUTLIER_MAD_FACTOR = 10


def unassigned_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type values outside both lists, with their rows, books and money."""
    rows = read_ledger(spark, data_dir).where(C.is_unassigned("type"))
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("book_id").alias("books"),
        M.rounded_sum("cost").alias("total"),
    )


UNASSIGNED_TYPES_SQL = f"""
SELECT type, COUNT(*) AS rows, COUNT(DISTINCT book_id) AS books,
       CAST(IFNULL(ROUND(SUM(CAST(cost AS DECIMAL(24,6))), 2), 0) AS DOUBLE) AS total
FROM raw_data WHERE type IS NULL OR type NOT IN ({LISTED_LIST}) GROUP BY type
"""


def tidy_type_text(value: str | None) -> str | None:
    """NFKC-normalise, trim, collapse inner white space and upper-case."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).split()).upper()


@F.pandas_udf(T.StringType())
def _tidy_type(values: pd.Series) -> pd.Series:
    return values.map(tidy_type_text)


def near_miss_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unassigned spellings that match a listed type once tidied.

    The row counts are aggregated first, so the Unicode normalisation (the
    only Python step) runs once per distinct spelling, not once per row.
    """
    rows = read_ledger(spark, data_dir).where(F.col("type").isNotNull() & C.is_unassigned("type"))
    counts = rows.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    tidied = counts.withColumn("matches", _tidy_type(F.col("type")))
    return tidied.where(C.is_listed("matches")).select(
        "type", "matches", C.listed_label("matches").alias("binary_type"), "rows"
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that occur more than once, with the number of copies.

    Rows are first counted by a hash, which takes far less memory than whole
    rows; only those that share theirs with another are then compared whole.
    """
    ledger = read_ledger(spark, data_dir).withColumn("_hash", F.xxhash64(*BOOK_LEDGER_COLUMNS))
    shared = bounded_broadcast(ledger.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2").select("_hash"))
    groups = ledger.join(shared, "_hash", "left_semi").groupBy(*BOOK_LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


DUPLICATE_TRANSACTIONS_SQL = """
SELECT year, month, day, item, type, cost, "to", store, source, book_id, COUNT(*) AS copies
FROM raw_data GROUP BY ALL HAVING COUNT(*) >= 2
"""


def ledger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, the number of rows and of NULLs in each ledger column."""
    ledger = read_ledger(spark, data_dir)
    nulls = [F.sum(F.col(c).isNull().cast("long")).alias(f"null_{c}") for c in LEDGER_COLUMNS]
    return ledger.groupBy("book_id").agg(F.count(F.lit(1)).alias("rows"), *nulls)


LEDGER_NULL_PROFILE_SQL = "SELECT book_id, COUNT(*) AS rows, " + ", ".join(
    f'COUNT(*) FILTER (WHERE "{c}" IS NULL) AS null_{c}' for c in LEDGER_COLUMNS
) + " FROM raw_data GROUP BY book_id"


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose year, month and day cannot be a calendar date."""
    ledger = read_ledger(spark, data_dir).where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    )
    reason = F.when(~K.valid_month(), F.lit("bad_month")).when(
        (F.col("day") < 1) | (F.col("day") > K.days_in_month()), F.lit("bad_day")
    )
    return ledger.withColumn("reason", reason).where(F.col("reason").isNotNull())


INVALID_DATES_SQL = """
SELECT * FROM (
  SELECT year, month, day, item, type, cost, "to", store, source, book_id,
    CASE WHEN month < 1 OR month > 12 THEN 'bad_month'
         WHEN day < 1 OR day > CASE WHEN month IN (4, 6, 9, 11) THEN 30
                                    WHEN month = 2 THEN CASE WHEN (year % 4 = 0 AND year % 100 <> 0)
                                                             OR year % 400 = 0 THEN 29 ELSE 28 END
                                    ELSE 31 END THEN 'bad_day' END AS reason
  FROM raw_data WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)
WHERE reason IS NOT NULL
"""


def monthly_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and side, the negative-cost rows that lower the totals."""
    rows = P.classified_rows(read_ledger(spark, data_dir)).where(F.col("cost") < 0)
    return rows.groupBy("year", "month", "binary_type").agg(
        F.count(F.lit(1)).alias("rows"), M.rounded_sum("cost").alias("refunds")
    )


MONTHLY_REFUNDS_SQL = f"""
WITH {LABELLED}
SELECT year, month, label AS binary_type, COUNT(*) AS rows,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS refunds
FROM labelled WHERE label IS NOT NULL AND cost < 0 GROUP BY year, month, label
"""


def unusual_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose cost is far from the book's usual cost for the same type.

    A row is flagged when its distance from the group median exceeds ten
    median absolute deviations.  Medians are exact and computed without
    gathering a group in one task (see ``operators.quantiles``).
    """
    keys = ["book_id", "type"]
    rows = read_ledger(spark, data_dir).where(C.is_listed("type") & F.col("cost").isNotNull())
    # Both medians come from the different costs and their counts, so the
    # ledger is read once for them and once for the rows to flag.
    costs = materialise(rows.groupBy(*keys, "cost").agg(F.count("*").alias("copies")))
    medians = exact_median(costs, keys, "cost", OUTLIER_MIN_ROWS, "copies").select(*keys, "median")
    medians = bounded_broadcast(medians)
    deviation = F.abs(F.col("cost") - F.col("median"))
    deviations = costs.join(medians, keys).withColumn("_dev", deviation)
    mads = exact_median(deviations, keys, "_dev", copies="copies").select(*keys, F.col("median").alias("mad"))
    usual = bounded_broadcast(medians.join(mads, keys).where("mad > 0"))
    flagged = rows.join(usual, keys).where(deviation > F.lit(OUTLIER_MAD_FACTOR) * F.col("mad"))
    return flagged.select("book_id", "type", "year", "month", "day", "item", "cost", "median", "mad")


UNUSUAL_COSTS_SQL = f"""
WITH r AS (SELECT * FROM raw_data WHERE type IN ({LISTED_LIST}) AND cost IS NOT NULL),
g AS (SELECT book_id, type, quantile_cont(cost, 0.5) AS median FROM r GROUP BY book_id, type
      HAVING COUNT(*) >= {OUTLIER_MIN_ROWS}),
d AS (SELECT r.book_id, r.type, quantile_cont(abs(r.cost - g.median), 0.5) AS mad
      FROM r JOIN g ON r.book_id = g.book_id AND r.type = g.type GROUP BY r.book_id, r.type)
SELECT r.book_id, r.type, r.year, r.month, r.day, r.item, r.cost, g.median, d.mad
FROM r JOIN g ON r.book_id = g.book_id AND r.type = g.type
       JOIN d ON r.book_id = d.book_id AND r.type = d.type
WHERE d.mad > 0 AND abs(r.cost - g.median) > {OUTLIER_MAD_FACTOR} * d.mad
"""
