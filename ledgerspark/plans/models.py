"""Model build: the stored type dimension and the monthly report view.

The dimension is a stored table, rebuilt only by a model build.  The report
is a view: it reads the ledger on every query and joins it to the stored
dimension, so a listed type first seen after the last build stays out of the
report until the next build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import calendar as K
from ledgerspark.functions import categories as C
from ledgerspark.functions import money as M
from ledgerspark.operators import pnl as P
from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.plans import ingest
from ledgerspark.plans.sql_common import EXPENSE_LIST, INCOME_LIST
from ledgerspark.sources import catalog
from ledgerspark.sources.tables import read_ledger, table_path


def monthly_pnl_view_sql(ledger: str, dimension: str) -> str:
    """Spark SQL of the monthly report over a ledger table and a stored dimension.

    One scan of the ledger: rows are labelled through the dimension (only its
    EXPENSES and INCOME rows, at most thirteen, take part in the join), and a
    third grouping key separates the expense and income sides of periods with
    a NULL year or month.
    """
    return f"""
SELECT year, month, expenses, income, savings FROM (
  SELECT DISTINCT r.year, r.month,
    CAST(IFNULL(ROUND(SUM(CASE WHEN d.binary_type = 'EXPENSES' THEN CAST(r.cost AS DECIMAL(24,6)) END), 2), 0)
         AS DOUBLE) AS expenses,
    CAST(IFNULL(ROUND(SUM(CASE WHEN d.binary_type = 'INCOME' THEN CAST(r.cost AS DECIMAL(24,6)) END), 2), 0)
         AS DOUBLE) AS income,
    CAST(ROUND(IFNULL(ROUND(SUM(CASE WHEN d.binary_type = 'INCOME' THEN CAST(r.cost AS DECIMAL(24,6)) END), 2), 0)
             - IFNULL(ROUND(SUM(CASE WHEN d.binary_type = 'EXPENSES' THEN CAST(r.cost AS DECIMAL(24,6)) END), 2), 0), 2)
         AS DOUBLE) AS savings
  FROM {ledger} r
  JOIN (SELECT type, binary_type FROM {dimension} WHERE binary_type IN ('EXPENSES', 'INCOME')) d
    ON r.type = d.type
  GROUP BY r.year, r.month, CASE WHEN r.year IS NULL OR r.month IS NULL THEN d.binary_type END
) ORDER BY year NULLS FIRST, month NULLS FIRST"""


def build_dimension(ledger: DataFrame, table: str) -> DataFrame:
    """Rebuild the stored type dimension from the ledger."""
    return catalog.replace_table(P.type_dimension(ledger), table)


def register_ledger(spark: SparkSession, table: str, path: str) -> None:
    """Register parquet ledger files as a catalog table (metadata only, no copy)."""
    if "." in table:
        catalog.ensure_database(spark, table.split(".")[0])
    catalog.register_files(spark, table, path)


def build(spark: SparkSession, database: str, ledger_table: str) -> DataFrame:
    """The model build: dimension table first, then the report view over it."""
    catalog.ensure_database(spark, database)
    dimension = f"{database}.binary_type"
    build_dimension(spark.table(catalog.quote_name(ledger_table)), dimension)
    sql = monthly_pnl_view_sql(catalog.quote_name(ledger_table), catalog.quote_name(dimension))
    return catalog.publish_view(spark, f"{database}.monthly_pnl", sql)


def binary_type(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build and store the type dimension; rows sorted by label."""
    table = table or f"{catalog.default_database(spark)}.binary_type"
    stored = build_dimension(read_ledger(spark, data_dir), table)
    return stored.orderBy("binary_type")


BINARY_TYPE_SQL = f"""
SELECT DISTINCT type, CASE WHEN type IN ({EXPENSE_LIST}) THEN 'EXPENSES'
                          WHEN type IN ({INCOME_LIST}) THEN 'INCOME' ELSE 'UNASSIGNED' END AS binary_type
FROM raw_data ORDER BY binary_type
"""


def build_models(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild the dimension and publish the report view; rows read through the view."""
    database = database or catalog.default_database(spark)
    ledger = f"{database}.ledger_files"
    register_ledger(spark, ledger, table_path(data_dir, "raw_data"))
    return build(spark, database, ledger)


def sheets_to_report(spark: SparkSession, data_dir: str, store: str | None = None, database: str | None = None) -> DataFrame:
    """The whole run: worksheets to snapshots, ledger, type dimension and report, read through its view."""
    database = database or catalog.default_database(spark)
    ledger = f"{database}.{ingest.LEDGER_TABLE}"
    ingest.ledger_full_refresh(spark, data_dir, store, ledger)
    return build(spark, database, ledger)


def stale_dimension_report(spark: SparkSession, data_dir: str, built_through: tuple[int, int] | None = None) -> DataFrame:
    """Months reported through a dimension built earlier, beside a fresh build.

    The earlier dimension is the one a build would have made when the ledger
    held only the periods up to ``built_through``; by default each book has
    its own, built after its first period.  Per valid month: the report
    through that dimension, the report through a fresh one, and the rows and
    listed types that the stale dimension silently drops.
    """
    periods = read_ledger(spark, data_dir).where(K.valid_period())
    index = K.month_index()
    seen = periods.where(C.is_listed("type")).groupBy("book_id", "type").agg(F.min(index).alias("_seen"))
    built = periods.groupBy("book_id").agg(F.min(index).alias("_built"))
    if built_through is not None:
        built = built.withColumn("_built", F.lit(built_through[0] * 12 + built_through[1] - 1))
        seen = seen.withColumn("_seen", F.min("_seen").over(Window.partitionBy("type")))
    known = seen.join(built, "book_id").where("_seen <= _built").select("book_id", "type", C.listed_label("type").alias("_stale"))
    rows = periods.where(C.is_listed("type")).withColumn("_fresh", C.listed_label("type"))
    labelled = rows.join(bounded_broadcast(known), ["book_id", "type"], "left")
    zero = F.lit(0).cast(M.MONEY)

    def side(label_col: str, label: str):
        return F.coalesce(M.cents(M.exact_sum("cost", F.col(label_col) == label)), zero)

    totals = labelled.groupBy("year", "month").agg(
        side("_stale", C.EXPENSES).alias("_se"),
        side("_stale", C.INCOME).alias("_si"),
        side("_fresh", C.EXPENSES).alias("_fe"),
        side("_fresh", C.INCOME).alias("_fi"),
        F.count(F.when(F.col("_stale").isNull(), F.lit(1))).alias("dropped_rows"),
        F.array_sort(F.collect_set(F.when(F.col("_stale").isNull(), F.col("type")))).alias("_dropped"),
    )
    return totals.select(
        "year",
        "month",
        F.col("_se").cast("double").alias("expenses"),
        F.col("_si").cast("double").alias("income"),
        M.difference("_si", "_se").alias("savings"),
        F.col("_fe").cast("double").alias("fresh_expenses"),
        F.col("_fi").cast("double").alias("fresh_income"),
        "dropped_rows",
        F.array_join("_dropped", ",").alias("dropped_types"),
    ).orderBy("year", "month")
