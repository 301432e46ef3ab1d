"""Monthly spending against the limits on the budget sheets of the workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import calendar as K
from ledgerspark.functions import categories as C
from ledgerspark.functions import cells as X
from ledgerspark.functions import money as M
from ledgerspark.sources import sheets as S
from ledgerspark.sources.tables import read_ledger, read_table

BUDGET_SHEET = "budget"
LIMIT, EXACT_BELOW = "decimal(38,10)", 1e18


def budget_limits(exports: DataFrame) -> DataFrame:
    """Monthly limit of each category in each book's newest budget grids: ``limit`` plus ``beyond``.

    Limits below 10**18 add up exactly in ``limit``, larger ones as doubles in
    ``beyond``.  Grids that lack a category or limit column, or repeat a name,
    are passed over, and so are limits that aren't numbers.
    """
    header = S.header_of(F.col("values"))
    fits = F.array_contains(header, "category") & F.array_contains(header, "limit") & (F.size(F.array_distinct(header)) == F.size(header))
    grids = S.current_exports(exports.where((F.col("sheet") == BUDGET_SHEET) & fits))
    lines = X.normalize_numeric_columns(S.grid_records(grids, ["category", "limit"], ["book_id"]), ["limit"])
    number = X.number_or_null("limit")
    small = F.abs(number) < EXACT_BELOW
    known = lines.withColumn("_number", number).where("_number IS NOT NULL")
    return known.groupBy("book_id", F.col("category").alias("type")).agg(
        F.coalesce(F.sum(F.when(small, F.col("limit")).try_cast(LIMIT)), F.lit(0).cast(LIMIT)).alias("limit"),
        F.coalesce(F.sum(F.when(~small, F.col("_number"))), F.lit(0.0)).alias("beyond"),
    )


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, month and budgeted expense type: the limit, the expenses and what remains."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & K.valid_period())
    spent = rows.groupBy("book_id", "year", "month", "type").agg(
        F.coalesce(M.cents(M.exact_sum("cost")), F.lit(0).cast(M.MONEY)).alias("spent")
    )
    return spent.join(budget_limits(read_table(spark, data_dir, "sheet_exports")), ["book_id", "type"]).select(
        "book_id",
        "year",
        "month",
        "type",
        (F.col("limit").cast("double") + F.col("beyond")).alias("budget"),
        F.col("spent").cast("double").alias("expenses"),
        (M.difference("limit", "spent") + F.col("beyond")).alias("remaining"),
    )
