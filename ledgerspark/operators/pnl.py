"""Classification and profit-and-loss aggregation.

The report reads the ledger once: rows are labelled, rows that are neither
expense nor income are dropped before the shuffle, and a single aggregation
takes two conditional exact sums per group.  Partial aggregation happens on
the map side, so a hot book or month never sends its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import categories as C
from ledgerspark.functions import money as M


def label_rows(ledger: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Add ``binary_type`` to every ledger row.

    Without a dimension the label comes straight from the type lists, which
    is what a freshly built dimension gives.  With a stored dimension the
    label is looked up in it, so a listed type the dimension does not know
    yet stays UNASSIGNED.  Only the dimension's EXPENSES and INCOME rows take
    part in the lookup: ``type`` is unique there and at most thirteen types
    carry those labels, so that side is small by construction and is
    broadcast.
    """
    if dimension is None:
        return ledger.withColumn("binary_type", C.type_label("type"))
    known = F.broadcast(
        dimension.where(F.col("binary_type").isin(C.EXPENSES, C.INCOME))
        .where(F.col("type").isin(C.LISTED_TYPES))
        .select(F.col("type").alias("_dim_type"), F.col("binary_type").alias("_dim_label"))
    )
    joined = ledger.join(known, ledger["type"] == known["_dim_type"], "left")
    return joined.withColumn("binary_type", F.coalesce(F.col("_dim_label"), F.lit(C.UNASSIGNED))).drop(
        "_dim_type", "_dim_label"
    )


def classified_rows(ledger: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Ledger rows labelled EXPENSES or INCOME, with ``binary_type``."""
    if dimension is None:
        return ledger.where(C.is_listed("type")).withColumn("binary_type", C.listed_label("type"))
    return label_rows(ledger.where(C.is_listed("type")), dimension).where(F.col("binary_type") != C.UNASSIGNED)


def type_dimension(ledger: DataFrame) -> DataFrame:
    """One row per distinct type (NULL included) with its label."""
    return ledger.select("type").distinct().withColumn("binary_type", C.type_label("type"))


def pnl_sums(labelled: DataFrame, keys: list[str], split_null: list[str] | None = None) -> DataFrame:
    """Exact expense and income sums per group; the aggregation step of ``pnl``.

    ``split_null`` names keys whose NULL values do not join the two sides:
    when any of them is NULL the expense rows and the income rows form
    separate groups (an extra ``_side`` key holds the label).
    """
    is_exp = F.col("binary_type") == C.EXPENSES
    is_inc = F.col("binary_type") == C.INCOME
    group_cols: list[Column] = [F.col(k) for k in keys]
    side = F.lit(None).cast("string")
    if split_null:
        any_null = F.lit(False)
        for k in split_null:
            any_null = any_null | F.col(k).isNull()
        side = F.when(any_null, F.col("binary_type"))
    group_cols.append(side.alias("_side"))
    return labelled.groupBy(*group_cols).agg(
        M.exact_sum("cost", is_exp).alias("_exp"),
        M.exact_sum("cost", is_inc).alias("_inc"),
    )


def pnl_finish(totals: DataFrame, keys: list[str], split_null: list[str] | None = None) -> DataFrame:
    """Rounded sides, 0 for a missing side, savings; identical split rows merge."""
    zero = F.lit(0).cast(M.MONEY)
    exp = F.coalesce(M.cents("_exp"), zero)
    inc = F.coalesce(M.cents("_inc"), zero)
    out = totals.select(
        *keys,
        exp.cast("double").alias("expenses"),
        inc.cast("double").alias("income"),
        M.cents(inc - exp).cast("double").alias("savings"),
    )
    return out.distinct() if split_null else out


def pnl(labelled: DataFrame, keys: list[str], split_null: list[str] | None = None) -> DataFrame:
    """Expenses, income and savings per group of ``keys``.

    ``labelled`` holds classified rows with ``binary_type``.  Each side is an
    exact sum rounded to cents, 0 when the side has no non-NULL cost, and
    savings is the rounded difference of the rounded sides.  With
    ``split_null``, a group with a NULL in one of those keys gives
    ``(expenses, 0, -expenses)`` and ``(0, income, income)`` as separate
    rows, and identical rows merge.
    """
    return pnl_finish(pnl_sums(labelled, keys, split_null), keys, split_null)


def monthly_pnl(ledger: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """The monthly profit-and-loss report, sorted by year and month."""
    report = pnl(classified_rows(ledger, dimension), ["year", "month"], split_null=["year", "month"])
    return report.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def side_totals(ledger: DataFrame, keys: list[str], label: str, name: str) -> DataFrame:
    """Rounded total of one side per group; NULL when every cost is NULL."""
    side = C.is_expense("type") if label == C.EXPENSES else C.is_income("type")
    return ledger.where(side).groupBy(*keys).agg(M.as_amount(M.exact_sum("cost")).alias(name))
