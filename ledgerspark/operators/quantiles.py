"""Exact order statistics per group, without gathering a group in one task.

``percentile`` in Spark is exact but keeps every distinct value of a group in
one aggregation buffer, and a window ordered within a group sorts the whole
group in one task.  Either breaks on a group that holds a third of the data.

This operator finds the k-th smallest value of each group in two rounds of
partial aggregation instead:

1. count values per (group, integer bucket ``floor(value)``) and take
   running counts over the buckets of each group, which locates the bucket
   holding rank k;
2. keep only rows in those target buckets, count them per exact value and
   take running counts inside the bucket, which gives the value at rank k.

Both rounds shuffle counts, not rows; the target buckets (one or two per
group) are broadcast to the rows when their number is within bounds.  The
windows run over one group's distinct integer buckets, and over the
distinct values inside a single bucket: for money amounts that is at most a
few thousand values however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.joins import bounded_broadcast, materialise


def _running(df: DataFrame, keys: list[str], order: str, count: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(count).over(window)
    return df.withColumn("_cum", cum).withColumn("_before", F.col("_cum") - F.col(count))


def _prepared(values: DataFrame, keys: list[str], value: str, copies: str | None = None) -> DataFrame:
    """Non-NULL values as doubles with their integer bucket and how often they count."""
    return values.where(F.col(value).isNotNull()).select(
        *keys,
        F.col(value).cast("double").alias("_v"),
        F.floor(F.col(value)).cast("long").alias("_b"),
        (F.col(copies) if copies else F.lit(1)).cast("long").alias("_w"),
    )


def _histogram(prepared: DataFrame, keys: list[str]) -> DataFrame:
    """Value counts per (group, integer bucket), computed once and stored."""
    return materialise(prepared.groupBy(*keys, "_b").agg(F.sum("_w").alias("_n")))


def _order_statistics(
    prepared: DataFrame, hist: DataFrame, keys: list[str], value: str, wanted: DataFrame
) -> DataFrame:
    running = _running(hist, keys, "_b", "_n")
    target = materialise(
        wanted.join(running, keys)
        .where((F.col("k") > F.col("_before")) & (F.col("k") <= F.col("_cum")))
        .select(*keys, "k", "_b", (F.col("k") - F.col("_before")).alias("_kb"))
    )
    buckets = bounded_broadcast(target.select(*keys, "_b").distinct())
    fine = (
        prepared.join(buckets, keys + ["_b"], "left_semi")
        .groupBy(*keys, "_b", "_v")
        .agg(F.sum("_w").alias("_n"))
    )
    fine = _running(fine, keys + ["_b"], "_v", "_n")
    return (
        target.join(fine, keys + ["_b"])
        .where((F.col("_kb") > F.col("_before")) & (F.col("_kb") <= F.col("_cum")))
        .select(*keys, "k", F.col("_v").alias(value))
    )


def order_statistics(values: DataFrame, keys: list[str], value: str, wanted: DataFrame) -> DataFrame:
    """The value of rank ``k`` (1-based, ascending) for each wanted (group, k).

    ``values`` holds the group ``keys`` (never NULL) and a numeric ``value``
    column; NULL values are ignored.  ``wanted`` holds the keys and ``k``.
    Returns the keys, ``k`` and ``value``; ranks beyond a group's size give
    no row.
    """
    prepared = _prepared(values, keys, value)
    return _order_statistics(prepared, _histogram(prepared, keys), keys, value, wanted)


def exact_median(values: DataFrame, keys: list[str], value: str, min_count: int = 1, copies: str | None = None) -> DataFrame:
    """Group keys, ``n`` (non-NULL values) and the exact ``median``.

    With ``copies``, a column of whole numbers, each row stands for so many
    equal values.

    For an even count the median is the mean of the two middle values.
    Groups with fewer than ``min_count`` values are left out.  The group
    sizes come from the stored bucket histogram, so the values are read twice
    in all: once for the histogram and once for the buckets holding the
    middle ranks.
    """
    prepared = _prepared(values, keys, value, copies)
    hist = _histogram(prepared, keys)
    counts = (
        hist.groupBy(*keys)
        .agg(F.sum("_n").alias("n"))
        .where(F.col("n") >= F.lit(max(min_count, 1)))
    )
    wanted = counts.select(
        *keys, F.explode(F.array_distinct(F.array(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))).alias("k")
    ).select(*keys, F.col("k").cast("long").alias("k"))
    stats = _order_statistics(prepared, hist, keys, value, wanted)
    medians = stats.groupBy(*keys).agg(F.avg(value).alias("median"))
    return counts.join(medians, keys)
