"""Estimates over the whole ledger with bounded memory per group.

Distinct payees use a mergeable HyperLogLog sketch, cost percentiles the
Greenwald-Khanna summary behind ``percentile_approx``.  Both are partial
aggregates: each task sketches its share of a group and only the sketches
are shuffled, so a group holding a third of the data costs no more memory
than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import categories as C
from ledgerspark.sources.tables import read_ledger

# HyperLogLog sketch size, as log2 of the register count: 2^14 registers give
# a relative standard error of about 0.8%, and small counts are held exactly.
HLL_LG_K = 14

QUANTILES = [0.5, 0.9, 0.99]
# Rank accuracy of percentile_approx: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_SHARE = 0.01


def approx_distinct_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct payees per book and year."""
    rows = read_ledger(spark, data_dir).where(F.col("year").isNotNull() & F.col("to").isNotNull())
    # The sketch passes over empty text, so every name gets a sign in front.
    sketches = rows.groupBy("book_id", "year").agg(F.hll_sketch_agg(F.concat(F.lit("="), "to"), HLL_LG_K).alias("_sketch"))
    return sketches.select("book_id", "year", F.hll_sketch_estimate("_sketch").cast("long").alias("payees"))


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile cost of each expense type."""
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("cost").isNotNull())
    summary = rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cost", QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    return summary.select(
        "type", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def approx_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores holding more than one percent of all expense rows, with their counts.

    Frequencies are counted exactly: with map-side partial aggregation the
    shuffle carries one count per store and task, which is what a
    heavy-hitter sketch would carry too, and the reported counts carry no
    error at all.
    """
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("store").isNotNull())
    counts = rows.groupBy("store").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.where(F.col("rows") > F.lit(HEAVY_HITTER_SHARE * total))
