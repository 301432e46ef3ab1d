"""Mixing sources to target weights: capped water-filling, then seeded whole and partial repetitions.

Each source has a weight.  The total is shared by weight, but no source is
repeated more than ``max_epochs`` times; what it can't take is shared among
the others by weight, until no source is above its limit.

A source that should give 2.3 times its size has every document taken twice
and documents worth 0.3 times its size taken once more.  Those are the first
in a seeded order, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table, stored

# A source's documents are counted in this many slices of the seeded order; only one slice is ever sorted.
SLICES = 1 << 14


def word_count(text: F.Column) -> F.Column:
    """Runs of characters other than space and the control characters 9 to 13; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def capped_targets(sources: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size), one row per source.

    Sources take the weights in turn, in order of name, null last.  A source
    with weight w takes min(limit, level * w): the level at which the targets
    add up to the total size.  Sources reach their limit in order of limit per
    weight, so running sums tell which do.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    filling = Window.orderBy("limit_per_weight").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    full = (
        sources.withColumn("weight", turn)
        .withColumn("limit", (F.col("source_size") * max_epochs).cast("double"))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(filling))
        .withColumn("capped", F.sum("limit").over(filling) + F.col("limit_per_weight") * F.col("open_weight") <= F.col("total"))
        .withColumn("left", F.col("total") - F.sum(F.when(F.col("capped"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("shared_by", F.sum(F.when(~F.col("capped"), F.col("weight")).otherwise(0.0)).over(everything))
    )
    share = F.when(F.col("capped"), F.col("limit")).otherwise(F.col("left") * F.col("weight") / F.col("shared_by"))
    return full.select("source", "source_size", share.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Per row of ``docs``: ``id``, ``row``, ``size`` in words, ``source``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix holds the text: 0 or more, and at most
    ``max_epochs``.  The last of a source's extra copies may be one part of a
    text, so it can be a fraction.  Null and empty texts have size 0 and add
    nothing.  A null source is a source of its own.  Repeated rows are taken
    alike, one after another.  ``row`` tells rows with one id apart.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    sized = stored(
        docs.select(
            F.col(id_column).cast("long").alias("id"),
            F.xxhash64(F.col(id_column), F.col(text_column)).alias("row"),
            F.col(source_column).cast("string").alias("source"),
            word_count(F.col(text_column)).alias("size"),
            F.pmod(key, F.lit(SLICES)).cast("int").alias("slice"),
            key.alias("turn"),
        ),
        "mixing-sizes",
    )
    slices = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mixing-slices")
    targets = stored(
        capped_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs),
        "mixing-targets",
    )
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    placed = (
        slices.withColumn("ahead", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
        .withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("whole", F.floor(epochs))
        .withColumn("extra", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long") - F.col("ahead"))
        .select("of", F.col("slice").alias("in"), "slice_size", "source_size", "target", "whole", "extra")
    )
    rows = sized.join(placed, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in")))
    result = ["id", "row", "size", "source", "source_size", "target"]
    all_or_none = rows.where("extra <= 0 or extra >= slice_size").select(
        *result, (F.col("whole") + (F.col("extra") >= F.greatest("slice_size", F.lit(1))).cast("int")).cast("double").alias("copies")
    )
    in_turn = Window.partitionBy("source", "slice").orderBy("turn", "id", "size")
    running = F.sum("size").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    room = F.greatest(F.lit(0), F.least("size", F.col("extra") - running + F.col("size")))
    last_slice = rows.where("extra > 0 and extra < slice_size").select(
        *result, (F.col("whole") + F.coalesce(room / F.nullif(F.col("size"), F.lit(0)), F.lit(0.0))).alias("copies")
    )
    return all_or_none.unionByName(last_slice)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size, its source's size and target, and how many of its words the mix takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.round(F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
