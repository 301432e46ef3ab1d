"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes all that the one before kept.  All but the last return the
columns of ``documents``; the last adds how often the mix repeats a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.decontamination import benchmark_leaks
from ledgerspark.llm.mixing import mix_sources
from ledgerspark.llm.ngram_join import ngram_components, row_hash
from ledgerspark.llm.secret_scan import redact_secrets
from ledgerspark.llm.tables import read_table, stored
from ledgerspark.llm.toxicity import REJECT_FROM, toxicity_scores, train_chain
from ledgerspark.operators.joins import bounded_broadcast


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain finds toxic."""
    chain = train_chain(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_scores(chain, F.col("text"))["toxic"] < REJECT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Documents without words have nothing to compare and stay.  Of exactly
    repeated rows one stays.  Where all ids of a group are null, one of each
    different text stays.
    """
    groups = ngram_components(docs)
    extra = groups.where(~F.col("id").eqNullSafe(F.col("component"))).select("row")
    repeated = groups.groupBy("row").count().where("count > 1").select("row")
    keyed = docs.withColumn("_row", row_hash("doc_id", "text"))
    kept = keyed.join(bounded_broadcast(extra.distinct().withColumnRenamed("row", "_row")), "_row", "left_anti")
    repeated = bounded_broadcast(repeated.withColumnRenamed("row", "_row"))
    single = kept.join(repeated, "_row", "left_anti")
    return single.unionByName(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    keyed = docs.withColumn("_row", row_hash("doc_id", "text"))
    leaks = benchmark_leaks(keyed, read_table(spark, data_dir, "benchmark"), id_column="_row")
    return keyed.join(bounded_broadcast(leaks.select(F.col("id").alias("_row")).distinct()), "_row", "left_anti").drop("_row")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in the place of each credential."""
    clean = docs.withColumn("text", redact_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often, where a fraction is part of the text."""
    mixed = mix_sources(docs).where("copies > 0").groupBy("row").agg(F.max("copies").alias("copies"))
    keyed = docs.withColumn("_row", row_hash("doc_id", "text"))
    return keyed.join(mixed.withColumnRenamed("row", "_row"), "_row").drop("_row")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
