"""One name for all spellings of a payee or store."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions import categories as C
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import materialise
from ledgerspark.operators.similar_text import close_texts
from ledgerspark.plans.quality import tidy_type_text
from ledgerspark.sources.tables import read_ledger


@F.pandas_udf(T.StringType())
def _tidy(names: pd.Series) -> pd.Series:
    return names.map(tidy_type_text)


def cluster_names(ledger: DataFrame) -> DataFrame:
    """Every payee and store of the expenses with its number of rows and the name that its spellings share.

    Spellings belong together if they differ only in case, white space or
    character width, or in a fifth of their characters at most, directly or
    through other spellings.  The spelling with the most rows names them all.
    """
    named = ledger.where(C.is_expense("type")).select(F.explode(F.array_distinct(F.array("to", "store"))).alias("name"))
    counts = named.where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("rows"))
    names = materialise(counts.withColumn("tidy", _tidy("name")).where("tidy <> ''"))
    links = close_texts(names, "tidy").withColumn("all", F.lit(0))
    groups = connected_components(links, "all", "a", "b").select(F.col("node").alias("tidy"), "component")
    grouped = names.join(groups, "tidy", "left").withColumn("component", F.coalesce("component", "tidy"))
    best = grouped.groupBy("component").agg(F.min(F.struct(-F.col("rows"), F.col("name").alias("payee")))["payee"].alias("payee"))
    return grouped.join(best, "component").select("name", "payee", "rows")


def payee_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The different spellings of payees and stores under one name, so that totals aren't split."""
    return cluster_names(read_ledger(spark, data_dir))
