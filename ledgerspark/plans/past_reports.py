"""The monthly report as it stood at past times, from the snapshots that were kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.operators import pnl as P
from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.operators.spread import spread_target
from ledgerspark.operators.typing import typed_ledger
from ledgerspark.plans.ingest import snapshot_records
from ledgerspark.sources.tables import read_table

PERIOD = ["year", "month"]
NEW_YEARS = [dt.datetime(year, 1, 1, tzinfo=dt.UTC) for year in range(2020, 2028)]


def reports_at(snapshots: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """The monthly report at each of ``times``, from the snapshots that were the newest of their keys then.

    Each snapshot is read once, however many of the times it serves, and
    summed before its sums are handed to these times.  Snapshots that serve
    none aren't read.
    """
    asked = F.array_sort(F.array_distinct(F.array(*map(F.lit, times)))) if times else F.array().cast("array<timestamp>")
    replaced = F.lead("written_at").over(Window.partitionBy("object_key").orderBy("written_at"))
    versions = snapshots.select("object_key", "written_at").distinct().withColumn("_replaced", replaced)
    serves = F.filter(asked, lambda t: (t >= F.col("written_at")) & (F.col("_replaced").isNull() | (t < F.col("_replaced"))))
    used = versions.select("object_key", "written_at", serves.alias("times")).where(F.size("times") > 0)
    chunks = snapshots.join(bounded_broadcast(used), ["object_key", "written_at"])
    rows = typed_ledger(snapshot_records(chunks, keep=["times"], spread_to=spread_target(snapshots)), keep=["times"])
    sums = P.pnl_sums(P.classified_rows(rows), ["times", *PERIOD], split_null=PERIOD)
    keys = ["as_of", *PERIOD]
    at_times = sums.withColumn("as_of", F.explode("times")).groupBy(*keys, "_side").agg(F.sum("_exp").alias("_exp"), F.sum("_inc").alias("_inc"))
    return P.pnl_finish(at_times, keys, split_null=PERIOD)


def report_as_of(spark: SparkSession, data_dir: str, times: list[dt.datetime] | None = None) -> DataFrame:
    """The monthly report as it stood at past times, by default at every new year, to see which figures changed later."""
    return reports_at(read_table(spark, data_dir, "csv_snapshots"), NEW_YEARS if times is None else times)
