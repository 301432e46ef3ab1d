"""Result tables that micro-batches add to, safe to restart at any point.

Each micro-batch writes its rows once, to a folder of its own.  A batch that
was stopped is replayed under the same number and rewrites that folder alone,
so what other batches wrote is never touched.

For versioned content (a book's exports, a key's snapshots) each batch also
notes which versions it saw.  Readers keep the rows of the newest version of
each key, so a late, older version never replaces a newer one, and a newer
version with no rows at all still hides the older rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch; again, if it is replayed."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all micro-batches."""
    return spark.read.parquet(path).drop("batch")


def add_versions(rows: DataFrame, root: str, key: str, version: str, batch_id: int, batch_versions: DataFrame | None = None) -> None:
    """Add one micro-batch of versioned rows to the table under ``root``.

    ``batch_versions`` (key, version) lists versions that the batch announces
    even if they carry no rows; by default the versions of ``rows``.
    """
    announced = rows if batch_versions is None else batch_versions
    add_batch(rows, f"{root}/rows", batch_id)
    add_batch(announced.groupBy(key).agg(F.max(version).alias(version)), f"{root}/heads", batch_id)


def read_versions(spark: SparkSession, root: str, key: str, version: str, record_id: list[str] | None = None) -> DataFrame:
    """Rows of the newest version of every key.

    With ``record_id``, the columns that identify a row within its version,
    rows that the source delivered twice count once.
    """
    heads = read_batches(spark, f"{root}/heads").groupBy(key).agg(F.max(version).alias(version))
    rows = read_batches(spark, f"{root}/rows").join(heads, [key, version], "left_semi")
    return rows.dropDuplicates([key, version, *record_id]) if record_id else rows
