"""Listing and reading folders that hold many files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TASK_BYTES = "spark.sql.files.maxPartitionBytes"


@contextmanager
def listed_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Folders read inside are listed by a few tasks for each core, not by a task for each folder."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


@contextmanager
def read_in_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside read about 32 MB in a task, for files whose text takes long to parse.

    Text files with line breaks in their fields can't be split, and Spark packs
    several into a task.  A few long tasks leave most cores idle at the end.
    """
    before = spark.conf.get(TASK_BYTES)
    spark.conf.set(TASK_BYTES, "32MB")
    try:
        yield
    finally:
        spark.conf.set(TASK_BYTES, before)
