"""Spreading small inputs whose rows expand into much larger work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_target(scan: DataFrame) -> int | None:
    """How many partitions to spread work from ``scan`` over, or None to keep it.

    Worksheet grids and CSV chunks are few rows that each expand into many
    records; read from a handful of files they would otherwise be processed
    by a handful of tasks.  ``scan`` must be a plain table read: counting its
    partitions only lists files and runs no job.  Inputs already split at
    least as finely as the cluster has cores are not reshuffled.
    """
    if scan.isStreaming:
        return None
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return cores if scan.rdd.getNumPartitions() < cores else None


def spread(df: DataFrame, target: int | None, by: list[str] | None = None) -> DataFrame:
    """Spread ``df`` over ``target`` partitions when a target is given.

    Rows are dealt round-robin, or hashed on ``by`` when rows that belong
    together (one export chunk of one book) should stay in one task.
    """
    if not target:
        return df
    return df.repartition(target, *by) if by else df.repartition(target)
