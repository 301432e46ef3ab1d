"""Joining raw rows to small per-group tables.

Per-group results (the newest export of each book, each group's median, the
bucket that holds a rank) have one row per group, but nothing bounds the
number of groups in general.  ``bounded_broadcast`` materialises such a
table once, counts it, and broadcasts it only when it is within a row
limit, so the raw side of the join is neither shuffled nor skewed by a hot
group.  Above the limit the table is joined by a normal shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import checkpoint_dir

# Largest per-group table that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the checkpoint folder."""
    if df.isStreaming:
        return df
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` materialised, with a broadcast hint when it has at most ``max_rows`` rows."""
    if df.isStreaming:
        return df
    stored = materialise(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
