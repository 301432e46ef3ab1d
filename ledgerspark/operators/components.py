"""Connected components of an edge list, by distributed label propagation.

Every node starts with the smallest of itself and its neighbours as label;
each round a node takes the smallest label among its neighbours' labels, and
then the label of its label (pointer jumping), which shortens the remaining
distance quickly.  Rounds stop when no label changes; labels only ever
decrease and are bounded below by the smallest node, so the loop always
ends, and it is not cut short by a fixed round count.  Each round is a few
joins and aggregations over the edges, so nothing is gathered on the driver
or in one task; labels are checkpointed every round to keep the plan short
and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import checkpoint_dir


def connected_components(edges: DataFrame, group: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each node of ``edges`` with the smallest node of its component.

    ``edges`` has a ``group`` column (components never cross groups) and two
    node columns.  Returns ``group``, ``node`` and ``component``.
    """
    checkpoint_dir(edges.sparkSession)
    both = (
        edges.select(group, F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(group, F.col(dst).alias("a"), F.col(src).alias("b")))
        .distinct()
        .checkpoint()
    )
    labels = (
        both.groupBy(group, "a")
        .agg(F.least(F.min("b"), F.min("a")).alias("component"))
        .select(group, F.col("a").alias("node"), "component")
        .checkpoint()
    )
    while True:
        neighbour = (
            both.join(labels.select(group, F.col("node").alias("b"), F.col("component").alias("_c")), [group, "b"])
            .groupBy(group, "a")
            .agg(F.min("_c").alias("_n"))
            .select(group, F.col("a").alias("node"), "_n")
        )
        spread = labels.join(neighbour, [group, "node"], "left").select(
            group,
            "node",
            F.col("component").alias("_old"),
            F.least(F.col("component"), F.coalesce(F.col("_n"), F.col("component"))).alias("component"),
        )
        hop = spread.select(group, F.col("node").alias("component"), F.col("component").alias("_jump"))
        jumped = (
            spread.join(hop, [group, "component"], "left")
            .select(
                group,
                "node",
                "_old",
                F.least(F.col("component"), F.coalesce(F.col("_jump"), F.col("component"))).alias("component"),
            )
            .checkpoint()
        )
        # The old label travels with each node, so the convergence check only
        # scans the checkpointed labels.
        changed = jumped.where(F.col("component") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if changed == 0:
            break
    return labels
