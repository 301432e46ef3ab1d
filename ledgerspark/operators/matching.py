"""One-to-one matching of candidate pairs, best pairs first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.joins import materialise


def best_first_matches(candidates: DataFrame, left: list[str], right: list[str], order: list[str]) -> DataFrame:
    """Match as if candidates were taken in ``order``, each if both its sides are still free.

    ``left`` and ``right`` name the columns that identify a side, and
    ``n_left`` and ``n_right`` say how many equal copies it has.  No two
    candidates of a side may have equal ``order`` columns.  Returns the
    candidates matched, with ``copies``: how often.

    A candidate that comes first among those of both its sides is taken
    whatever happens to the rest, so each round takes all of these at once.
    Every round takes some, so the rounds end when no candidate is left.
    """
    open_ = candidates
    taken = []
    while True:
        rank = F.struct(*order)
        first = (rank == F.min(rank).over(Window.partitionBy(*left))) & (rank == F.min(rank).over(Window.partitionBy(*right)))
        round_ = open_.withColumn("copies", F.when(first, F.least("n_left", "n_right")).otherwise(0))
        for side, count in ((left, "n_left"), (right, "n_right")):
            round_ = round_.withColumn(count, F.col(count) - F.max("copies").over(Window.partitionBy(*side)))
        round_ = materialise(round_)
        taken.append(round_.where("copies > 0").drop("n_left", "n_right"))
        open_ = round_.where("n_left > 0 AND n_right > 0").drop("copies")
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, taken)
