"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored

# Rows that a classifier is fitted on; with more labelled rows, about so many are drawn by a hash of their id.
TRAINING_ROWS = 20_000
# Rows that each label value keeps in a sample, if it has them; fewer when there are so many values that these would exceed it.
VALUE_ROWS = 1000
_HASHES = 10**12


def is_held_out(key: F.Column) -> F.Column:
    """One row in five, by the CRC-32 of its id, is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` joined with rows of ``labels``, one for each id: about ``max_rows`` of them, and more only to keep rare values.

    Common values are drawn in proportion, rare ones up to ``VALUE_ROWS``
    rows, and of each value one row at least.  So the sample has at most about
    twice ``max_rows`` rows, or one for each value.  Only the drawn labels are
    sent to all executors, so the texts are never shuffled.  Ids with several
    labels take the largest; null labels are left out.
    """
    values = [c for c in labels.columns if c != id_column]
    single = labels.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(*[F.max(c).alias(c) for c in values])
    single = single.withColumn("_hash", F.pmod(F.xxhash64(F.lit(1), id_column), F.lit(_HASHES)))
    sizes = stored(single.groupBy(*values).agg(F.count("*").alias("_rows"), F.min("_hash").alias("_first")), "label-values")
    total, kinds = sizes.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.count("*")).first()
    least = min(VALUE_ROWS, max_rows / max(kinds, 1))
    share = F.greatest(F.lit(max_rows / max(max_rows, total)), F.lit(least) / F.col("_rows"))
    cuts = sizes.select(*values, F.greatest(share * _HASHES, F.col("_first") + 1).alias("_cut"))
    drawn = single.join(F.broadcast(cuts), values).where("_hash < _cut").select(*labels.columns)
    return docs.join(F.broadcast(drawn), id_column)
