"""Pairs of short texts that differ in few characters, without comparing all with all.

Let a text be cut into one more piece than it may have changes.  Then any
text within these changes holds one of the pieces unchanged, near its old
place.  So the texts are joined on their pieces, and only texts that share
one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS = "array<struct<length: int, piece: int, text: string>>"


def _cuts(length: int, share: int) -> list[int]:
    """Where the pieces of a text of this length start, and its end."""
    pieces = length // share + 1
    return [i * length // pieces for i in range(pieces + 1)]


def own_pieces(text: str, share: int) -> Iterator[tuple[int, int, str]]:
    """(length of the text, number of the piece, piece) for all pieces of ``text``."""
    cuts = _cuts(len(text), share)
    for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        yield len(text), i, text[start:end]


def held_pieces(text: str, share: int) -> Iterator[tuple[int, int, str]]:
    """The pieces that a text as long or shorter must have, one of them at least, to be close to ``text``.

    A piece can only have moved as far as the changes before it and after it allow.
    """
    for length in range(len(text), 0, -1):
        changes, longer = length // share, len(text) - length
        if longer > changes:
            return
        cuts = _cuts(length, share)
        for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            low = max(0, start - i, start + longer - (changes - i))
            high = min(len(text) - (end - start), start + i, start + longer + (changes - i))
            for at in range(low, high + 1):
                yield length, i, text[at : at + end - start]


def close_texts(texts: DataFrame, column: str, share: int = 5) -> DataFrame:
    """Pairs ``a``, ``b`` of different texts at most a ``share``-th of the shorter one's length apart.

    The distance is the fewest insertions, deletions and replacements of
    single characters.  Each pair comes once, in either order.  NULL and empty
    texts are close to nothing.  Meant for names: a text of n characters is
    looked up under about (n / share)**3 / 2 pieces.
    """

    def keys(pieces):
        return F.pandas_udf(lambda values: pd.Series([list(dict.fromkeys(pieces(v, share))) for v in values]), _KEYS)

    different = texts.select(column).where(F.col(column) != "").distinct()
    shorter = different.select(F.col(column).alias("a"), F.explode(keys(own_pieces)(column)).alias("key"))
    longer = different.select(F.col(column).alias("b"), F.explode(keys(held_pieces)(column)).alias("key"))
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    pairs = shorter.join(longer, "key").where(once).select("a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b") * share <= F.length("a"))
