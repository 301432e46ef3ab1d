"""Benchmark passages in training texts, also when their parts are reordered: greedy string tiling.

A text and a benchmark item are compared only when they share runs of a few
words (the seeds).  Then the longest run of words common to both is marked,
then the next longest that overlaps no marked one, and so on; candidates of a
given length are found by running Karp-Rabin hashes.  The text is
contaminated when the marked tiles cover enough of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table
from ledgerspark.llm.words import mix, shingle_hashes, texts_words

# Benchmark words that one pass over the texts looks for; a larger benchmark takes more passes.
BLOCK_WORDS = 2_000_000

LEAKS_TYPE = "id long, item_id long, item_words int, tiles int, coverage double"


_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class _RunningHashes:
    """Karp-Rabin hashes of the windows of a word sequence, each from two running sums."""

    def __init__(self, words: np.ndarray):
        self.sums = np.r_[np.uint64(0), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)]
        self.shift = _powers(pow(_BASE, -1, 1 << 64), len(words))

    def windows(self, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows of ``length`` words that hold no marked word."""
        taken = np.r_[0, np.cumsum(~free)]
        starts = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
        return starts, mix((self.sums[starts + length] - self.sums[starts]) * self.shift[starts])


def string_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in text, length) of two word sequences, of ``least`` words or more."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    item_hashes, text_hashes = _RunningHashes(item), _RunningHashes(text)
    tiles = []
    length = min(len(item), len(text))
    while length >= least:
        starts, hashes = item_hashes.windows(free_item, length)
        at_text, found = text_hashes.windows(free_text, length)
        shared = np.isin(found, hashes)
        if not shared.any():
            length -= 1
            continue
        where: dict[int, list[int]] = {}
        for i, h in zip(starts.tolist(), hashes.tolist(), strict=True):
            where.setdefault(h, []).append(i)
        marked = False
        for j, h in zip(at_text[shared].tolist(), found[shared].tolist(), strict=True):
            if not free_text[j : j + length].all():
                continue
            for i in where[h]:
                if free_item[i : i + length].all() and (item[i : i + length] == text[j : j + length]).all():
                    free_item[i : i + length] = free_text[j : j + length] = False
                    tiles.append((i, j, length))
                    marked = True
                    break
        # No longer match is left, so the next to look for is the longest run that both still have free.
        length = min(length - 1, _longest_run(free_item), _longest_run(free_text)) if marked else length - 1
    return tiles


def _longest_run(free: np.ndarray) -> int:
    edges = np.flatnonzero(np.diff(np.r_[False, free, False]))
    return int((edges[1::2] - edges[::2]).max(initial=0))


def _near_seeds(text: np.ndarray, hits: np.ndarray, least: int) -> np.ndarray:
    """The words of ``text`` inside shared seeds; a word that matches nothing stands between separate stretches."""
    inside = np.zeros(len(text) + 1, np.int32)
    np.add.at(inside, hits, 1)
    np.add.at(inside, hits + least, -1)
    inside = np.cumsum(inside[:-1]) > 0
    gap = np.r_[False, inside[:-1] & ~inside[1:]]
    return np.where(inside, text, np.uint64(0))[inside | gap]


class BenchmarkBlock:
    """Items of a benchmark, with an index from their seeds to the items."""

    def __init__(self, ids: list[int], items: list[np.ndarray], least: int):
        self.ids, self.items, self.least = ids, items, least
        seeds = [shingle_hashes(x, least) if len(x) >= least else x[:0] for x in items]
        owner = np.repeat(np.arange(len(items)), [len(x) for x in seeds])
        start = np.concatenate([*(np.arange(len(x)) for x in seeds), np.zeros(0, np.int64)])
        seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.start = seeds[order], owner[order], start[order]

    def leaks(self, text: np.ndarray, coverage: float) -> Iterator[tuple[int, int, int, float]]:
        """(item id, item words, tiles, coverage) of each item that ``text`` covers well enough."""
        if len(text) < self.least or not len(self.seeds):
            return
        runs = shingle_hashes(text, self.least)
        low = np.searchsorted(self.seeds, runs)
        hits = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == runs)
        if not len(hits):
            return
        high = np.searchsorted(self.seeds, runs[hits], "right")
        counts = high - low[hits]
        places = np.repeat(hits, counts)
        entries = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low[hits], counts)
        owners = self.owner[entries]
        order = np.argsort(owners, kind="stable")
        owners, places, starts = owners[order], places[order], self.start[entries[order]]
        cuts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1], True])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            item = self.items[owners[a]]
            # Tiles lie within the item's seeds that the text has, wherever in the item these recur.
            at = np.unique(starts[a:b])
            if np.minimum(np.diff(at, append=len(item)), self.least).sum() < coverage * len(item):
                continue
            tiles = string_tiles(item, _near_seeds(text, places[a:b], self.least), self.least)
            covered = sum(t[2] for t in tiles) / len(item)
            if covered >= coverage:
                yield self.ids[owners[a]], len(item), len(tiles), covered


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    least: int = 5,
    coverage: float = 0.75,
) -> DataFrame:
    """Pairs of a text and a benchmark item that the text covers: ``id``, ``item_id``, ``item_words``, ``tiles``, ``coverage``.

    Tiles have ``least`` words or more, so items with fewer words are never
    found; nor is anything in null or empty texts.  Repeated rows of ``docs``
    give repeated pairs, repeated items count once.  Texts with a null id are
    compared too and give a null ``id``.  The benchmark is the query set: it
    is looked for in blocks of bounded size, each in one pass over the texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col(item_id_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text")
    ).where("text is not null").distinct()
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + words // (5 * BLOCK_WORDS)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def scan(block) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = BenchmarkBlock(*block.value)
            for batch in batches:
                found = [
                    (key, *leak)
                    for key, text in zip(batch.column("id").to_pylist(), texts_words(batch.column("text")), strict=True)
                    for leak in held.leaks(text, coverage)
                ]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    names=["id", "item_id", "item_words", "tiles", "coverage"],
                )

        return run

    result = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        hashed = list(texts_words(pa.array([r["text"] for r in rows], pa.string())))
        part = texts.mapInArrow(scan(spark.sparkContext.broadcast(([r["item_id"] for r in rows], hashed, least))), LEAKS_TYPE)
        result = part if result is None else result.unionByName(part)
    return result


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it is there."""
    leaks = benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")
