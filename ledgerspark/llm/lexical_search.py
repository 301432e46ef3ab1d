"""The documents that answer each of a set of queries best, by the words they share.

The search is turned round: an index of the queries' terms goes to every
task, and the documents stream past it once.  Each document adds its score to
the queries whose terms it holds, and every query keeps its best documents in
a small heap.  The heaps of all tasks are merged at the end, so no document
text is ever shuffled.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A to Z are lower-cased.  A term weighs more the fewer documents hold it.
Its repeats add less and less, and count for less in long documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table
from ledgerspark.llm.words import span_hashes, text_bytes, text_slices, word_spans

# Query words that one search looks for; more queries take more passes over the documents.
BLOCK_WORDS = 200_000
# Scores of documents and queries that a task holds at once.
SCORE_CELLS = 1 << 20
# Heaps of an item are first merged in so many groups, so that no task gets those of all tasks.
MERGE_GROUPS = 256

# Every ASCII character that is no letter or digit parts terms, as a space does.
_TERM_BYTES = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and where each text's terms begin and end among them."""
    data, offsets = text_bytes(column)
    data = _TERM_BYTES[data]
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


class ItemIndex:
    """For each term of the queries, the queries that hold it."""

    def __init__(self, texts: dict[int | None, list[str]]):
        self.ids = list(texts)
        terms = [np.unique(text_terms(pa.array(texts[i], pa.string()))[0]) for i in self.ids]
        self.terms, place = np.unique(np.concatenate([*terms, np.zeros(0, np.uint64)]), return_inverse=True)
        owners = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        self.items = owners[np.argsort(place, kind="stable")]
        self.cuts = np.r_[0, np.cumsum(np.bincount(place, minlength=len(self.terms)))]

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The length of each text in terms; then text, number of an indexed term in it, and its occurrences there."""
        hashes, cuts = text_terms(column)
        sizes = np.diff(cuts)
        if not len(self.terms):
            return sizes, *np.zeros((3, 0), np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        keys = np.repeat(np.arange(len(sizes)), sizes)[known] * len(self.terms) + at[known]
        keys, times = np.unique(keys, return_counts=True)
        return sizes, *np.divmod(keys, len(self.terms)), times

    def scores(self, column: pa.Array, weights: np.ndarray, texts: int, words: int) -> np.ndarray:
        """The score of each text (row) for each query (column)."""
        sizes, text, term, times = self.counts(column)
        # The length in percent of the mean, flattened; the products can exceed 64 bits.
        length = np.array([10 + 90 * n * texts // max(words, 1) for n in sizes.tolist()], np.int64)
        value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[text]))
        fan = self.cuts[term + 1] - self.cuts[term]
        entry = np.arange(fan.sum()) + np.repeat(self.cuts[term] - np.cumsum(fan) + fan, fan)
        total = np.zeros(len(sizes) * len(self.ids), np.int64)
        np.add.at(total, np.repeat(text * len(self.ids), fan) + self.items[entry], np.repeat(value, fan))
        return total.reshape(len(sizes), len(self.ids))


def _term_statistics(texts: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Texts with a term, terms of all texts, and for each indexed term the texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = index.value
        total = np.zeros(len(held.terms) + 2, np.int64)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sizes, _, term, _ = held.counts(part)
                total += np.r_[np.bincount(term, minlength=len(held.terms)), (sizes > 0).sum(), sizes.sum()]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["place", "total"])

    found = np.zeros(len(index.value.terms) + 2, np.int64)
    for place, total in texts.select("text").mapInArrow(count, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        found[place] = total
    return int(found[-2]), int(found[-1]), found[:-2]


def _best_of_task(index, weights: np.ndarray, texts: int, words: int, most: int) -> Callable:
    """A scan that keeps the ``most`` best documents of each query in a heap, and gives them at its end."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = index.value
        # The worst kept document comes first: lowest score, then no id, then largest id.
        heaps: list[list[tuple[int, bool, int]]] = [[] for _ in held.ids]
        floor = np.ones(len(heaps), np.int64)
        rows = max(1, SCORE_CELLS // max(1, len(heaps)))
        for batch in batches:
            ids = batch.column("id").to_pylist()
            at = 0
            for part in text_slices(batch.column("text")):
                for low in range(0, len(part), rows):
                    scores = held.scores(part.slice(low, rows), weights, texts, words)
                    least = floor
                    if len(scores) > most:
                        least = np.maximum(floor, np.partition(scores, -most, axis=0)[-most])
                    for row, item in np.argwhere(scores >= least).tolist():
                        key = ids[at + low + row]
                        entry = (int(scores[row, item]), key is not None, -(key or 0))
                        if len(heaps[item]) < most:
                            heapq.heappush(heaps[item], entry)
                        else:
                            heapq.heappushpop(heaps[item], entry)
                    floor = np.array([h[0][0] if len(h) == most else 1 for h in heaps], np.int64)
                at += len(part)
        found = [(held.ids[i], -k if known else None, score) for i, heap in enumerate(heaps) for score, known, k in heap]
        part = TaskContext.get().partitionId() % MERGE_GROUPS
        columns = [*zip(*found, strict=True)] or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns] + [pa.array([part] * len(found), pa.int32())],
            names=["item_id", "id", "score", "part"],
        )

    return scan


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    most: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``most`` best documents of each query: ``item_id``, ``rank`` from 1, ``id`` and ``score``.

    Equal scores are ranked by ascending id, null ids last.  Documents without
    a term of the query aren't listed; null and empty texts have no terms.
    Each repeated row of ``docs`` is a document of its own.  Texts of ``items``
    with the same id are one query with the terms of all.  Empty tables give
    no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    queries = items.select(F.col(item_id_column).cast("long").alias("id"), F.col(item_text_column).alias("text"))
    queries = queries.where("text is not null")
    blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // (5 * BLOCK_WORDS)
    best = None
    for k in range(blocks):
        block: dict[int | None, list[str]] = {}
        for key, text in queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).collect():
            block.setdefault(key, []).append(text)
        index = spark.sparkContext.broadcast(ItemIndex(block))
        n, words, holders = _term_statistics(texts, index)
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
        part = texts.mapInArrow(_best_of_task(index, weights, n, words, most), "item_id long, id long, score long, part int")
        best = part if best is None else best.unionByName(part)
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.select("item_id", "rank", "id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
