"""Language of a text: the nearest of several centroids per language.

A text is a vector of letter n-gram counts, damped, weighted by how few texts
have the n-gram (TF-IDF), and scaled to length 1.  The learned texts of each
language are clustered, as one language holds several kinds of text.  A new
text gets the language of the centroid with the largest cosine; one that is
far from all of them is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.samples import TRAINING_ROWS, is_held_out, labelled_sample
from ledgerspark.llm.tables import read_table, stored
from ledgerspark.llm.words import mix, text_bytes, text_slices

VECTOR_BITS = 12
LONGEST_NGRAM = 3
CENTROIDS = 4
# Texts of one language that are clustered, drawn from the learned ones by a hash.
CLUSTERED_TEXTS = 1000
REJECT_BELOW = 0.1
UNKNOWN = "und"

_SIGN = np.arange(256, dtype=np.uint64)
_SIGN[0x41:0x5B] += np.uint64(0x20)
_SIGN[:0x41] = _SIGN[0x5B:0x61] = _SIGN[0x7B:0x80] = 0x20  # all but letters separate words


def ngram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Damped counts of the n-grams of each slice of texts, one row per text."""
    for part in text_slices(column, 1 << 20):
        data, offsets = text_bytes(part)
        signs = np.r_[_SIGN[data], np.full(LONGEST_NGRAM, 0x20, np.uint64)]
        code, places = np.zeros(len(data), np.uint64), []
        for n in range(LONGEST_NGRAM):
            code = code * np.uint64(256) + signs[n : n + len(data)] + np.uint64(1)
            places.append((mix(code) >> np.uint64(64 - VECTOR_BITS)).astype(np.int64))
        rows = np.zeros((len(part), 1 << VECTOR_BITS), np.float32)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            for n, place in enumerate(places):
                if b - n > a:
                    rows[i] += np.bincount(place[a : b - n], minlength=1 << VECTOR_BITS)
        yield np.log1p(rows)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NearestCentroids:
    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str | None], np.ndarray]:
        """The language of the nearest centroid and the cosine with it."""
        names, scores = [], [np.zeros(0)]
        for counts in ngram_counts(column):
            if not self.languages:
                names += [None] * len(counts)
                scores.append(np.zeros(len(counts)))
                continue
            cosine = _unit(counts * self.weights) @ self.centroids.T
            best = cosine.argmax(1)
            names += [self.languages[k] for k in best]
            scores.append(np.clip(cosine[np.arange(len(best)), best].astype(float), 0, 1))
        return names, np.concatenate(scores)


def cluster(rows: np.ndarray, groups: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine; the first is their mean, each next one the row farthest from the others."""
    centres = _unit(rows.mean(0, keepdims=True))
    while len(centres) < min(groups, len(rows)):
        centres = np.r_[centres, rows[(rows @ centres.T).max(1).argmin()][None]]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = _unit(np.array([rows[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, held = 0, np.zeros(1 << VECTOR_BITS, np.int64)
    for batch in batches:
        for counts in ngram_counts(batch.column("text")):
            texts += len(counts)
            held += (counts > 0).sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(held))), pa.array(np.r_[texts, held])], names=["place", "texts"])


def train_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", max_rows: int = TRAINING_ROWS) -> NearestCentroids:
    """Learn from texts with a language that aren't held out.

    Weights come from about ``max_rows`` of them, centroids from about
    ``CLUSTERED_TEXTS`` of each language.  With nothing to learn from, nothing
    is predicted.
    """
    usable = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull() & ~is_held_out(F.col(id_column)))
    known = usable.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"))
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = stored(labelled_sample(texts, known, "id", max_rows), "language-sample")
    held = sample.mapInArrow(_document_frequencies, "place long, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).toPandas()
    held = held.set_index("place").texts.reindex(range(-1, 1 << VECTOR_BITS), fill_value=0).to_numpy()
    weights = (np.log((1 + held[0]) / (1 + held[1:])) + 0.1).astype(np.float32)
    shares = sample.groupBy("lang").agg((F.lit(1e6 * CLUSTERED_TEXTS) / F.count("*")).cast("long").alias("share"))
    drawn = sample.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(1_000_000)) < F.col("share"))

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _unit(np.concatenate([x * weights for x in ngram_counts(pa.array(rows["text"], pa.string()))]))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tobytes() for c in cluster(vectors, CENTROIDS)]})

    found = drawn.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary").orderBy("lang", "centroid").collect()
    stacked = np.array([np.frombuffer(r["centroid"], np.float32) for r in found]).reshape(len(found), 1 << VECTOR_BITS)
    return NearestCentroids([r["lang"] for r in found], stacked, weights)


def predict_language(model: NearestCentroids, text: F.Column) -> F.Column:
    """A struct of ``lang``, ``score`` (the cosine, 0 to 1) and ``rejected``; ``und`` with score 0 for texts without a letter."""

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])

    found = F.arrow_udf(predict, "struct<lang: string, score: double>")(text)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & found["lang"].isNotNull()
    return F.struct(
        F.when(has_letter, found["lang"]).otherwise(UNKNOWN).alias("lang"),
        F.when(has_letter, found["score"]).otherwise(0.0).alias("score"),
        (~has_letter | (found["score"] < REJECT_BELOW)).alias("rejected"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its predicted language, and whether its own was kept from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs)
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), predict_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
