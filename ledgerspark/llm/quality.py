"""Text quality: a regularised quadratic discriminant over statistics of the text.

Each class is a normal distribution of the transformed statistics.  Its
covariance is shrunk towards the one that both classes share and towards the
diagonal, so it can be inverted however few texts are labelled.  The score is
the probability of the good class, from the difference of the log densities:
Mahalanobis distances by Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.samples import TRAINING_ROWS, is_held_out, labelled_sample
from ledgerspark.llm.tables import read_table
from ledgerspark.llm.words import span_hashes, text_bytes, text_slices, word_spans

ACCEPT_FROM = 0.3

_CLASSES = np.zeros((5, 256), np.int32)  # letters, capitals, digits, sentence marks, other signs
_CLASSES[0, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_CLASSES[1, 0x41:0x5B] = 1
_CLASSES[2, 0x30:0x3A] = 1
_CLASSES[3, [ord(c) for c in ".,;:?'\"()-"]] = 1
_CLASSES[4] = 1 - _CLASSES[[0, 2, 3]].sum(0)
_CLASSES[4, [0x20, *range(0x09, 0x0E)]] = 0


def _share(part: np.ndarray | float, whole: np.ndarray | float) -> np.ndarray:
    """The log odds of a share, kept finite."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5)) / 2


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row per text: length, word length, kinds of characters, repetition of words and of neighbours."""
    return np.concatenate([_statistics(part) for part in text_slices(column)] or [np.zeros((0, 9))])


def _statistics(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    cuts = np.searchsorted(starts, offsets)
    words = np.diff(cuts)
    hashes = span_hashes(data, starts, ends)
    sizes = np.diff(offsets)
    kinds = []
    for kind in _CLASSES:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(kind[data], out=total[1:])
        kinds.append(np.diff(total[offsets]))
    letters, capitals, digits, marks, signs = kinds
    distinct, most, again = np.zeros((3, len(words)))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            counts = np.unique(hashes[a:b], return_counts=True)[1]
            distinct[i], most[i] = len(counts), counts.max()
            again[i] = (hashes[a + 1 : b] == hashes[a : b - 1]).sum()
    return np.column_stack([
        np.log1p(words), np.log1p(letters / np.maximum(words, 1)), _share(capitals, letters), _share(digits, sizes),
        _share(marks, words), _share(signs, words), _share(distinct, words), _share(most, words), _share(again, words),
    ])


@dataclass
class QuadraticDiscriminant:
    """Per class (0, 1) the mean, the inverse of the Cholesky factor and the constant part of the log density."""

    means: list[np.ndarray]
    inverses: list[np.ndarray]
    constants: list[float]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shared: float = 0.1, diagonal: float = 0.02) -> QuadraticDiscriminant:
        """``shared`` and ``diagonal`` are how far covariances shrink to the common one and to its diagonal."""
        d = x.shape[1]
        groups = [x[y == k] for k in (0, 1)]
        centred = np.concatenate([g - g.mean(0) for g in groups if len(g)] or [np.zeros((0, d))])
        common = centred.T @ centred / max(1, len(centred)) + 1e-3 * np.eye(d)
        common = (1 - diagonal) * common + diagonal * np.diag(np.diag(common))
        means, inverses, constants = [], [], []
        for g in groups:
            mean = g.mean(0) if len(g) else np.zeros(d)
            own = (g - mean).T @ (g - mean) / len(g) if len(g) else common
            weight = max(shared, (d + 1) / (d + 1 + len(g)))
            factor = np.linalg.cholesky((1 - weight) * own + weight * common)
            means.append(mean)
            inverses.append(np.linalg.inv(factor))
            constants.append(float(np.log((len(g) + 1) / (len(x) + 2)) - np.log(np.diag(factor)).sum()))
        return cls(means, inverses, constants)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        density = [c - (((x - m) @ i.T) ** 2).sum(1) / 2 for m, i, c in zip(self.means, self.inverses, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = pa.array([x.tobytes() for x in text_statistics(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("label"), values], names=["label", "x"])


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = TRAINING_ROWS) -> QuadraticDiscriminant:
    """Fit on about ``max_rows`` texts with a label (``quality``: 0 or 1) that aren't held out.

    Null labels are left out.  A class without texts takes the covariance of
    the other, and next to no probability.
    """
    usable = labels.where("quality is not null").where(~is_held_out(F.col(id_column)))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = labelled_sample(texts, usable.select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("label")), "id", max_rows)
    rows = sample.select("text", "label").mapInArrow(_training_rows, "label int, x binary").collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float64).reshape(len(rows), -1) if rows else text_statistics(pa.array([], pa.string()))
    return QuadraticDiscriminant.fit(x, np.array([r["label"] for r in rows], int))


def quality_score(model: QuadraticDiscriminant, text: F.Column) -> F.Column:
    """From 0 to 1, higher for better texts; a null text counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(model.score(text_statistics(texts))), "double")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its quality score, and whether its label, if any, was kept from learning."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))
