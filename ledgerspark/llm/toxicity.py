"""Toxic texts: a chain of linear classifiers, one for each category.

The categories are predicted in order.  Each model sees which telling words
and word beginnings a text has, and the probabilities that the models before
it gave; while fitting, those come from models that had not seen the text
(out-of-fold predictions), so that later models trust them as much as they
will deserve on new texts.

Reviewers judge only whether a text is toxic as a whole.  The finer
categories of abuse are read off the words of the texts that they rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.samples import TRAINING_ROWS, labelled_sample
from ledgerspark.llm.tables import read_table, stored
from ledgerspark.llm.words import mix, span_hashes, text_bytes, text_slices, word_spans

# Abusive words by what they do: call a person names, or express contempt.
INSULTS = ("idiot", "moron", "clown", "loser", "scum")
CONTEMPT = ("trash", "pathetic", "disgusting", "worthless", "stupid")
CATEGORIES = ("insult", "contempt", "toxic")

FEATURE_BITS = 18
# Whole words (0) and their first bytes: related words often begin alike.
BEGINNINGS = (0, 4, 5, 6)
# Features that each category keeps: those that tell its texts best from others.
KEPT_FEATURES = 200
FOLDS = 3
REJECT_FROM = 0.5


def category_labels(text: F.Column, toxic: F.Column) -> list[F.Column]:
    """0 or 1 for each category, from the text and the judgement on the whole."""
    has = lambda words: (F.lower(text).rlike(rf"\b({'|'.join(words)})\b") & (toxic == 1)).cast("int")
    return [F.coalesce(c, F.lit(0)).alias(n) for c, n in zip((has(INSULTS), has(CONTEMPT), toxic.cast("int")), CATEGORIES, strict=True)]


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text, as numbers below 2**FEATURE_BITS."""
    for part in text_slices(column):
        data, offsets = text_bytes(part)
        starts, ends = word_spans(data, offsets)
        cuts = np.searchsorted(starts, offsets)
        spans = (np.minimum(ends, starts + n) if n else ends for n in BEGINNINGS)
        hashed = [mix(span_hashes(data, starts, e) + np.uint64(n)) for n, e in zip(BEGINNINGS, spans, strict=True)]
        hashed = [(h >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for h in hashed]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(np.concatenate([h[a:b] for h in hashed]))


@dataclass
class LinearModel:
    """Logistic regression over a set of present features and a few numbers."""

    weights: np.ndarray
    extra: np.ndarray
    bias: float

    def predict(self, rows: np.ndarray, features: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Probabilities of ``len(extra)`` texts; ``rows`` and ``features`` list who has what."""
        z = np.bincount(rows, self.weights[features], len(extra)) + extra @ self.extra + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    @classmethod
    def fit(cls, rows: np.ndarray, features: np.ndarray, extra: np.ndarray, y: np.ndarray, width: int) -> LinearModel:
        """Minimise the regularised log loss by 150 steps of Adam over all rows."""
        if not len(y) or y.min() == y.max():
            return cls(np.zeros(width), np.zeros(extra.shape[1]), 40.0 if len(y) and y[0] else -40.0)
        theta = np.zeros(width + extra.shape[1] + 1)
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, 151):
            model = cls(theta[:width], theta[width:-1], theta[-1])
            off = (model.predict(rows, features, extra) - y) / len(y)
            slope = np.r_[np.bincount(features, off[rows], width), extra.T @ off, off.sum()]
            slope[:-1] += 1e-4 * theta[:-1]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            theta = theta - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        return cls(theta[:width], theta[width:-1], theta[-1])


@dataclass
class ClassifierChain:
    """Fitted models in order, and the place of each feature among those that they kept (-1: none)."""

    place: np.ndarray
    models: list[LinearModel]

    def predict(self, texts: list[np.ndarray]) -> np.ndarray:
        """One row per text, one probability per category."""
        rows, features = _kept(texts, self.place)
        known = np.zeros((len(texts), 0))
        for model in self.models:
            known = np.c_[known, model.predict(rows, features, known)]
        return known


def _kept(texts: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = [place[x] for x in texts]
    found = [x[x >= 0] for x in found]
    return np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)


def fit_chain(texts: list[np.ndarray], labels: np.ndarray, place: np.ndarray) -> ClassifierChain:
    """Fit the categories (columns of ``labels``) in order, later ones on out-of-fold predictions of earlier ones."""
    width = int(place.max(initial=-1)) + 1
    rows, features = _kept(texts, place)
    fold = np.arange(len(texts)) % FOLDS
    known, models = np.zeros((len(texts), 0)), []
    for k in range(labels.shape[1]):
        models.append(LinearModel.fit(rows, features, known, labels[:, k], width))
        if k + 1 == labels.shape[1]:
            break
        unseen = np.zeros(len(texts))
        for f in range(FOLDS):
            learn = fold != f
            number = np.cumsum(learn) - 1
            used = learn[rows]
            part = LinearModel.fit(number[rows[used]], features[used], known[learn], labels[learn, k], width)
            unseen[~learn] = part.predict(rows, features, known)[~learn]
        known = np.c_[known, unseen]
    return ClassifierChain(place, models)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in text_slices(batch.column("text")):
            features = pa.array([x.tobytes() for x in text_features(part)], pa.binary())
            marks = batch.slice(at, len(part))
            at += len(part)
            yield pa.RecordBatch.from_arrays([*(marks.column(c) for c in CATEGORIES), features], names=[*CATEGORIES, "features"])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each category, and how many in all, have each feature."""
    total = np.zeros((len(CATEGORIES) + 1, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        for *marks, features in zip(*batch.columns, strict=True):
            features = np.frombuffer(features.as_py(), np.int32)
            total[-1, features] += 1
            for k, mark in enumerate(marks):
                if mark.as_py():
                    total[k, features] += 1
    seen = np.flatnonzero(total[-1])
    yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])], names=["feature", *CATEGORIES, "all_texts"])


def train_chain(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = TRAINING_ROWS) -> ClassifierChain:
    """Fit the chain on about ``max_rows`` judged texts.

    ``labels`` has the id and ``toxic`` (0 or 1); rows where it is null are left
    out.  With no toxic text, or only toxic ones, the chain predicts just that.
    """
    judged = labels.where("toxic is not null").select(F.col(id_column).alias("id"), "toxic")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = labelled_sample(texts, judged, "id", max_rows).select("text", *category_labels(F.col("text"), F.col("toxic")))
    types = ", ".join(f"{c} int" for c in CATEGORIES)
    rows = stored(sample.mapInArrow(_sample_features, f"{types}, features binary"), "toxicity-sample")
    counts = (
        rows.mapInArrow(_feature_counts, f"feature long, {types.replace(' int', ' long')}, all_texts long")
        .groupBy("feature")
        .agg(*[F.sum(c).cast("double").alias(c) for c in (*CATEGORIES, "all_texts")])
    )
    sizes = rows.agg(F.count("*"), *[F.sum(c) for c in CATEGORIES]).first()
    n, place = sizes[0], np.full(1 << FEATURE_BITS, -1, np.int64)
    kept: set[int] = set()
    for category, positive in zip(CATEGORIES, sizes[1:], strict=True):
        if positive and positive < n:
            # The chi-squared statistic of feature and category, but for a constant factor.
            expected = F.col("all_texts") * positive / n
            score = (F.col(category) - expected) ** 2 / (F.col("all_texts") * (n + 1 - F.col("all_texts")))
            kept |= {r["feature"] for r in counts.orderBy(score.desc(), "feature").limit(KEPT_FEATURES).select("feature").collect()}
    place[sorted(kept)] = np.arange(len(kept))
    found, marks = [], []
    for r in rows.mapInArrow(_only(place), f"{types}, features binary").toLocalIterator():
        found.append(np.frombuffer(r["features"], np.int32))
        marks.append(r[: len(CATEGORIES)])
    return fit_chain(found, np.array(marks, float).reshape(-1, len(CATEGORIES)), place)


def _only(place: np.ndarray) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (np.frombuffer(x.as_py(), np.int32) for x in batch.column("features"))
            yield batch.set_column(len(CATEGORIES), "features", pa.array([x[place[x] >= 0].tobytes() for x in features], pa.binary()))

    return run


def toxicity_scores(chain: ClassifierChain, text: F.Column) -> F.Column:
    """A struct with the probability of each category; a null text counts as empty."""
    held = SparkSession.active().sparkContext.broadcast(chain)

    def score(texts: pa.Array) -> pa.Array:
        known = np.concatenate([held.value.predict(list(text_features(part))) for part in text_slices(texts)] or [np.zeros((0, len(CATEGORIES)))])
        return pa.StructArray.from_arrays([pa.array(known[:, k]) for k in range(len(CATEGORIES))], names=list(CATEGORIES))

    return F.arrow_udf(score, "struct<" + ", ".join(f"{c}: double" for c in CATEGORIES) + ">")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its probability of every category, and whether it is rejected as toxic."""
    docs = read_table(spark, data_dir, "documents")
    chain = train_chain(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity_scores(chain, F.col("text")).alias("p"))
    return scored.select("doc_id", *[F.col(f"p.{c}").alias(f"{c}_score") for c in CATEGORIES], (F.col("p.toxic") >= REJECT_FROM).alias("toxic"))
