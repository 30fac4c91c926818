"""Grading documents with an ordinal regression on rated examples.

The model is a cumulative-link (proportional-odds) regression: one score per
document, the sum of hashed-text weights, and an ordered threshold between
each pair of neighbouring grades.  P(grade > k) is the logistic of score minus
threshold k, which gives both the expected grade and the probability of
reaching a grade.

Features of a text are its distinct words (A-Z lower-cased, without
punctuation), the beginnings of longer words, and the shares of its words that end in the same two punctuation
marks, are written in capitals, or repeat the word before.  They are known by their
64-bit hashes only.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from loadwright.llm.textwords import LOWER_CASED, mix, text_slices, word_hashes, word_spans

#: Most rated documents that the model is fitted on, chosen by a hash of their key.
FIT_DOCUMENTS = 6000
#: Features that the model may use, those that tell grades apart best.
MAX_FEATURES = 2048
#: A feature needs at least so many rated documents and such a share of them (so that one family
#: of copies does not decide), and a correlation so many standard errors from zero.
MIN_DOCUMENTS, MIN_SHARE, MIN_ERRORS = 10, 0.01, 4.0

#: First bytes of longer words that are a feature of their own, as words come in many forms.
STEM_BYTES = 4

_PLAIN = LOWER_CASED.copy()
_PLAIN[[ord(c) for c in string.punctuation]] = 0
_IS_MARK = np.isin(np.arange(256), [ord(c) for c in string.punctuation])
_IS_CAPITAL = np.isin(np.arange(256), [ord(c) for c in string.ascii_uppercase])
_REPEATED, _CAPITALS = np.uint64(1), np.uint64(2)


def _features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, hash and value of each feature, sorted by text and hash."""
    at, ends, before = word_spans(data, starts)
    counts = np.diff(before)
    text_of = np.repeat(np.arange(len(counts)), counts)
    words = word_hashes(data, at, _PLAIN)
    repeats = np.flatnonzero((words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])) + 1
    long = ends - at >= 2
    capitals = np.flatnonzero(long & _IS_CAPITAL[data[at]] & _IS_CAPITAL[data[np.minimum(
        at + 1, len(data) - 1)]]) if len(at) else at
    marked = np.flatnonzero(long & _IS_MARK[data[ends - 1]] & _IS_MARK[data[ends - 2]]) \
        if len(at) else at
    endings = data[ends[marked] - 1].astype(np.uint64) * np.uint64(256) + data[ends[marked] - 2]
    shares = np.concatenate([np.full(len(repeats), mix(_REPEATED[None])[0]),
                             np.full(len(capitals), mix(_CAPITALS[None])[0]),
                             mix(endings + np.uint64(1 << 20))])
    share_of = text_of[np.concatenate([repeats, capitals, marked])]
    longer = np.flatnonzero(ends - at > STEM_BYTES)
    stems = np.zeros(len(longer), dtype=np.uint64)
    for byte in range(STEM_BYTES):
        stems = stems * np.uint64(256) + _PLAIN[data[at[longer] + byte]].astype(np.uint64)
    hashes = np.concatenate([words, mix(stems + np.uint64(1 << 60)), shares])
    texts = np.concatenate([text_of, text_of[longer], share_of])
    values = np.concatenate([np.zeros(len(words) + len(longer)), 1 / counts[share_of]])
    order = np.lexsort((hashes, texts))
    hashes, texts, values = hashes[order], texts[order], values[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1])
                                     | (texts[1:] != texts[:-1]))[:len(hashes)])
    sums = np.add.reduceat(values, first) if len(first) else values
    return texts[first], hashes[first], np.where(sums > 0, sums, 1.0)


@dataclass
class GradeModel:
    """Weights of the features (by ascending hash) and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold."""
        return _logistic(scores[:, None] - self.thresholds)

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        texts, hashes, values = _features(data, starts)
        if not len(self.features):
            return np.zeros(len(starts) - 1)
        place = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = self.features[place] == hashes
        return np.bincount(texts[known], self.weights[place[known]] * values[known],
                           len(starts) - 1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _rated_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, starts in text_slices(batch.column(1)):
            texts, hashes, values = _features(data, starts)
            cuts = np.searchsorted(texts, np.arange(len(starts)))
            yield pa.record_batch({
                "grade": batch.column(0).slice(first, len(starts) - 1),
                "hashes": pa.ListArray.from_arrays(cuts.astype(np.int32), hashes.view(np.int64)),
                "amounts": pa.ListArray.from_arrays(cuts.astype(np.int32), values.astype(np.float32))})


def fit_grades(documents: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text",
               grade: str = "grade", fit_documents: int = FIT_DOCUMENTS) -> GradeModel:
    """Fit the model on at most about ``fit_documents`` rated documents.

    Ratings are whole numbers from 0; rows with a null key or grade are left out.
    With fewer than two grades among them, every document gets the same score.  Of several grades of
    one text, the lowest counts.  The fit runs in one task, and the driver gets the model only.
    """
    rated = ratings.select(F.col(key).alias("rated"), F.col(grade).cast("int").alias("grade")).dropna()
    share = min(1.0, fit_documents / max(rated.count(), 1))
    chosen = rated.where(F.pmod(F.xxhash64("rated"), F.lit(1 << 20)) < share * (1 << 20))
    # The sample is bounded, so it can go to where the documents are.
    rows = (documents.select(key, F.col(text).cast("string").alias("text"))
            .join(F.broadcast(chosen), F.col(key) == F.col("rated"))
            .groupBy("text").agg(F.min("grade").alias("grade")).select("grade", "text")
            .mapInArrow(_rated_features, "grade int, hashes array<long>, amounts array<float>"))
    fitted = rows.repartition(1).mapInArrow(
        _fitted, "features array<long>, weights array<double>, thresholds array<double>").collect()
    if not fitted:
        return GradeModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(1))
    return GradeModel(np.array(fitted[0]["features"], np.int64).view(np.uint64),
                      np.array(fitted[0]["weights"], float), np.array(fitted[0]["thresholds"], float))


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all rows, a bounded sample, as one row; none if they hold fewer than two grades."""
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held)
    grades = rows["grade"].to_numpy()
    levels = int(grades.max()) if len(grades) else 0
    if levels == 0:
        return
    lists = rows["hashes"].combine_chunks()
    document = np.repeat(np.arange(len(grades)), lists.value_lengths().to_numpy(zero_copy_only=False))
    hashes = lists.flatten().to_numpy().view(np.uint64)
    amounts = rows["amounts"].combine_chunks().flatten().to_numpy()
    features, matrix = _chosen_features(document, hashes, amounts, grades)
    weights, thresholds = _fit(matrix, grades, levels)
    yield pa.record_batch({"features": pa.array([features.view(np.int64)], pa.list_(pa.int64())),
                           "weights": pa.array([weights], pa.list_(pa.float64())),
                           "thresholds": pa.array([thresholds], pa.list_(pa.float64()))})


def _chosen_features(document, hashes, amounts, grades) -> tuple[np.ndarray, np.ndarray]:
    """The features whose presence clearly tells some grades from the higher ones, and their values."""
    distinct, which, held = np.unique(hashes, return_inverse=True, return_counts=True)
    errors = np.zeros(len(distinct))
    for grade in range(int(grades.max())):
        deviation = (grades > grade) - np.mean(grades > grade)
        errors = np.maximum(errors, np.abs(np.bincount(which, deviation[document])) / (
            np.sqrt(held) * max(deviation.std(), 1e-9)))
    errors[(held < max(MIN_DOCUMENTS, MIN_SHARE * len(grades))) | (errors < MIN_ERRORS)] = 0
    best = np.sort(np.argsort(-errors, kind="stable")[:min(MAX_FEATURES, int((errors > 0).sum()))])
    column = np.full(len(distinct), -1)
    column[best] = np.arange(len(best))
    used = column[which] >= 0
    matrix = np.zeros((len(grades), len(best)), dtype=np.float32)
    matrix[document[used], column[which[used]]] = amounts[used]
    return distinct[best], matrix


def _fit(matrix: np.ndarray, grades: np.ndarray, levels: int, steps: int = 800,
         penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of least penalised loss, by gradient steps (Adam)."""
    above = (grades[:, None] > np.arange(levels)).astype(np.float64)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    start = np.log(1 / share - 1)
    # Thresholds are the first one and positive gaps, so that they stay in order.
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    values = np.concatenate([np.zeros(matrix.shape[1]), start[:1], gaps])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    n = matrix.shape[1]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.append(values[n], np.exp(values[n + 1:])))
        error = _logistic((matrix @ values[:n].astype(np.float32))[:, None] - thresholds) - above
        by_threshold = -error.mean(axis=0)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([matrix.T @ error.sum(axis=1).astype(np.float32) / len(grades) + penalty * values[:n],
                                tail[:1], tail[1:] * np.exp(values[n + 1:])])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        values = values - 0.1 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:n], np.cumsum(np.append(values[n], np.exp(values[n + 1:])))


def graded(model: GradeModel, text: Column) -> Column:
    """``expected_grade`` and ``top_probability`` (of the best grade) of a text; null counts as empty."""
    @arrow_udf(StructType([StructField("expected_grade", DoubleType()),
                           StructField("top_probability", DoubleType())]))
    def grade(texts: pa.Array) -> pa.Array:
        tails = [model.tails(model.scores(data, starts)) for _, data, starts in text_slices(texts)]
        tails = np.concatenate(tails) if tails else np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                                          ["expected_grade", "top_probability"])
    return grade(text.cast("string"))
