"""A text quality classifier: regularised quadratic discriminant analysis over document statistics.

Each text becomes a short vector of transformed shares and lengths. Each class
is a normal distribution whose covariance is shrunk towards the pooled
variances. The score is the probability of the good class, from the difference
of the two log densities; these need one triangular solve with a Cholesky
factor that is computed once.

Texts are read once. Class sums are folded inside each task before they are
shuffled, and the driver sees one number for each pair of statistics and class.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsumiki.llm.words import small_batches, utf8, windows, words

#: Weight of the pooled variances in a class covariance.
SHRINKAGE = 0.1
#: Largest log odds of a score.
MOST_ODDS = 15.0

_GROUPS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".?", "exclamations": b"!", "commas": b",;:",
           "symbols": b"#*$%&|<>@^~_=+/\\{}[]", "quotes": b"\"'`()-", "newlines": b"\n"}
_BYTE_GROUP = np.full(256, len(_GROUPS), np.int64)
for _i, _bytes in enumerate(_GROUPS.values()):
    _BYTE_GROUP[list(_bytes)] = _i
STATISTICS = [*_GROUPS, "n_words", "word_length", "distinct_words", "repeated_runs", "one_byte_words"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; an empty or null text has the row of a text without content."""
    data, offsets = utf8(column)
    found = words(column)
    size = np.diff(offsets)
    n_words = np.diff(found.row_start)
    of_row = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(of_row * (len(_GROUPS) + 1) + _BYTE_GROUP[data], minlength=len(size) * (len(_GROUPS) + 1))
    shares = counts.reshape(len(size), -1)[:, :-1] / np.maximum(size, 1)[:, None]
    length = found.end - found.start
    total = np.concatenate([[0], np.cumsum(length)])
    single = np.concatenate([[0], np.cumsum(length == 1)])
    distinct, repeated = np.ones(len(size)), np.zeros(len(size))
    for row in np.flatnonzero(n_words):
        key = found.key[found.of(row)]
        distinct[row] = len(np.unique(key)) / np.sqrt(len(key))  # grows about so in ordinary text
        runs = windows(key, 3)
        repeated[row] = 1 - len(np.unique(runs)) / len(runs) if len(runs) else 0
    per_word = np.maximum(n_words, 1)
    return np.column_stack([
        np.log(shares + 1e-3), np.log1p(n_words), np.log1p(np.diff(total[found.row_start]) / per_word), np.log(distinct),
        np.log(repeated + 1e-2), np.log(np.diff(single[found.row_start]) / per_word + 1e-2)])


class Discriminant(NamedTuple):
    """Two classes (bad, good): the mean, inverse Cholesky factor and log density offset of each."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row."""
        z = (x - self.centre) / self.scale
        density = [offset - 0.5 * (((z - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -MOST_ODDS, MOST_ODDS)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """The model from each class's row count, sums and sums of products."""
    n = counts.sum()
    centre = sums.sum(axis=0) / n
    scale = np.sqrt(np.maximum(np.diag(products.sum(axis=0)) / n - centre**2, 1e-6))
    means, factors, offsets = [], [], []
    for count, total, product in zip(counts, sums, products):
        mean = total / count
        covariance = (product / count - np.outer(mean, mean)) / np.outer(scale, scale)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * np.eye(len(mean)))
        means.append((mean - centre) / scale)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log(count / n) - np.log(np.diag(factor)).sum())
    return Discriminant(centre, scale, np.array(means), np.array(factors), np.array(offsets))


def with_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, statistics) for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = text_statistics(batch.column("text"))
            ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], ["doc_id", "statistics"])

    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return slim.mapInArrow(run, "doc_id long, statistics array<double>")


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """The model of rows (statistics, good), with good 0 or 1; null if a class has no rows."""
    size = len(STATISTICS) + 1

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            x = np.array(batch.column("statistics").flatten()).reshape(-1, size - 1)
            x = np.column_stack([np.ones(len(x)), x])
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for label in (0, 1):
                sums[label] += x[good == label].T @ x[good == label]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size, dtype=np.int32)), pa.array(sums.ravel())], ["at", "value"])

    folded = labelled.select("statistics", F.col("good").cast("int").alias("good")).mapInArrow(fold, "at int, value double")
    sums = np.zeros(2 * size * size)
    for at, value in folded.groupBy("at").agg(F.sum("value")).collect():  # one row for each pair of statistics and class
        sums[at] = value
    sums = sums.reshape(2, size, size)
    if not sums[:, 0, 0].all():
        return None
    return discriminant(sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:], shrinkage)


def score_quality(docs: DataFrame, labels: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """doc_id, held_out and score for every document, the score between 0 and 1.

    ``held_out`` is a condition on ``doc_id``; labels of rows that meet it are
    not learned from. Only the text enters a score. Null and empty texts get
    the score of a text without content, repeated rows equal scores. Null
    labels are ignored, and a document labelled both ways counts as bad. If a
    class has no labelled texts, every score is 0.5.
    """
    known = with_statistics(docs, doc_id, text).checkpoint()
    marks = (labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).cast("long").alias("doc_id"))
             .agg(F.min(label).alias("good")))
    model = fit(known.join(marks, "doc_id").where(~held_out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("statistics").flatten()).reshape(-1, len(STATISTICS))
            score = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return (known.mapInArrow(run, "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score"))
