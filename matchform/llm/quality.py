"""Document quality by a regularised quadratic discriminant over surface statistics of whole texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.llm.tokens import document_sums, slices, split_words

STATISTICS = ("words", "word_length", "long_words", "capitals", "digits", "symbols", "stops", "line_ends", "accents",
              "distinct_words")
TYPICAL, TYPICAL_LENGTH = 12, 5
_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:?'\"-()"))
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text. Shares enter as square roots, counts as logarithms, which
    brings them nearer to normal distributions. ``TYPICAL`` plain words are added to every text, so that a
    clean text of a few words does not stand out; an empty text has the statistics of those alone."""
    parts = [np.zeros((0, len(STATISTICS)))]
    for data, bounds in slices(texts):
        words = split_words(data, bounds)
        n = words.counts()
        each = n + TYPICAL
        size = document_sums(words.length, words.first) + TYPICAL * TYPICAL_LENGTH
        share = {k: document_sums(table[data], bounds) for k, table in (
            ("capitals", _CAPITAL), ("digits", _DIGIT), ("symbols", _SYMBOL), ("stops", _STOP),
            ("line_ends", _BYTES == 10), ("accents", _BYTES >= 192))}
        doc = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((words.hashes, doc))
        new = np.ones(len(doc))
        new[1:] = (np.diff(doc[order]) != 0) | (np.diff(words.hashes[order]) != 0)
        parts.append(np.column_stack([
            np.log1p(n), np.log(size / each), np.sqrt(document_sums(words.length > 12, words.first) / each),
            *[np.sqrt(share[k] / size) for k in ("capitals", "digits", "symbols", "stops", "line_ends", "accents")],
            (document_sums(new, words.first) + TYPICAL) / each]))
    return np.concatenate(parts)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    values = statistics(texts)
    n, d = values.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * d, values.ravel())


@dataclass(frozen=True)
class Discriminant:
    """Of both classes: the prior, the mean, and the inverse of the covariance's Cholesky factor."""

    log_prior: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    scale: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the classes' log densities."""
        density = []
        for prior, mean, factor in zip(self.log_prior, self.means, self.factors):
            distance = (((x - mean) @ factor.T) ** 2).sum(1)
            density.append(prior - 0.5 * distance + np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(-np.clip(self.scale * (density[1] - density[0]), -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
        shrinkage: float = 0.1, scale: float = 0.5) -> Discriminant:
    """Fit on all labelled documents. Spark sums the statistics and their products for each class; only those
    sums, whose number does not depend on the corpus, reach the driver.

    Each class covariance is drawn towards a diagonal one by ``shrinkage``. Word statistics repeat each other,
    which makes densities too sure; ``scale`` evens that out. Rows with a null id or label are ignored, and a
    repeated label row counts again. A class without rows takes the statistics of all rows.
    """
    d = len(STATISTICS)
    rows = (docs.select(F.col(doc_id).alias("id"), text_statistics(F.col(text)).alias("x"))
            .join(labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y")).where("y in (0, 1)"), "id"))
    x = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = {r["y"]: np.array(r[1:], float) for r in rows.groupBy("y").agg(
        F.count(F.lit(1)), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()}
    both = sum(sums.values(), np.zeros(1 + d + len(pairs)))
    log_prior, means, factors = [], [], []
    for y in (0, 1):
        own = sums.get(y, both)
        n = max(own[0], 1)
        mean, square = own[1:d + 1] / n, np.zeros((d, d))
        for (i, j), v in zip(pairs, own[d + 1:]):
            square[i, j] = square[j, i] = v / n
        covariance = square - np.outer(mean, mean)
        drawn = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-4 * np.eye(d)
        log_prior.append(np.log((own[0] + 1) / (both[0] + 2)))
        means.append(mean)
        factors.append(np.linalg.inv(np.linalg.cholesky(drawn)))
    return Discriminant(np.array(log_prior), np.array(means), np.array(factors), scale)


def add_quality(docs: DataFrame, model: Discriminant, text: str = "text", out: str = "quality") -> DataFrame:
    """Add the score of every whole text, 0 to 1. Null counts as empty; an existing column ``out`` is replaced."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return docs.withColumn(out, score(F.col(text)))
