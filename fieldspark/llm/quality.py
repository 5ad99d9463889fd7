"""Document quality as a regularised quadratic discriminant.

Every document becomes a short vector of transformed text statistics.  Each
class of labelled documents gets a mean and a covariance that is shrunk toward
its diagonal; the score is the posterior probability of the good class, from
the difference of the two Gaussian log-densities.  Covariances are factorised
once, so scoring a batch is two triangular products.

The class moments are plain sums, so all labelled rows take part and only a few
hundred numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.tables import materialize, read, remainder
from fieldspark.llm.textarrays import LOWER, SPACE, distinct_per_document, flat, pieces, span_hashes, words

#: The statistics, each with its usual rate in running prose.  A rate counts as
#: if ``EXTRA_WORDS`` words (or six times as many characters) of such prose came
#: on top, so that a text of a few words does not look extreme by chance.
FEATURES = {
    "word_length": 5.0, "upper": 0.03, "digits": 0.002, "stops": 0.025, "symbols": 0.025, "odd_symbols": 0.0,
    "repeats": 0.01, "variety": 1.0, "short_words": 0.3, "lines": 0.01, "bare_words": 0.0,
}
EXTRA_WORDS = 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, np.frombuffer(b".,;:?'\"-()", np.uint8))
_SYMBOL = ~(_LETTER | _DIGIT | SPACE)
_ODD = _SYMBOL & ~_STOP
_CONTINUED = (_BYTES & 0xC0) == 0x80


def statistics(raw: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per document; an empty text gives finite values."""
    n = len(offs) - 1

    def total(table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(table[raw], out=sums[1:])
        return (sums[offs[1:]] - sums[offs[:-1]]).astype(float)

    starts, ends, docs = words(raw, offs)
    hashes = span_hashes(LOWER[raw], starts, ends)
    count = np.bincount(docs, minlength=n).astype(float)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (docs[1:] == docs[:-1])
    kinds = np.diff(distinct_per_document(hashes, docs, n)[1])
    short = np.bincount(docs[ends - starts <= 3], minlength=n)
    bare = np.bincount(docs[~_LETTER[raw[starts]]], minlength=n) if len(starts) else np.zeros(n)
    letters, chars = total(_LETTER & ~_CONTINUED), total(~_CONTINUED)
    events = {
        "word_length": (letters, count),
        "upper": (total(_UPPER), letters),
        "digits": (total(_DIGIT), chars),
        "stops": (total(_STOP), chars),
        "symbols": (total(_SYMBOL), chars),
        "odd_symbols": (total(_ODD), chars),
        "repeats": (np.bincount(docs[same], minlength=n), count),
        "variety": (np.log1p(kinds), np.log1p(count)),
        "short_words": (short, count),
        "lines": (total(_BYTES == 10), count),
        "bare_words": (bare, count),
    }
    extra = {id(letters): 6 * EXTRA_WORDS, id(chars): 6 * EXTRA_WORDS}
    # Square roots spread the small rates, where most documents lie.
    return np.column_stack(
        [
            np.sqrt((events[name][0] + usual * (k := extra.get(id(events[name][1]), EXTRA_WORDS))) / (events[name][1] + k))
            for name, usual in FEATURES.items()
        ]
    )


def with_statistics(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, features) for every row, over the whole text; a null text counts as empty."""
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                values = statistics(*flat(part.column(1)))
                rows = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES))
                yield pa.RecordBatch.from_arrays([part.column(0), rows.cast(pa.list_(pa.float64()))], ["key", "features"])

    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, features array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log-determinants of classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    logdet: np.ndarray
    log_prior: np.ndarray

    @staticmethod
    def fit(count: np.ndarray, total: np.ndarray, outer: np.ndarray, shrinkage: float = 0.1, floor: float = 1e-3) -> QuadraticDiscriminant:
        """From the count, sum and sum of outer products of either class.

        ``shrinkage`` is the weight of the diagonal in each covariance; a
        class with few rows also leans on the pooled covariance.  A class
        without rows takes the pooled moments, so only the priors speak.
        """
        d = total.shape[1]
        everything = max(count.sum(), 1.0)
        centre = total.sum(0) / everything
        pooled = outer.sum(0) / everything - np.outer(centre, centre)
        means, whiten, logdet = [], [], []
        for c in (0, 1):
            mean = total[c] / count[c] if count[c] else centre
            own = outer[c] / count[c] - np.outer(mean, mean) if count[c] else pooled
            lean = d / (d + count[c])
            cov = (1 - lean) * own + lean * pooled
            cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + floor * np.eye(d)
            factor = np.linalg.cholesky(cov)
            means.append(mean)
            whiten.append(np.linalg.inv(factor))
            logdet.append(2 * np.log(np.diag(factor)).sum())
        return QuadraticDiscriminant(np.array(means), np.array(whiten), np.array(logdet), np.log((count + 1) / (everything + 2)))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        density = [
            self.log_prior[c] - 0.5 * (self.logdet[c] + (((x - self.means[c]) @ self.whiten[c].T) ** 2).sum(1))
            for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame) -> QuadraticDiscriminant:
    """Fit on all rows of (features, label); labels other than 0 and 1 are left out."""
    d = len(FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            for c in (0, 1):
                own = x[y == c]
                sums[c] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        slots = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel())], ["slot", "value"])

    rows = (
        labelled.where(F.col("label").isin(0, 1))
        .select("features", F.col("label").cast("int").alias("label"))
        .mapInArrow(run, "slot long, value double")
        .groupBy("slot").agg(F.sum("value").alias("value")).collect()
    )
    sums = np.zeros(2 * (1 + d + d * d))
    for r in rows:
        sums[r["slot"]] = r["value"]
    sums = sums.reshape(2, -1)
    return QuadraticDiscriminant.fit(sums[:, 0], sums[:, 1 : 1 + d], sums[:, 1 + d :].reshape(2, d, d))


def with_score(features: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Add ``score``, the probability of the good class, to (key, features)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["key", "score"])

    kind = features.schema["key"].dataType.simpleString()
    return features.select("key", "features").mapInArrow(run, f"key {kind}, score double")


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    Labels are learnt only from documents outside the held-out fold (crc32 of
    the id modulo ``folds`` is 0 there).  A null text counts as empty and is
    scored like any other; ``predicted`` is 1 from ``threshold`` on.  Repeated
    ids keep their rows.  Other columns are ignored.
    """
    held = remainder(F.col("key"), folds) == 0
    features = materialize(with_statistics(docs), "quality")
    known = labels.select(F.col("doc_id").alias("key"), F.col("quality").alias("label"))
    model = fit(features.where(~held).join(known, "key"))
    return with_score(features, model).select(
        F.col("key").alias("doc_id"),
        F.coalesce(held, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def run_score_documents(spark: SparkSession, root: str) -> DataFrame:
    return score_documents(read(spark, root, "documents"), read(spark, root, "labels"))


def good(score: Column, threshold: float = 0.3) -> Column:
    """Documents that a corpus keeps."""
    return score >= threshold
