"""Language of whole texts by hyperdimensional profiles.

Each letter has a random vector of signs.  A run of three letters is bound by
multiplying the vectors of its letters, each rolled by its place; a text is the
sum over its runs, a language the sum over its texts.  The language whose profile
has the largest cosine with the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.tables import read, remainder
from fieldspark.llm.textarrays import flat, pieces

DIMENSIONS = 1024
#: Letter codes: 0 between words, 1 to 26 for a to z, and 37 classes for all others.
LETTERS = 64
_SIGNS = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))


def letter_codes(raw: np.ndarray) -> np.ndarray:
    """A code at the first byte of each character, 255 at the others."""
    code = np.zeros(len(raw), np.uint8)
    plain = (raw >= 97) & (raw <= 122)
    code[plain] = raw[plain] - 96
    lead = np.flatnonzero(raw >= 0xC0)
    after = np.minimum(lead + 1, len(raw) - 1)
    last = np.minimum(lead + 1 + (raw[lead] >= 0xE0), len(raw) - 1)
    code[lead] = 27 + (raw[lead].astype(np.int64) * 7 + raw[after] * 3 + raw[last]) % 37
    code[(raw >= 0x80) & (raw < 0xC0)] = 255
    return code


def text_vectors(raw: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """The profile vector of each lower-case text; texts without runs have zeros."""
    n = len(offs) - 1
    code = letter_codes(raw)
    at = np.flatnonzero(code != 255)
    code = code[at].astype(np.int32)
    if len(code) < 3:
        return np.zeros((n, DIMENSIONS), np.float32)
    doc = np.repeat(np.arange(n), np.diff(offs))[at]
    runs = (code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:]
    keep = (doc[:-2] == doc[2:]) & ((code[:-2] > 0) | (code[2:] > 0)) & (code[1:-1] > 0)
    runs, doc = runs[keep], doc[:-2][keep]
    names = np.flatnonzero(np.bincount(runs, minlength=LETTERS**3))
    column = np.zeros(LETTERS**3, np.int64)
    column[names] = np.arange(len(names))
    counts = np.bincount(doc * len(names) + column[runs], minlength=n * len(names)).reshape(n, len(names)).astype(np.float32)
    bound = np.roll(_SIGNS, 2, 1)[names // LETTERS**2] * np.roll(_SIGNS, 1, 1)[names // LETTERS % LETTERS] * _SIGNS[names % LETTERS]
    return counts @ bound


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def fit(texts: DataFrame) -> dict[str, np.ndarray]:
    """Unit profile of every language from all rows of (text, lang).

    Every text counts with length one.  What reaches the driver is one vector
    per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20, 128):
                vectors = _unit(text_vectors(*flat(part.column(0))))
                langs = np.array(part.column(1).to_pylist())
                for lang in set(langs.tolist()):
                    sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0, dtype=float)
        slots = np.tile(np.arange(DIMENSIONS), len(sums))
        values = np.concatenate([*sums.values(), np.zeros(0)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(list(sums), DIMENSIONS).tolist(), pa.string()), pa.array(slots, pa.int64()), pa.array(values)], ["lang", "slot", "value"]
        )

    rows = (
        texts.select(F.lower("text").alias("text"), "lang").where("text is not null and lang is not null")
        .mapInArrow(run, "lang string, slot long, value double")
        .groupBy("lang", "slot").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("slot", "value"))).alias("v")).orderBy("lang").collect()
    )
    return {r["lang"]: _unit(np.array([x["value"] for x in r["v"]])) for r in rows}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score): the nearest profile and its cosine, at least 0.

    A text that is null or has no letter is ``und`` with score 0.
    """
    names = [*profiles, "und"]
    table = np.array([*profiles.values(), np.zeros(DIMENSIONS)]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20, 128):
                cosine = _unit(text_vectors(*flat(part.column(1)))) @ table[:, :-1] if profiles else np.zeros((len(part), 0))
                known = part.column(2).to_numpy(zero_copy_only=False) & bool(profiles)
                best = np.where(known, cosine.argmax(1) if profiles else 0, len(profiles))
                score = np.where(known, np.clip(cosine.max(1), 0, 1) if profiles else 0, 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([names[b] for b in best], pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", F.lower("text").alias("text"), lettered.alias("lettered")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def identify(docs: DataFrame, folds: int = 4) -> DataFrame:
    """Language of every text, learnt outside the held-out fold (crc32 of the id
    modulo ``folds`` is 2): doc_id, held_out, lang_pred, score."""
    held = F.coalesce(remainder(F.col("doc_id"), folds) == 2, F.lit(False))
    return predict(docs, fit(docs.where(~held))).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def run_identify(spark: SparkSession, root: str) -> DataFrame:
    return identify(read(spark, root, "documents"))
