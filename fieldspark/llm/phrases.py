"""Set phrases of each language: words that occur together far more than by chance.

A phrase of a words scores ``a * n / (l * r)`` at its weakest cut: ``a`` counts the
phrase, ``l`` and ``r`` its parts, ``n`` all words.  The best phrases are found by
best-first growth from the first word on.  Cutting after the first word shows that
no phrase beginning with word w scores above ``n / count(w)``, so rare words come
first.  A first round grows the phrases that begin with the rarest words; the score
that its last wanted phrase has for certain then tells which further first words can
still matter, ties included, and a second round grows just those.

Each round reads the texts twice, once for pairs of words, once for the longer
phrases that begin with a frequent pair.  What tasks must know of earlier counts
reaches them as bitmaps of hashes, of one size however large the corpus; a wrong
match only costs work, as exact counts decide.  Every task adds up its counts before
the shuffle, so a common phrase is a small number of rows.  Words and phrases are
counted by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import materialize, read
from .textarrays import LOWER, flat, mix, pieces, span_hashes, words

LONGEST = 5
LEAST = 100
WANTED = 2000
#: Share of a language's words that the first words of the first round make up.
FIRST_SHARE = 0.2

_CUTS = np.zeros(256, dtype=bool)
_CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAKS = _CUTS.copy()
_BREAKS[[0x20, 0x09]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_BITMAP_BITS = 26


class Corpus:
    """The words of some texts: hash, place, and how many are left in their piece.

    Equal words of two languages have different hashes.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        raw, offs = flat(texts)
        self.low, self.langs = LOWER[raw], langs
        self.starts, self.ends, self.docs = words(self.low, offs, _BREAKS)
        names, places = flat(langs)
        # Mixed once more, as a word may be spelt like the name of a language.
        salts = mix(span_hashes(names, places[:-1], places[1:]) + _STEP)
        self.hashes = mix(span_hashes(self.low, self.starts, self.ends) ^ salts[self.docs])
        piece = np.cumsum(_CUTS[self.low])[self.starts] if len(self.starts) else self.starts
        self.first = np.ones(len(piece), bool)
        self.first[1:] = (piece[1:] != piece[:-1]) | (self.docs[1:] != self.docs[:-1])
        stops = np.append(np.flatnonzero(self.first)[1:], len(piece))
        self.room = stops[np.cumsum(self.first) - 1] - np.arange(len(piece))

    def phrases(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that begin at ``at``."""
        if length == 1:
            return self.hashes[at]
        total = self.hashes[at]
        for k in range(1, length):
            total = total * _STEP + self.hashes[at + k]
        return mix(total + np.uint64(length))

    def neighbours(self, at: np.ndarray, length: int) -> list[np.ndarray]:
        """The words before and after each phrase, 0 at the ends of a piece."""
        before = np.where(self.first[at], np.uint64(0), self.hashes[at - 1])
        after = np.where(self.room[at] > length, self.hashes[np.minimum(at + length, len(self.hashes) - 1)], np.uint64(0))
        return [before.view(np.int64), after.view(np.int64)]

    def texts(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases at ``at``, words joined by one space."""
        parts = [self.low[s:e].tobytes() for k in range(length) for s, e in zip(self.starts[at + k], self.ends[at + k])]
        return pa.array([b" ".join(parts[i :: len(at)]).decode() for i in range(len(at))], pa.string())


class Bitmap:
    """Hashes as bits, shared with all tasks: all of a set are found, and few others."""

    def __init__(self, bits: Broadcast):
        self.bits = bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - _BITMAP_BITS)
        return (self.bits.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def bitmap(rows: DataFrame) -> Bitmap:
    """The hashes in column ``h`` as a bitmap of 8 MB, whatever their number.

    Tasks build its blocks; the driver only puts these in place.
    """
    place = F.shiftrightunsigned("h", 64 - _BITMAP_BITS) + 1
    blocks = rows.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros(1 << (_BITMAP_BITS - 3), np.uint8)
    for row in blocks.collect():
        part = np.frombuffer(row.bits, np.uint8)
        out[(row.b - 1) * len(part) :][: len(part)] = part
    return Bitmap(rows.sparkSession.sparkContext.broadcast(out))


def _grouped(hashes: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct hashes, one place and the count of each, least and greatest values."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else order
    counts = np.diff(np.append(heads, len(ordered)))
    bounds = [f.reduceat(v[order], heads) if len(heads) else v for v in values for f in (np.minimum, np.maximum)]
    return ordered[heads], order[heads], counts, bounds


def _scan(docs: DataFrame, visit: Callable[[Corpus], Iterator[list]], schema: str) -> DataFrame:
    """The rows that ``visit`` finds in the texts, some megabytes at a time."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", max_rows=1 << 16):
                for columns in visit(Corpus(part.column("text"), part.column("lang"))):
                    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    return docs.mapInArrow(run, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """Counts of the words of each language: lang, h, c."""

    def visit(corpus: Corpus):
        found, at, counts, _ = _grouped(corpus.hashes, [])
        yield [corpus.langs.take(pa.array(corpus.docs[at])), found.view(np.int64), counts]

    rows = _scan(docs, visit, "lang string, h long, c long")
    return rows.groupBy("lang", "h").agg(F.sum("c").alias("c"))


def _frequent_pairs(docs: DataFrame, heads: Bitmap, frequent: Bitmap, least: int) -> DataFrame:
    """Frequent pairs that begin with a word of ``heads``: h, c."""

    def visit(corpus: Corpus):
        at = np.flatnonzero((corpus.room > 1) & heads(corpus.hashes))
        at = at[frequent(corpus.hashes[at + 1])]
        found, _, counts, _ = _grouped(corpus.phrases(at, 2), [])
        yield [found.view(np.int64), counts]

    return _scan(docs, visit, "h long, c long").groupBy("h").agg(F.sum("c").alias("c")).where(F.col("c") >= least)


def _grown(docs: DataFrame, heads: Bitmap, frequent: Bitmap, pairs: Bitmap, least: int) -> DataFrame:
    """Frequent phrases that begin with a word of ``heads``: lang, phrase, h, size, a,
    and whether the same word always comes before or after (``inner``)."""

    def visit(corpus: Corpus):
        at = np.flatnonzero((corpus.room > 1) & heads(corpus.hashes))
        at = at[pairs(corpus.phrases(at, 2))]
        for size in range(2, LONGEST + 1):
            if size > 2:
                at = at[corpus.room[at] >= size]
                last = at + size - 1
                at = at[frequent(corpus.hashes[last])]
                last = at + size - 2
                at = at[~heads(corpus.hashes[last]) | pairs(corpus.phrases(last, 2))]
            found, some, counts, bounds = _grouped(corpus.phrases(at, size), corpus.neighbours(at, size))
            some = at[some]
            yield [
                corpus.langs.take(pa.array(corpus.docs[some])), corpus.texts(some, size), found.view(np.int64),
                np.full(len(found), size, np.int64), counts, *bounds,
            ]

    schema = "lang string, phrase string, h long, size long, c long, before0 long, before1 long, after0 long, after1 long"
    bounds = [f(c).alias(c) for c, f in (("before0", F.min), ("before1", F.max), ("after0", F.min), ("after1", F.max))]
    same = [(F.col(f"{side}0") == F.col(f"{side}1")) & (F.col(f"{side}0") != 0) for side in ("before", "after")]
    return (
        _scan(docs, visit, schema)
        .groupBy("h", "size")
        .agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase"), F.sum("c").alias("a"), *bounds)
        .where(F.col("a") >= least)
        .select("lang", "phrase", "h", "size", "a", ((F.col("size") < LONGEST) & (same[0] | same[1])).alias("inner"))
    )


def _cuts(grown: DataFrame) -> DataFrame:
    """Every way to cut each phrase in two: h, k, left, right (hashes of the parts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            corpus = Corpus(batch.column("phrase"), batch.column("lang"))
            whole = batch.column("h").to_numpy(zero_copy_only=False)
            begin = np.flatnonzero(corpus.first)
            for size in range(2, LONGEST + 1):
                rows = np.flatnonzero(corpus.room[begin] == size)
                for k in range(1, size):
                    left, right = corpus.phrases(begin[rows], k), corpus.phrases(begin[rows] + k, size - k)
                    columns = [whole[rows], np.full(len(rows), k, np.int64), left.view(np.int64), right.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["h", "k", "left", "right"])

    return grown.select("lang", "phrase", "h").mapInArrow(run, "h long, k long, left long, right long")


def _count_known(docs: DataFrame, known: Bitmap) -> DataFrame:
    """Counts of the phrases of two words or more that ``known`` holds: h, c."""

    def visit(corpus: Corpus):
        for size in range(2, LONGEST):
            at = np.flatnonzero(corpus.room >= size)
            hashes = corpus.phrases(at, size)
            found, _, counts, _ = _grouped(hashes[known(hashes)], [])
            yield [found.view(np.int64), counts]

    return _scan(docs, visit, "h long, c long").groupBy("h").agg(F.sum("c").alias("c"))


def _grow(docs: DataFrame, vocabulary: DataFrame, totals: DataFrame, heads: DataFrame, least: int) -> DataFrame:
    """Scores of all phrases that begin with a word of ``heads`` and lie in no longer
    phrase that is as frequent."""
    first, frequent = bitmap(heads), bitmap(vocabulary)
    pairs = bitmap(_frequent_pairs(docs, first, frequent, least))
    grown = materialize(_grown(docs, first, frequent, pairs, least), "phrases-grown")
    cuts = materialize(_cuts(grown.where("NOT inner")), "phrases-cuts")
    ends = bitmap(cuts.select(F.col("right").alias("h")))
    counts = vocabulary.select("h", "c").union(_count_known(docs, ends)).union(grown.select("h", F.col("a").alias("c")))
    counts = materialize(counts.groupBy("h").agg(F.max("c").alias("c")), "phrases-counts")
    scored = (
        cuts.join(grown.select("h", "lang", "phrase", "a"), "h")
        .join(counts.select(F.col("h").alias("left"), F.col("c").alias("l")), "left")
        .join(counts.select(F.col("h").alias("right"), F.col("c").alias("r")), "right")
        .join(totals, "lang")
    )
    exact = "(cast(a AS decimal(16,0)) * cast(n AS decimal(16,0)) * 1000) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _ranked(scored: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= wanted)


def set_phrases(docs: DataFrame, wanted: int = WANTED, least: int = LEAST, first_share: float = FIRST_SHARE) -> DataFrame:
    """The ``wanted`` best phrases of two to five words of each language.

    ``docs`` has text and lang; further columns are ignored.  Returns lang, rank,
    phrase, a, l, r, n and score.  Letters A-Z count as lower case.  Punctuation and
    line breaks end a piece, and phrases lie within pieces; every occurrence counts,
    also overlapping ones.  A phrase needs ``least`` occurrences and is left out if a
    longer one holds it each time.  Ties go to the more frequent phrase, then to the
    first by bytes.  Null texts are empty, a null language is ``und``, and repeated
    rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = materialize(count_words(docs), "phrases-words")
    totals = counted.groupBy("lang").agg(F.sum("c").alias("n"))
    vocabulary = counted.where(F.col("c") >= least)

    # Rare words first, by steps of their count on a logarithmic scale.
    step = F.floor(F.log2("c") * 8)
    by_step = vocabulary.groupBy("lang", step.alias("step")).agg(F.sum("c").alias("c"))
    running = F.sum("c").over(Window.partitionBy("lang").orderBy("step"))
    limits = (
        by_step.withColumn("upto", running).join(totals, "lang").where(F.col("upto") <= first_share * F.col("n"))
        .groupBy("lang").agg(F.max("step").alias("limit"))
    )
    staged = vocabulary.join(limits, "lang", "left").withColumn("early", F.coalesce(step <= F.col("limit"), F.lit(False)))
    staged = materialize(staged.select("lang", "h", "c", "early"), "phrases-stages")

    best = materialize(_ranked(_grow(docs, vocabulary, totals, staged.where("early"), least), wanted), "phrases-first")
    certain = best.where(F.col("rank") == wanted).select("lang", F.col("score").alias("certain"))
    bound = F.expr("(cast(n AS decimal(18,0)) * 1000) div c")
    late = (
        staged.where("NOT early").join(totals, "lang").join(certain, "lang", "left")
        .where(F.col("certain").isNull() | (bound >= F.col("certain")))
    )
    late = materialize(late.select("h"), "phrases-late")
    if not late.isEmpty():
        more = _grow(docs, vocabulary, totals, late, least)
        # Wrong matches in a bitmap can grow a phrase in both rounds.
        best = _ranked(best.drop("rank").unionByName(more).distinct(), wanted)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_set_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of each language in ``documents``."""
    return set_phrases(read(spark, root, "documents"))
