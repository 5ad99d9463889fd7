"""Secrets in texts: known forms, and strings that look random.

Passwords, access keys and digests have forms that a regular expression finds.
Other secrets show only by their randomness: within a run of characters of one
class (hexadecimal digits, or the letters, digits and signs of base64) a window
slides along, and its Shannon entropy follows from character counts that each
step changes by one character in and one out.  Strings that are known to look
random without being secret (identifiers, numbers, plain words) are let through.

Everything is a built-in expression on one row, so there is no shuffle and texts
are read once, where they lie.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

#: Kind, pattern, and the number of characters its value needs.  Runs of access
#: and hexadecimal characters carry their length in the pattern.
FORMS = (
    ("assign", ASSIGNMENT, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0),
)


class CharacterClass(NamedTuple):
    """Characters of one class, and the bits that make a window of them random."""

    kind: str
    symbols: str
    bits: float


LETTERS = "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("random_hex", "0123456789abcdefABCDEF", 3.0),
    CharacterClass("random_base64", LETTERS + LETTERS.upper() + "0123456789+/_=-", 3.7),
)
WINDOW = 20

#: Whole strings that look random and are no secrets: words and names, numbers,
#: UUIDs, and dates with times.
ALLOWED = (
    r"[A-Za-z+/_=-]+",
    r"[0-9+/_=-]+",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-].*",
)

_BLOCK = 256


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _running(lengths: Column) -> Column:
    """Running totals of an int array, by blocks, so that long arrays stay cheap."""

    def scan(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda done, v: F.concat(done, F.array(F.element_at(done, -1) + v)),
        )

    def join(blocks: Column) -> Column:
        starts = scan(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda b, s: F.transform(F.slice(b, 2, F.size(b)), lambda v: v + s))
        )

    numbers = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda b: scan(F.slice(lengths, b * _BLOCK + 1, _BLOCK)))
    return F.when(F.size(lengths) > 0, _bound(blocks, join)).otherwise(F.array().cast("array<int>"))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``array<struct<start, stop, hit>>``.

    Places count code points from 0, ``stop`` is exclusive.  They follow from the
    lengths of the matches and of the text between them.
    """

    def place(found: Column) -> Column:
        hits = found["hits"]
        ends = _running(F.zip_with(F.slice(found["gaps"], 1, F.size(hits)), hits, lambda g, h: F.length(g) + F.length(h)))
        return F.zip_with(
            ends, hits, lambda e, h: F.struct((e - F.length(h)).alias("start"), e.alias("stop"), h.alias("hit"))
        )

    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")
    )
    none = F.array().cast("array<struct<start:int,stop:int,hit:string>>")
    return F.when(text.rlike(pattern), _bound(found, place)).otherwise(none)


def _spans(found: Column, rank: int, kind: str) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["stop"].alias("stop")),
    )


def known_forms(text: Column) -> Column:
    """Spans of assignments, access keys and hexadecimal strings, by start."""
    found = []
    for rank, (kind, pattern, least) in enumerate(FORMS):
        hits = matches(text, pattern)
        if least:
            hits = F.filter(hits, lambda m: F.length(F.regexp_extract(m["hit"], pattern, 2)) >= least)
        found.append(_spans(hits, rank, kind))
    return F.array_sort(F.concat(*found))


def _entropy_weights(window: int) -> list[int]:
    """c * log2(c) for each count c, as integers, so that sums are exact."""
    return [0] + [round(c * math.log2(c) * 2**32) for c in range(1, window + 1)]


def random_part(string: Column, group: CharacterClass, window: int = WINDOW) -> Column:
    """The part of ``string`` from its first to its last random window, as
    ``struct<first, last>`` ends of windows, from 1; ``first`` is 0 if none is.

    The entropy of a window is log2(window) - sum(c * log2(c)) / window over its
    character counts c.  A step changes two counts, so the sum follows from the
    last one.
    """
    weights = F.array(*[F.lit(w).cast("long") for w in _entropy_weights(window)])
    most = math.floor(window * (math.log2(window) - group.bits) * 2**32)

    def walk(codes: Column) -> Column:
        def count(state: Column, code: Column) -> Column:
            return F.element_at(state["counts"], code)

        def step(state: Column, i: Column) -> Column:
            new = F.element_at(codes, i)
            old = F.when(i > window, F.get(codes, i - window - 1)).otherwise(F.lit(0))
            gone = F.when(old > 0, F.get(weights, count(state, F.greatest(old, F.lit(1))) - 1)
                          - F.get(weights, count(state, F.greatest(old, F.lit(1))))).otherwise(F.lit(0).cast("long"))
            before = count(state, new) - F.when(old == new, 1).otherwise(0)
            total = state["total"] + gone + F.get(weights, before + 1) - F.get(weights, before)
            counts = F.transform(
                state["counts"],
                lambda c, k: c + F.when(k + 1 == new, 1).otherwise(0) - F.when(k + 1 == old, 1).otherwise(0),
            )
            return _bound(
                F.struct(counts.alias("counts"), total.alias("total")),
                lambda s: F.struct(
                    s["counts"].alias("counts"),
                    s["total"].alias("total"),
                    F.when((state["first"] == 0) & (i >= window) & (s["total"] <= most), i).otherwise(state["first"]).alias("first"),
                    F.when((i >= window) & (s["total"] <= most), i).otherwise(state["last"]).alias("last"),
                ),
            )

        start = F.struct(
            F.array_repeat(F.lit(0), len(group.symbols)).alias("counts"),
            F.lit(0).cast("long").alias("total"),
            F.lit(0).alias("first"),
            F.lit(0).alias("last"),
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.size(codes)), start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"))
        )

    letters = F.filter(F.split(string, ""), lambda c: c != "")
    return _bound(F.transform(letters, lambda c: F.instr(F.lit(group.symbols), c)), walk)


def random_strings(text: Column, known: Column, window: int = WINDOW, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of random strings that touch no ``known`` span and are not allowed."""
    harmless = "^(" + "|".join(allowed) + ")$" if allowed else None
    found = []
    for rank, group in enumerate(CLASSES, len(FORMS)):
        runs = matches(text, "[" + group.symbols.replace("-", r"\-") + "]{" + str(window) + ",}")
        runs = F.filter(runs, lambda m: ~F.exists(known, lambda s: (s["start"] < m["stop"]) & (s["stop"] > m["start"])))
        if harmless:
            runs = F.filter(runs, lambda m: ~m["hit"].rlike(harmless))
        parts = F.transform(
            runs,
            lambda m: _bound(
                random_part(m["hit"], group, window),
                lambda p: F.struct(
                    (m["start"] + p["first"] - window).alias("start"), (m["start"] + p["last"]).alias("stop"), p["first"].alias("first")
                ),
            ),
        )
        found.append(_spans(F.filter(parts, lambda p: p["first"] > 0), rank, group.kind))
    return F.concat(*found)


def find_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``struct<start, rank, kind, stop>``.

    Spans count code points from 0, ``stop`` is exclusive; they come by start, then
    in the order of ``FORMS`` and ``CLASSES``.  Null and empty texts give an empty
    array.  Every row is judged alone, so repeated rows get equal spans.  Other
    columns stay, but for one named ``secrets``, which is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def all_spans(known: Column) -> Column:
        return F.array_sort(F.concat(known, random_strings(whole, known, allowed=allowed)))

    return docs.withColumn("secrets", _bound(known_forms(whole), all_spans))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def run_secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: known forms by kind, their digest, and all spans as text."""
    found = find_secrets(read(spark, root, "documents").select("doc_id", "text"))
    kinds = [kind for kind, _, _ in FORMS]
    base = F.filter("secrets", lambda s: s["rank"] < len(FORMS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind))

    return found.select(
        "doc_id",
        *[count(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
