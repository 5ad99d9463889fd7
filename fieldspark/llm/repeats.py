"""Removal of long passages that occurred before, byte by byte.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier, in a
document with a smaller id or further up in the same one.

Every such string is assigned to its anchor, the short gram inside it with the
smallest hash, so equal strings always have equal anchors.  Neighbouring strings
with one anchor make a run.  Three steps decide all strings exactly:

1. Runs are grouped by anchor.  Of equal runs all but the first are repeats as a
   whole.  Most anchors occur once, or with equal runs only, and are done.
2. Where runs with one anchor differ, their bytes come together.  A suffix array,
   ordered by ``LENGTH`` bytes, puts equal strings side by side; the longest
   previous factor of a suffix reaches that length exactly if its neighbour with
   an earlier place in the corpus has the same rank.  An anchor with very many
   differing runs is split: its strings travel one by one to tasks by their hash,
   and of equal strings in one batch only the earliest travels.
3. The spans found go back to their documents and are cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldspark.llm.packing import pack, unpack_all
from fieldspark.llm.spancodes import gather
from fieldspark.llm.tables import materialize, read
from fieldspark.llm.textarrays import SpanHasher, flat, mix, pieces

LENGTH = 100
GRAM = 40
#: Strings of LENGTH bytes hold this many grams.
WIDTH = LENGTH - GRAM + 1
#: Anchors are found in stretches of this many bytes (24 bits hold a place).
STRETCH = 1 << 23
#: Documents per task where work is cut by documents.
GROUP = 2000
#: Runs that a task holds before it sends them on.
HELD = 400_000
#: An anchor with more differing runs than this is split into its strings.
CROWD = 8192

_PLACE = np.uint64((1 << 24) - 1)
#: Anchors have 52 bits; this one marks those to be split.
_CROWDED = np.uint64(1 << 52)
_RUNS = "slot int, docs binary, starts binary, counts binary, anchors binary, runs binary"
_NAMES = ["slot", "docs", "starts", "counts", "anchors", "runs"]


def anchored_runs(raw: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: start, count, anchor and run hash.

    The run covers the strings from ``start`` to ``start + count - 1``.
    """
    found = []
    for base in range(0, max(len(raw) - LENGTH + 1, 0), STRETCH):
        part = raw[base : base + STRETCH + LENGTH - 1]
        hasher = SpanHasher(part)
        grams = hasher.of_length(GRAM)
        low = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while 2 * size <= WIDTH:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        n = len(part) - LENGTH + 1
        low = np.minimum(low[:n], low[WIDTH - size : WIDTH - size + n])
        place = (low & _PLACE).astype(np.int64)
        inside = np.ones(n, bool)  # strings that end in their own document
        for end in offs[1:][(offs[1:] > base) & (offs[1:] < base + len(part))] - base:
            inside[max(end - LENGTH + 1, 0) : end] = False
        new = np.ones(n, bool)
        new[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, n))
        keep = inside[starts]
        starts, counts = starts[keep], counts[keep]
        # Smallest hashes crowd near zero; mixed again, they spread evenly over the slots.
        found.append((starts + base, counts, mix(grams[place[starts]]) >> np.uint64(12), hasher(starts, starts + counts + LENGTH - 1) >> np.uint64(32)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def earlier_matches(raw: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which strings of LENGTH bytes at ``starts`` also have an earlier start.

    ``order`` ranks the starts by their place in the corpus.  The suffix ranks
    come from prefix doubling and stop at LENGTH bytes, as longer matches make
    no difference.
    """
    padded = np.concatenate([raw, np.zeros(LENGTH + 8, np.uint8)])
    n = len(raw)
    words = np.zeros(n, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + n]
    rank, reach = np.unique(words, return_inverse=True)[1].astype(np.int64), 8
    while reach < LENGTH:
        step = min(reach, LENGTH - reach)
        after = np.concatenate([rank[step:], np.zeros(step, np.int64)])
        rank, reach = np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64), reach + step
    rank = rank[starts]
    suffixes = np.lexsort((order, rank))
    # With equal ranks in corpus order, the previous smaller place is the neighbour before.
    repeated = np.zeros(len(starts), bool)
    repeated[suffixes[1:]] = rank[suffixes[1:]] == rank[suffixes[:-1]]
    return repeated


def _row(slot, docs, starts, counts, anchors=None, runs=None) -> tuple:
    return slot, pack(docs), pack(starts), pack(counts), None if anchors is None else pack(anchors, ascending=True), None if runs is None else pack(runs)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * 5]
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], _NAMES)


def _sorted_runs(docs, starts, counts, anchors, runs):
    """Everything by anchor, run and place; and which rows begin a run and an anchor."""
    order = np.lexsort((starts, docs, runs, anchors))
    docs, starts, counts, anchors, runs = (x[order] for x in (docs, starts, counts, anchors, runs))
    new_anchor = np.ones(len(docs), bool)
    new_anchor[1:] = anchors[1:] != anchors[:-1]
    new_run = new_anchor.copy()
    new_run[1:] |= runs[1:] != runs[:-1]
    return docs, starts, counts, anchors, runs, new_run, new_anchor


def _spans_of(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per document: starts and counts, and anchors of open runs, as the
    bytes of 64-bit integers."""
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else order
    offsets = pa.py_buffer(np.append(first, len(docs)) * 8)

    def column(values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.nulls(len(first), pa.binary())
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, offsets, pa.py_buffer(values[order])]).cast(pa.binary())

    return pa.RecordBatch.from_arrays([pa.array(docs[first], pa.int64()), *map(column, (starts, counts, anchors))], ["doc", "starts", "counts", "anchors"])


_SPANS = "doc long, starts binary, counts binary, anchors binary"


def _group_runs(docs: DataFrame, slots: int) -> DataFrame:
    """Spans by document: decided repeats (no anchors), and runs still open."""

    def sent(held: list[tuple], turn: int) -> pa.RecordBatch:
        ids, starts, counts, anchors, hashes, first, _ = _sorted_runs(*(np.concatenate(x) for x in zip(*held, strict=True)))
        # A run that repeats right here is decided; only its first copy travels on.
        again = ~first
        rows = [_row(turn % slots, ids[again], starts[again], counts[again])] if again.any() else []
        ids, starts, counts, anchors, hashes = (x[first] for x in (ids, starts, counts, anchors, hashes))
        ends = np.searchsorted(anchors, (np.arange(1, slots + 1, dtype=object) * 2**52 // slots).astype(np.uint64))
        begin = 0
        for slot, end in enumerate(ends.tolist()):
            if end > begin:
                at = slice(begin, end)
                rows.append(_row(slot, ids[at], starts[at], counts[at], anchors[at], hashes[at]))
            begin = end
        return _batch(rows)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turn = [], TaskContext.get().partitionId()
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                raw, offs = flat(part.column(1))
                starts, counts, anchors, hashes = anchored_runs(raw, offs)
                which = np.searchsorted(offs, starts, side="right") - 1
                ids = part.column(0).to_numpy(zero_copy_only=False)
                held.append((ids[which], starts - offs[which], counts, anchors, hashes))
                if sum(len(x[0]) for x in held) >= HELD:
                    yield sent(held, turn)
                    held, turn = [], turn + 1
        if held:
            yield sent(held, turn)

    def decided(table: pa.Table) -> pa.Table:
        known = table["anchors"].is_null().to_numpy()
        plain, rest = table.filter(pa.array(known)), table.filter(pa.array(~known))
        ids, starts, counts, anchors, _, first, new_anchor = _sorted_runs(
            *(unpack_all(rest[c]).view(np.int64) for c in ("docs", "starts", "counts")), unpack_all(rest["anchors"]), unpack_all(rest["runs"])
        )
        group = np.cumsum(new_anchor) - 1
        different = np.bincount(group, weights=first, minlength=1)[group] if len(ids) else np.zeros(0)
        differ = first & (different > 1)
        anchors = np.where(different > CROWD, anchors | _CROWDED, anchors)
        done = [np.concatenate([unpack_all(plain[c]).view(np.int64), x[~first]]) for c, x in (("docs", ids), ("starts", starts), ("counts", counts))]
        return pa.Table.from_batches([_spans_of(*done), _spans_of(ids[differ], starts[differ], counts[differ], anchors[differ])])

    return docs.mapInArrow(runs, _RUNS).groupBy("slot").applyInArrow(decided, _SPANS)


def _earliest_strings(raw: np.ndarray, docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """The strings of the given runs: document, start, place in ``raw``, hash, and
    whether an equal one comes earlier among them."""
    owner = np.repeat(np.arange(len(docs)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    docs, starts, places = docs[owner], starts[owner] + inner, places[owner] + inner
    hashes = SpanHasher(raw).of_length(LENGTH)[places]
    order = np.lexsort((starts, docs, hashes))
    again = np.zeros(len(order), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return docs, starts, places, hashes, again


def _compare_open_runs(texts: DataFrame, open_runs: DataFrame, slots: int) -> DataFrame:
    """Repeats among runs whose anchor has different runs, from their bytes."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                raw, offs = flat(part.column(1))
                held: list[list[np.ndarray]] = []
                for k, (doc, starts, counts, anchors) in enumerate(zip(*(part.column(c).to_pylist() for c in (0, 2, 3, 4)), strict=True)):
                    for s, c, a in zip(starts, counts, anchors, strict=True):
                        s = np.frombuffer(s, np.int64)
                        held.append([np.full(len(s), doc), s, np.frombuffer(c, np.int64), np.frombuffer(a, np.uint64), s + offs[k]])
                if not held:
                    continue
                docs, starts, counts, anchors, places = (np.concatenate(x) for x in zip(*held, strict=True))
                slot = (anchors % np.uint64(slots)).astype(np.int64)
                rows = []
                crowded = anchors >= _CROWDED
                if crowded.any():
                    doc, start, place, hashes, again = _earliest_strings(raw, *(x[crowded] for x in (docs, starts, counts, places)))
                    to = (mix(hashes) % np.uint64(slots)).astype(np.int64)
                    if again.any():
                        rows.append(_row(int(to[0]), doc[again], start[again], np.ones(again.sum(), np.int64)))
                    single = ((docs, doc), (starts, start), (places, place), (slot, to), (counts, np.ones(len(doc), np.int64)))
                    docs, starts, places, slot, counts = (np.concatenate([runs[~crowded], strings[~again]]) for runs, strings in single)
                order = np.argsort(slot, kind="stable")
                for at in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1):
                    data = gather(raw, places[at], counts[at] + LENGTH - 1).tobytes()
                    rows.append((int(slot[at[0]]), pack(docs[at]), pack(starts[at]), pack(counts[at]), None, data))
                yield _batch(rows)

    def compared(table: pa.Table) -> pa.Table:
        known = table["runs"].is_null()
        decided = _spans_of(*(unpack_all(table.filter(known)[c]).view(np.int64) for c in ("docs", "starts", "counts")))
        table = table.filter(pc.invert(known))
        docs, starts, counts = (unpack_all(table[c]).view(np.int64) for c in ("docs", "starts", "counts"))
        raw = np.frombuffer(b"".join(table["runs"].to_pylist()), np.uint8)
        sizes = counts + LENGTH - 1
        places = gather(np.arange(len(raw)), np.cumsum(sizes) - sizes, counts)
        owner = np.repeat(np.arange(len(docs)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = starts[owner] + inner
        order = np.empty(len(owner), np.int64)
        order[np.lexsort((begin, docs[owner]))] = np.arange(len(owner))
        again = np.flatnonzero(earlier_matches(raw, places, order))
        if not len(again):
            return pa.Table.from_batches([decided])
        new = np.ones(len(again), bool)
        new[1:] = (np.diff(again) != 1) | (owner[again[1:]] != owner[again[:-1]])
        first = np.flatnonzero(new)
        found = _spans_of(docs[owner[again[first]]], begin[again[first]], np.diff(np.append(first, len(again))))
        return pa.Table.from_batches([decided, found])

    asked = open_runs.groupBy("doc").agg(*[F.collect_list(c).alias(c) for c in ("starts", "counts", "anchors")])
    return (
        texts.join(asked, texts["doc_id"] == asked["doc"]).select("doc", "text", "starts", "counts", "anchors")
        .mapInArrow(cut_out, _RUNS).groupBy("slot").applyInArrow(compared, _SPANS)
    )


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_place``, a number of its own for every row, in order of doc_id.

    Rows that share a doc_id come by text; without such rows the number is the doc_id.
    """
    doc_id = F.col("doc_id").cast("long")
    most = docs.where("doc_id is not null").groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    if most == 1:
        return docs.withColumn("_place", doc_id)
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    return docs.withColumn("_place", doc_id * most + copy)


def repeated_spans(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text, rest, starts, counts) of every document, spans as 64-bit integers.

    Strings that start at ``starts`` .. ``starts + counts - 1`` occurred before;
    ``rest`` carries the columns in ``keep``.  Matches never cross documents.
    """
    docs = _numbered(docs)
    texts = docs.select(F.col("_place").alias("doc_id"), "text")
    slots = max(8, texts.count() // GROUP)
    grouped = materialize(_group_runs(texts.where("doc_id is not null"), slots), "repeats")
    compared = _compare_open_runs(texts, grouped.where("anchors is not null"), 4 * slots)
    spans = (
        grouped.where("anchors is null").unionByName(compared)
        .groupBy("doc").agg(F.collect_list("starts").alias("starts"), F.collect_list("counts").alias("counts"))
    )
    rows = docs.select(F.col("doc_id").cast("long"), "_place", "text", F.struct(F.lit(0).alias("_"), *keep).alias("rest"))
    return rows.join(spans, rows["_place"] == spans["doc"], "left").select("doc_id", "text", "rest", "starts", "counts")


def _removed(starts: list[bytes] | None, counts: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """Maximal removed byte spans: their starts and ends."""
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.frombuffer(b"".join(starts), np.int64)
    end = begin + np.frombuffer(b"".join(counts), np.int64) + LENGTH - 1
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.ones(len(begin), bool)
    new[1:] = begin[1:] > end[:-1]
    first = np.flatnonzero(new)
    return begin[first], end[np.append(first[1:], len(begin)) - 1]


def deduplicated(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What is left of each document: doc_id, n_bytes, n_removed, n_spans,
    kept_sha256, the remaining ``text``, and the columns named in ``keep``.

    Spans are judged on the input, not on what is left.  Where a cut falls
    inside a character, ``text`` drops the character's other bytes as well; the
    counts and the checksum are exact.  A null text counts as empty.  Of equal rows one
    stays whole; rows that share a doc_id come in order of their texts.  A row
    without doc_id is kept whole and is no source for others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                raw, offs = flat(part.column(1))
                data, rows = raw.tobytes(), []
                for k, (starts, counts) in enumerate(zip(part.column(3).to_pylist(), part.column(4).to_pylist(), strict=True)):
                    text = data[offs[k] : offs[k + 1]]
                    begin, end = _removed(starts, counts)
                    edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    rows.append((len(text), len(text) - len(kept), len(begin), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
                columns = [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.string()] * 2, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *columns], ["doc_id", "rest", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    spans = repeated_spans(docs, keep)
    measures = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    rest = spans.schema["rest"].dataType.simpleString()
    return spans.mapInArrow(cut, f"doc_id long, rest {rest}, {measures}").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", *[f"rest.{c}" for c in keep]
    )


def run_repeats(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated(read(spark, root, "documents")).drop("text")
