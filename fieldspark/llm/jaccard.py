"""Near-duplicate documents by Jaccard similarity of word shingles, exactly.

Most shingles of a corpus occur in one document only.  A document that shares
less than 75 % of its shingles with anything else has no near duplicate, so the
job first finds which shingles repeat (hashes move in packed arrays, see
``packing``) and drops most documents there.  Of the rest, any two near
duplicates must share one of their rarest shingles; documents connected through
these form candidate groups, and a signature tree finds the true links inside.

Nothing is sampled or capped: every link with at least the wanted similarity
counts.  Shingles are compared by 52-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.packing import pack, unpack, unpack_all
from fieldspark.llm.signatures import similar_components
from fieldspark.llm.tables import materialize, read
from fieldspark.llm.textarrays import flat, mix, pieces, shingle_sets
from fieldspark.operators.components import connected_components

#: Documents per task where work is cut by documents.
GROUP = 4000
_PACKED = "slot int, docs binary, sizes binary, tokens binary, ranks binary"


def _row(slot: int, docs: np.ndarray, sizes=None, tokens=None, ranks=None) -> tuple:
    return (
        slot, pack(docs), None if sizes is None else pack(sizes),
        None if tokens is None else pack(tokens, ascending=True), None if ranks is None else pack(ranks),
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["slot", "docs", "sizes", "tokens", "ranks"]
    kinds = [pa.int32(), *[pa.binary()] * 4]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def _by_slot(slots: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each slot, in their present order."""
    order = np.argsort(slots, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(slots[order])) + 1):
        if len(part):
            yield int(slots[part[0]]), part


def _repeated_shingles(docs: DataFrame, slots: int, size: int) -> DataFrame:
    """One row per document: doc_id, n_shingles, and for documents that may
    have a near duplicate the repeated ``shingles`` and the ``keys`` among them.
    ``alike`` tells whether another document of this size with the same repeated
    shingles is a near duplicate, although all their other shingles differ."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            for part in pieces(batch, "text"):
                ids = part.column(0).to_numpy(zero_copy_only=False)
                tokens, offs = shingle_sets(*flat(part.column(1)), size)
                sizes = np.diff(offs)
                order = np.argsort(tokens)
                tokens, owner = tokens[order], np.repeat(ids, sizes)[order]
                ends = np.searchsorted(tokens, (np.arange(1, slots + 1, dtype=object) * 2**52 // slots).astype(np.uint64))
                rows = [_row(turn % slots, ids, sizes=sizes)]
                turn += 1
                start = 0
                for slot, end in enumerate(ends.tolist()):
                    if end > start:
                        rows.append(_row(slot, owner[start:end], tokens=tokens[start:end]))
                    start = end
                yield _batch(rows)

    def repeated(table: pa.Table) -> pa.Table:
        rows = []
        is_size = table["tokens"].is_null().to_numpy()
        plain = table.filter(pa.array(is_size))
        docs, sizes = unpack_all(plain["docs"]), unpack_all(plain["sizes"])
        for slot, at in _by_slot((mix(docs) % np.uint64(slots)).astype(np.int64)):
            rows.append(_row(slot, docs[at], sizes=sizes[at]))
        shared = table.filter(pa.array(~is_size))
        docs, tokens = unpack_all(shared["docs"]), unpack_all(shared["tokens"])
        order = np.argsort(tokens)
        docs, tokens = docs[order], tokens[order]
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, np.int64)
        count = np.diff(np.append(starts, len(tokens)))
        count = np.repeat(count, count)
        many = count > 1
        docs, tokens, ranks = docs[many], tokens[many], np.log2(count[many]).astype(np.int64)
        for slot, at in _by_slot((mix(docs) % np.uint64(slots)).astype(np.int64)):
            rows.append(_row(slot, docs[at], tokens=tokens[at], ranks=ranks[at]))
        return pa.Table.from_batches([_batch(rows)])

    def gathered(table: pa.Table) -> pa.Table:
        is_size = table["tokens"].is_null().to_numpy()
        plain = table.filter(pa.array(is_size))
        ids, sizes = unpack_all(plain["docs"]), unpack_all(plain["sizes"]).astype(np.int64)
        shared = table.filter(pa.array(~is_size))
        docs, tokens, ranks = unpack_all(shared["docs"]), unpack_all(shared["tokens"]), unpack_all(shared["ranks"])
        order = np.lexsort((tokens, ranks, docs))
        docs, tokens = docs[order], tokens[order]
        left, right = np.searchsorted(docs, ids), np.searchsorted(docs, ids, side="right")
        sets, keys = [], []
        for n, a, b in zip(sizes.tolist(), left.tolist(), right.tolist(), strict=True):
            if n == 0 or 100 * (b - a) < 75 * n:
                sets.append(None)
                keys.append(None)
                continue
            # Two similar sets share one of the n - ceil(0.75 n) + 1 first
            # tokens in any common order; the rarest come first, and those that
            # occur once take places but are never shared.
            prefix = n - (3 * n + 3) // 4 + 1 - (n - (b - a))
            keys.append(tokens[a : a + max(prefix, 0)].astype(np.int64))
            sets.append(pack(np.sort(tokens[a:b]), ascending=True))
        return pa.table(
            {
                "doc_id": pa.array(ids.astype(np.int64)), "n_shingles": pa.array(sizes),
                "shingles": pa.array(sets, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64())),
                "alike": pa.array(100 * (right - left) >= 75 * (2 * sizes - (right - left))),
            }
        )

    return (
        docs.mapInArrow(hashed, _PACKED)
        .groupBy("slot").applyInArrow(repeated, _PACKED)
        .groupBy("slot").applyInArrow(gathered, "doc_id long, n_shingles long, shingles binary, keys array<long>, alike boolean")
    )


def _links(sets: DataFrame, groups: DataFrame, tasks: int) -> DataFrame:
    """Links (u, v) inside candidate groups of (doc_id, n_shingles, shingles).

    Small groups share tasks.  A group of more than ``GROUP`` documents is cut
    in blocks, and each pair of blocks is a task of its own.
    """

    def linked(table: pa.Table) -> pa.Table:
        docs = table["doc_id"].to_numpy()
        found = [unpack(x) for x in table["shingles"].to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
        label = similar_components(table["n_shingles"].to_numpy(), np.concatenate(found), offsets)
        apart = label != np.arange(len(docs))
        return pa.table({"u": docs[apart], "v": docs[label[apart]]})

    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / F.lit(GROUP)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    task = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("root"), F.lit(tasks)))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.xxhash64("root", F.least(own, j), F.greatest(own, j)))
    )
    return (
        sets.join(groups.join(blocks, "root").withColumnRenamed("node", "doc_id"), "doc_id")
        .select("doc_id", "n_shingles", "shingles", F.explode(task).alias("task"))
        .groupBy("task").applyInArrow(linked, "u long, v long")
    )


def near_duplicates(docs: DataFrame, size: int = 5) -> DataFrame:
    """Similarity components of (doc_id, text): doc_id, n_shingles, component_id.

    Words are runs without white space, ASCII letters in lower case; a
    document's set holds its distinct ``size``-word shingles, or the whole
    sequence if it has fewer words.  Documents link when at least 75 % of their
    common set is shared; ``component_id`` is the smallest doc_id that links
    reach.  A text without words (or null) has an empty set and no links, and
    so does a row without doc_id.  Rows that repeat a doc_id with equal text
    each keep their row.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    slots = max(8, rows.count() // GROUP)
    found = materialize(_repeated_shingles(rows.where("doc_id is not null"), slots, size), "shingles")

    # Documents of one size with the same repeated shingles are equally similar
    # to any other document, so one of them is compared for all.
    some = found.where("shingles is not null").withColumn("same", F.struct("n_shingles", F.xxhash64("shingles"), F.crc32("shingles")))
    first = some.groupBy("same").agg(F.min("doc_id").alias("first"))
    others = some.join(first, "same").where("doc_id != first").select(F.col("doc_id").alias("u"), F.col("first").alias("v"), "alike")
    sets = some.join(first, F.col("doc_id") == F.col("first"), "left_semi").dropDuplicates(["doc_id"]).drop("same", "alike")

    keyed = sets.select("doc_id", F.explode("keys").alias("key"))
    heads = keyed.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    candidates = keyed.join(heads, "key").where("doc_id != head").select(F.col("doc_id").alias("u"), F.col("head").alias("v"))
    groups = connected_components(candidates)
    links = _links(sets.drop("keys"), groups, slots)
    components = connected_components(links.unionByName(others.where("alike").drop("alike")))
    # Those that are not alike link only through what the compared one links to.
    through = others.where("not alike").join(components, F.col("v") == F.col("node")).select(F.col("u").alias("node"), "root")
    components = components.unionByName(through).withColumnRenamed("node", "doc_id")
    nameless = rows.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return (
        found.select("doc_id", "n_shingles").join(components, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
        .unionByName(nameless)
    )


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(read(spark, root, "documents"))
