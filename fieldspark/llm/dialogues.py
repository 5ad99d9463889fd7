"""Repair of damaged conversations: the cheapest edits that restore the turns.

A sound conversation may open with a system message, and then user and assistant
take turns, the assistant last: its role initials read ``(s?(ua)+)?``.  Repair
keeps a message, gives it another role, deletes it or inserts an empty one.  It is
a weighted interval parse with a grammar in Chomsky normal form.  A symbol
``(p, q)`` stands for messages that take a conversation from state p to state q;
its rules are ``(p, q) -> (p, r) (r, q)`` and one rule for each edit of a message.
A span of messages has a cell with the least cost and edits of each symbol, and
spans are joined bottom-up by length.  As every parse passes any border in some
state, one way to cut a span finds all of its symbols, so work grows with the
messages and not with their cube.

Parsing needs a few bytes of each message.  A long conversation is parsed in blocks
of turns by many tasks, and its cells are joined afterwards.  Texts are read once
more to write the repaired conversation and its digest; a digest takes its bytes in
order, so one task does that for a conversation, message by message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: States: at the start, after the system message, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)

#: The state that a role's initial leads to, from the states where it may follow.
FOLLOWS = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

SPACE = r"\x20\x09-\x0D"
BLOCK_BITS = 12

#: For every pair of states: the least cost, and the initials of its edits.
Cell = dict[tuple[int, int], tuple[int, str]]


def _due(state: int) -> int:
    """The state after a message of the role whose turn it is."""
    return ASSISTANT if state == USER else USER


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two spans in a row.

    Equal costs over equal messages mean equally many insertions, so no edits are a
    prefix of others and the least of each part makes the least of the whole.
    """
    best: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in STATES:
            rest = right.get((r, q))
            if rest is not None:
                found = (cost + rest[0], edits + rest[1])
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _insertions() -> Cell:
    """What insertions alone do: nothing, one message, or two."""
    none: Cell = {(p, p): (0, "") for p in STATES}
    one = none | {(p, _due(p)): (INSERT, "I") for p in STATES}
    return join(one, one)


@lru_cache(maxsize=None)
def message_cell(code: str) -> Cell:
    """The cell of one message, insertions around it included.

    ``code`` is the initial of its role, in upper case if its text is cut short, or
    ``-`` if it has to go.
    """
    best: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if code != "-":
        extra = TRUNCATED if code.isupper() else 0
        edits = [((p, _due(p)), (RENAME + extra, "R")) for p in STATES]
        if code.lower() in FOLLOWS:
            state, before = FOLLOWS[code.lower()]
            edits += [((p, state), (extra, "K")) for p in before]
        for pair, found in edits:
            if pair not in best or found < best[pair]:
                best[pair] = found
    return join(join(_insertions(), best), _insertions())


def parse(codes: Iterable[str]) -> Cell:
    """The cell of a span: neighbours of equal length are joined first."""
    spans: list[tuple[int, Cell]] = []
    for code in codes:
        spans.append((1, message_cell(code)))
        while len(spans) > 1 and spans[-2][0] == spans[-1][0]:
            length, right = spans.pop()
            spans[-1] = (2 * length, join(spans[-1][1], right))
    cell = spans.pop()[1] if spans else _insertions()
    while spans:
        cell = join(spans.pop()[1], cell)
    return cell


@lru_cache(maxsize=1 << 16)
def _parse_short(codes: str) -> Cell:
    return parse(codes)


def _messages(conversations: DataFrame) -> DataFrame:
    """Order, fault and code of every message, without its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, f"([^{SPACE}])[{SPACE}]*$", 1)
    rows = conversations.select("conv_id", "turn", *_order(role, text), F.substring(role, 1, 1).alias("initial"), last.alias("last"))
    copies = Window.partitionBy("conv_id", "tie", "tie2").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(copies))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    known = F.when(F.col("initial").isin(*FOLLOWS), F.col("initial")).otherwise("x")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), "-")
        .when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known)
    )
    block = F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(-(1 << 60)))
    return rows.withColumn("fault", fault).select(
        "conv_id", block.alias("block"), "turn", "tie", "tie2", "copy", "initial", "fault", code.alias("code")
    )


def _order(role: Column, text: Column) -> list[Column]:
    """Two hashes that tell messages apart and order those of one turn."""
    return [F.xxhash64(role, text).alias("tie"), F.hash(text, role).alias("tie2")]


_PAIRS = [(p, q) for p in STATES for q in STATES]
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")
_BLOCK = (
    "conv_id {id}, block long, first string, final string, low long, high long, "
    + ", ".join(f"{c} long" for c in _COUNTS)
    + ", costs array<long>, edits array<string>"
)
LEGAL = ("su", "ua", "au")


def _parsed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of messages of one conversation and block."""
    names = ("conv_id", "block", "first", "final", "low", "high", *_COUNTS, "costs", "edits")
    done: list[tuple] = []
    schema = None

    def close(key, seen, codes, cell):
        whole = cell if cell is not None else _parse_short("".join(codes))
        if cell is not None and codes:
            whole = join(cell, parse(codes))
        pairs = [whole.get(pair, (None, None)) for pair in _PAIRS]
        done.append((*key, *seen[:4], *seen[4:], [c for c, _ in pairs], [e for _, e in pairs]))

    def flush():
        columns = list(zip(*done)) or [()] * len(names)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, schema)], names=list(names))

    key, seen, codes, cell, turn = None, None, [], None, None
    for batch in batches:
        if schema is None:
            schema = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 7,
                      pa.list_(pa.int64()), pa.list_(pa.string())]
        columns = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("conv_id", "block", "turn", "initial", "fault", "code")]
        for conv, block, at, initial, fault, code in zip(*columns):
            if (conv, block) != key:
                if key is not None:
                    close(key, seen, codes, cell)
                key, codes, cell, turn = (conv, block), [], None, None
                seen = [initial, initial, at, at, 0, 0, 0, 0, 0]
            elif seen[1] + initial not in LEGAL:
                seen[7] += 1
            seen[1] = initial
            if fault is not None:
                seen[4 + _COUNTS.index(fault)] += 1
            if at is not None and at != turn:
                seen[3], turn = at, at
                seen[8] += 1
            codes.append(code)
            if len(codes) == 1 << BLOCK_BITS:
                part = parse(codes)
                cell, codes = part if cell is None else join(cell, part), []
        if len(done) >= 10_000:
            yield flush()
    if key is not None:
        close(key, seen, codes, cell)
    if done:
        yield flush()


def _joined_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and edits of whole conversations, from their blocks in order."""
    for batch in batches:
        rows = []
        for blocks in batch.column(batch.schema.get_field_index("blocks")).to_pylist():
            cell, before = None, None
            total = dict.fromkeys(_COUNTS, 0)
            for b in blocks:
                part = {pair: (c, e) for pair, c, e in zip(_PAIRS, b["costs"], b["edits"]) if c is not None}
                cell = part if cell is None else join(cell, part)
                total = {c: total[c] + b[c] for c in _COUNTS}
                if before is not None and before + b["first"] not in LEGAL:
                    total["illegal"] += 1
                before = b["final"]
            cost, edits = min(cell[START, q] for q in COMPLETE if (START, q) in cell)
            lows = [b["low"] for b in blocks if b["low"] is not None]
            highs = [b["high"] for b in blocks if b["high"] is not None]
            gaps = max(highs) - min(lows) + 1 - total["turns"] if lows else 0
            rows.append((gaps, total["blank"], total["duplicate"], total["truncated"], total["illegal"], cost, edits))
        columns = list(zip(*rows)) or [()] * 7
        types = [pa.int64()] * 6 + [pa.string()]
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("conv_id")), *[pa.array(c, type=t) for c, t in zip(columns, types)]],
            names=["conv_id", *names],
        )


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``conversations`` has conv_id, turn, role and text; further columns are ignored.
    Messages come by turn, null turns first, and those of one turn in an order of
    their own that is the same on every run.  Null roles and texts are empty.  A
    message has one fault: ``blank`` text, a ``duplicate`` of an earlier message, or
    text that is ``truncated``, without a full stop, ``!`` or ``?`` at its end.
    ``gaps`` counts missing turns, ``illegal`` neighbours whose roles may not follow
    each other.  ``audit`` has the initials of the edits in order (Keep, Rename,
    Delete, Insert), the least in ASCII order among the cheapest.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    blocks = (
        _messages(conversations)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "tie", "tie2", "copy")
        .mapInArrow(_parsed_blocks, _BLOCK.format(id=id_type))
    )
    parts = F.struct("block", *[c for c in blocks.columns if c not in ("conv_id", "block")])
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(parts)).alias("blocks"))
    return whole.mapInArrow(_joined_blocks, f"conv_id {id_type}, {REPORT}")


ROLES = {USER: "user", ASSISTANT: "assistant"}


def repaired(edits: str, messages: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after ``edits``; the messages are read one at a time."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(messages)
        if edit == "D":
            continue
        state = FOLLOWS[role[0]][0] if edit == "K" else _due(state)
        yield (role if edit == "K" else ROLES[state]), text


_REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads the plan of a conversation, then its messages, and so on.

    Edits lie in the text of the plan's row.  Only one message is held at a time.
    """
    columns = ("conv_id", "role", "text", "report")
    id_type = None

    def rows():
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            yield from zip(*[batch.column(batch.schema.get_field_index(c)).to_pylist() for c in columns])

    def flush(done):
        data = list(zip(*done))
        types = [id_type, *[pa.int64()] * len(_REPORT), pa.string(), pa.string()]
        names = ["conv_id", *_REPORT, "audit", "repaired_sha256"]
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(data, types)], names=names)

    stream, done = rows(), []
    for conv_id, _, edits, report in stream:
        digest, between = hashlib.sha256(), ""
        for role, text in repaired(edits, ((role, text) for _, role, text, _ in stream)):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        done.append((conv_id, *report, edits, digest.hexdigest()))
        if len(done) == 10_000:
            yield flush(done)
            done = []
    if done:
        yield flush(done)


def repair(conversations: DataFrame) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the SHA-256 digest of the repaired
    conversation: its messages as ``role:text``, joined by line feeds.

    A conversation without messages has no row here and needs none.  Repeated
    conversations are one conversation, and an empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plans = plan_repairs(conversations)
    heads = plans.select(
        "conv_id",
        F.lit(0).alias("kind"),
        F.lit(None).cast(conversations.schema["turn"].dataType).alias("turn"),
        F.lit(0).cast("long").alias("tie"),
        F.lit(0).alias("tie2"),
        F.lit("").alias("role"),
        F.col("audit").alias("text"),
        F.array(*_REPORT).alias("report"),
    )
    messages = conversations.select(
        "conv_id",
        F.lit(1).alias("kind"),
        "turn",
        *_order(role, text),
        role.alias("role"),
        text.alias("text"),
        F.lit(None).cast("array<bigint>").alias("report"),
    )
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return (
        heads.unionByName(messages)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "kind", "turn", "tie", "tie2")
        .mapInArrow(_digests, f"conv_id {id_type}, {REPORT}, repaired_sha256 string")
    )
