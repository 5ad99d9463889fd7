"""Repair of conversations against a search over all edits.  All turns are made up."""

import hashlib
import heapq
import random
import re

import pytest

from fieldspark.llm.dialogues import BLOCK_BITS, repair

SPACE = " \t\n\x0b\x0c\r"


def plain(rows):
    """Cheapest edits by a search over (messages read, state), and the counts."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, initials, out = heapq.heappop(heap)
        state = initials[-1:]
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            break

        def go(price, edit, step, message):
            grown = initials + message[0][:1]
            if any(re.fullmatch("(s?(ua)+)?", grown + rest) for rest in ("", "a", "ua")):
                heapq.heappush(heap, (cost + price, audit + edit, i + step, grown, (*out, message)))

        for role in ("user", "assistant"):
            go(3, "I", 0, (role, ""))
        if i < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, initials, out))
            _, role, text = rows[i]
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                if role:
                    go(extra, "K", 1, (role, text))
                for new in ("user", "assistant"):
                    go(3 + extra, "R", 1, (new, text))
    turns = {r[0] for r in rows if r[0] is not None}
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest


def table(spark, talks):
    rows = [(c, *row) for c, rows in talks.items() for row in rows]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def results(df):
    return {r.conv_id: tuple(r)[1:9] for r in df.collect()}


def test_cheapest_edits_equal_a_full_search(spark):
    rng = random.Random(3)
    talks = {}
    for c in range(400):
        turns = [None] * (c % 11 == 0) + rng.sample(range(-3, 14), rng.randrange(0 if c % 11 == 0 else 1, 9))
        talks[c] = [
            (t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Yes.", "No", " \n", "", "Is it? ", "ü!"]))
            for t in turns
        ]
    got = results(repair(table(spark, talks)))
    assert got == {c: plain(rows) for c, rows in talks.items()}


def test_long_conversation_is_parsed_in_blocks(spark):
    rng = random.Random(4)
    far = 3 << BLOCK_BITS
    talk = [(t, rng.choice(["user", "assistant"]), f"{t}.") for t in sorted(rng.sample(range(-far, far), 3000))]
    assert results(repair(table(spark, {5: talk}))) == {5: plain(talk)}


def test_repeated_rows_null_columns_and_clashing_names(spark):
    rows = [(1, 0, "user", "Hi.", 7), (1, 0, "user", "Hi.", 7), (1, 1, "assistant", "Yes.", 7), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = results(repair(df))
    assert got[1][:7] == (0, 0, 1, 0, 1, 4, "KDK")
    assert got[None][:7] == (0, 1, 0, 0, 0, 4, "D")
    assert repair(df.limit(0)).count() == 0


@pytest.mark.parametrize("roles,audit", [("ua", "KK"), ("a", "IK"), ("sa", "KIK"), ("aua", "IKKK")])
def test_small_cases(spark, roles, audit):
    names = {"u": "user", "a": "assistant", "s": "system"}
    talk = [(i, names[r], f"{i}.") for i, r in enumerate(roles)]
    assert results(repair(table(spark, {1: talk})))[1][6] == audit
