"""Removed passages against a byte-by-byte search."""

import hashlib
import random

import numpy as np
import pytest

from fieldspark.llm import repeats


def expected(texts):
    """(n_bytes, n_removed, n_spans, sha256) per text, in order of id."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            piece = data[i : i + 100]
            if piece in seen:
                gone[i : i + 100] = True
            seen.add(piece)
        edges = np.diff(np.concatenate([[0], gone.astype(int), [0]]))
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        out.append((len(data), int(gone.sum()), int((edges == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def corpus():
    rng = random.Random(11)
    words = [rng.choice("ab cé de fg hi jk ö".split()) * rng.randrange(1, 4) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(n) for n in (12, 30, 33, 36, 40, 80)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 101, "ab" * 300, "the " * 400, "the " * 200]
    for _ in range(60):
        text = prose(rng.randrange(5, 200))
        for _ in range(rng.randrange(4)):
            text += rng.choice(["", " ", "q"]) + rng.choice(passages) + prose(rng.randrange(6))
        texts.append(text)
    for k in range(10, 60, 3):  # near copies
        base = list(texts[k] or "")
        for _ in range(3):
            base[rng.randrange(len(base))] = "Z"
        texts.append("".join(base))
    return [*texts, texts[12], texts[13] + texts[14]]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_every_byte_matches_a_direct_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, starts string").repartition(4)
    rows = sorted(repeats.deduplicated(docs).collect())
    assert [tuple(r)[1:5] for r in rows] == expected(texts)


def test_anchors_spread_evenly():
    raw = np.random.default_rng(4).integers(97, 123, 200_000, dtype=np.uint8)
    anchors = repeats.anchored_runs(raw, np.array([0, len(raw)]))[2]
    shares = np.bincount((anchors >> np.uint64(49)).astype(int), minlength=8) / len(anchors)
    assert len(shares) == 8 and shares.max() < 0.2


def test_long_texts_are_searched_in_stretches(spark, monkeypatch):
    rng = np.random.default_rng(0)
    text = bytes(rng.integers(97, 123, 5000, dtype=np.uint8))
    text = np.frombuffer(text + text[1000:2500], np.uint8)
    offs = np.array([0, 700, len(text)])
    whole = repeats.anchored_runs(text, offs)
    monkeypatch.setattr(repeats, "STRETCH", 512)
    parts = repeats.anchored_runs(text, offs)
    assert whole[1].sum() == parts[1].sum() == len(text) - 2 * 99
    assert set(whole[2].tolist()) == set(parts[2].tolist())


def test_empty_and_nameless_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.deduplicated(spark.createDataFrame([], schema)).count() == 0
    rows = repeats.deduplicated(spark.createDataFrame([(None, "z" * 300), (1, "z" * 99)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0)]


def test_of_equal_rows_one_stays_whole(spark):
    rng = np.random.default_rng(8)
    text = "".join(rng.choice(list("abcdefgh "), 425))
    rows = [(5, text, 1), (5, text, 1), (6, text[:200], 1), (6, "other " * 3, 1), (4, "x" + text[300:], 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, place int")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in repeats.deduplicated(df, ("place",)).collect())
    assert got == [(4, 126, 0), (5, 425, 125), (5, 425, 425), (6, 18, 0), (6, 200, 200)]
