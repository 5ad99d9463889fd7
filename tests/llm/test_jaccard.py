"""Near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np

from fieldspark.llm import jaccard
from fieldspark.llm.packing import pack, unpack
from fieldspark.llm.signatures import similar_components


def shingles(text, k=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def components(sets):
    """Smallest index reachable by links, from every pair."""
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def corpus():
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op qr st uv wx".split()) + str(rng.randrange(60))
    line = " ".join(word() for _ in range(14))
    texts = [None, "", " \n ", "one", "One", "a b c d", "a b c d e", "A b\tc d E", "é É x", "é é x"]
    for n in (8, 20, 60, 200, 400):
        for _ in range(6):
            base = [word() for _ in range(n)]
            texts.append(" ".join(base))
            for edits in (0, 1, max(1, n // 60), max(1, n // 25), max(1, n // 18)):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(n)] = word()
                texts.append(" ".join(copy) + (" " + line if rng.random() < 0.3 else ""))
    chain = [word() for _ in range(120)]
    for k in range(12):  # neighbours are similar, the ends are not
        texts.append(" ".join(chain[4 * k : 4 * k + 70]))
    return texts


def test_pack():
    rng = np.random.default_rng(0)
    for values in (np.array([], np.int64), np.array([7]), rng.integers(-(2**62), 2**62, 50), rng.integers(5, 300, 40)):
        assert (unpack(pack(values)).astype(np.int64) == values).all()
        up = np.sort(np.abs(values))
        assert (unpack(pack(up, ascending=True)).astype(np.int64) == up).all()


def test_signature_tree_finds_every_link():
    rng = np.random.default_rng(2)
    sets = []
    for _ in range(60):
        base = rng.choice(5000, rng.integers(1, 150), replace=False)
        for keep in (1.0, 0.95, 0.88, 0.85):
            sets.append(set(base[rng.random(len(base)) < keep].tolist()))
    tokens = [np.sort(np.array(list(s), np.uint64)) for s in sets]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
    got = similar_components(np.array([len(s) for s in sets]), np.concatenate(tokens), offsets)
    assert got.tolist() == components(sets)


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(5)
    rows = sorted(jaccard.near_duplicates(docs).collect())
    sets = [shingles(t) for t in texts]
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == components(sets)


def test_near_duplicates_match_all_pairs(spark):
    check(spark, corpus())


def test_words_replaced_in_place(spark):
    """Equal in size and in all that repeats, but too different to link."""
    words = [f"w{i}" for i in range(100)]
    copy = ["new" if i in (20, 50, 80) else w for i, w in enumerate(words)]
    check(spark, [" ".join(words), " ".join(copy)])
    common = [f"c{i}" for i in range(88)]
    longer = [" ".join(common + [f"{k}{i}" for i in range(16)]) for k in "xyz"]
    check(spark, longer)
    check(spark, [*longer, " ".join(common)])  # similar to each of them


def test_large_groups_are_cut_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP", 7)
    check(spark, corpus()[:100])


def test_empty_and_nameless_rows(spark):
    schema = "doc_id long, text string"
    assert jaccard.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = jaccard.near_duplicates(spark.createDataFrame([(None, "a"), (None, None), (3, "a"), (3, "a")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 0), (3, 3), (3, 3)]
