"""Set phrases against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldspark.llm import phrases
from fieldspark.llm.phrases import set_phrases


def plain(rows, wanted, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        cands = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in cands.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in cands.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:wanted], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("wanted,share", [(5, 0.5), (40, 0.2), (10_000, 0.2), (30, 1.0), (30, 0.0)])
def test_equals_plain_counting(spark, wanted, share):
    rng = random.Random(wanted)
    vocabulary = ["the", "OF", "a", "rare", "ab", "b", "über", "x-1", "\U0001f600", *[f"w{i}" for i in range(60)]]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randrange(2, 9))) for _ in range(25)]
    rows = [(None, None), ("en", ""), ("en", " \t.,\n"), (None, "a b a b a b a b"), ("de", "the the the the the the the " * 5)]
    for _ in range(300):
        parts = [rng.choice(passages) if rng.random() < 0.5 else rng.choice(vocabulary) for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice([" ", "  ", "\t", ". ", ",", "\r\n", " "]) for p in parts)))
    df = spark.createDataFrame(rows, "lang string, text string").withColumn("h", F.lit("a clashing name"))
    got = sorted(tuple(r) for r in set_phrases(df, wanted, 6, share).collect())
    assert got == plain(rows, wanted, 6)


def test_words_spelt_like_languages(spark):
    rows = [("en", "de en so en so. de la"), ("de", "en de an de an. en"), ("en", "en so en so"), (None, "und en de und")] * 4
    df = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in set_phrases(df, 50, 4).collect()) == plain(rows, 50, 4)


def test_wrong_matches_only_cost_work(spark, monkeypatch):
    every = phrases.Bitmap(spark.sparkContext.broadcast(np.full(1 << 23, 255, np.uint8)))
    monkeypatch.setattr(phrases, "bitmap", lambda rows: every)
    rng = random.Random(8)
    rows = [("en", " ".join(rng.choices("a b c d e f g h rare".split(), range(9, 0, -1), k=40))) for _ in range(60)]
    df = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in set_phrases(df, 20, 5, 0.2).collect()) == plain(rows, 20, 5)


def test_empty_table(spark):
    assert set_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
