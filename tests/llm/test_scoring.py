"""The word model against plain counting, the attention model's gradients and
probabilities, and odd texts."""

import math
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa

from fieldspark.llm import attention as net


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def windows_of(rng, n=6):
    before = np.append(net.START, rng.integers(0, net.CLASSES, 70))
    text, first = net.windows(np.array([40, 31]))
    assert len(text) == 3 + 2
    return net.cut(before, np.array([40, 31]), text, first), rng.integers(0, net.CLASSES, (len(text), net.STEP))


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    seen, target = windows_of(rng)
    follow = rng.normal(size=(net.CLASSES + 2, net.CLASSES))
    w = {k: x.astype(float) * 3 for k, x in net.new_weights().items()}
    found = net.gradients(w, follow, seen, target)[1]
    for k in w:
        at = np.unravel_index(np.argmax(np.abs(found[k])), found[k].shape)
        step = np.zeros_like(w[k])
        step[at] = 1e-4
        up, down = (net.gradients(w | {k: w[k] + s * step}, follow, seen, target)[0] for s in (1, -1))
        assert math.isclose((up - down) / 2e-4, found[k][at], rel_tol=1e-2)


def test_probabilities_sum_to_one_and_ignore_later_tokens():
    rng = np.random.default_rng(2)
    seen, _ = windows_of(rng)
    scorer = net.Scorer(net.new_weights(), net.follow_logits(rng.integers(0, 9, (net.CLASSES + 2, net.CLASSES))))
    every = sum(np.exp(scorer(seen[:1], np.full((1, net.STEP), c))) for c in range(net.CLASSES))
    assert np.allclose(every, 1, atol=1e-3)
    other = seen[:1].copy()
    other[0, -1] = (other[0, -1] + 1) % net.CLASSES
    same = np.zeros((1, net.STEP), int)
    assert np.allclose(scorer(seen[:1], same)[0, :-1], scorer(other, same)[0, :-1])


def test_scores_match_a_sum_over_all_classes():
    rng = np.random.default_rng(6)
    seen, target = windows_of(rng)
    follow, w = rng.normal(size=(net.CLASSES + 2, net.CLASSES)), net.new_weights()
    found = net.Scorer(w, follow)(seen, target)
    for i, t in ((0, 0), (1, 15), (2, 7), (3, 1)):
        inputs = seen[i, : net.STEP + t + 1]
        weight = np.exp(w["query"][inputs[-1]] @ w["key"][inputs].T + w["near"][: len(inputs)][::-1]) * (inputs != net.NOTHING)
        p = np.exp(follow[inputs[-1]]) * (weight @ np.exp(w["value"][inputs]) @ np.exp(w["out"]))
        assert math.isclose(found[i, t], math.log(p[target[i, t]] / p.sum()), rel_tol=1e-3)
