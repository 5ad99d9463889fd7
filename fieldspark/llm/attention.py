"""A small causal self-attention language model in NumPy.

Token ids fall into classes by frequency.  The model predicts the class of the
next token; the token within its class follows the corpus counts.  The chances of
the next class are those after the current one in the corpus (``follow``), times
what one attention head reads from the tokens before:

    p[t, y] ~ exp(follow[c[t], y]) * sum over j of a[t, j] * exp(value[c[j]]) . exp(out[y])
    a[t, j] = softmax over j <= t of query[c[t]] . key[c[j]] + near[t - j]

All factors are positive, so the sum over all classes ``y`` is a product of
``WIDTH`` numbers with a row that depends on ``c[t]`` only: no token needs a
pass over the classes.  The scale of ``a`` cancels out and is never computed.

A text is cut into windows of ``2 * STEP`` inputs that overlap by half; each
window predicts only after its last ``STEP`` inputs, so every token is scored
once and sees 16 to 31 tokens before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STEP = 16
SINGLE, SHARED = 768, 256
CLASSES = SINGLE + SHARED
#: Input classes besides those of tokens: the start of a text, and no token.
START, NOTHING = CLASSES, CLASSES + 1
WIDTH = 16
#: Windows per training step, and per product when scoring.
BLOCK, SMALL = 512, 128
SHAPES = {"query": (CLASSES + 2, WIDTH), "key": (CLASSES + 2, WIDTH), "value": (CLASSES + 2, WIDTH), "near": (2 * STEP,), "out": (WIDTH, CLASSES)}

#: Distance from each predicting input back to each input of its window.
_BACK = STEP + np.arange(STEP)[:, None] - np.arange(2 * STEP)[None]
_SEEN = (_BACK >= 0).astype(np.float32)


def classes(counts: np.ndarray) -> np.ndarray:
    """The class of every token: the most frequent have one each, the others
    share classes of about equal total count."""
    order = np.argsort(-counts, kind="stable")
    rest = counts[order[SINGLE:]] + 0.5
    of = np.empty(len(counts), np.int64)
    of[order[:SINGLE]] = np.arange(len(order[:SINGLE]))
    of[order[SINGLE:]] = SINGLE + np.minimum((np.cumsum(rest) - rest) * SHARED / max(rest.sum(), 1), SHARED - 1).astype(np.int64)
    return of


def within_class(counts: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Log probability of every token in its class."""
    mass = counts + 0.5
    return np.log(mass / np.bincount(of, weights=mass, minlength=CLASSES)[of])


def follow_logits(pairs: np.ndarray) -> np.ndarray:
    """Log probability of the next class after each input class, from counts of
    pairs; rare inputs lean on the overall distribution."""
    total = pairs.sum(0) + 0.5
    return np.log((pairs + 20 * total / total.sum()) / (pairs.sum(1, keepdims=True) + 20)).astype(np.float32)


def new_weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(11)
    return {k: (rng.normal(0, 0.02 if k == "near" else 0.3, s)).astype(np.float32) for k, s in SHAPES.items()}


def pack(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def unpack(values: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
    return {k: x.reshape(s).astype(np.float32) for (k, s), x in zip(SHAPES.items(), np.split(values, ends[:-1]), strict=True)}


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of every window and the place of its first predicting input,
    for texts of ``lengths`` inputs laid one after another."""
    per = -(-lengths // STEP)
    text = np.repeat(np.arange(len(lengths)), per)
    begins = np.cumsum(lengths) - lengths
    return text, begins[text] + STEP * (np.arange(len(text)) - (np.cumsum(per) - per)[text])


def cut(inputs: np.ndarray, lengths: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The inputs of the given windows, NOTHING outside their text."""
    ends = np.cumsum(lengths)
    at = first[:, None] + np.arange(-STEP, STEP)
    inside = (at >= (ends - lengths)[text][:, None]) & (at < ends[text][:, None])
    return np.where(inside, inputs[np.clip(at, 0, len(inputs) - 1)], NOTHING)


def _positive(x: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(x, -20, 20))


def _turned(x: np.ndarray) -> np.ndarray:
    """Each matrix transposed, as a copy: products with it are then much faster."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


class _Reader:
    """What tokens read from their windows under fixed weights.

    Inputs that are NOTHING have no value, so they count neither in a class's
    share nor in the sum over all classes.
    """

    def __init__(self, w: dict[str, np.ndarray], odds: np.ndarray):
        self.query, self.key, self.value = w["query"], w["key"], _positive(w["value"])
        self.value[NOTHING] = 0
        self.out = np.ascontiguousarray(_positive(w["out"]).T)
        self.every = odds @ self.out
        self.near = _positive(w["near"])[np.maximum(_BACK, 0)] * _SEEN

    def __call__(self, seen: np.ndarray, now: np.ndarray, goal: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries, keys, values and weights by window; by token what was read,
        the rows of its class and of all classes, and the products with both."""
        query, key, value = self.query.take(seen[:, STEP:], axis=0), self.key.take(seen, axis=0), self.value.take(seen, axis=0)
        weight = query @ _turned(key)
        np.clip(weight, -20, 20, out=weight)
        np.exp(weight, out=weight)
        weight *= self.near
        read = (weight @ value).reshape(-1, WIDTH)
        own, every = self.out.take(goal, axis=0), self.every.take(now, axis=0)
        ones = np.ones(WIDTH, read.dtype)
        return query, key, value, weight, read, own, every, (read * own) @ ones, (read * every) @ ones


class Scorer:
    """Log probabilities under fixed weights."""

    def __init__(self, weights: dict[str, np.ndarray], follow: np.ndarray):
        self.follow, self.read = follow, _Reader(weights, np.exp(follow))

    def __call__(self, seen: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of ``target``, the class after each predicting input."""
        now, goal = seen[:, STEP:].ravel(), target.ravel()
        share, total = self.read(seen, now, goal)[-2:]
        return (self.follow[now, goal] + np.log(share / total)).reshape(target.shape)


def _by_class(of: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of every input class."""
    order = np.argsort(of.astype(np.uint16), kind="stable")
    of = of[order]
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    out = np.zeros((CLASSES + 2, rows.shape[1]), rows.dtype)
    out[of[first]] = np.add.reduceat(rows.take(order, axis=0), first, axis=0)
    return out


def gradients(w: dict[str, np.ndarray], follow: np.ndarray, seen: np.ndarray, target: np.ndarray, odds: np.ndarray | None = None) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss over the predicted tokens, and its gradient by weight.
    Inputs that are NOTHING predict nothing.  ``odds`` is ``exp(follow)``, if known."""
    odds = np.exp(follow) if odds is None else odds
    now, goal = seen[:, STEP:].ravel(), target.ravel()
    live = (now != NOTHING).astype(follow.dtype)
    live /= live.sum()
    reader = _Reader(w, odds)
    query, key, value, weight, read, own, every, share, total = reader(seen, now, goal)
    loss = -float(((follow[now, goal] + np.log(share / total)) * live).sum())
    up, down = (live / share)[:, None], (live / total)[:, None]
    d_read = (every * down - own * up).reshape(len(seen), STEP, WIDTH)
    d_score = d_read @ _turned(value)
    d_score *= weight
    near = np.bincount(np.maximum(_BACK, 0).ravel(), weights=d_score.sum(0).ravel(), minlength=2 * STEP)
    by_now = _by_class(now, np.concatenate([(d_score @ key).reshape(-1, WIDTH), read * down], axis=1))
    by_seen = _by_class(seen.ravel(), np.concatenate([d_score.transpose(0, 2, 1) @ query, weight.transpose(0, 2, 1) @ d_read], axis=2).reshape(-1, 2 * WIDTH))
    d_out = odds.T @ by_now[:, WIDTH:] - _by_class(goal, read * up)[:CLASSES]
    return loss, {
        "query": by_now[:, :WIDTH],
        "key": by_seen[:, :WIDTH],
        "value": by_seen[:, WIDTH:] * reader.value,
        "near": near.astype(follow.dtype),
        "out": (d_out * reader.out).T,
    }


def train(w: dict[str, np.ndarray], follow: np.ndarray, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float) -> tuple[dict[str, np.ndarray], int]:
    """Adam over batches of (seen, target): the new weights and the windows used."""
    w = {k: x.copy() for k, x in w.items()}
    mean = {k: np.zeros_like(x) for k, x in w.items()}
    square = {k: np.zeros_like(x) for k, x in w.items()}
    odds = np.exp(follow)
    used = step = 0
    for seen, target in batches:
        step += 1
        used += len(seen)
        for k, g in gradients(w, follow, seen, target, odds)[1].items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return w, used
