"""Similar sets by dual traversal of a signature tree.

Every set has a bitmap of its tokens.  A node of the tree holds the OR of the
bitmaps below it and the range of set sizes there.  Two nodes can only hold a
similar pair if the sizes allow it and the common bits leave room for enough
common tokens, so whole pairs of nodes drop out at once.  What is left at the
leaves is decided on the tokens themselves.
"""

from __future__ import annotations

import numpy as np

from fieldspark.llm.spancodes import gather

BITS = 2048
FANOUT = 8
#: Node pairs that are opened at a time.
STEP = 1024


class SignatureTree:
    """Levels of nodes over sets; level 0 is the sets themselves.

    ``sizes`` may exceed the number of tokens given: tokens that no other set
    holds can be left out, as they are never common.
    """

    def __init__(self, sizes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        owner = np.repeat(np.arange(len(sizes)), lengths)
        spread = np.zeros((len(sizes), BITS), bool)
        spread[owner, (tokens % np.uint64(BITS)).astype(np.int64)] = True
        bits = np.packbits(spread, axis=1).view(np.uint64)
        # Tokens beyond the first of each bit may be common without a common bit of their own.
        slack = lengths - np.bitwise_count(bits).sum(1, dtype=np.int64)
        self.levels = [(bits, slack, sizes, sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            bits, slack, low, high = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append(
                (np.bitwise_or.reduceat(bits, at), np.maximum.reduceat(slack, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at))
            )

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether nodes a and b may hold sets with that Jaccard similarity.

        With I common of |x| + |y| - I distinct tokens, the similarity is at
        least p percent when (100 + p) * I >= p * (|x| + |y|).
        """
        bits, slack, low, high = self.levels[level]
        need = percent * (low[a] + low[b])
        fits = (100 + percent) * np.minimum(high[a], high[b]) >= need
        at = np.flatnonzero(fits)
        common = np.bitwise_count(bits[a[at]] & bits[b[at]]).sum(1, dtype=np.int64)
        fits[at] = (100 + percent) * (common + np.minimum(slack[a[at]], slack[b[at]])) >= need[at]
        return fits


def similar_components(sizes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray, percent: int = 75) -> np.ndarray:
    """The component of every set: the first set that a chain of links reaches.

    Two sets link when ``100 * intersection >= percent * union``.  Pairs that a
    chain already joins are not compared, so a group of many near copies costs
    about one comparison each.
    """
    n = len(sizes)
    # Similar sets mostly share their smallest tokens, so sorting by them puts
    # near copies under the same nodes.
    lengths = np.diff(offsets)
    first = np.where(lengths > 0, tokens[np.minimum(offsets[:-1], max(len(tokens) - 1, 0))] if len(tokens) else 0, 0)
    order = np.lexsort((sizes, first))
    tokens = gather(tokens, offsets[:-1][order], lengths[order])
    sizes, lengths = sizes[order], lengths[order]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    tree = SignatureTree(sizes, tokens, offsets)
    known, names = np.unique(tokens, return_inverse=True)
    label = np.arange(n)
    mark = np.zeros(len(known) + 1, bool)

    def compare(a: int, others: np.ndarray) -> None:
        own = names[offsets[a] : offsets[a + 1]]
        mark[own] = True
        hits = np.concatenate([[0], np.cumsum(mark[gather(names, offsets[others], lengths[others])])])
        ends = np.cumsum(lengths[others])
        common = hits[ends] - hits[ends - lengths[others]]
        mark[own] = False
        linked = others[(100 + percent) * common >= percent * (sizes[a] + sizes[others])]
        linked = linked[(sizes[linked] > 0) & (sizes[a] > 0)]
        if len(linked):
            joined = np.unique(np.append(label[linked], label[a]))
            label[np.isin(label, joined)] = joined[0]

    top = len(tree.levels) - 1
    a, b = np.triu_indices(len(tree.levels[top][0]))
    stack = [(top, a, b)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > STEP:
            stack.append((level, a[STEP:], b[STEP:]))
            a, b = a[:STEP], b[:STEP]
        if level:
            fits = tree.possible(level, a, b, percent)
            a, b = a[fits], b[fits]
            below = len(tree.levels[level - 1][0])
            inner = np.arange(FANOUT)
            x = (a[:, None, None] * FANOUT + inner[:, None] + 0 * inner).ravel()
            y = (b[:, None, None] * FANOUT + inner + 0 * inner[:, None]).ravel()
            keep = (x <= y) & (y < below) & (x < below)
            if len(x):
                stack.append((level - 1, x[keep], y[keep]))
            continue
        new = (a < b) & (label[a] != label[b])
        a, b = a[new], b[new]
        fits = tree.possible(0, a, b, percent)
        a, b = a[fits], b[fits]
        by = np.argsort(a, kind="stable")
        a, b = a[by], b[by]
        for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(a)) + 1):
            if len(part):
                others = b[part]
                others = others[label[others] != label[a[part[0]]]]
                if len(others):
                    compare(int(a[part[0]]), others)
    # Name each component by its first set in the given order.
    lowest = np.full(n, n)
    np.minimum.at(lowest, label, order)
    out = np.empty(n, np.int64)
    out[order] = lowest[label]
    return out
