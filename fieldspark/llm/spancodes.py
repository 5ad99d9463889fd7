"""Token ids of long texts through their distinct spans.

Most tokenizers never merge across certain boundaries, such as the start of a
run of white space.  Between such boundaries a span always gets the same ids,
so each distinct span is encoded once per worker and the ids of whole texts are
gathered from there.  In natural text that saves most of the encoder's work.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from fieldspark.llm.textarrays import SPACE, span_hashes


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def whitespace_cuts(raw: np.ndarray) -> np.ndarray:
    """Where white space follows a character that is certainly not white space.

    Characters whose first byte is C2, E1, E2 or E3 may be Unicode white
    space, so no cut follows them.
    """
    cut = np.zeros(len(raw), bool)
    if len(raw) < 2:
        return cut
    solid = ~SPACE[raw] & (raw < 0x80)
    two = (raw >= 0x80) & (raw < 0xC0)
    two[1:] &= (raw[:-1] >= 0xC3) & (raw[:-1] < 0xE0)
    two[0] = False
    cut[1:] = SPACE[raw[1:]] & (solid | two)[:-1]
    return cut


class SpanCodes:
    """Ids of distinct spans, kept between batches up to a bound.

    ``encode`` maps a list of span bytes to their ids, one integer array or
    list each.  A store of more than ``max_ids`` ids and spans starts afresh before
    it learns new ones; it always holds every span of the present texts.
    """

    def __init__(self, encode: Callable[[list[bytes]], list], dtype=np.int32, max_ids: int = 4_000_000):
        self.encode, self.dtype, self.max_ids = encode, dtype, max_ids
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _learn(self, raw: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = raw.tobytes()
        found = self.encode([data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        fresh = np.concatenate([np.asarray(x, self.dtype) for x in found]) if len(found) else self.ids[:0]
        begin = np.cumsum(lengths) - lengths + len(self.ids)
        self.ids = np.concatenate([self.ids, fresh])
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys = np.concatenate([self.keys, keys])[order]
        self.starts = np.concatenate([self.starts, begin])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        held = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        held[inside] = self.keys[at[inside]] == keys[inside]
        return at, held

    def __call__(self, raw: np.ndarray, offs: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text and their n + 1 offsets.  ``cuts`` marks the bytes
        at which a new span starts; every text starts one as well."""
        cuts = cuts.copy()
        cuts[offs[:-1][offs[:-1] < len(raw)]] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(raw)) if len(starts) else starts
        owner = np.searchsorted(offs, starts, side="right") - 1
        which, keys = pd.factorize(span_hashes(raw, starts, ends))
        first = np.empty(len(keys), np.int64)
        first[which] = np.arange(len(which))
        at, held = self._find(keys)
        if not held.all():
            if len(self.ids) + len(self.keys) > self.max_ids:
                self.clear()
                held[:] = False
            new = first[~held]
            self._learn(raw, keys[~held], starts[new], ends[new])
            at, _ = self._find(keys)
        lengths = self.lengths[at][which]
        ids = gather(self.ids, self.starts[at][which], lengths)
        return ids, np.concatenate([[0], np.cumsum(np.bincount(owner, weights=lengths, minlength=len(offs) - 1).astype(np.int64))])
