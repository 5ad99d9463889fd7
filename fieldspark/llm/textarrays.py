"""Vectorised word and shingle hashing over Arrow string columns.

Text arrives in Arrow batches; these helpers work on the flat UTF-8 buffer of
many documents at once, so the cost per byte is a few NumPy operations and no
Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII letters in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that separate words: space and the controls 0x09 to 0x0D.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** (0 .. n-1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, 1 << 16)
        table = np.full(size, np.uint64(base), dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offs = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offs[0] : offs[-1]], offs - offs[0]


def pieces(batch: pa.RecordBatch | pa.Table, column: str, max_bytes: int = 4 << 20, max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``max_rows`` rows with about
    ``max_bytes`` of text each, so that memory stays bounded; one longer text
    makes a run of its own."""
    n = batch.num_rows
    if n == 0:
        return
    offs = flat(batch.column(batch.schema.get_field_index(column)))[1]
    start = 0
    while start < n:
        end = int(np.searchsorted(offs, offs[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), start + max_rows, n)
        yield batch.slice(start, end - start)
        start = end


def words(raw: np.ndarray, offs: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every word; a word never crosses documents.

    ``space`` tells for each byte whether it separates words."""
    if len(raw) == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    solid = ~space[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    cuts = offs[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offs, starts, side="right") - 1


class SpanHasher:
    """64-bit hashes of byte spans, equal for equal bytes wherever they lie."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[raw] * _power_table(_BASE, len(raw)), out=self.sums[1:])
        self.shift = _power_table(_BASE_INVERSE, len(raw) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position on."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.shift[: max(len(self.sums) - length, 0)])


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each byte span."""
    return SpanHasher(raw)(starts, ends)


def word_hashes(raw: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every word, ASCII letters in lower case."""
    low = LOWER[raw]
    starts, ends, docs = words(low, offs)
    return span_hashes(low, starts, ends), docs


def distinct_per_document(values: np.ndarray, docs: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every document, ascending, with n + 1 offsets.

    A single sort serves all documents: the document number takes the leading
    12 bits and the hash the other 52, so at most 4,096 documents may come at
    once (``pieces`` cuts batches accordingly).
    """
    keys = (docs.astype(np.uint64) << np.uint64(52)) | (values >> np.uint64(12))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    owner = (keys >> np.uint64(52)).astype(np.int64)
    return keys & np.uint64((1 << 52) - 1), np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_docs))])


def shingle_sets(raw: np.ndarray, offs: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of every document, as 52-bit hashes.

    Returns the hashes, ascending within each document, and the n + 1 offsets
    of the documents in them.  A document with fewer than ``size`` words has
    its whole word sequence as its one shingle; one without words has none.
    """
    hashes, docs = word_hashes(raw, offs)
    n_docs = len(offs) - 1
    counts = np.bincount(docs, minlength=n_docs)
    begins = np.cumsum(counts) - counts
    left = counts[docs] - (np.arange(len(hashes)) - begins[docs])
    out = hashes.copy()
    for k in range(1, size):
        n = len(hashes) - k
        if n > 0:
            out[:n] = np.where(left[:n] > k, out[:n] * np.uint64(_BASE) + hashes[k:], out[:n])
    keep = (left >= size) | ((counts[docs] < size) & (left == counts[docs]))
    return distinct_per_document(mix(out[keep]), docs[keep], n_docs)
