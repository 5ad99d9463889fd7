"""SentencePiece ids by a streaming Viterbi search, and back to text.

The vocabulary belongs to byte pair encoding: starting from characters, the
neighbours whose joint piece ranks first are merged, until none are left.  The
encoder finds the outcome from left to right.  Pieces in a row are an encoding just
when merging each two neighbours alone would leave them as they are, so for every
prefix of a text exactly one last piece fits to what comes before it.  The search
keeps that piece as a back pointer, and only a window of open positions: as soon as
the back pointers of every position that a piece can still start from meet in one
boundary, the ids before it are final and leave the window.  So memory depends on
the longest piece, not on the text.

Spaces are written as U+2581 and one more is put in front of the text, as the
vocabulary expects.  A character without a piece is written as its UTF-8 byte pieces.
So is U+2581 itself, where the vocabulary's own library would write a space, so that
decoding is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.spancodes import SpanCodes, gather
from fieldspark.llm.tables import read, tokenizer_file
from fieldspark.llm.textarrays import flat, pieces

SPACE_MARK = "▁"
#: Stands for a literal U+2581 while spaces are marked; not a character of any text.
_LITERAL = "\udc81"
#: Pairs of pieces whose merging a worker remembers.
_KNOWN_PAIRS = 500_000


@dataclass
class Vocabulary:
    """Pieces with id and score, the best merges having the highest, and what decoding
    needs."""

    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    size: int
    longest: int = field(init=False)
    stems: set[str] = field(init=False)
    #: No piece holds a space mark after another character, so a space that
    #: follows a character always starts a piece.
    splits_at_spaces: bool = field(init=False)
    _fits: dict[tuple[str, str], bool] = field(init=False, default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.scores), default=1)
        self.stems = {p[:k] for p in self.scores for k in range(1, len(p) + 1)}
        self.splits_at_spaces = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in self.scores)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best piece first, then leftmost."""
        parts = list(text)
        while True:
            joints = [(-self.scores[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joints:
                return parts
            _, i = min(joints)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, piece: str, after: str) -> bool:
        """Whether the two pieces stay apart and whole when their text is merged."""
        key = after, piece
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= _KNOWN_PAIRS:
                self._fits.clear()
            known = self._fits[key] = self.merged(after + piece) == ([after, piece] if after else [piece])
        return known

    @staticmethod
    def load(path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = (i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
        return Vocabulary({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, byte_ids, size)

    def texts(self) -> list[bytes]:
        """The bytes that each id stands for; control ids stand for none."""
        out = [b""] * self.size
        for piece, (i, _) in self.scores.items():
            out[i] = piece.replace(SPACE_MARK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out


def segment(marked: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of text whose spaces are already marked."""
    scores, stems, longest, fits = vocabulary.scores, vocabulary.stems, vocabulary.longest, vocabulary.fits
    base = 0  # everything before it is committed
    last: list[str | None] = [""]  # the last piece of the text up to each position
    n = len(marked)

    def path(start: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > start:
            piece = last[end - base]
            if piece in scores:
                ids.append(scores[piece][0])
            else:
                ids.extend(vocabulary.byte_ids[b] for b in reversed((SPACE_MARK if piece == _LITERAL else piece).encode()))
            end -= len(piece)
        return ids[::-1]

    for at in range(n):
        if at + longest - base >= len(last):
            last.extend([None] * (min(n, at + longest) - base + 1 - len(last)))
        before = last[at - base]
        if marked[at] not in scores:
            last[at + 1 - base] = marked[at]
        else:
            for end in range(at + 1, min(n, at + longest) + 1):
                piece = marked[at:end]
                if piece not in stems:
                    break
                if last[end - base] is None and piece in scores and fits(piece, before):
                    last[end - base] = piece
        if (at + 1 - base) >= 4 * longest:
            # Later pieces start at at + 1 or beyond; these are all ways to get there.
            ends = {k for k in range(at + 1, min(n, at + longest) + 1) if last[k - base] is not None}
            while len(ends) > 1:
                end = max(ends)
                ends.remove(end)
                ends.add(end - len(last[end - base]))
            meet = ends.pop()
            if meet > base:
                yield from path(base, meet)
                last, base = last[meet - base :], meet
    yield from path(base, n)


_encoders: dict[str, tuple[SpanCodes, Vocabulary]] = {}


def _encoder(path: str) -> tuple[SpanCodes, Vocabulary]:
    """The span encoder of a model file, one per worker process."""
    if path not in _encoders:
        vocabulary = Vocabulary.load(path)

        def encode(spans: list[bytes]) -> list[list[int]]:
            return [
                list(segment(s.decode().replace(SPACE_MARK, _LITERAL).replace(" ", SPACE_MARK), vocabulary)) for s in spans
            ]

        _encoders[path] = SpanCodes(encode), vocabulary
    return _encoders[path]


def encode_texts(raw: np.ndarray, offs: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many texts, and the n + 1 offsets of the texts in them."""
    codes, vocabulary = _encoder(path)
    lengths = np.diff(offs)
    # Every text gets its extra leading space; an empty text stays empty.
    front = offs[:-1][lengths > 0]
    raw = np.insert(raw, front, 32)
    offs = offs + np.concatenate([[0], np.cumsum(lengths > 0)])
    cuts = np.zeros(len(raw), bool)
    if vocabulary.splits_at_spaces and len(raw):
        cuts[1:] = (raw[1:] == 32) & (raw[:-1] != 32)
    return codes(raw, offs, cuts)


def encode_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) of every whole text; a null or empty text has no ids."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                ids, starts = encode_texts(*flat(part.column(1)), model)
                rows = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), rows], ["key", "ids"])

    return (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)
    )


def decode_documents(encoded: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """(key, text) back from (key, ids); null ids give an empty text."""
    kind = encoded.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoder(model)[1].texts()
        lengths = np.fromiter(map(len, known), np.int64, len(known))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(known), np.uint8)
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                rows = part.column(1).fill_null([]) if part.column(1).null_count else part.column(1)
                ids = rows.flatten().to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))])
                places = np.concatenate([[0], np.cumsum(lengths[ids])])[ends]
                raw = gather(data, starts[ids], lengths[ids])
                full = np.diff(places) > 0
                raw = np.delete(raw, places[:-1][full])  # the extra leading space
                places = places - np.concatenate([[0], np.cumsum(full)])
                texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(places.astype(np.int32)), pa.py_buffer(raw))
                yield pa.RecordBatch.from_arrays([part.column(0), texts], ["key", "text"])

    return encoded.select(F.col(key).alias("key"), "ids").mapInArrow(run, f"key {kind}, text string").withColumnRenamed("key", key)


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_pieces, ids_hash, exact.

    ``ids_hash`` is Spark's xxhash64 of the ids; ``exact`` says whether
    decoding gave back the very same text (null counts as empty).
    """
    text = F.coalesce("text", F.lit(""))
    source = docs.select(F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("row"), "text")
    encoded = encode_documents(source, model, key="row").select(
        F.struct("row.*", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash")).alias("row"), "ids"
    )
    return decode_documents(encoded, model, key="row").select(
        "row.doc_id", "row.n_pieces", "row.ids_hash", (F.xxhash64("text") == F.col("row.text_hash")).alias("exact")
    )


def run_round_trip(spark: SparkSession, root: str) -> DataFrame:
    return round_trip(read(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
