"""Token ids as bit-packed files with random access.

Texts are encoded with a byte-level BPE vocabulary, get an end id each, and go
to files in ascending id order.  A file holds blocks of ids, every id in the
fewest bits that the vocabulary needs, and a footer:

    blocks    BLOCK ids each (the last may be shorter), padded to whole bytes
    documents int64 ids, then n + 1 uint64 starts in the file's ids
    offsets   one uint64 byte offset per block, and the end of the last
    trailer   four uint64: documents, ids, bits per id, blocks

The block offsets let a reader unpack any range of ids with a few vectorised
operations, without touching the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldspark.llm.files import create, open_input
from fieldspark.llm.spancodes import SpanCodes, whitespace_cuts
from fieldspark.llm.tables import materialize, read, tokenizer_file
from fieldspark.llm.textarrays import flat, pieces
from fieldspark.session import scratch_path

BLOCK = 1 << 16
#: Stands for a null document id in a file.
NO_ID = -(2**63)


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``bits`` bits per id, most significant first, padded to whole bytes."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    planes = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(planes[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype(np.uint32)
    planes = np.zeros((count, 32), np.uint8)
    planes[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(planes, axis=1).view(">u4").ravel().astype(np.uint32)


class TokenFileWriter:
    """Appends documents to a stream; only one open block stays in memory."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.open = np.zeros(0, np.uint32)
        self.docs: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.offsets = [0]
        self.n_ids = 0

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.stream.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def append(self, doc_ids: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> None:
        """Documents with their ids at ``ids[starts[i] : starts[i + 1]]``."""
        self.docs.append(doc_ids)
        self.lengths.append(np.diff(starts))
        self.n_ids += len(ids)
        ids = np.concatenate([self.open, ids.astype(np.uint32)])
        whole = len(ids) // BLOCK * BLOCK
        for k in range(0, whole, BLOCK):
            self._block(ids[k : k + BLOCK])
        self.open = ids[whole:]

    def close(self) -> None:
        if len(self.open):
            self._block(self.open)
        docs = np.concatenate([*self.docs, np.zeros(0, np.int64)]).astype("<i8")
        starts = np.concatenate([[0], np.cumsum(np.concatenate([*self.lengths, np.zeros(0, np.int64)]))])
        self.stream.write(docs.tobytes())
        self.stream.write(starts.astype("<u8").tobytes())
        self.stream.write(np.array(self.offsets, "<u8").tobytes())
        self.stream.write(np.array([len(docs), self.n_ids, self.bits, len(self.offsets) - 1], "<u8").tobytes())
        self.stream.close()


class TokenFile:
    """Random access to a token file: ``ids(a, b)`` reads only their blocks."""

    def __init__(self, source):
        self.source, size = source, source.size()
        n_docs, self.n_ids, self.bits, n_blocks = (int(x) for x in np.frombuffer(source.read_at(32, size - 32), "<u8"))
        foot = 8 * (n_docs + n_docs + 1 + n_blocks + 1)
        table = source.read_at(foot, size - 32 - foot)
        self.docs = np.frombuffer(table, "<i8", n_docs)
        self.starts = np.frombuffer(table, "<u8", n_docs + 1, 8 * n_docs).astype(np.int64)
        self.offsets = np.frombuffer(table, "<u8", n_blocks + 1, 8 * (2 * n_docs + 1)).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        data = self.source.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        parts = [
            unpack(data[self.offsets[k] - self.offsets[first] : self.offsets[k + 1] - self.offsets[first]], self.bits, min(BLOCK, self.n_ids - k * BLOCK))
            for k in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * BLOCK : end - first * BLOCK]


_encoders: dict[str, SpanCodes] = {}


def byte_level_encoder(path: str) -> SpanCodes:
    """The span encoder of a byte-level BPE file, one per worker process."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        def encode(spans: list[bytes]) -> list[list[int]]:
            return [x.ids for x in tokenizer.encode_batch_fast([s.decode() for s in spans], add_special_tokens=False)]

        _encoders[path] = SpanCodes(encode, np.uint32)
    return _encoders[path]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, vocabulary: int, end_id: int = 0) -> DataFrame:
    """Encode (doc_id, text) into files below ``folder``; one row per file.

    Documents come in ascending id order, within files and from file to file
    (``part``).  A null text counts as empty and still gets its end id; a null
    id sorts first.  Texts that look like special tokens are ordinary text.
    """
    bits = bits_for(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = byte_level_encoder(tokenizer), None
        for batch in batches:
            for part in pieces(batch, "text"):
                if writer is None:
                    number = TaskContext.get().partitionId()
                    uri, stream = create(folder, f"tokens-{number:05d}", ".bin")
                    writer = TokenFileWriter(stream, bits)
                raw, offs = flat(part.column(1))
                ids, starts = encoder(raw, offs, whitespace_cuts(raw))
                writer.append(
                    part.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False),
                    np.insert(ids, starts[1:], end_id),
                    starts + np.arange(len(starts)),
                )
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [number], "file": [uri], "n_ids": [writer.n_ids]})

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(run, "part long, file string, n_ids long")
    )


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    # One row per file: the running total over them is a small window.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("before", F.coalesce(before, F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with open_input(uri) as source:
                    file = TokenFile(source)
                    step = 1024
                    for k in range(0, len(file.docs), step):
                        at = file.starts[k : k + step + 1]
                        data = file.ids(at[0], at[-1]).astype("<u4")
                        sums = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1] - at[0], at[1:] - at[0], strict=True)]
                        doc = file.docs[k : k + step]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc, mask=doc == NO_ID), pa.array(at[:-1] + offset), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    return (
        files.select("file", "before").repartition(max(files.count(), 1), "file")
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token files and describe what they hold."""
    folder = scratch_path(spark, "token-files")
    files = write_token_files(read(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), 50_257)
    return read_token_files(materialize(files, "token-manifest"))
