"""Bit packing, random access, and agreement with whole-text encoding."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from fieldspark.llm.tables import materialize, tokenizer_file
from fieldspark.llm.tokenfiles import BLOCK, TokenFile, TokenFileWriter, bits_for, pack, read_token_files, unpack, write_token_files


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_pack_and_unpack(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1003, dtype=np.uint64).astype(np.uint32)
    assert (unpack(pack(ids, bits), bits, len(ids)) == ids).all()


def test_bits():
    assert [bits_for(n) for n in (1, 2, 3, 50_257, 65_536, 65_537)] == [1, 1, 2, 16, 16, 17]


def test_random_access_across_blocks():
    ids = np.random.default_rng(1).integers(0, 9000, 3 * BLOCK + 77).astype(np.uint32)
    sink = pa.BufferOutputStream()
    held = []

    class Keep:
        write = staticmethod(sink.write)

        def close(self):
            held.append(sink.getvalue())

    writer = TokenFileWriter(Keep(), 14)
    cut = np.array([0, 5, 5, BLOCK + 9, len(ids)])
    writer.append(np.array([4, 5]), ids[: cut[2]], cut[:3])
    writer.append(np.array([7, 9]), ids[cut[2] :], cut[2:] - cut[2])
    writer.close()
    file = TokenFile(pa.BufferReader(held[0]))
    assert list(file.docs) == [4, 5, 7, 9] and (file.starts == cut).all()
    for a, b in [(0, len(ids)), (5, 5), (BLOCK - 1, BLOCK + 1), (2 * BLOCK, 3 * BLOCK + 1)]:
        assert (file.ids(a, b) == ids[a:b]).all()


def test_files_hold_the_ids_of_whole_texts(spark, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    # Made up for the test: Unicode white space, special-token text, long runs.
    texts = [None, "", " ", "a  b\n\n c", "x   y", "é è   z", "<|endoftext|> it's 12 o'clock", "   lead", "trail   ", "w " * 4000, "日本 語"]
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)][::-1], "doc_id long, text string").repartition(3)
    files = materialize(write_token_files(docs, str(tmp_path), path, 50_257), "test-tokens")
    rows = read_token_files(files).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = materialize(write_token_files(docs, str(tmp_path), tokenizer_file("byte_bpe_50k.json"), 50_257), "test-tokens")
    assert read_token_files(files).count() == 0
