"""Streaming segmentation against plain merging and the vocabulary's library, and exact round trips."""

import numpy as np

from fieldspark.llm.pieces import SPACE_MARK, Vocabulary, decode_documents, encode_documents, round_trip, segment
from fieldspark.llm.tables import tokenizer_file

#: Texts made up for the test: white space of all kinds, byte pieces, literal marks.
ODD = [None, "", " ", "a", "  two  spaces ", "line\nbreak\tand tab", "mark ▁ itself", "日本語 🙂 é", "x" * 5000, "ab " * 3000]


def test_streaming_equals_merging_the_whole_text():
    rng = np.random.default_rng(3)
    letters = "abc"
    for _ in range(30):
        found = list(letters)
        for _ in range(25):
            piece = "".join(rng.choice(found, 2))
            if piece not in found and len(piece) < 9:
                found.append(piece)
        vocabulary = Vocabulary({p: (i, -float(i)) for i, p in enumerate(found)}, list(range(1000, 1256)), 1256)
        for n in (0, 1, 2, 5, 40, 400):
            text = "".join(rng.choice(list(letters), n)) if n != 40 else "a" * n
            assert [found[i] for i in segment(text, vocabulary)] == vocabulary.merged(text)


def test_ids_are_those_of_the_vocabularys_library(spark, data_root):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD) if "▁" not in (t or "")], docs.schema)
    texts = {r.doc_id: r.text or "" for r in docs.union(odd).collect()}
    got = {r.doc_id: r.ids for r in encode_documents(docs.union(odd), model).collect()}
    want = SentencePieceProcessor(model_file=model).encode(list(texts.values()))
    assert got == dict(zip(texts, want))


def test_round_trip_of_odd_texts(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows = {r.doc_id: r for r in round_trip(docs, model).collect()}
    assert len(rows) == len(ODD) and all(r.exact for r in rows.values())
    assert rows[0].n_pieces == rows[1].n_pieces == 0
    back = {r.doc_id: r.text for r in decode_documents(encode_documents(docs, model), model).collect()}
    assert back == {i: t or "" for i, t in enumerate(ODD)}


def test_spaces_start_pieces_in_the_public_vocabulary():
    vocabulary = Vocabulary.load(tokenizer_file("piece_bpe_32k.model"))
    assert vocabulary.splits_at_spaces and SPACE_MARK in vocabulary.scores


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert round_trip(docs, tokenizer_file("piece_bpe_32k.model")).count() == 0
