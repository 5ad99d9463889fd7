"""Ids gathered from the store of spans."""

import numpy as np

from fieldspark.llm.spancodes import SpanCodes, whitespace_cuts


def test_texts_larger_than_the_store():
    codes = SpanCodes(lambda spans: [list(s) for s in spans], max_ids=5)
    for text in (b"aa bb cc", b"aa dd ee ff gg bb", b"hh aa ii", b"aa"):
        raw = np.frombuffer(text, np.uint8)
        ids, offsets = codes(raw, np.array([0, len(raw)]), whitespace_cuts(raw))
        assert bytes(ids.tolist()) == text
        assert offsets.tolist() == [0, len(text)]
