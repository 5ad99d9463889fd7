"""Held-out accuracy on the small tables, and odd texts."""

import os

from fieldspark.llm.language import fit, identify, predict
from fieldspark.llm.tables import read


def test_held_out_accuracy(spark, data_root):
    docs = read(spark, os.path.join(data_root, "sf0.01"), "documents")
    rows = identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 100


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 !?", "en"), (4, "ab", None), (5, "日本 語", None), (None, "the of", None)], "doc_id long, text string, lang string")
    profiles = fit(spark.createDataFrame([("the of and the", "en"), ("der die und", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    assert list(profiles) == ["de", "en"]
    rows = {r.doc_id: r for r in predict(docs, profiles).collect()}
    assert [rows[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and rows[None].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in predict(docs, {}).collect()} == {"und"}
    assert identify(docs.limit(0)).count() == 0
