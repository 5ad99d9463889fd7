"""The corpus pipeline end to end on the smallest tables."""

import os

import corpus_pipeline
from fieldspark.llm.tables import read


def test_stages_keep_columns_and_only_lose_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = read(spark, root, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).toPandas(), docs.schema)
        assert 0 < docs.count() <= before
        before = docs.count()
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert ids.columns == ["doc_id", "ids"] and ids.count() == before
