"""From raw documents to token ids, in five stages.

Each stage takes all documents that its predecessor kept and returns a
DataFrame; ``run`` writes every result as Parquet below the shared checkpoint
folder and starts the next stage from there, so a lost executor never costs more
than one stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm import decontamination, jaccard, pieces, quality, repeats
from fieldspark.llm.tables import materialize, read, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = quality.score_documents(docs, read(spark, root, "labels"))
    return docs.join(scores.where("predicted = 0"), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = jaccard.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier part, already has."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    left = repeats.deduplicated(docs, keep=others).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    found = decontamination.contaminated(docs, read(spark, root, "benchmark"))
    return docs.join(found, "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of every document: doc_id, ids."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_documents),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
