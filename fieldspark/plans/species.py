"""Species review: parse per-image prediction files, keep confident
image-species pairs and lay them out for an annotator.

Parsing is ``from_json`` into a string map, so every file is one row and the
work spreads over the scan's partitions; no Python worker is involved.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables

DEFAULT_THRESHOLD = 0.7
DEFAULT_BASE_URL = "https://review.fieldphotos.invalid/inbox"

# A JSON number, or text that reads as one (surrounding spaces allowed).
NUMBER_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def image_name(file_name: Column) -> Column:
    """File name without its final ``.json``."""
    return F.regexp_replace(file_name, r"\.json$", "")


def json_object(body: Column) -> Column:
    """The members of a JSON object as text; NULL for anything else.

    The parser stops after a complete value and ignores what follows, so the body is
    read as the first of two array elements.  Only if the second is the mark behind it,
    a hash of the body, did the body end where its object ended.
    """
    mark = F.xxhash64(body).cast("string")
    wrapped = F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"end":"'), mark, F.lit('"}]')),
        "array<map<string,string>>",
        {"allowSingleQuotes": "false"},
    )
    return F.when((F.size(wrapped) == 2) & (wrapped[1]["end"] == mark), wrapped[0])


def parse_predictions(body: Column) -> Column:
    """``map<string,double>`` of a JSON object body; NULL when the body is
    not a JSON object.

    Values that are numbers or numeric text become doubles; other values,
    including null, are dropped.  A key repeated in the object keeps its
    last value.
    """
    raw = json_object(body)
    entries = F.map_entries(raw)
    last_of_key = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]),
    )
    numeric = F.filter(last_of_key, lambda e: e["value"].rlike(NUMBER_TEXT))
    typed = F.transform(
        numeric, lambda e: F.struct(e["key"].alias("key"), F.trim(e["value"]).cast("double").alias("value"))
    )
    return F.when(raw.isNotNull(), F.map_from_entries(typed))


def ingest_predictions(species_predictions: DataFrame) -> DataFrame:
    """One typed prediction map per distinct prediction file."""
    files = species_predictions.dropDuplicates(["file_name"])
    parsed = files.select("file_name", parse_predictions(F.col("body")).alias("_m"))
    return parsed.select(
        "file_name",
        image_name(F.col("file_name")).alias("image_name"),
        F.col("_m").isNotNull().alias("parsed"),
        F.coalesce(F.col("_m"), F.create_map().cast("map<string,double>")).alias("predictions"),
        F.size(F.coalesce(F.col("_m"), F.create_map().cast("map<string,double>"))).alias("species_count"),
    )


def quarantined_predictions(species_predictions: DataFrame) -> DataFrame:
    """Prediction files whose body is not a JSON object."""
    files = species_predictions.dropDuplicates(["file_name"])
    return files.where(json_object(F.col("body")).isNull())


def review_name(image: Column, species: Column) -> Column:
    """``a.jpg`` and species ``s`` give ``a_s.jpg``; no extension gives ``a_s``."""
    has_ext = image.rlike(r"\.[^.]*$")
    base = F.regexp_extract(image, r"^(.*)\.[^.]*$", 1)
    ext = F.regexp_extract(image, r"(\.[^.]*)$", 1)
    return F.when(has_ext, F.concat(base, F.lit("_"), species, ext)).otherwise(
        F.concat(image, F.lit("_"), species)
    )


def confident_predictions(
    ingested: DataFrame, threshold: float = DEFAULT_THRESHOLD, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Every image-species pair strictly above ``threshold``."""
    passing = ingested.select(
        "file_name", "image_name", F.explode(F.map_filter("predictions", lambda k, v: v > threshold))
    ).withColumnRenamed("key", "species").withColumnRenamed("value", "probability")
    return passing.select(
        "file_name",
        "species",
        "probability",
        "image_name",
        F.concat(F.lit(base_url + "/"), F.col("image_name")).alias("image_url"),
        review_name(F.col("image_name"), F.col("species")).alias("review_name"),
    )


def review_counts(species_predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    ing = ingest_predictions(species_predictions)
    return ing.agg(
        F.count("*").alias("files"),
        F.count(F.when(F.col("parsed"), 1)).alias("parsed_files"),
        F.sum(F.size(F.map_filter("predictions", lambda k, v: v > threshold))).cast("long").alias("passing_pairs"),
    ).select("files", "parsed_files", F.coalesce("passing_pairs", F.lit(0)).alias("passing_pairs"))


class ReviewResult(NamedTuple):
    pairs: DataFrame
    manifest: DataFrame
    counts: DataFrame


def species_review(
    species_predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD, base_url: str = DEFAULT_BASE_URL
) -> ReviewResult:
    """Confident pairs, the labelling manifest (one ``source-ref`` per image
    URL) and the file and pair counts."""
    pairs = confident_predictions(ingest_predictions(species_predictions), threshold, base_url)
    manifest = pairs.select(F.col("image_url").alias("source-ref")).distinct()
    return ReviewResult(pairs, manifest, review_counts(species_predictions, threshold))


def write_review(result: ReviewResult, pairs_path: str, manifest_path: str) -> None:
    """Write the confident pairs as a table and the manifest as JSON lines."""
    result.pairs.write.mode("overwrite").parquet(pairs_path)
    result.manifest.write.mode("overwrite").json(manifest_path)


# ---------------------------------------------------------------- species ids


def species_ids(tree_species: DataFrame) -> DataFrame:
    """Names, in lower case and without outer spaces, and the lowest id of each."""
    return tree_species.groupBy(F.lower(F.trim("name")).alias("_name")).agg(F.min("id").alias("species_id"))


def write_back_species(
    species_predictions: DataFrame, trees: DataFrame, tree_species: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The likeliest known species of every capture whose image has a prediction above
    ``threshold``, beside the species on record, which stays.

    Files are reduced to one species each before they meet the captures.  Of equally
    likely species the one with the lowest id counts.
    """
    likely = (
        ingest_predictions(species_predictions)
        .select("image_name", F.explode("predictions").alias("_key", "probability"))
        .where(F.col("probability") > threshold)
        .withColumn("_name", F.lower(F.trim("_key")))
        .join(species_ids(tree_species), "_name")
    )
    best = F.max(F.struct("probability", (-F.col("species_id")).alias("_rank"))).alias("_best")
    images = likely.groupBy("image_name").agg(best)
    captures = trees.select(
        F.col("id").alias("tree_id"), "species_id", F.substring_index("image_url", "/", -1).alias("image_name")
    )
    return captures.join(images, "image_name").select(
        "tree_id",
        (-F.col("_best._rank")).alias("predicted_species_id"),
        F.col("_best.probability").alias("probability"),
        F.col("species_id").alias("current_species_id"),
    )


# ---------------------------------------------------------------- runners


def run_ingest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ingest_predictions(Tables(spark, root).species_predictions)


def run_review_counts(spark: SparkSession, root: str) -> DataFrame:
    return review_counts(Tables(spark, root).species_predictions)


def run_species_review(spark: SparkSession, root: str) -> DataFrame:
    return species_review(Tables(spark, root).species_predictions).pairs


def run_write_back_species(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return write_back_species(t.species_predictions, t.trees, t.tree_species)


# ---------------------------------------------------------------- files


def read_prediction_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """One row per prediction file below ``folder``: ``(file_name, body)``.

    Each file is read whole as one text value; the file name comes from the
    file metadata, so no driver-side listing is needed.
    """
    return (
        spark.read.option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    )


def read_images(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Image files below ``folder`` as ``(image_url, image_name, content)``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("path").alias("image_url"),
            F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("image_name"),
            "content",
        )
    )


def scored_as_ingested(scored: DataFrame) -> DataFrame:
    """Scores shaped like ``ingest_predictions`` rows, so the review steps
    apply to fresh inference as to prediction files."""
    name = F.regexp_extract(F.col("image_url"), r"([^/]+)$", 1)
    preds = F.coalesce(F.col("probabilities"), F.create_map().cast("map<string,double>"))
    return scored.select(
        F.concat(name, F.lit(".json")).alias("file_name"),
        name.alias("image_name"),
        F.col("probabilities").isNotNull().alias("parsed"),
        preds.alias("predictions"),
        F.size(preds).alias("species_count"),
    )
