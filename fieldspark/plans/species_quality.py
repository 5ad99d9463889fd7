"""Precision and recall of species predictions on captures of known species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..sources.tables import Tables
from .species import ingest_predictions, species_ids

THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)


def best_species(species_predictions: DataFrame, names: DataFrame) -> DataFrame:
    """``(image_name, predicted, probability)``: the likeliest known species of every
    readable prediction file, the lowest id of equally likely ones; NULL if the file
    names no known species."""
    pairs = (
        ingest_predictions(species_predictions).where("parsed")
        .select("image_name", F.explode_outer("predictions").alias("_key", "probability"))
        .join(broadcast_if_small(names), F.lower(F.trim("_key")) == F.col("_name"), "left")
    )
    best = F.max(F.when(F.col("species_id").isNotNull(), F.struct("probability", (-F.col("species_id")).alias("_rank"))))
    return pairs.groupBy("image_name").agg(best.alias("_best")).select(
        "image_name", (-F.col("_best._rank")).alias("predicted"), F.col("_best.probability").alias("probability")
    )


def species_model_quality(
    species_predictions: DataFrame, trees: DataFrame, tree_species: DataFrame, thresholds: tuple[float, ...] = THRESHOLDS
) -> DataFrame:
    """Correct, wrong and missed captures per threshold and species, with precision
    and recall.

    A prediction is accepted if its probability is strictly above the threshold.
    ``correct`` and ``wrong`` count captures accepted as the species, ``missed`` those
    of the species that were not.  Species whose names differ only in case and outer
    spaces are one, under the lowest id.

    Captures are counted by image and species before they meet the predictions, so an
    image that many captures share is one row there.
    """
    names = species_ids(tree_species.where("name is not null"))
    known = tree_species.select(F.col("id").alias("_recorded"), F.lower(F.trim("name")).alias("_name")).join(names, "_name")
    recorded = trees.select(F.col("species_id").alias("_recorded"), F.substring_index("image_url", "/", -1).alias("image_name"))
    truth = (
        recorded.join(broadcast_if_small(known.select("_recorded", F.col("species_id").alias("actual"))), "_recorded")
        .groupBy("image_name", "actual").agg(F.count("*").alias("n"))
    )
    steps = sorted(thresholds)
    passed = sum((F.coalesce(F.col("probability") > t, F.lit(False)).cast("int") for t in steps), F.lit(0))
    judged = (
        truth.join(best_species(species_predictions, names), "image_name")
        .groupBy("actual", "predicted", passed.alias("passed")).agg(F.sum("n").alias("n"))
    )
    levels = F.posexplode(F.array(*[F.lit(float(t)) for t in steps])).alias("_step", "threshold")
    accepted = F.col("_step") < F.col("passed")
    right = accepted & (F.col("actual") == F.col("predicted"))

    def tally(species: str, correct, wrong, missed):
        return F.struct(F.col(species).alias("species_id"), *[
            F.when(c, F.col("n")).otherwise(0).alias(name) for name, c in (("correct", correct), ("wrong", wrong), ("missed", missed))
        ])

    no = F.lit(False)
    sides = F.array(tally("actual", right, no, ~right), tally("predicted", no, accepted & ~right, no))
    counts = (
        judged.select("*", levels).select("threshold", F.inline(sides))
        .groupBy("threshold", "species_id").agg(*[F.sum(c).alias(c) for c in ("correct", "wrong", "missed")])
        .where("correct + wrong + missed > 0")
    )
    return counts.withColumns({
        "precision": F.try_divide("correct", F.col("correct") + F.col("wrong")),
        "recall": F.try_divide("correct", F.col("correct") + F.col("missed")),
    })


def run_species_model_quality(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return species_model_quality(t.species_predictions, t.trees, t.tree_species)
