"""Capture images for species scoring: choosing, staging and scoring them.

The selections are filters that reach the scan; only the columns they name are read.
``stage_images`` copies images to a folder for others to work on, ``score_images``
runs a species model over them on the cluster.  Both judge each image alone: a broken
one fails with a reason, and the rest go on.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ts_literal
from ..session import scratch_path
from ..sources.files import NamedFiles
from ..sources.tables import Tables

DEFAULT_TOP_LEFT = (-27.0, 0.0)
DEFAULT_BOTTOM_RIGHT = (-33.0, 6.0)
DEFAULT_START, DEFAULT_END = "2023-07-24T00:00:00Z", "2024-07-24T00:00:00Z"
DEFAULT_ORGANIZATION, DEFAULT_SINCE = 103, "2020-10-23T00:00:00Z"


def images_in_box(
    trees: DataFrame,
    top_left: tuple[float, float] = DEFAULT_TOP_LEFT,
    bottom_right: tuple[float, float] = DEFAULT_BOTTOM_RIGHT,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Image URLs of captures inside a box of (lat, lon) corners and a period.

    A capture on a bound is outside.  Captures that share a URL give a row each.
    """
    (north, west), (south, east) = top_left, bottom_right
    return trees.where(
        F.col("image_url").isNotNull()
        & (F.col("lat") > south) & (F.col("lat") < north)
        & (F.col("lon") > west) & (F.col("lon") < east)
        & (F.col("time_created") > ts_literal(start)) & (F.col("time_created") < ts_literal(end))
    ).select("image_url")


def images_for_org(trees: DataFrame, organization: int = DEFAULT_ORGANIZATION, since: str = DEFAULT_SINCE) -> DataFrame:
    """Image URLs captured for one organization, not those beneath it, at or
    after ``since``."""
    return trees.where(
        F.col("image_url").isNotNull()
        & (F.col("planting_organization_id") == organization)
        & (F.col("time_created") >= ts_literal(since))
    ).select("image_url")


# ---------------------------------------------------------------- staging

STAGED = "image_url string, staged_name string, staged boolean, size long, sha256 string, error string"


def fetch_images(urls: DataFrame, fetch: Callable[[str], bytes]) -> DataFrame:
    """``image_url`` and ``content`` as ``fetch`` returns it, NULL where it fails."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch.column("image_url").to_pylist():
                try:
                    content = fetch(url)
                except Exception:
                    content = None
                yield pa.RecordBatch.from_arrays([pa.array([url]), pa.array([content], pa.binary())], names=["image_url", "content"])

    return urls.select("image_url").mapInArrow(run, "image_url string, content binary")


def _name_collisions(images: DataFrame) -> DataFrame:
    """Names that several images could be staged under, and the image that gets each."""
    usable = images.where(F.col("content").isNotNull() & (F.col("staged_name") != ""))
    return (
        usable.groupBy("staged_name")
        .agg(F.min("image_url").alias("winner"), F.count("*").alias("rivals"))
        .where(F.col("rivals") > 1)
        .select("staged_name", "winner")
    )


def stage_images(images: DataFrame, folder: str) -> DataFrame:
    """Copy every image into ``folder`` under the last segment of its URL.

    ``images`` has ``image_url``, unique, and ``content``.  Of images with one name,
    the one with the lowest URL is staged and the others fail, whatever tasks run
    first.  Images without content or a usable name fail too.  Returns one row per
    image with the size and SHA-256 digest of the bytes written, or the error.

    The copy happens now, once; the result is a table below the checkpoint folder.
    Names in collision are few and counted first, so that Spark can send them to the
    images rather than move the images.
    """
    spark = images.sparkSession
    named = images.select("image_url", F.substring_index("image_url", "/", -1).alias("staged_name"), "content")
    path = scratch_path(spark, "stage_images")
    _name_collisions(named).write.parquet(f"{path}/collisions")
    collisions = spark.read.schema("staged_name string, winner string").parquet(f"{path}/collisions")
    reason = (
        F.when(F.col("content").isNull(), "no content")
        .when(F.coalesce(F.col("staged_name"), F.lit("")) == "", "the URL ends without a name")
        .when(F.col("winner") != F.col("image_url"), F.concat(F.lit("the name is taken by "), F.col("winner")))
    )
    decided = named.join(collisions, "staged_name", "left").withColumn("error", reason)
    files = NamedFiles(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url, name, content, error in zip(*[c.to_pylist() for c in batch.columns]):
                if error is None:
                    try:
                        files.write(name, content)
                    except (OSError, ValueError) as failure:
                        error = str(failure) or type(failure).__name__
                done = error is None
                digest = hashlib.sha256(content).hexdigest() if done else None
                rows.append((url, name, done, len(content) if done else None, digest, error))
            types = [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, names=["image_url", "staged_name", "staged", "size", "sha256", "error"])

    payload = F.when(F.col("error").isNull(), F.col("content")).alias("content")
    decided.select("image_url", "staged_name", payload, "error").mapInArrow(run, STAGED).write.parquet(f"{path}/staged")
    files.discard()
    return spark.read.schema(STAGED).parquet(f"{path}/staged")


# ---------------------------------------------------------------- scoring

#: From pictures, each an array of rows, columns and three colours, to a map of
#: species to probability for each of them.
Model = Callable[[list[np.ndarray]], list[dict[str, float]]]

_PPM_HEADER = re.compile(rb"P6\n([0-9]{1,18}) ([0-9]{1,18})\n255\n")


def decode_ppm(content: bytes | None) -> np.ndarray | None:
    """A binary PPM picture as an array (height, width, 3) of bytes; None if
    ``content`` is not exactly one such picture."""
    header = _PPM_HEADER.match(content or b"")
    if not header:
        return None
    width, height = int(header[1]), int(header[2])
    if width * height == 0 or len(content) - header.end() != 3 * width * height:
        return None
    return np.frombuffer(content, np.uint8, offset=header.end()).reshape(height, width, 3)


_loaded: dict[str, Model] = {}


def _model_of_run(run: str, load: Callable[[], Model]) -> Model:
    """The run's model; a Python worker loads it once and keeps it for later tasks."""
    if run not in _loaded:
        _loaded.clear()
        _loaded[run] = load()
    return _loaded[run]


def _score(model: Model, pictures: list[np.ndarray]) -> list[dict[str, float] | None]:
    """Scores of a batch; if the model fails, of each picture alone."""
    try:
        scores = model(pictures)
        if len(scores) == len(pictures):
            return scores
    except Exception:
        if len(pictures) == 1:
            return [None]
    return [score for picture in pictures for score in _score(model, [picture])] if len(pictures) > 1 else [None]


SCORED = "image_url string, status string, probabilities map<string,double>"


def score_images(
    images: DataFrame, load_model: Callable[[], Model], decode: Callable[[bytes | None], np.ndarray | None] = decode_ppm, batch_size: int = 64
) -> DataFrame:
    """Species probabilities of every image, rounded to four decimals.

    ``load_model`` returns the model; it runs once in each Python worker.  The model
    gets up to ``batch_size`` decoded pictures at a time.  An image has status
    ``scored``, or ``failed`` and no probabilities if it cannot be decoded or the
    model fails on it alone.
    """
    run_id = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model_of_run(run_id, load_model)
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                part = batch.slice(start, batch_size)
                pictures = [decode(content) for content in part.column("content").to_pylist()]
                readable = [i for i, picture in enumerate(pictures) if picture is not None]
                scores: list = [None] * len(pictures)
                for i, score in zip(readable, _score(model, [pictures[i] for i in readable]) if readable else []):
                    scores[i] = None if score is None else list(score.items())
                status = ["failed" if score is None else "scored" for score in scores]
                columns = [part.column("image_url"), pa.array(status), pa.array(scores, pa.map_(pa.string(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["image_url", "status", "probabilities"])

    scored = images.select("image_url", "content").mapInArrow(run, SCORED)
    return scored.withColumn("probabilities", F.transform_values("probabilities", lambda _, p: F.round(p, 4)))


def colour_model() -> Model:
    """A model that tells three species apart by the mean colour of the picture."""
    weights = {"Kamo rita": (0.5, 6, -3, -3), "Lusena bodi": (0, -3, 6, -3), "Yako mise": (-0.5, -3, -3, 6)}

    def model(pictures: list[np.ndarray]) -> list[dict[str, float]]:
        found = []
        for picture in pictures:
            colour = picture.reshape(-1, 3).mean(axis=0, dtype=np.float64) / 255
            powers = {name: math.exp(base + np.dot(colour, by_colour)) for name, (base, *by_colour) in weights.items()}
            found.append({name: power / sum(powers.values()) for name, power in powers.items()})
        return found

    return model


# ---------------------------------------------------------------- runners


def run_stage_images(spark: SparkSession, root: str) -> DataFrame:
    """Stage all images into a new folder below the checkpoint folder."""
    return stage_images(Tables(spark, root).images, scratch_path(spark, "staged_images"))


def run_score_images(spark: SparkSession, root: str) -> DataFrame:
    """Score all images by their colour."""
    return score_images(Tables(spark, root).images, colour_model)


def run_images_in_box(spark: SparkSession, root: str) -> DataFrame:
    return images_in_box(Tables(spark, root).trees)


def run_images_for_org(spark: SparkSession, root: str) -> DataFrame:
    return images_for_org(Tables(spark, root).trees)


IMAGES_IN_BOX_SQL = """
SELECT image_url FROM trees
WHERE image_url IS NOT NULL AND lat > -33 AND lat < -27 AND lon > 0 AND lon < 6
  AND time_created > TIMESTAMPTZ '2023-07-24 00:00:00+00' AND time_created < TIMESTAMPTZ '2024-07-24 00:00:00+00'
"""

IMAGES_FOR_ORG_SQL = """
SELECT image_url FROM trees
WHERE image_url IS NOT NULL AND planting_organization_id = 103
  AND time_created >= TIMESTAMPTZ '2020-10-23 00:00:00+00'
"""
