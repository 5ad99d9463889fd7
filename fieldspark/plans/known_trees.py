"""Match captures to the known trees that they show again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.status import is_true
from ..sources.tables import Tables

MAX_DISTANCE_M = 6.0
# Semi-major axis and squared eccentricity of the WGS84 ellipsoid.
_AXIS, _E2 = 6378137.0, 0.0066943799901413165


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """Metres from the centre of the Earth along three axes."""
    up, along = F.radians(lat), F.radians(lon)
    radius = _AXIS / F.sqrt(1 - _E2 * F.sin(up) * F.sin(up))
    return [radius * F.cos(up) * F.cos(along), radius * F.cos(up) * F.sin(along), radius * (1 - _E2) * F.sin(up)]


def _placed(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Rows with a valid position, with its coordinates in space as p0, p1, p2."""
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return df.where(valid).select(*columns, *[c.alias(f"p{i}") for i, c in enumerate(_in_space(F.col("lat"), F.col("lon")))])


def match_captures_to_trees(trees: DataFrame, tree: DataFrame, max_distance: float = MAX_DISTANCE_M) -> DataFrame:
    """``(capture_id, tree_id, distance_m)``: the nearest known tree of every approved capture.

    Considered are active trees known by the time of the capture, at most
    ``max_distance`` metres away (at most some kilometres); of equally near ones the lowest
    id counts.  Captures that a tree already has as its latest are left out; those
    without a tree nearby keep their row with NULLs, as they show a new one.

    Positions are joined by cubes in space, which have no seam at the 180th meridian and
    no narrow cells at the poles.  A capture looks into the cubes within reach, eight at
    most.  Trees known at one place and time are one candidate.
    """
    side = 4 * max_distance
    cube = [f"c{i}" for i in range(3)]
    known = (
        _placed(tree.where("status = 'active'"), "id", "created_at")
        .groupBy("p0", "p1", "p2", "created_at").agg(F.min("id").alias("tree_id"))
        .select("tree_id", "created_at", *[F.col(f"p{i}").alias(f"q{i}") for i in range(3)],
                *[F.floor(F.col(f"p{i}") / side).alias(c) for i, c in enumerate(cube)])
    )
    latest = tree.where("latest_capture_id is not null").select(F.col("latest_capture_id").alias("id"))
    open_captures = trees.where(is_true(F.col("active")) & is_true(F.col("approved"))).select("id", "lat", "lon", "time_created").join(latest, "id", "left_anti")
    near = _placed(open_captures, F.col("id").alias("capture_id"), "time_created")
    # A margin of a millimetre keeps rounding from losing a tree on the limit.
    reach = max_distance + 0.001
    for i, c in enumerate(cube):
        p = F.col(f"p{i}")
        near = near.withColumn(c, F.explode(F.sequence(F.floor((p - reach) / side), F.floor((p + reach) / side))))
    chord = F.sqrt(sum(((F.col(f"p{i}") - F.col(f"q{i}")) * (F.col(f"p{i}") - F.col(f"q{i}")) for i in range(3)), F.lit(0.0)))
    # On such short ways the surface bends like a sphere.
    distance = chord * (1 + chord * chord / (24 * _AXIS * _AXIS))

    def pairs(captures: DataFrame) -> DataFrame:
        return captures.join(known, cube).where("created_at <= time_created").withColumn("distance_m", distance).where(F.col("distance_m") <= max_distance)

    # Plain numbers are reduced by hashing as pairs are found; the least of (distance, id)
    # structs would have every pair of a task sorted first.
    nearest = pairs(near).groupBy("capture_id").agg(F.min("distance_m").alias("nearest_m"))
    best = (
        pairs(near.join(nearest, "capture_id")).where("distance_m = nearest_m")
        .groupBy("capture_id").agg(F.min("tree_id").alias("tree_id"), F.min("distance_m").alias("distance_m"))
    )
    return open_captures.select(F.col("id").alias("capture_id")).join(best, "capture_id", "left").select(
        "capture_id", "tree_id", "distance_m"
    )


def run_match_captures_to_trees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_captures_to_trees(t.trees, t.tree)
