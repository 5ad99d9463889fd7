"""Map jobs: region assignment, per-region statistics and web-map tables.

Membership of a capture in a region is always the grid join of
``operators.spatial``; the region tables are small and broadcast behind a
size check, the capture side streams through without a shuffle until the
first aggregate, and every aggregate is reduced map-side before it shuffles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ts_literal, utc_day
from ..functions.status import is_false, is_true
from ..operators.changes import set_flag
from ..operators.sizing import broadcast_if_small
from ..operators.spatial import (
    best_region_per_zoom,
    contained_in,
    countries_in_continent,
    largest_region_per_name,
    with_regions_left,
)
from ..operators.spatial import points_in_regions as regions_containing
from ..sources.tables import Tables
from .regions_sql import ACTIVE_POINTS_SQL, ALL_POINTS_SQL, containment_sql, region_area_sql, region_edges_sql

COUNTRY, CONTINENT, CATCHMENT = 1, 2, 3
POINT = "estimated_geometric_location"


def _regions_of_type(geo_regions: DataFrame, type_id: int) -> DataFrame:
    return geo_regions.where(F.col("type_id") == type_id).select("id", "geom")


def active_captures(trees: DataFrame) -> DataFrame:
    return trees.where(is_true(F.col("active")))


def country_members(trees: DataFrame, geo_regions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(tree_id, region_id, *extra)`` for active captures strictly inside a
    country region."""
    pts = active_captures(trees).select(F.col("id").alias("tree_id"), POINT, *extra)
    # The extra columns ride through the spatial join, so nothing is joined
    # back (and shuffled) afterwards.
    return regions_containing(pts, _regions_of_type(geo_regions, COUNTRY), POINT).drop(POINT)


# ---------------------------------------------------------------- counts


def backlog_count(trees: DataFrame) -> DataFrame:
    """Active captures whose regions are not assigned yet (flag exactly false)."""
    return trees.where(is_true(F.col("active")) & is_false(F.col("cluster_regions_assigned"))).agg(
        F.count("*").alias("pending")
    )


def recent_capture_count(trees: DataFrame, as_of: str = "2024-12-31T12:00:00Z") -> DataFrame:
    """Distinct active captures created in ``(as_of - 1 day, as_of]``."""
    t = ts_literal(as_of)
    return trees.where(
        is_true(F.col("active"))
        & (F.col("time_created") > t - F.expr("INTERVAL 1 DAY"))
        & (F.col("time_created") <= t)
    ).agg(F.count_distinct("uuid").alias("capture_count"))


def captures_per_region(trees: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Distinct active captures strictly inside each country region."""
    counts = country_members(trees, geo_regions).groupBy("region_id").agg(
        F.count("*").alias("planted")
    )
    names = geo_regions.select(F.col("id").alias("region_id"), "name")
    return counts.join(broadcast_if_small(names), "region_id").select("region_id", "name", "planted")


def totals_by_country_name(trees: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Per-region counts summed over country regions sharing a name."""
    return captures_per_region(trees, geo_regions).groupBy("name").agg(
        F.sum("planted").alias("planted"), F.count("*").alias("region_count")
    )


def daily_captures_by_country(trees: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Daily active captures per country with a running total.

    The running total is a window over the already aggregated
    ``(region, day)`` series, which is tiny next to the captures.
    """
    daily = (
        country_members(trees, geo_regions, ("time_created",))
        .groupBy("region_id", utc_day(F.col("time_created")).alias("day"))
        .agg(F.count("*").alias("capture_count"))
    )
    w = Window.partitionBy("region_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("capture_count").over(w))


def approx_distinct_planters_by_country(
    trees: DataFrame, geo_regions: DataFrame, rsd: float = 0.004
) -> DataFrame:
    """HyperLogLog++ estimate of distinct planters per country.

    Each partition builds a sketch per region and only sketches shuffle, so
    a planter with a third of all captures costs no more than any other.
    """
    members = country_members(trees, geo_regions, ("planter_id",)).where(F.col("planter_id").isNotNull())
    return members.groupBy("region_id").agg(
        F.approx_count_distinct("planter_id", rsd).cast("double").alias("planters_estimate")
    )


def captures_outside_regions(trees: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Active captures inside no country, or with no point.

    The outer spatial join keeps a capture in no country as one row with a
    NULL region, so a filter finds them in the same pass over the captures,
    with no anti-join shuffle.
    """
    act = active_captures(trees).select(F.col("id").alias("tree_id"), "planter_id", POINT)
    located = with_regions_left(act, _regions_of_type(geo_regions, COUNTRY), "tree_id", POINT)
    return located.where(F.col("region_id").isNull()).select(
        "tree_id", "planter_id", F.col(POINT)["lon"].alias("lon"), F.col(POINT)["lat"].alias("lat")
    )


def points_in_regions(trees: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Every region of every type strictly containing each capture's point."""
    pts = trees.select(F.col("id").alias("tree_id"), POINT)
    regions = geo_regions.select("id", "geom", "type_id")
    return contained_in(pts, regions, "tree_id", POINT).select("tree_id", "region_id", "type_id")


def best_region_per_capture_zoom(
    trees: DataFrame, geo_regions: DataFrame, region_zoom: DataFrame
) -> DataFrame:
    """Highest-priority containing region per capture and zoom level."""
    pairs = contained_in(
        trees.select(F.col("id").alias("tree_id"), POINT), geo_regions.select("id", "geom"), "tree_id", POINT
    )
    return best_region_per_zoom(pairs, region_zoom)


def catchment_capture_counts(trees: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """Active captures and distinct planters inside each catchment region,
    for catchment reports.  Overlapping catchments each count a capture."""
    pts = active_captures(trees).select(F.col("id").alias("tree_id"), "planter_id", POINT)
    catch = geo_regions.where(F.col("type_id") == CATCHMENT).select("id", "geom", F.col("name").alias("catchment"))
    pairs = regions_containing(pts, catch, POINT)
    return pairs.groupBy("region_id", "catchment").agg(
        F.count("*").alias("capture_count"), F.count_distinct("planter_id").alias("planter_count")
    )


# ---------------------------------------------------------------- assignment


class AssignResult(NamedTuple):
    tree_region: DataFrame
    trees: DataFrame


def pending_captures(trees: DataFrame) -> DataFrame:
    """Active captures with ``cluster_regions_assigned`` exactly false."""
    return trees.where(is_true(F.col("active")) & is_false(F.col("cluster_regions_assigned")))


def assign_regions(trees: DataFrame, geo_regions: DataFrame, region_zoom: DataFrame) -> AssignResult:
    """Best region per zoom for pending captures, and the flagged captures.

    Returns the rows to append to ``tree_region`` and ``trees`` with
    ``cluster_regions_assigned`` set on every capture that got a row.  A
    capture in no region stays pending, so a second run adds nothing.
    """
    pts = pending_captures(trees).select(F.col("id").alias("tree_id"), POINT)
    pairs = contained_in(pts, geo_regions.select("id", "geom"), "tree_id", POINT)
    rows = best_region_per_zoom(pairs, region_zoom).select("tree_id", "zoom_level", "region_id")
    flagged = set_flag(
        trees, rows.select(F.col("tree_id").alias("id")), "id", "cluster_regions_assigned", True
    )
    return AssignResult(rows, flagged)


def active_tree_region(tree_region: DataFrame, trees: DataFrame, geo_regions: DataFrame) -> DataFrame:
    """``tree_region`` rows of active captures with their region's type."""
    act = active_captures(trees).select(F.col("id").alias("tree_id"))
    types = broadcast_if_small(geo_regions.select(F.col("id").alias("region_id"), "type_id"))
    return (
        tree_region.join(act, "tree_id", "left_semi")
        .join(types, "region_id")
        .select("tree_id", "zoom_level", "region_id", "type_id")
    )


# ---------------------------------------------------------------- web map


def organization_location(trees: DataFrame, planter: DataFrame) -> DataFrame:
    """Mean position and count of active captures per planter organization."""
    p = broadcast_if_small(planter.select(F.col("id").alias("planter_id"), "organization_id"))
    return (
        active_captures(trees)
        .select("planter_id", "lon", "lat")
        .join(p, "planter_id")
        .where(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.count("*").alias("capture_count"), F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))
    )


def planter_location(trees: DataFrame, planter: DataFrame) -> DataFrame:
    """Mean position and count of active captures per known planter.

    Aggregates first and joins the planters afterwards, so the join sees one
    row per planter instead of one per capture.
    """
    per = (
        active_captures(trees)
        .where(F.col("planter_id").isNotNull())
        .groupBy("planter_id")
        .agg(F.count("*").alias("capture_count"), F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))
    )
    return per.join(planter.select(F.col("id").alias("planter_id")), "planter_id", "left_semi")


def species_stat(trees: DataFrame, tree_species: DataFrame) -> DataFrame:
    """Active captures per known species, with the stored name."""
    per = active_captures(trees).where(F.col("species_id").isNotNull()).groupBy("species_id").agg(
        F.count("*").alias("capture_count")
    )
    sp = tree_species.select(F.col("id").alias("species_id"), "name")
    return per.join(broadcast_if_small(sp), "species_id").select("species_id", "name", "capture_count")


# ---------------------------------------------------------------- runners


def run_backlog_count(spark: SparkSession, root: str) -> DataFrame:
    return backlog_count(Tables(spark, root).trees)


def run_recent_capture_count(spark: SparkSession, root: str) -> DataFrame:
    return recent_capture_count(Tables(spark, root).trees)


def run_captures_per_region(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return captures_per_region(t.trees, t.geo_regions)


def run_totals_by_country_name(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return totals_by_country_name(t.trees, t.geo_regions)


def run_daily_captures_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_captures_by_country(t.trees, t.geo_regions)


def run_approx_distinct_planters_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_distinct_planters_by_country(t.trees, t.geo_regions)


def run_captures_outside_regions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return captures_outside_regions(t.trees, t.geo_regions)


def run_points_in_regions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return points_in_regions(t.trees, t.geo_regions)


def run_best_region_per_zoom(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return best_region_per_capture_zoom(t.trees, t.geo_regions, t.region_zoom)


def run_assign_regions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assign_regions(t.trees, t.geo_regions, t.region_zoom).tree_region


def run_active_tree_region(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tree_region = assign_regions(t.trees, t.geo_regions, t.region_zoom).tree_region
    return active_tree_region(tree_region, t.trees, t.geo_regions)


def run_catchment_capture_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catchment_capture_counts(t.trees, t.geo_regions)


def run_countries_in_continent(spark: SparkSession, root: str) -> DataFrame:
    return countries_in_continent(Tables(spark, root).geo_regions)


def run_largest_region_per_name(spark: SparkSession, root: str) -> DataFrame:
    return largest_region_per_name(Tables(spark, root).geo_regions)


def run_organization_location(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return organization_location(t.trees, t.planter)


def run_planter_location(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return planter_location(t.trees, t.planter)


def run_species_stat(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return species_stat(t.trees, t.tree_species)


# ---------------------------------------------------------------- reference SQL

BACKLOG_COUNT_SQL = """
SELECT count(*) AS pending FROM trees WHERE active AND cluster_regions_assigned = false
"""

RECENT_CAPTURE_COUNT_SQL = """
SELECT count(DISTINCT uuid) AS capture_count FROM trees
WHERE active
  AND time_created > TIMESTAMPTZ '2024-12-31 12:00:00+00' - INTERVAL 1 DAY
  AND time_created <= TIMESTAMPTZ '2024-12-31 12:00:00+00'
"""

_COUNTRY_CONTAINS = "WITH " + ACTIVE_POINTS_SQL + "," + containment_sql("type_id = 1")

CAPTURES_PER_REGION_SQL = _COUNTRY_CONTAINS + """
SELECT c.region_id, g.name, count(DISTINCT c.key) AS planted
FROM contains c JOIN geo_regions g ON g.id = c.region_id
GROUP BY c.region_id, g.name
"""

TOTALS_BY_COUNTRY_NAME_SQL = _COUNTRY_CONTAINS + """,
per AS (
  SELECT c.region_id, g.name, count(DISTINCT c.key) AS planted
  FROM contains c JOIN geo_regions g ON g.id = c.region_id GROUP BY 1, 2
)
SELECT name, sum(planted)::BIGINT AS planted, count(*) AS region_count FROM per GROUP BY name
"""

DAILY_CAPTURES_BY_COUNTRY_SQL = _COUNTRY_CONTAINS + """,
daily AS (
  SELECT c.region_id, (t.time_created AT TIME ZONE 'UTC')::DATE AS day, count(*) AS capture_count
  FROM contains c JOIN trees t ON t.id = c.key GROUP BY 1, 2
)
SELECT region_id, day, capture_count,
       sum(capture_count) OVER (PARTITION BY region_id ORDER BY day)::BIGINT AS running_total
FROM daily
"""

CAPTURES_OUTSIDE_REGIONS_SQL = _COUNTRY_CONTAINS + """
SELECT t.id AS tree_id, t.planter_id,
       t.estimated_geometric_location.lon AS lon, t.estimated_geometric_location.lat AS lat
FROM trees t
WHERE t.active AND t.id NOT IN (SELECT key FROM contains)
"""

POINTS_IN_REGIONS_SQL = "WITH " + ALL_POINTS_SQL + "," + containment_sql() + """
SELECT c.key AS tree_id, c.region_id, g.type_id
FROM contains c JOIN geo_regions g ON g.id = c.region_id
"""

BEST_REGION_PER_ZOOM_SQL = "WITH " + ALL_POINTS_SQL + "," + containment_sql() + """,
cand AS (
  SELECT DISTINCT c.key AS tree_id, z.zoom_level, z.region_id, z.priority
  FROM contains c JOIN region_zoom z ON z.region_id = c.region_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tree_id, zoom_level
                               ORDER BY priority DESC NULLS FIRST, region_id) AS rn
  FROM cand
)
SELECT tree_id, zoom_level, region_id, priority FROM ranked WHERE rn = 1
"""

_PENDING_POINTS = """
pts AS (
  SELECT id AS key, estimated_geometric_location.lon AS px, estimated_geometric_location.lat AS py
  FROM trees
  WHERE active AND cluster_regions_assigned = false
    AND estimated_geometric_location.lon IS NOT NULL AND estimated_geometric_location.lat IS NOT NULL
)"""

ASSIGN_REGIONS_SQL = "WITH " + _PENDING_POINTS + "," + containment_sql() + """,
cand AS (
  SELECT DISTINCT c.key AS tree_id, z.zoom_level, z.region_id, z.priority
  FROM contains c JOIN region_zoom z ON z.region_id = c.region_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tree_id, zoom_level
                               ORDER BY priority DESC NULLS FIRST, region_id) AS rn
  FROM cand
)
SELECT tree_id, zoom_level, region_id FROM ranked WHERE rn = 1
"""

ACTIVE_TREE_REGION_SQL = "WITH " + _PENDING_POINTS + "," + containment_sql() + """,
cand AS (
  SELECT DISTINCT c.key AS tree_id, z.zoom_level, z.region_id, z.priority
  FROM contains c JOIN region_zoom z ON z.region_id = c.region_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tree_id, zoom_level
                               ORDER BY priority DESC NULLS FIRST, region_id) AS rn
  FROM cand
)
SELECT r.tree_id, r.zoom_level, r.region_id, g.type_id
FROM ranked r JOIN geo_regions g ON g.id = r.region_id JOIN trees t ON t.id = r.tree_id
WHERE r.rn = 1 AND t.active
"""

COUNTRIES_IN_CONTINENT_SQL = """
WITH pts AS (
  SELECT id AS key, centroid.lon AS px, centroid.lat AS py FROM geo_regions
  WHERE type_id = 1 AND centroid IS NOT NULL AND centroid.lon IS NOT NULL AND centroid.lat IS NOT NULL
),""" + containment_sql("type_id = 2") + """
SELECT DISTINCT g.name AS continent, c.key AS region_id, k.name AS country_name
FROM contains c JOIN geo_regions g ON g.id = c.region_id JOIN geo_regions k ON k.id = c.key
"""

LARGEST_REGION_PER_NAME_SQL = "WITH " + region_edges_sql() + "," + region_area_sql() + """
SELECT name, region_id, area_deg2, centroid FROM (
  SELECT g.name, g.id AS region_id, a.area AS area_deg2, g.centroid,
         row_number() OVER (PARTITION BY g.name ORDER BY a.area DESC, g.id) AS rn
  FROM geo_regions g JOIN areas a ON a.region_id = g.id
) WHERE rn = 1
"""

CATCHMENT_CAPTURE_COUNTS_SQL = "WITH " + ACTIVE_POINTS_SQL + "," + containment_sql("type_id = 3") + """
SELECT c.region_id, g.name AS catchment, count(*) AS capture_count, count(DISTINCT t.planter_id) AS planter_count
FROM contains c JOIN geo_regions g ON g.id = c.region_id JOIN trees t ON t.id = c.key
GROUP BY c.region_id, g.name
"""

ORGANIZATION_LOCATION_SQL = """
SELECT p.organization_id, count(*) AS capture_count, avg(t.lon) AS lon, avg(t.lat) AS lat
FROM trees t JOIN planter p ON p.id = t.planter_id
WHERE t.active AND p.organization_id IS NOT NULL
GROUP BY p.organization_id
"""

PLANTER_LOCATION_SQL = """
SELECT p.id AS planter_id, count(*) AS capture_count, avg(t.lon) AS lon, avg(t.lat) AS lat
FROM trees t JOIN planter p ON p.id = t.planter_id
WHERE t.active
GROUP BY p.id
"""

SPECIES_STAT_SQL = """
SELECT s.id AS species_id, s.name, count(*) AS capture_count
FROM trees t JOIN tree_species s ON s.id = t.species_id
WHERE t.active
GROUP BY s.id, s.name
"""
