"""The reporting card: captures and planters of a period, by several dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ts_literal
from ..functions.status import is_true
from ..operators.sizing import broadcast_if_small
from ..operators.spatial import with_regions_left
from ..sources.tables import Tables
from .regions_sql import containment_sql
from .reports import DEFAULT_ROOT, catchment_regions, reported_captures


def capture_statistics(
    trees: DataFrame,
    planter: DataFrame,
    entity: DataFrame,
    tree_species: DataFrame,
    geo_regions: DataFrame,
    org_edges: DataFrame,
    start: str = "1970-01-01",
    end: str = "2024-06-30",
    root: int = DEFAULT_ROOT,
) -> DataFrame:
    """Captures, approved captures, distinct planters and the last capture time
    in total and by organization, species, catchment and gender.

    Covers the captures of the capture report from the day ``start`` to the day
    ``end``, both included.  A capture counts once under each catchment name
    that it lies in, and once in every other dimension; NULL is a value like any
    other.

    Captures are first reduced to one row per planter and combination of keys.
    Only these rows are named, spread over the dimensions and counted, so a
    planter or organization with a large share of all captures is one small group.
    """
    made = F.col("time_created")
    captures = reported_captures(
        trees.where((made >= ts_literal(start)) & (made < F.timestamp_add("DAY", F.lit(1), ts_literal(end)))),
        planter, org_edges, root,
    )
    measures = [
        F.count("*").alias("captures"),
        F.count_if(is_true(F.col("approved"))).alias("approved_captures"),
        F.max("time_created").alias("last_captured_at"),
    ]
    orgs = broadcast_if_small(entity.select(F.col("id").alias("_org"), F.col("stakeholder_uuid").alias("organization")))
    species = broadcast_if_small(tree_species.select(F.col("id").alias("species_id"), F.col("name").alias("species")))
    named = (
        captures.groupBy("planter_id", "_org", "species_id", "gender").agg(*measures)
        .join(orgs, "_org", "left").join(species, "species_id", "left")
    )
    dimensions = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("organization", "species", "gender")],
    )
    carried = ["planter_id", "captures", "approved_captures", "last_captured_at"]
    spread = named.select(F.inline(dimensions), *carried)

    placed = with_regions_left(
        captures.select("_tid", "planter_id", "approved", "time_created", "estimated_geometric_location"),
        catchment_regions(geo_regions), "_tid", "estimated_geometric_location",
    )
    once = placed.select("_tid", "catchment", "planter_id", "approved", "time_created").distinct()
    catchments = once.groupBy("planter_id", "catchment").agg(*measures).select(
        F.lit("catchment").alias("dimension"), F.col("catchment").alias("value"), *carried
    )
    per_planter = spread.unionByName(catchments).groupBy("dimension", "value", "planter_id").agg(
        F.sum("captures").alias("captures"), F.sum("approved_captures").alias("approved_captures"),
        F.max("last_captured_at").alias("last_captured_at"),
    )
    return per_planter.groupBy("dimension", "value").agg(
        F.sum("captures").alias("captures"),
        F.sum("approved_captures").alias("approved_captures"),
        F.count("planter_id").alias("planters"),
        F.max("last_captured_at").alias("last_captured_at"),
    )


def run_capture_statistics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capture_statistics(t.trees, t.planter, t.entity, t.tree_species, t.geo_regions, t.org_edges)


CAPTURE_STATISTICS_SQL = """
WITH RECURSIVE scope(org_id) AS (
  SELECT 100::BIGINT
  UNION
  SELECT e.child_id FROM org_edges e JOIN scope s ON e.parent_id = s.org_id
),
caps AS (
  SELECT t.*, o.stakeholder_uuid AS organization, s.name AS species, p.gender
  FROM trees t JOIN planter p ON p.id = t.planter_id
  LEFT JOIN entity o ON o.id = p.organization_id LEFT JOIN tree_species s ON s.id = t.species_id
  WHERE t.active AND t.planter_identifier IS NOT NULL AND p.organization_id IN (SELECT org_id FROM scope)
    AND t.time_created >= TIMESTAMPTZ '1970-01-01 00:00:00+00' AND t.time_created < TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
pts AS (
  SELECT id AS key, estimated_geometric_location.lon AS px, estimated_geometric_location.lat AS py
  FROM caps
  WHERE estimated_geometric_location.lon IS NOT NULL AND estimated_geometric_location.lat IS NOT NULL
),""" + containment_sql("type_id = 3") + """,
placed AS (
  SELECT DISTINCT c.id, g.name FROM caps c LEFT JOIN contains k ON k.key = c.id LEFT JOIN geo_regions g ON g.id = k.region_id
),
rows AS (
  SELECT 'total' AS dimension, NULL::VARCHAR AS value, id FROM caps
  UNION ALL SELECT 'organization', organization, id FROM caps
  UNION ALL SELECT 'species', species, id FROM caps
  UNION ALL SELECT 'gender', gender, id FROM caps
  UNION ALL SELECT 'catchment', name, id FROM placed
)
SELECT r.dimension, r.value, count(*) AS captures, count(*) FILTER (WHERE c.approved) AS approved_captures,
       count(DISTINCT c.planter_id) AS planters, max(c.time_created) AS last_captured_at
FROM rows r JOIN caps c ON c.id = r.id GROUP BY r.dimension, r.value
"""
