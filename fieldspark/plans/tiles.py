"""Capture counts per web map tile, for the whole map and each organization's map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.status import is_true
from ..operators.hierarchy import org_closure
from ..operators.sizing import broadcast_if_small
from ..sources.tables import Tables

MIN_ZOOM, MAX_ZOOM = 2, 15
# Latitudes beyond this one have no tile in the square web map.
MAX_LATITUDE = 85.05


def map_tiles(
    trees: DataFrame,
    planter: DataFrame,
    entity: DataFrame,
    org_edges: DataFrame,
    min_zoom: int = MIN_ZOOM,
    max_zoom: int = MAX_ZOOM,
) -> DataFrame:
    """``(map, zoom_level, x, y, capture_count, lon, lat)`` of every tile with active captures.

    The map ``all`` holds all of them; the map of an organization (named by its id)
    those of planters in the organization or below it in the hierarchy.

    Captures are counted once, by organization and tile of the finest zoom.  Maps and
    coarser zooms add up these counts: a tile's number halves with each zoom out.
    """
    lon, lat = F.col("estimated_geometric_location.lon"), F.col("estimated_geometric_location.lat")
    size = float(1 << max_zoom)
    x = F.floor(F.lit(size) * (lon + 180) / 360)
    y = F.floor(F.lit(size) * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2)
    owners = broadcast_if_small(planter.select(F.col("id").alias("planter_id"), "organization_id"))
    finest = (
        trees.where(is_true(F.col("active")) & (lon >= -180) & (lon < 180) & (F.abs(lat) <= MAX_LATITUDE))
        .select("planter_id", lon.alias("lon"), lat.alias("lat"), x.cast("int").alias("x"), y.cast("int").alias("y"))
        .join(owners, "planter_id", "left")
        .groupBy("organization_id", "x", "y")
        .agg(F.count("*").alias("n"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat"))
    )
    orgs = entity.where("type = 'o'").select("id").distinct()
    below = org_closure(org_edges).where("anc != desc").select(F.col("anc").alias("id"), F.col("desc").alias("organization_id"))
    members = below.join(orgs, "id", "left_semi").unionByName(orgs.select("id", F.col("id").alias("organization_id")))
    own = finest.join(broadcast_if_small(members), "organization_id").withColumn("map", F.col("id").cast("string"))
    columns = ["map", "x", "y", "n", "lon", "lat"]
    maps = finest.withColumn("map", F.lit("all")).select(columns).unionByName(own.select(columns))
    zooms = F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom_level")

    def coarser(c: str):
        return F.floor(F.col(c) / F.pow(F.lit(2.0), F.lit(max_zoom) - F.col("zoom_level"))).cast("int").alias(c)

    return (
        maps.groupBy("map", "x", "y").agg(*[F.sum(c).alias(c) for c in ("n", "lon", "lat")])
        .select("*", zooms)
        .select("map", "zoom_level", coarser("x"), coarser("y"), "n", "lon", "lat")
        .groupBy("map", "zoom_level", "x", "y")
        .agg(
            F.sum("n").alias("capture_count"),
            (F.sum("lon") / F.sum("n")).alias("lon"),
            (F.sum("lat") / F.sum("n")).alias("lat"),
        )
    )


def run_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return map_tiles(t.trees, t.planter, t.entity, t.org_edges)


MAP_TILES_SQL = """
WITH RECURSIVE member(map, org_id) AS (
  SELECT id, id FROM entity WHERE type = 'o'
  UNION
  SELECT m.map, e.child_id FROM org_edges e JOIN member m ON e.parent_id = m.org_id
),
pts AS (
  SELECT estimated_geometric_location.lon AS lon, estimated_geometric_location.lat AS lat, p.organization_id
  FROM trees t LEFT JOIN planter p ON p.id = t.planter_id WHERE t.active
),
shown AS (
  SELECT 'all' AS map, lon, lat FROM pts
  UNION ALL
  SELECT m.map::VARCHAR, lon, lat FROM pts JOIN member m ON m.org_id = pts.organization_id
)
SELECT map, z::INT AS zoom_level, floor(2 ** z * (lon + 180) / 360)::INT AS x,
       floor(2 ** z * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS y,
       count(*) AS capture_count, avg(lon) AS lon, avg(lat) AS lat
FROM shown, range(2, 16) AS zooms(z)
WHERE lon >= -180 AND lon < 180 AND lat BETWEEN -85.05 AND 85.05
GROUP BY ALL
"""
