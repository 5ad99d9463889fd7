"""Country leaderboard: nine top-ten boards of countries by active captures.

All nine boards come out of one aggregate of captures per country; the
continent boards only regroup those per-country totals (tens of rows), so
the captures are scanned and joined to regions once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import geojson_point
from ..operators.spatial import countries_in_continent, largest_region_per_name
from ..sources.tables import Tables
from .maps import captures_per_region
from .regions_sql import ACTIVE_POINTS_SQL, containment_sql, region_area_sql, region_edges_sql

GLOBAL_BOARD = "Global"
# The continent boards, in their fixed order.
CONTINENT_BOARDS = [
    "Oceania",
    "South America",
    "Africa",
    "Antarctica",
    "Australia",
    "Asia",
    "Europe",
    "North America",
]
CONFIG_NAME = "country-leader-board"


def country_boards(trees: DataFrame, geo_regions: DataFrame, k: int = 10) -> DataFrame:
    """``(board, rank, planted, region_id, name, centroid_geojson)``."""
    per_region = captures_per_region(trees, geo_regions)
    regions = geo_regions.select(F.col("id").alias("region_id"), "centroid")
    world = per_region.join(regions, "region_id").select(
        F.lit(GLOBAL_BOARD).alias("board"),
        "planted",
        "region_id",
        "name",
        "centroid",
        F.col("region_id").alias("_tie_id"),
        F.lit("").alias("_tie_name"),
    )
    members = countries_in_continent(geo_regions).where(F.col("continent").isin(CONTINENT_BOARDS))
    sums = (
        members.join(per_region.select("region_id", "planted"), "region_id")
        .groupBy("continent", "country_name")
        .agg(F.sum("planted").alias("planted"))
    )
    largest = largest_region_per_name(geo_regions).select(
        F.col("name").alias("country_name"), "region_id", "centroid"
    )
    cont = sums.join(largest, "country_name", "left").select(
        F.col("continent").alias("board"),
        "planted",
        "region_id",
        F.col("country_name").alias("name"),
        "centroid",
        F.lit(0).cast("long").alias("_tie_id"),
        F.col("country_name").alias("_tie_name"),
    )
    both = world.unionByName(cont).where(F.col("planted") > 0)
    w = Window.partitionBy("board").orderBy(F.col("planted").desc(), "_tie_id", "_tie_name")
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(
        "board",
        "rank",
        F.col("planted").cast("long").alias("planted"),
        "region_id",
        "name",
        geojson_point(F.col("centroid.lon"), F.col("centroid.lat")).alias("centroid_geojson"),
    )


def board_document(boards: DataFrame) -> DataFrame:
    """One config row ``(name, data)``: ``data`` is JSON mapping each of the
    nine boards to its ranked list, ``[]`` for an empty board."""
    entry = F.struct(
        "planted",
        F.col("region_id").alias("id"),
        "name",
        F.col("centroid_geojson").alias("centroid"),
    )
    ranked = F.array_sort(F.collect_list(F.struct("rank", entry.alias("e"))))
    lists = boards.groupBy("board").agg(F.transform(ranked, lambda x: x["e"]).alias("entries"))
    by_board = lists.agg(F.map_from_entries(F.collect_list(F.struct("board", "entries"))).alias("m"))
    empty = F.array().cast(
        "array<struct<planted:bigint,id:bigint,name:string,centroid:string>>"
    )
    all_boards = [GLOBAL_BOARD] + CONTINENT_BOARDS
    data = F.create_map(
        *[x for b in all_boards for x in (F.lit(b), F.coalesce(F.col("m")[b], empty))]
    )
    return by_board.select(
        F.lit(CONFIG_NAME).alias("name"),
        F.to_json(data, {"ignoreNullFields": "false"}).alias("data"),
    )


def run_country_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return country_boards(t.trees, t.geo_regions)


# ---------------------------------------------------------------- reference SQL

COUNTRY_LEADERBOARD_SQL = (
    "WITH "
    + ACTIVE_POINTS_SQL
    + ","
    + containment_sql("type_id = 1", "k_")
    + """,
cent AS (
  SELECT id AS key, centroid.lon AS px, centroid.lat AS py FROM geo_regions
  WHERE type_id = 1 AND centroid.lon IS NOT NULL AND centroid.lat IS NOT NULL
),"""
    + containment_sql("type_id = 2", "c_", "cent")
    + ","
    + region_edges_sql("TRUE", "a_")
    + ","
    + region_area_sql("a_")
    + """,
per AS (SELECT region_id, count(DISTINCT key) AS planted FROM k_contains GROUP BY region_id),
world AS (
  SELECT 'Global' AS board, p.planted, p.region_id, g.name, g.centroid,
         row_number() OVER (ORDER BY p.planted DESC, p.region_id) AS rk
  FROM per p JOIN geo_regions g ON g.id = p.region_id
),
members AS (
  SELECT DISTINCT ct.name AS continent, c.key AS region_id, k.name AS country_name
  FROM c_contains c JOIN geo_regions ct ON ct.id = c.region_id JOIN geo_regions k ON k.id = c.key
  WHERE ct.name IN ('Oceania', 'South America', 'Africa', 'Antarctica', 'Australia', 'Asia', 'Europe', 'North America')
),
sums AS (
  SELECT m.continent, m.country_name, sum(p.planted) AS planted
  FROM members m JOIN per p ON p.region_id = m.region_id GROUP BY 1, 2
),
largest AS (
  SELECT name, id, centroid FROM (
    SELECT g.name, g.id, g.centroid,
           row_number() OVER (PARTITION BY g.name ORDER BY a.area DESC, g.id) AS rn
    FROM geo_regions g JOIN a_areas a ON a.region_id = g.id
  ) WHERE rn = 1
),
cont AS (
  SELECT s.continent AS board, s.planted, l.id AS region_id, s.country_name AS name, l.centroid,
         row_number() OVER (PARTITION BY s.continent ORDER BY s.planted DESC, s.country_name) AS rk
  FROM sums s LEFT JOIN largest l ON l.name = s.country_name
),
both_ AS (SELECT * FROM world UNION ALL SELECT * FROM cont)
SELECT board, rk::INTEGER AS rank, planted::BIGINT AS planted, region_id, name,
       CASE WHEN centroid.lon IS NOT NULL AND centroid.lat IS NOT NULL THEN
         '{"type":"Point","coordinates":[' || centroid.lon::VARCHAR || ',' || centroid.lat::VARCHAR || ']}' END
         AS centroid_geojson
FROM both_ WHERE rk <= 10 AND planted > 0
"""
)
