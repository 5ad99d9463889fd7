"""Data-quality and sizing jobs: resends, late arrivals, heavy planters and
volume quantiles.

The order-dependent job (late captures) is a prefix maximum over the id
order.  It is computed as a two-level scan so that no step needs all rows in
one task: a window within fixed id blocks, plus a prefix over the per-block
maxima, which number one per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import Tables

# Ids per block of the two-level prefix scan; a block is one window task.
DEFAULT_BLOCK = 1 << 20


def duplicate_raw_captures(raw_capture: DataFrame) -> DataFrame:
    """Raw capture ids uploaded more than once, with the number of copies."""
    return (
        raw_capture.groupBy("id")
        .agg(F.count("*").alias("copies"), F.min("session_id").alias("session_id"))
        .where(F.col("copies") >= 2)
        .select("id", "session_id", "copies")
    )


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller
    ``order_col`` (a unique long).

    Level one: per block of ``block`` consecutive order values, a window
    gives the running maximum before each row.  Level two: the maxima of all
    earlier blocks, from a window over one summary row per block.  Each
    window partition holds one block, whatever the total size.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    d = df.withColumn("_blk", blk)
    summary = d.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    wb = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = summary.select("_blk", F.max("_bmax").over(wb).alias("_before_blk"))
    wr = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = d.withColumn("_before_row", F.max(value_col).over(wr))
    return (
        within.join(F.broadcast(earlier), "_blk", "left")
        .withColumn(out_col, F.greatest("_before_row", "_before_blk"))
        .drop("_blk", "_before_row", "_before_blk")
    )


def late_captures(trees: DataFrame, min_lateness: str = "1 day", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Captures created more than ``min_lateness`` before the latest capture
    with a lower id, with the lateness in seconds."""
    t = prefix_max_before(trees.select("id", "time_created"), "id", "time_created", "prior_max", block)
    return t.where(F.col("time_created") < F.col("prior_max") - F.expr(f"INTERVAL {min_lateness}")).select(
        F.col("id").alias("tree_id"),
        "time_created",
        ((F.unix_micros("prior_max") - F.unix_micros("time_created")) / F.lit(1e6)).alias("lateness_seconds"),
    )


def planter_counts(trees: DataFrame) -> DataFrame:
    return trees.where(F.col("planter_id").isNotNull()).groupBy("planter_id").agg(F.count("*").alias("n"))


def heavy_hitter_planters(trees: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Planters with at least ``min_share`` of all captures that name one.

    Counts per planter are exact and reduced map-side, so a planter with a
    third of all rows costs one partial count per partition.  The total is a
    scalar subquery, not a join.
    """
    counts = planter_counts(trees)
    total = counts.select(F.sum("n")).scalar()
    return counts.select("planter_id", (F.col("n") / total).alias("share_estimate")).where(
        F.col("share_estimate") >= min_share
    )


def approx_planter_volume_quantiles(
    trees: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Quantiles of captures per planter from a mergeable quantile sketch
    (relative rank error ``1 / accuracy``)."""
    counts = planter_counts(trees)
    arr = counts.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return arr.select(F.inline(pairs)).select("q", F.col("value").cast("long").alias("value"))


def ingest_raw_captures(raw_capture: DataFrame) -> DataFrame:
    """One row per distinct raw capture id with a validity status.

    Rows sharing an id are copies of one upload, so any of them stands for
    the capture; ``copies`` counts them.
    """
    g = raw_capture.groupBy("id").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("session_id", "captured_at", "lat", "lon")).alias("_r"),
    )
    lat, lon = F.col("_r.lat"), F.col("_r.lon")
    bad = lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    status = F.when(F.col("_r.session_id").isNull(), "no_session").when(bad, "bad_coordinates").otherwise("ok")
    return g.select(
        "id",
        F.col("_r.session_id").alias("session_id"),
        F.col("_r.captured_at").alias("captured_at"),
        lat.alias("lat"),
        lon.alias("lon"),
        status.alias("status"),
        "copies",
    )


def write_ingested(ingested: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write ``ok`` rows to the clean table and the rest, with their status,
    to the quarantine table."""
    ingested.where(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(clean_path)
    ingested.where(F.col("status") != "ok").write.mode("overwrite").parquet(quarantine_path)


# ---------------------------------------------------------------- runners


def run_duplicate_raw_captures(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_raw_captures(Tables(spark, root).raw_capture)


def run_late_captures(spark: SparkSession, root: str) -> DataFrame:
    return late_captures(Tables(spark, root).trees)


def run_heavy_hitter_planters(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_planters(Tables(spark, root).trees)


def run_approx_planter_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_planter_volume_quantiles(Tables(spark, root).trees)


def run_ingest_raw_captures(spark: SparkSession, root: str) -> DataFrame:
    return ingest_raw_captures(Tables(spark, root).raw_capture)


# ---------------------------------------------------------------- reference SQL

DUPLICATE_RAW_CAPTURES_SQL = """
SELECT id, min(session_id) AS session_id, count(*) AS copies
FROM raw_capture GROUP BY id HAVING count(*) >= 2
"""

LATE_CAPTURES_SQL = """
WITH p AS (
  SELECT id, time_created,
         max(time_created) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM trees
)
SELECT id AS tree_id, time_created,
       (epoch_us(prior_max) - epoch_us(time_created)) / 1e6 AS lateness_seconds
FROM p WHERE time_created < prior_max - INTERVAL 1 DAY
"""

HEAVY_HITTER_PLANTERS_SQL = """
WITH c AS (SELECT planter_id, count(*) AS n FROM trees WHERE planter_id IS NOT NULL GROUP BY planter_id)
SELECT planter_id, n / (SELECT sum(n) FROM c) AS share_estimate FROM c
WHERE n / (SELECT sum(n) FROM c) >= 0.01
"""

INGEST_RAW_CAPTURES_SQL = """
WITH g AS (
  SELECT id, count(*) AS copies, min(session_id) AS session_id, min(captured_at) AS captured_at,
         min(lat) AS lat, min(lon) AS lon
  FROM raw_capture GROUP BY id
)
SELECT id, session_id, captured_at, lat, lon,
       CASE WHEN session_id IS NULL THEN 'no_session'
            WHEN lat IS NULL OR lon IS NULL OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
              THEN 'bad_coordinates'
            ELSE 'ok' END AS status,
       copies
FROM g
"""
