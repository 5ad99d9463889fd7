"""Map clusters: single-linkage clusters of active captures per zoom level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.status import is_true
from ..operators.clustering import cluster_cells, cluster_summaries, point_labels
from ..sources.tables import Tables

POINT = "estimated_geometric_location"
DEFAULT_EPS = 0.005
ZOOM_EPS = ((10, 0.08), (12, 0.02), (14, 0.005))


def _active_points(trees: DataFrame) -> DataFrame:
    return trees.where(is_true(F.col("active"))).select(
        F.col("id").alias("tree_id"), F.col(POINT)["lon"].alias("x"), F.col(POINT)["lat"].alias("y")
    )


def cluster_within(trees: DataFrame, eps: float = DEFAULT_EPS) -> DataFrame:
    """Cluster label and size of every active capture with a point."""
    cells = cluster_cells(_active_points(trees), eps, "tree_id")
    return point_labels(cells).select(F.col("key").alias("tree_id"), "cluster_id", "cluster_size")


def clusters_at(trees: DataFrame, zoom_level: int, eps: float) -> DataFrame:
    """``(zoom_level, count, lon, lat)`` per cluster of active captures."""
    cells = cluster_cells(_active_points(trees), eps, "tree_id")
    return cluster_summaries(cells).select(
        F.lit(zoom_level).cast("int").alias("zoom_level"), "count", "lon", "lat"
    )


def rebuild_clusters(trees: DataFrame, zoom_level: int = 14, eps: float = DEFAULT_EPS) -> DataFrame:
    """The replacement rows of one zoom level of the cluster table."""
    return clusters_at(trees, zoom_level, eps)


def clusters_by_zoom(trees: DataFrame, zoom_eps: tuple[tuple[int, float], ...] = ZOOM_EPS) -> DataFrame:
    out = None
    for zoom, eps in zoom_eps:
        part = clusters_at(trees, zoom, eps)
        out = part if out is None else out.unionByName(part)
    return out


def run_cluster_within(spark: SparkSession, root: str) -> DataFrame:
    return cluster_within(Tables(spark, root).trees)


def run_rebuild_clusters(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_clusters(Tables(spark, root).trees)


def run_clusters_by_zoom(spark: SparkSession, root: str) -> DataFrame:
    return clusters_by_zoom(Tables(spark, root).trees)
