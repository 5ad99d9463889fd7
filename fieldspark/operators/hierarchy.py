"""Organization hierarchy: descendants of roots and scope filters.

The hierarchy is an edge table ``(parent_id, child_id)``.  The subtrees of given
roots are searched level by level.  Reports over all organizations use the
transitive closure, built by repeated squaring of the edge relation.  Both keep
the shortest path to a pair, so cycles, repeated edges and self edges end the
loop instead of extending it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sizing import broadcast_if_small, materialize

# So many levels of a search are kept apart before they are written as one.
MERGE_LEVELS = 16


def _clean_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("parent_id").isNotNull() & F.col("child_id").isNotNull())
        .where(F.col("parent_id") != F.col("child_id"))
        .select(F.col("parent_id").alias("_src"), F.col("child_id").alias("_dst"))
        .distinct()
    )


def roots_frame(spark: SparkSession, roots: Iterable[int]) -> DataFrame:
    """A one-column frame ``root_id`` from a list of organization ids."""
    return spark.createDataFrame([(int(r),) for r in roots], "root_id long").distinct()


def org_closure(edges: DataFrame) -> DataFrame:
    """Transitive closure ``(anc, desc, depth)`` of the edge table, depth >= 1.

    Repeated squaring in the min-plus sense: after round ``k`` the frame holds
    every pair whose shortest path has at most ``2**k`` edges, with that
    shortest length.  A pair at shortest distance ``d > 2**k`` would need a
    pair at exactly ``2**k`` (its prefix), so the loop stops as soon as the
    longest shortest path found is below ``2**k``: about ``log2(depth) + 1``
    rounds.  Each round is checkpointed to shared storage, so plans stay
    small and a lost executor costs one round, not the whole loop.
    """
    closure = _clean_edges(edges).select(
        F.col("_src").alias("anc"), F.col("_dst").alias("desc"), F.lit(1).alias("depth")
    )
    size, reach = None, 1
    while True:
        right = broadcast_if_small(
            closure.select(
                F.col("anc").alias("_mid"), F.col("desc").alias("_far"), F.col("depth").alias("_d2")
            ),
            known_rows=size,
        )
        longer = closure.join(right, closure["desc"] == right["_mid"]).select(
            "anc", F.col("_far").alias("desc"), (F.col("depth") + F.col("_d2")).alias("depth")
        )
        closure = materialize(
            closure.unionByName(longer).groupBy("anc", "desc").agg(F.min("depth").alias("depth"))
        )
        reach *= 2
        row = closure.agg(F.count("*").alias("n"), F.max("depth").alias("d")).first()
        size = row["n"]
        if row["d"] is None or row["d"] < reach:
            return closure


def org_descendants(
    edges: DataFrame, roots: DataFrame, include_root: bool = True
) -> DataFrame:
    """All ``(root_id, org_id, depth)`` with ``org_id`` reachable from ``root_id``.

    ``roots`` has a column ``root_id``.  Depth is the fewest edges from the
    root; the root itself has depth 0 and is kept when ``include_root``.
    Cycles, repeated and self edges add no rows; each pair appears once.

    The search goes down from the requested roots one level at a time, so its
    rows are those of their subtrees, however large the rest of the hierarchy.
    """
    steps = edges.where("parent_id is not null and child_id is not null").select(
        F.col("parent_id").alias("_src"), F.col("child_id").alias("_dst")
    )
    level = materialize(
        roots.where("root_id is not null").distinct().select("root_id", F.col("root_id").alias("org_id"), F.lit(0).alias("depth"))
    )
    found, depth, known = level, 0, 0
    size = level.count()
    while size:
        known += size
        depth += 1
        if depth % MERGE_LEVELS == 0:
            found = materialize(found)
        reached = (
            steps.join(broadcast_if_small(level, known_rows=size), F.col("_src") == F.col("org_id"))
            .select("root_id", F.col("_dst").alias("org_id"))
            .distinct()
        )
        fresh = reached.join(broadcast_if_small(found.select("root_id", "org_id"), known_rows=known), ["root_id", "org_id"], "left_anti")
        level = materialize(fresh.withColumn("depth", F.lit(depth)))
        size = level.count()
        found = found.unionByName(level) if size else found
    return found if include_root else found.where("depth > 0")


def org_scope(edges: DataFrame, root: int, include_root: bool = True) -> DataFrame:
    """Organization ids in the subtree of ``root`` (one column ``org_id``)."""
    spark = edges.sparkSession
    return org_descendants(edges, roots_frame(spark, [root]), include_root).select(
        "org_id"
    )


def in_scope(df: DataFrame, org_col: str, scope: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``org_col`` names an organization in ``scope``.

    A semi join: it never duplicates rows, and the scope (a set of
    organizations) is broadcast when its checked size allows.
    """
    s = broadcast_if_small(scope.select(F.col("org_id").alias("_scope_org")).distinct())
    return df.join(s, df[org_col] == s["_scope_org"], "left_semi")


def scoped_planters(planter: DataFrame, edges: DataFrame, root: int) -> DataFrame:
    """Planters whose organization lies in the subtree of ``root``."""
    return in_scope(planter, "organization_id", org_scope(edges, root))
