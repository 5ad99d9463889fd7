"""Connected components of a large undirected graph with DataFrames.

Alternating large-star and small-star rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014).  Each round is two grouped minimums and two joins over the edge
list; the number of rounds grows with the logarithm of the component size,
not with its diameter, so long chains of points converge quickly.  Every
round is checkpointed to ``spark.checkpoint.dir`` to keep plans short and to
survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sizing import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """For each node ``u`` with smallest neighbour-or-self ``m(u)``, link every
    larger neighbour of ``u`` to ``m(u)``."""
    sym = _both_ways(edges)
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """For each node ``u`` with smallest smaller-neighbour-or-self ``m(u)``,
    link ``u`` and its smaller neighbours to ``m(u)``."""
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    mins = down.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = down.join(mins, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        linked.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _mark_open(edges: DataFrame) -> DataFrame:
    """``edges``, from the larger to the smaller end, with ``open``: false where the
    whole component is a star around ``v``, so that no round changes it any more.

    A node with two smaller neighbours, or with both a smaller and a larger one, is
    in no star; neither are the other edges at its smaller neighbours."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    mixed = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").select("node")
    around = edges.join(mixed, F.col("u") == F.col("node"), "left_semi").select("v")
    roots = around.union(mixed).distinct().withColumn("open", F.lit(True))
    return edges.join(roots, "v", "left").select("u", "v", F.coalesce("open", F.lit(False)).alias("open"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge; ``root`` is the
    smallest node of its component.  ``edges`` has long columns ``u`` and
    ``v``; direction and repeats do not matter.  Isolated nodes are absent
    (each is its own component).  Components that have become stars around their
    smallest node leave the rounds, so later ones only touch the long chains."""
    cur = materialize(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    star = None
    while True:
        marked = materialize(_mark_open(materialize(_small_star(_large_star(cur)))))
        ready = marked.where("not open").select(F.col("u").alias("node"), F.col("v").alias("root"))
        star = ready if star is None else star.unionByName(ready)
        cur = marked.where("open").select("u", "v")
        if cur.isEmpty():
            break
    return star.unionByName(star.select(F.col("root").alias("node"), "root").distinct())
