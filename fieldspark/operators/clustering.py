"""Single-linkage clustering of points at a planar distance threshold.

Two points are linked when ``sqrt(dx^2 + dy^2) <= eps``; clusters are the
connected components.  All pairs within ``eps`` would be quadratic on dense
planting sites, so the work is done on grid cells instead (Gan and Tao,
"DBSCAN Revisited", SIGMOD 2015):

1. Cells have side ``eps / 1.5``, so any two points of one cell are closer
   than ``eps`` and every non-empty cell is already connected.  Points are
   reduced to one summary row per cell (count, sums, box, lowest key) with
   map-side combine, so a cell holding a third of all points costs no more
   than any other.
2. Only cells at most two apart on either axis can link.  Most cell pairs are
   decided at once: point boxes farther apart than ``eps`` never link; boxes
   whose farthest corners are within ``eps``, and cells whose outermost points
   are, always do.
3. Connected components of the cell graph (large-star / small-star).
4. A pair that is still open matters only between two components.  Such pairs
   are split into finer cells and tested again until none is open; no two
   positions are compared one by one.  Their links join components.

Every step works on cells or on positions near cell borders; the points
themselves are only touched by the first aggregate, for cells of open pairs
and, for labels, by a join back on the cell index.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .sizing import materialize

CELL_FACTOR = 1.5
# Neighbours are looked up in tiles of TILE by TILE cells.
TILE = 8
_OFFSET = 1 << 30


def _cell_id(cx, cy):
    return (cx + F.lit(_OFFSET)) * F.lit(1 << 32) + (cy + F.lit(_OFFSET))


class Cells(NamedTuple):
    points: DataFrame  # key, x, y, cell
    summary: DataFrame  # cell, cx, cy, n, sx, sy, x0, x1, y0, y1, min_key and the outermost points
    labels: DataFrame  # cell, root


def _box_gap(a: str, b: str):
    dx = F.greatest(F.lit(0.0), F.col(f"{b}.x0") - F.col(f"{a}.x1"), F.col(f"{a}.x0") - F.col(f"{b}.x1"))
    dy = F.greatest(F.lit(0.0), F.col(f"{b}.y0") - F.col(f"{a}.y1"), F.col(f"{a}.y0") - F.col(f"{b}.y1"))
    return F.sqrt(dx * dx + dy * dy)


def _box_span(a: str, b: str):
    dx = F.greatest(F.col(f"{a}.x1") - F.col(f"{b}.x0"), F.col(f"{b}.x1") - F.col(f"{a}.x0"))
    dy = F.greatest(F.col(f"{a}.y1") - F.col(f"{b}.y0"), F.col(f"{b}.y1") - F.col(f"{a}.y0"))
    return F.sqrt(dx * dx + dy * dy)


def _outermost_within(a: str, b: str, eps: float):
    """True when an outermost point of ``a`` and one of ``b`` are within ``eps``;
    ``b`` is not left of ``a``."""

    def points(name: str, side: str, at: str) -> list[tuple[Column, Column]]:
        c = {v: F.col(f"{name}.{v}") for v in (side, at, "y0", "y1", "low_x", "high_x")}
        return [(c[side], c[at]), (c["low_x"], c["y0"]), (c["high_x"], c["y1"])]

    near = F.lit(False)
    for px, py in points(a, "x1", "right_y"):
        for qx, qy in points(b, "x0", "left_y"):
            near = near | (F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy)) <= eps)
    return near


def _box_to_box(x0, x1, y0, y1, prefix: str):
    """Gap between a box and the box ``{prefix}x0..`` of an open pair."""
    dx = F.greatest(F.lit(0.0), F.col(f"{prefix}x0") - x1, x0 - F.col(f"{prefix}x1"))
    dy = F.greatest(F.lit(0.0), F.col(f"{prefix}y0") - y1, y0 - F.col(f"{prefix}y1"))
    return F.sqrt(dx * dx + dy * dy)


def cluster_cells(points: DataFrame, eps: float, key: str, x: str = "x", y: str = "y") -> Cells:
    """Grid cells of the points and the component label of every cell."""
    side = eps / CELL_FACTOR
    if 180.0 / side >= _OFFSET:
        raise ValueError("eps too small for the cell index")
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(key).alias("key"), F.col(x).alias("x"), F.col(y).alias("y")
    )
    pts = pts.withColumn("cx", F.floor(F.col("x") / side).cast("long")).withColumn(
        "cy", F.floor(F.col("y") / side).cast("long")
    ).withColumn("cell", _cell_id(F.col("cx"), F.col("cy")))
    # Several steps below start from the cells; the points are read once for them.
    summary = materialize(pts.groupBy("cell", "cx", "cy").agg(
        F.count("*").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.min("x").alias("x0"),
        F.max("x").alias("x1"),
        F.min("y").alias("y0"),
        F.max("y").alias("y1"),
        F.min_by("y", "x").alias("left_y"),
        F.max_by("y", "x").alias("right_y"),
        F.min_by("x", "y").alias("low_x"),
        F.max_by("x", "y").alias("high_x"),
        F.min("key").alias("min_key"),
    ))
    pairs = materialize(_near_pairs(summary, eps))
    comps = materialize(connected_components(pairs.where("sure").select(F.col("ca").alias("u"), F.col("cb").alias("v"))))
    open_pairs = pairs.where(~F.col("sure"))
    for c in "ab":
        known = comps.select(F.col("node").alias(f"c{c}"), F.col("root").alias(f"known_{c}"))
        open_pairs = open_pairs.join(known, f"c{c}", "left").withColumn(f"r{c}", F.coalesce(f"known_{c}", f"c{c}")).drop(f"known_{c}")
    open_pairs = materialize(open_pairs.where("ra != rb"))
    labels = summary.select("cell").join(comps.withColumnRenamed("node", "cell"), "cell", "left").select(
        "cell", F.coalesce(F.col("root"), F.col("cell")).alias("root")
    )
    if not open_pairs.isEmpty():
        linked = _settle_open_pairs(pts, open_pairs, eps).withColumnsRenamed({"u": "ca", "v": "cb"})
        joined = connected_components(
            open_pairs.join(linked, ["ca", "cb"], "left_semi").select(F.col("ra").alias("u"), F.col("rb").alias("v"))
        ).select(F.col("node").alias("root"), F.col("root").alias("top"))
        labels = labels.join(joined, "root", "left").select("cell", F.coalesce("top", "root").alias("root"))
    return Cells(pts, summary, labels)


def _near_pairs(summary: DataFrame, eps: float) -> DataFrame:
    """Each unordered pair of cells whose point boxes are within ``eps``, once, and
    whether it surely links.  A cell ``b`` is sent to every tile that may hold a cell
    ``a`` up to two columns to its left and two rows away."""
    boxes = ["cell", "cx", "cy", "x0", "x1", "y0", "y1", "left_y", "right_y", "low_x", "high_x"]

    def tile(dx: int, dy: int) -> Column:
        return F.struct(F.floor((F.col("cx") + dx) / TILE).alias("x"), F.floor((F.col("cy") + dy) / TILE).alias("y"))

    a = summary.select(*boxes, tile(0, 0).alias("t")).select("t.x", "t.y", *boxes).alias("a")
    reach = F.array_distinct(F.array(*[tile(dx, dy) for dx in (-2, 0) for dy in (-2, 2)]))
    b = summary.select(*boxes, F.explode(reach).alias("t")).select("t.x", "t.y", *boxes).alias("b")
    right, up = F.col("b.cx") - F.col("a.cx"), F.col("b.cy") - F.col("a.cy")
    return a.join(b, ["x", "y"]).where(
        right.between(0, 2) & up.between(-2, 2) & ((right > 0) | (up > 0)) & (_box_gap("a", "b") <= eps)
    ).select(
        F.col("a.cell").alias("ca"), F.col("b.cell").alias("cb"),
        ((_box_span("a", "b") <= eps) | _outermost_within("a", "b", eps)).alias("sure"),
        *[F.col(f"{c}.{v}").alias(f"{c}{v}") for c in "ab" for v in ("x0", "x1", "y0", "y1")],
    )


# Undecided cells are split into 2 ** SPLIT_BITS by 2 ** SPLIT_BITS parts a round.
SPLIT_BITS = 3


def _settle_open_pairs(pts: DataFrame, open_pairs: DataFrame, eps: float) -> DataFrame:
    """Linked ``(u, v)`` among cell pairs that the cell boxes leave open.

    Each round splits both cells of every open pair and tests the boxes of their
    parts.  One pair of parts that surely links settles its cells; pairs that can not
    link drop out.  What stays open lies within a part's width of ``eps`` while nothing
    of the cell pair is closer, so few parts remain, however many points they hold.  A
    part with a single position is a box without extent, which is always decided; the
    rounds end there at the latest.
    """
    side = eps / CELL_FACTOR
    cells = open_pairs.select(F.explode(F.array("ca", "cb")).alias("cell")).distinct()
    fine = materialize(pts.select("cell", "x", "y").join(cells, "cell", "left_semi").distinct())

    def index(cell: str) -> list[Column]:
        return [F.floor(F.col(cell) / (1 << 32)) - _OFFSET, F.col(cell) % (1 << 32) - _OFFSET]

    (ax, ay), (bx, by) = index("ca"), index("cb")
    todo = open_pairs.select(
        "ca", "cb", ax.cast("long").alias("ax"), ay.alias("ay"), bx.cast("long").alias("bx"), by.alias("by"),
        "ax0", "ax1", "ay0", "ay1", "bx0", "bx1", "by0", "by1",
    )
    linked = None
    while True:
        side /= 1 << SPLIT_BITS
        parts = fine.groupBy("cell", F.floor(F.col("x") / side).alias("px"), F.floor(F.col("y") / side).alias("py")).agg(
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")
        )

        def half(name: str, other: str) -> DataFrame:
            """Parts of one cell of each pair that the other cell's box may reach."""
            up = [F.shiftright(c, SPLIT_BITS).alias(f"{name}{c[1]}") for c in ("px", "py")]
            mine = parts.select(F.col("cell").alias(f"c{name}"), *up, "px", "py", "x0", "x1", "y0", "y1")
            near = todo.join(mine, [f"c{name}", f"{name}x", f"{name}y"]).where(
                _box_to_box(F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1"), other) <= eps
            )
            return near.select("ca", "cb", "ax", "ay", "bx", "by", F.struct("px", "py", "x0", "x1", "y0", "y1").alias(f"s{name}"))

        pairs = materialize(
            half("a", "b")
            .join(half("b", "a"), ["ca", "cb", "ax", "ay", "bx", "by"])
            .where(_box_gap("sa", "sb") <= eps)
            .select("ca", "cb", "sa", "sb", (_box_span("sa", "sb") <= eps).alias("sure"))
        )
        sure = pairs.where("sure").select("ca", "cb").distinct()
        linked = sure if linked is None else linked.union(sure)
        boxes = [F.col(f"s{c}.{v}").alias(f"{c}{v}") for c in "ab" for v in ("x0", "x1", "y0", "y1")]
        names = [F.col(f"s{c}.p{v}").alias(f"{c}{v}") for c in "ab" for v in "xy"]
        todo = materialize(pairs.where(~F.col("sure")).join(sure, ["ca", "cb"], "left_anti").select("ca", "cb", *names, *boxes))
        if todo.isEmpty():
            return linked.select(F.col("ca").alias("u"), F.col("cb").alias("v"))


def cluster_summaries(cells: Cells) -> DataFrame:
    """One row per cluster: ``count``, mean ``lon`` and ``lat`` and the
    lowest key (repeated positions count each time)."""
    s = cells.summary.join(cells.labels, "cell")
    return s.groupBy("root").agg(
        F.sum("n").alias("count"),
        (F.sum("sx") / F.sum("n")).alias("lon"),
        (F.sum("sy") / F.sum("n")).alias("lat"),
        F.min("min_key").alias("min_key"),
    )


def point_labels(cells: Cells) -> DataFrame:
    """``(key, cluster_id, cluster_size)`` per point; the cluster id is the
    lowest key in the cluster."""
    clusters = cluster_summaries(cells).select(
        "root", F.col("min_key").alias("cluster_id"), F.col("count").alias("cluster_size")
    )
    cell_cluster = cells.labels.join(clusters, "root").select("cell", "cluster_id", "cluster_size")
    return cells.points.join(cell_cluster, "cell").select("key", "cluster_id", "cluster_size")
