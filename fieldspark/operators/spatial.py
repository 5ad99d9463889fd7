"""Point-in-polygon joins over map regions.

Spark has no spatial index, so a theta join of captures to regions would be a
nested loop over every pair.  Instead each region's bounding box is cut into
grid cells and the cells are exploded into a small table; a point falls in
exactly one cell, so an equi-join on the cell index yields each candidate
``(point, region)`` pair once.  Only candidates that pass the box test are
checked against the rings (ray crossing with holes and edges, see
``functions.geo``).  The cell table grows with the number and extent of
regions, never with the number of captures; it is broadcast behind a size
check and shuffled on the cell index otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import grid_cell, polygon_area, polygon_bounds, polygon_contains
from .sizing import BROADCAST_ROW_LIMIT, broadcast_if_small

# Side of a grid cell in degrees.  Countries span a few hundred cells, so the
# cell table stays in the tens of thousands of rows for a world map.
DEFAULT_CELL_DEG = 1.0

# Most polygon vertices a broadcast may carry: the region shapes of the
# inner join, or the per-cell candidate table of the outer join (boundary
# cells carry their region's rings).  Above it the joins shuffle instead.
CELL_VERTEX_LIMIT = 5_000_000


def _edges(geom) -> F.Column:
    """Every ring edge of a polygon as ``struct(ax, ay, bx, by)``."""
    rings = F.flatten(geom)
    per_ring = F.transform(
        rings,
        lambda r: F.transform(
            F.sequence(F.lit(1), F.size(r) - 1),
            lambda i: F.struct(
                F.get(r, i - 1)["lon"].alias("ax"),
                F.get(r, i - 1)["lat"].alias("ay"),
                F.get(r, i)["lon"].alias("bx"),
                F.get(r, i)["lat"].alias("by"),
            ),
        ),
    )
    return F.flatten(per_ring)


def _edge_meets_box(e, x0, y0, x1, y1) -> F.Column:
    """True unless a separating axis shows the closed edge and the closed
    box apart (x, y, or the edge's normal); touching counts as meeting."""
    apart_x = (F.greatest(e["ax"], e["bx"]) < x0) | (F.least(e["ax"], e["bx"]) > x1)
    apart_y = (F.greatest(e["ay"], e["by"]) < y0) | (F.least(e["ay"], e["by"]) > y1)
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]

    def side(px, py):
        return dx * (py - e["ay"]) - dy * (px - e["ax"])

    s = [side(x0, y0), side(x1, y0), side(x0, y1), side(x1, y1)]
    all_pos = (s[0] > 0) & (s[1] > 0) & (s[2] > 0) & (s[3] > 0)
    all_neg = (s[0] < 0) & (s[1] < 0) & (s[2] < 0) & (s[3] < 0)
    return ~(apart_x | apart_y | all_pos | all_neg)


def region_cells(regions: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``(region_id, cx, cy, interior)`` for every grid cell that meets a
    region.

    A cell that no ring edge touches lies wholly inside or wholly outside
    the region, which its centre decides; outside cells are dropped and
    inside cells are marked ``interior``, so their points need no ring test.
    Cells that an edge touches keep ``interior = false``.  Only the region
    table is involved, so this costs the same whatever the number of points.
    """
    grid = region_grid(regions, cell_deg)
    parts = grid.sparkSession.sparkContext.defaultParallelism
    # The ring tests below are the costly part; spread the cells over all
    # cores (the region table itself is usually a single small file).
    cells = grid.repartition(parts)
    x0 = F.col("cx") * F.lit(cell_deg)
    y0 = F.col("cy") * F.lit(cell_deg)
    x1 = (F.col("cx") + 1) * F.lit(cell_deg)
    y1 = (F.col("cy") + 1) * F.lit(cell_deg)
    touched = F.exists(F.col("_edges"), lambda e: _edge_meets_box(e, x0, y0, x1, y1))
    centre_in = polygon_contains(F.col("geom"), (x0 + x1) / 2.0, (y0 + y1) / 2.0)
    classified = cells.select("region_id", "cx", "cy", touched.alias("_touched"), "geom").select(
        "region_id", "cx", "cy", "_touched",
        F.when(F.col("_touched"), F.lit(True)).otherwise(centre_in).alias("_keep"),
    )
    return classified.where(F.col("_keep")).select(
        "region_id", "cx", "cy", (~F.col("_touched")).alias("interior")
    )


def region_grid(regions: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every grid cell of every region's bounding box, with the region's
    geometry and edges; an upper bound on the size of ``region_cells``."""
    b = regions.select(
        F.col("id").alias("region_id"), "geom", polygon_bounds(F.col("geom")).alias("bb")
    ).withColumn("_edges", _edges(F.col("geom")))
    return b.select(
        "region_id",
        "geom",
        "_edges",
        F.explode(
            F.sequence(grid_cell(F.col("bb.min_lon"), cell_deg), grid_cell(F.col("bb.max_lon"), cell_deg))
        ).alias("cx"),
        "bb",
    ).select(
        "region_id",
        "geom",
        "_edges",
        "cx",
        F.explode(
            F.sequence(grid_cell(F.col("bb.min_lat"), cell_deg), grid_cell(F.col("bb.max_lat"), cell_deg))
        ).alias("cy"),
    )


def points_in_regions(
    points: DataFrame,
    regions: DataFrame,
    point_col: str = "point",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Pairs of each point row with every region that strictly contains it.

    ``points`` carries a ``struct<lon, lat>`` column ``point_col`` and any
    other columns; ``regions`` has ``id``, ``geom`` and optionally other
    columns, which are carried as ``region_id`` and the rest.  Points in no
    region and NULL points drop out (see ``with_regions_left`` for the outer
    form).  Overlapping regions give several rows per point.  Points in an
    interior cell are accepted from the cell alone; the others meet the
    region's rings.
    """
    region_extra = [c for c in regions.columns if c not in ("id", "geom")]
    # The unclassified grid bounds the cell table's size and is cheap to count.
    grid_rows = region_grid(regions.select("id", "geom"), cell_deg).limit(BROADCAST_ROW_LIMIT + 1).count()
    cells = broadcast_if_small(region_cells(regions, cell_deg), known_rows=grid_rows)
    shapes = regions.select(
        F.col("id").alias("region_id"),
        "geom",
        polygon_bounds(F.col("geom")).alias("_bb"),
        *region_extra,
    )
    # Rows say little about polygons: broadcast the shapes only while their
    # vertices fit the bound; beyond it the candidates shuffle on the
    # region id (AQE splits a region that holds most of the points).
    vertices = regions.agg(
        F.coalesce(F.sum(F.size(F.flatten(F.flatten(F.col("geom"))))), F.lit(0)).alias("v")
    ).first()["v"]
    if vertices <= CELL_VERTEX_LIMIT:
        shapes = broadcast_if_small(shapes)
    px = F.col(point_col)["lon"]
    py = F.col(point_col)["lat"]
    located = points.where(px.isNotNull() & py.isNotNull()).withColumn(
        "_cx", grid_cell(px, cell_deg)
    ).withColumn("_cy", grid_cell(py, cell_deg))
    candidates = located.join(
        cells, (located["_cx"] == cells["cx"]) & (located["_cy"] == cells["cy"])
    ).drop("cx", "cy", "_cx", "_cy")
    exact = (
        (px > F.col("_bb.min_lon"))
        & (px < F.col("_bb.max_lon"))
        & (py > F.col("_bb.min_lat"))
        & (py < F.col("_bb.max_lat"))
        & polygon_contains(F.col("geom"), px, py)
    )
    return (
        candidates.join(shapes, "region_id")
        .where(F.col("interior") | exact)
        .drop("geom", "_bb", "interior")
    )


def contained_in(
    points: DataFrame,
    regions: DataFrame,
    key: str,
    point_col: str = "point",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """``(key, region_id, <region columns>)`` for each containing region.

    Only the key and the point travel through the join; callers attach other
    columns afterwards, which keeps the candidate rows narrow.
    """
    return points_in_regions(points.select(key, point_col), regions, point_col, cell_deg).drop(
        point_col
    )


def with_regions_left(
    facts: DataFrame,
    regions: DataFrame,
    key: str,
    point_col: str = "point",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """``facts`` left-joined to every region containing its point.

    A row in no region (or with a NULL point) appears once with NULL region
    columns; overlaps multiply rows.  Each grid cell carries the list of its
    candidate regions (with the rings of those it only partly covers), so a
    fact row meets one broadcast row and keeps its hits with
    ``explode_outer``: the facts are never shuffled.  When the candidate
    table would carry more than ``CELL_VERTEX_LIMIT`` vertices, the matches
    are joined back to the facts on ``key`` (which must then be unique).
    """
    region_extra = [c for c in regions.columns if c not in ("id", "geom")]
    shapes = regions.select(
        F.col("id").alias("region_id"), "geom", polygon_bounds(F.col("geom")).alias("_bb"), *region_extra
    )
    cells = region_cells(regions.select("id", "geom"), cell_deg)
    entry = F.struct(
        "region_id",
        "interior",
        F.when(~F.col("interior"), F.col("geom")).alias("geom"),
        "_bb",
        *region_extra,
    )
    per_cell = (
        cells.join(F.broadcast(shapes), "region_id")
        .groupBy("cx", "cy")
        .agg(F.collect_list(entry).alias("_cands"))
    )
    # Upper bound from the regions alone: every cell of a region's box
    # carrying all of its vertices.
    bb = F.col("_bb")
    box_cells = (grid_cell(bb["max_lon"], cell_deg) - grid_cell(bb["min_lon"], cell_deg) + 1) * (
        grid_cell(bb["max_lat"], cell_deg) - grid_cell(bb["min_lat"], cell_deg) + 1
    )
    bound = shapes.agg(
        F.coalesce(F.sum(box_cells * F.size(F.flatten(F.flatten(F.col("geom"))))), F.lit(0)).alias("v"),
        F.coalesce(F.sum(box_cells), F.lit(0)).alias("n"),
    ).first()
    if bound["v"] > CELL_VERTEX_LIMIT or bound["n"] > BROADCAST_ROW_LIMIT:
        pairs = contained_in(facts, regions, key, point_col, cell_deg)
        return facts.join(pairs, key, "left")
    px = F.col(point_col)["lon"]
    py = F.col(point_col)["lat"]
    located = facts.withColumn("_cx", grid_cell(px, cell_deg)).withColumn("_cy", grid_cell(py, cell_deg))
    pc = F.broadcast(per_cell)
    joined = located.join(pc, (located["_cx"] == pc["cx"]) & (located["_cy"] == pc["cy"]), "left")

    def hit(c):
        inside_box = (
            (px > c["_bb"]["min_lon"]) & (px < c["_bb"]["max_lon"]) & (py > c["_bb"]["min_lat"]) & (py < c["_bb"]["max_lat"])
        )
        return c["interior"] | (inside_box & polygon_contains(c["geom"], px, py))

    hits = F.filter(F.coalesce(F.col("_cands"), F.array()), hit)
    out = joined.select(*[F.col(c) for c in facts.columns], F.explode_outer(hits).alias("_hit"))
    return out.select(
        *facts.columns,
        F.col("_hit.region_id").alias("region_id"),
        *[F.col(f"_hit.{c}").alias(c) for c in region_extra],
    )


def best_region_per_zoom(pairs: DataFrame, region_zoom: DataFrame, key: str = "tree_id") -> DataFrame:
    """Highest-priority region per ``(key, zoom_level)``.

    NULL priority ranks above every number; ties go to the lowest region id.
    Written as a grouped minimum over a sort key instead of a window, so the
    candidates are reduced map-side before the shuffle and a capture with
    many candidate regions never needs a sort of its own.
    """
    rz = broadcast_if_small(
        region_zoom.select("region_id", "zoom_level", "priority").dropDuplicates()
    )
    cand = pairs.select(key, "region_id").join(rz, "region_id")
    order = F.struct(
        F.when(F.col("priority").isNull(), 0).otherwise(1).alias("_n"),
        (-F.col("priority")).alias("_p"),
        F.col("region_id").alias("_r"),
        F.col("priority").alias("_prio"),
    )
    best = cand.groupBy(key, "zoom_level").agg(F.min(order).alias("_b"))
    return best.select(
        key,
        "zoom_level",
        F.col("_b._r").alias("region_id"),
        F.col("_b._prio").alias("priority"),
    )


def countries_in_continent(geo_regions: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Distinct ``(continent, region_id, country_name)`` where a continent
    region strictly contains a country's stored centroid."""
    countries = geo_regions.where(F.col("type_id") == 1).where(F.col("centroid").isNotNull()).select(
        F.col("id").alias("country_id"), F.col("name").alias("country_name"), F.col("centroid")
    )
    continents = geo_regions.where(F.col("type_id") == 2).select(
        "id", "geom", F.col("name").alias("continent")
    )
    pairs = points_in_regions(countries, continents, "centroid", cell_deg)
    return pairs.select(
        "continent", F.col("country_id").alias("region_id"), "country_name"
    ).distinct()


def largest_region_per_name(geo_regions: DataFrame) -> DataFrame:
    """Region of largest planar area for each distinct name; ties to the
    lowest id.  A grouped maximum over ``(area, -id)``, no window."""
    areas = geo_regions.select(
        "name", F.col("id").alias("region_id"), polygon_area(F.col("geom")).alias("area_deg2"), "centroid"
    )
    best = areas.groupBy("name").agg(
        F.max(F.struct(F.col("area_deg2"), (-F.col("region_id")).alias("_neg"), "region_id", "centroid")).alias("_b")
    )
    return best.select(
        "name",
        F.col("_b.region_id").alias("region_id"),
        F.col("_b.area_deg2").alias("area_deg2"),
        F.col("_b.centroid").alias("centroid"),
    )
