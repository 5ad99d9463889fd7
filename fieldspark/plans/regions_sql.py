"""Brute-force containment in DuckDB SQL, used by the reference SQL of the
region jobs.

It tests every capture against every edge of every region whose box holds
it, with the same rules as the Spark join (strictly inside a shell, outside
or on a hole counts as outside, edges are outside), but with no grid, so it
checks the grid join independently.  ``containment_sql`` returns CTE text
that defines ``contains(key, region_id)``; the caller first defines
``pts(key, px, py)`` and names the region types to test.
"""

from __future__ import annotations


def containment_sql(type_filter: str = "TRUE", p: str = "", pts: str = "pts") -> str:
    """CTEs ending in ``{p}contains(key, region_id)`` over the points of
    CTE ``pts``; ``p`` prefixes every CTE name so that one query can hold
    several containment tests."""
    return region_edges_sql(type_filter, p) + f""",
{p}boxes AS (
  SELECT region_id, min(least(ax, bx)) AS x0, max(greatest(ax, bx)) AS x1,
         min(least(ay, by_)) AS y0, max(greatest(ay, by_)) AS y1
  FROM {p}edges GROUP BY region_id
),
{p}pip_cand AS (
  SELECT q.key, q.px, q.py, b.region_id
  FROM {pts} q JOIN {p}boxes b ON q.px > b.x0 AND q.px < b.x1 AND q.py > b.y0 AND q.py < b.y1
),
{p}edge_tests AS (
  SELECT c.key, c.region_id, e.pi, e.ri, c.px, c.py, e.ax, e.ay, e.bx, e.by_,
         (e.bx - e.ax) * (c.py - e.ay) - (e.by_ - e.ay) * (c.px - e.ax) AS cr
  FROM {p}pip_cand c JOIN {p}edges e ON c.region_id = e.region_id
),
{p}ring_hits AS (
  SELECT key, region_id, pi, ri,
         sum(CASE WHEN ((ay > py) <> (by_ > py))
                   AND (CASE WHEN by_ > ay THEN cr > 0 ELSE cr < 0 END) THEN 1 ELSE 0 END) % 2 = 1 AS odd,
         bool_or(cr = 0 AND px >= least(ax, bx) AND px <= greatest(ax, bx)
                 AND py >= least(ay, by_) AND py <= greatest(ay, by_)) AS on_edge
  FROM {p}edge_tests GROUP BY key, region_id, pi, ri
),
{p}part_hits AS (
  SELECT key, region_id, pi,
         bool_or(ri = 1 AND odd AND NOT on_edge) AS in_shell,
         bool_or(ri > 1 AND (odd OR on_edge)) AS in_hole
  FROM {p}ring_hits GROUP BY key, region_id, pi
),
{p}contains AS (
  SELECT DISTINCT key, region_id FROM {p}part_hits WHERE in_shell AND NOT in_hole
)"""


def region_edges_sql(type_filter: str = "TRUE", p: str = "") -> str:
    """CTEs ending in ``{p}edges(region_id, pi, ri, ax, ay, bx, by_)``."""
    return f"""
{p}regions_f AS (
  SELECT id, type_id, name, geom FROM geo_regions WHERE {type_filter}
),
{p}part_rows AS (
  SELECT id AS region_id, geom, unnest(generate_series(1, len(geom))) AS pi FROM {p}regions_f
),
{p}ring_rows AS (
  SELECT region_id, pi, geom[pi] AS part, unnest(generate_series(1, len(geom[pi]))) AS ri FROM {p}part_rows
),
{p}vert_rows AS (
  SELECT region_id, pi, ri, part[ri] AS ring, unnest(generate_series(1, len(part[ri]) - 1)) AS vi FROM {p}ring_rows
),
{p}edges AS (
  SELECT region_id, pi, ri,
         ring[vi].lon AS ax, ring[vi].lat AS ay, ring[vi + 1].lon AS bx, ring[vi + 1].lat AS by_
  FROM {p}vert_rows
)"""


def region_area_sql(p: str = "") -> str:
    """CTE ``{p}areas(region_id, area)`` over ``{p}edges``: shells minus holes."""
    return f"""
{p}ring_areas AS (
  SELECT region_id, pi, ri, abs(0.5 * sum(ax * by_ - bx * ay)) AS a FROM {p}edges GROUP BY region_id, pi, ri
),
{p}areas AS (
  SELECT region_id, sum(CASE WHEN ri = 1 THEN a ELSE -a END) AS area FROM {p}ring_areas GROUP BY region_id
)"""


# Active captures with a point, as ``pts``.
ACTIVE_POINTS_SQL = """
pts AS (
  SELECT id AS key, estimated_geometric_location.lon AS px, estimated_geometric_location.lat AS py
  FROM trees
  WHERE active AND estimated_geometric_location.lon IS NOT NULL AND estimated_geometric_location.lat IS NOT NULL
)"""

# Every capture with a point, as ``pts``.
ALL_POINTS_SQL = """
pts AS (
  SELECT id AS key, estimated_geometric_location.lon AS px, estimated_geometric_location.lat AS py
  FROM trees
  WHERE estimated_geometric_location.lon IS NOT NULL AND estimated_geometric_location.lat IS NOT NULL
)"""
