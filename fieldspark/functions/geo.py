"""Planar and ellipsoidal geometry as Spark column expressions.

Points are ``struct<lon, lat>``; a ring is an array of points whose last
vertex repeats the first; a polygon is ``array<array<ring>>`` (parts, rings;
the first ring of a part is its shell, later rings are holes).  Everything
here is built from higher-order array functions and arithmetic, so it runs
inside the JVM next to the scan and needs no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)


def _cross(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    """Orientation of ``p`` against the directed edge ``a -> b`` (twice the
    signed triangle area; positive when ``p`` lies to the left)."""
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def _edge_terms(ring: Column, i: Column, px: Column, py: Column):
    a = F.get(ring, i - 1)
    b = F.get(ring, i)
    ax, ay, bx, by = a["lon"], a["lat"], b["lon"], b["lat"]
    return ax, ay, bx, by, _cross(ax, ay, bx, by, px, py)


def ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    """Number of ring edges crossed by the ray from ``p`` towards +lon.

    The crossing test uses the same orientation value as ``on_ring`` so that
    the two never disagree about a point: an upward edge is crossed when
    ``p`` lies strictly left of it, a downward edge when strictly right.
    """
    n = F.size(ring)

    def step(acc, i):
        ax, ay, bx, by, cr = _edge_terms(ring, i, px, py)
        straddles = (ay > py) != (by > py)
        crosses = straddles & F.when(by > ay, cr > 0).otherwise(cr < 0)
        return acc + F.when(crosses, 1).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0), step)


def on_ring(ring: Column, px: Column, py: Column) -> Column:
    """True when ``p`` lies on an edge or vertex of ``ring``."""
    n = F.size(ring)

    def touches(i):
        ax, ay, bx, by, cr = _edge_terms(ring, i, px, py)
        return (
            (cr == 0)
            & (px >= F.least(ax, bx))
            & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by))
            & (py <= F.greatest(ay, by))
        )

    return F.exists(F.sequence(F.lit(1), n - 1), touches)


def strictly_inside_ring(ring: Column, px: Column, py: Column) -> Column:
    return ((ring_crossings(ring, px, py) % 2) == 1) & ~on_ring(ring, px, py)


def inside_or_on_ring(ring: Column, px: Column, py: Column) -> Column:
    return ((ring_crossings(ring, px, py) % 2) == 1) | on_ring(ring, px, py)


def polygon_contains(geom: Column, px: Column, py: Column) -> Column:
    """True when ``p`` lies strictly inside some part of ``geom`` and neither
    inside nor on any hole of that part.  Edges count as outside."""

    def part_contains(part):
        shell_ok = strictly_inside_ring(F.get(part, 0), px, py)
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        in_hole = F.exists(holes, lambda h: inside_or_on_ring(h, px, py))
        return shell_ok & ~in_hole

    return F.exists(geom, part_contains)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a closed ring, in square degrees."""
    n = F.size(ring)

    def step(acc, i):
        a = F.get(ring, i - 1)
        b = F.get(ring, i)
        return acc + (a["lon"] * b["lat"] - b["lon"] * a["lat"])

    return F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0.0), step) / 2.0


def polygon_area(geom: Column) -> Column:
    """Planar area: per part, the shell's area minus its holes' areas."""

    def part_area(part):
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        hole_area = F.aggregate(holes, F.lit(0.0), lambda acc, h: acc + F.abs(ring_signed_area(h)))
        return F.abs(ring_signed_area(F.get(part, 0))) - hole_area

    return F.aggregate(geom, F.lit(0.0), lambda acc, p: acc + part_area(p))


def polygon_bounds(geom: Column) -> Column:
    """``struct(min_lon, min_lat, max_lon, max_lat)`` over every vertex."""
    verts = F.flatten(F.flatten(geom))
    lons = F.transform(verts, lambda p: p["lon"])
    lats = F.transform(verts, lambda p: p["lat"])
    return F.struct(
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )


def grid_cell(x: Column, size: float) -> Column:
    """Index of the grid cell of side ``size`` holding coordinate ``x``."""
    return F.floor(x / F.lit(size)).cast("long")


# Iterations of Vincenty's longitude recurrence; it settles to machine
# precision within a handful for any pair that is not nearly antipodal.
VINCENTY_ITERATIONS = 12


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once.

    Column expressions have no local variables, and a value used several
    times would be copied into the expression tree each time; binding it
    to a lambda variable of a one-element ``transform`` keeps the tree (and
    the work) linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _vincenty_terms(lam: Column, u: Column) -> Column:
    """``struct(ss, cs, sigma, sa, c2a, c2sm)`` for longitude difference
    ``lam`` on the auxiliary sphere (``u`` holds the reduced latitudes)."""
    return let(
        F.struct(F.sin(lam).alias("sl"), F.cos(lam).alias("cl")),
        lambda sc: let(
            F.struct(
                F.sqrt(
                    (u["cu2"] * sc["sl"]) * (u["cu2"] * sc["sl"])
                    + (u["cu1"] * u["su2"] - u["su1"] * u["cu2"] * sc["cl"])
                    * (u["cu1"] * u["su2"] - u["su1"] * u["cu2"] * sc["cl"])
                ).alias("ss"),
                (u["su1"] * u["su2"] + u["cu1"] * u["cu2"] * sc["cl"]).alias("cs"),
                (u["cu1"] * u["cu2"] * sc["sl"]).alias("num"),
            ),
            lambda s1: let(
                F.struct(
                    s1["ss"].alias("ss"),
                    s1["cs"].alias("cs"),
                    F.atan2(s1["ss"], s1["cs"]).alias("sigma"),
                    F.when(s1["ss"] == 0, F.lit(0.0)).otherwise(s1["num"] / s1["ss"]).alias("sa"),
                ),
                lambda s2: let(
                    F.struct(
                        s2["ss"].alias("ss"),
                        s2["cs"].alias("cs"),
                        s2["sigma"].alias("sigma"),
                        s2["sa"].alias("sa"),
                        (1.0 - s2["sa"] * s2["sa"]).alias("c2a"),
                    ),
                    lambda s3: F.struct(
                        s3["ss"].alias("ss"),
                        s3["cs"].alias("cs"),
                        s3["sigma"].alias("sigma"),
                        s3["sa"].alias("sa"),
                        s3["c2a"].alias("c2a"),
                        F.when(s3["c2a"] == 0, F.lit(0.0))
                        .otherwise(s3["cs"] - 2.0 * u["su1"] * u["su2"] / s3["c2a"])
                        .alias("c2sm"),
                    ),
                ),
            ),
        ),
    )


# Above this many metres the short-step formula hands over to Vincenty.
EXACT_ABOVE_M = 150.0
NEAR_ANTIPODE_DEG = 10.0


def short_step_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres for short steps on the WGS84 ellipsoid.

    The north-south offset is scaled by the meridional radius of curvature
    and the east-west offset by the prime-vertical radius times the cosine,
    both at the mean latitude; the longitude difference is wrapped.  Up to a
    few hundred metres this agrees with the ellipsoidal geodesic to within
    micrometres, and it is plain arithmetic that compiles with the scan.
    """
    phi = F.radians((lat1 + lat2) / 2.0)
    s = F.sin(phi)
    w = F.sqrt(1.0 - WGS84_E2 * s * s)
    n_rad = F.lit(WGS84_A) / w
    m_rad = F.lit(WGS84_A * (1 - WGS84_E2)) / (w * w * w)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(F.pmod(lon2 - lon1 + 180.0, F.lit(360.0)) - 180.0)
    north = m_rad * dlat
    east = n_rad * F.cos(phi) * dlon
    return F.sqrt(north * north + east * east)


def geodesic_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance in metres between two points on the WGS84
    ellipsoid.

    Steps up to ``EXACT_ABOVE_M`` (nearly all field steps) use the
    short-step formula; longer ones use Vincenty's inverse formula, and those
    within ``NEAR_ANTIPODE_DEG`` of the antipode a search for the azimuth.  Each is
    evaluated only on its rows.
    """
    short = short_step_distance_m(lat1, lon1, lat2, lon2)
    across = F.abs(F.pmod(lon2 - lon1, F.lit(360.0)) - 180.0)
    far = (F.abs(lat1 + lat2) < NEAR_ANTIPODE_DEG) & (across * F.cos(F.radians(lat1)) < NEAR_ANTIPODE_DEG)
    return (
        F.when(short <= EXACT_ABOVE_M, short)
        .when(far, antipodal_distance_m(lat1, lon1, lat2, lon2))
        .otherwise(vincenty_distance_m(lat1, lon1, lat2, lon2))
    )


def _longitude_change(t: Column) -> Column:
    """How far the longitude on the auxiliary sphere exceeds that on the ellipsoid."""
    f = WGS84_F
    return let(
        (f / 16.0 * t["c2a"] * (4.0 + f * (4.0 - 3.0 * t["c2a"]))),
        lambda c: (1.0 - c)
        * f
        * t["sa"]
        * (t["sigma"] + c * t["ss"] * (t["c2sm"] + c * t["cs"] * (-1.0 + 2.0 * t["c2sm"] * t["c2sm"]))),
    )


def _arc_length_m(t: Column) -> Column:
    """Length on the ellipsoid of an arc ``t`` of the auxiliary sphere."""
    b_axis = (1 - WGS84_F) * WGS84_A
    ep2 = (WGS84_A * WGS84_A - b_axis * b_axis) / (b_axis * b_axis)
    return let(
        t["c2a"] * ep2,
        lambda usq: let(
            F.struct(
                (1.0 + usq / 16384.0 * (4096.0 + usq * (-768.0 + usq * (320.0 - 175.0 * usq)))).alias("a"),
                (usq / 1024.0 * (256.0 + usq * (-128.0 + usq * (74.0 - 47.0 * usq)))).alias("b"),
            ),
            lambda k: F.when(t["sigma"] == 0, F.lit(0.0)).otherwise(
                b_axis
                * k["a"]
                * (
                    t["sigma"]
                    - k["b"]
                    * t["ss"]
                    * (
                        t["c2sm"]
                        + k["b"]
                        / 4.0
                        * (
                            t["cs"] * (-1.0 + 2.0 * t["c2sm"] * t["c2sm"])
                            - k["b"]
                            / 6.0
                            * t["c2sm"]
                            * (-3.0 + 4.0 * t["ss"] * t["ss"])
                            * (-3.0 + 4.0 * t["c2sm"] * t["c2sm"])
                        )
                    )
                )
            ),
        ),
    )


def vincenty_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance in metres between two points on the WGS84
    ellipsoid that are not nearly antipodal (Vincenty's inverse formula, 1975).

    The longitude recurrence runs a fixed number of times inside one
    ``aggregate`` expression and every intermediate value is bound once
    (``let``), so the whole computation is one JVM column expression of
    modest size.  Coincident points give 0.
    """
    u1 = F.atan((1 - WGS84_F) * F.tan(F.radians(lat1)))
    u2 = F.atan((1 - WGS84_F) * F.tan(F.radians(lat2)))
    inputs = F.struct(
        F.sin(u1).alias("su1"),
        F.cos(u1).alias("cu1"),
        F.sin(u2).alias("su2"),
        F.cos(u2).alias("cu2"),
        F.radians(lon2 - lon1).alias("big_l"),
    )

    def solve(u):
        def step(lam, _i):
            return let(_vincenty_terms(lam, u), lambda t: u["big_l"] + _longitude_change(t))

        lam = F.aggregate(F.sequence(F.lit(1), F.lit(VINCENTY_ITERATIONS)), u["big_l"], step)
        return let(_vincenty_terms(lam, u), _arc_length_m)

    return let(inputs, solve)


# Halvings of the azimuth range, down to the precision of a double.
AZIMUTH_HALVINGS = 53


def _arc_from(azimuth: Column, u: Column) -> Column:
    """The arc that leaves the first point at ``azimuth`` and first reaches the second
    one's latitude northwards; ``lam`` is its longitude difference on the sphere."""
    return let(
        F.struct(
            (F.sin(azimuth) * u["cu1"]).alias("sa"),
            (F.cos(azimuth) * u["cu1"]).alias("n1"),
        ),
        lambda g: let(
            F.struct(
                g["sa"].alias("sa"),
                g["n1"].alias("n1"),
                F.sqrt(F.greatest(g["n1"] * g["n1"] + u["cu2"] * u["cu2"] - u["cu1"] * u["cu1"], F.lit(0.0))).alias("n2"),
            ),
            lambda h: let(
                F.struct(
                    h["sa"].alias("sa"),
                    F.atan2(u["su1"], h["n1"]).alias("s1"),
                    F.atan2(u["su2"], h["n2"]).alias("s2"),
                    (F.atan2(h["sa"] * u["su2"], h["n2"]) - F.atan2(h["sa"] * u["su1"], h["n1"])).alias("lam"),
                ),
                lambda k: F.struct(
                    F.sin(k["s2"] - k["s1"]).alias("ss"),
                    F.cos(k["s2"] - k["s1"]).alias("cs"),
                    (k["s2"] - k["s1"]).alias("sigma"),
                    k["sa"].alias("sa"),
                    (1.0 - k["sa"] * k["sa"]).alias("c2a"),
                    F.cos(k["s1"] + k["s2"]).alias("c2sm"),
                    k["lam"].alias("lam"),
                ),
            ),
        ),
    )


def antipodal_distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance in metres on the WGS84 ellipsoid, for any two points.

    Between nearly antipodal points Vincenty's recurrence does not settle.  Here the
    azimuth at the start is the unknown.  With the point farther from the equator first
    and in the south, the longitude that a geodesic reaches grows with its azimuth, so
    halving the range of azimuths always finds it.  What remains of the longitude, all of
    it between points on the equator, adds its length at the azimuth found.
    """
    u1 = F.atan((1 - WGS84_F) * F.tan(F.radians(lat1)))
    u2 = F.atan((1 - WGS84_F) * F.tan(F.radians(lat2)))
    first = F.when(F.abs(u1) >= F.abs(u2), u1).otherwise(u2)
    second = F.when(F.abs(u1) >= F.abs(u2), u2).otherwise(u1)
    # A start on the equator counts as a trace south of it.
    south = -F.greatest(F.abs(first), F.lit(1e-200))
    inputs = let(
        F.struct(south.alias("b1"), F.when(first > 0, -second).otherwise(second).alias("b2")),
        lambda b: F.struct(
            F.sin(b["b1"]).alias("su1"),
            F.cos(b["b1"]).alias("cu1"),
            F.sin(b["b2"]).alias("su2"),
            F.cos(b["b2"]).alias("cu2"),
            F.abs(F.radians(F.pmod(lon2 - lon1 + 180.0, F.lit(360.0)) - 180.0)).alias("big_l"),
        ),
    )

    def solve(u):
        def left(arc):
            return u["big_l"] - arc["lam"] + _longitude_change(arc)

        def halve(low, i):
            middle = low + math.pi * F.pow(F.lit(0.5), i)
            return let(middle, lambda m: F.when(let(_arc_from(m, u), left) >= 0, m).otherwise(low))

        azimuth = F.aggregate(F.sequence(F.lit(1), F.lit(AZIMUTH_HALVINGS)), F.lit(0.0), halve)
        return let(_arc_from(azimuth, u), lambda arc: _arc_length_m(arc) + WGS84_A * arc["sa"] * left(arc))

    return let(inputs, solve)


def geojson_point(lon: Column, lat: Column) -> Column:
    """GeoJSON text of a point, longitude first; NULL for a NULL point."""
    return F.when(
        lon.isNotNull() & lat.isNotNull(),
        F.to_json(F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))),
    )


# Vertices per quarter circle when a point or line is buffered.
BUFFER_QUAD_SEGMENTS = 8
