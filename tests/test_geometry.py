"""Point-in-polygon, area and distance on hand-built shapes."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fieldspark.functions.geo import antipodal_distance_m, geodesic_distance_m, polygon_area
from fieldspark.operators.spatial import contained_in, largest_region_per_name


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


# Made-up regions for the test: a square with a square hole, and a region of
# two parts (a square and an island).
SQUARE_WITH_HOLE = [[ring((0, 0), (10, 0), (10, 10), (0, 10)), ring((4, 4), (6, 4), (6, 6), (4, 6))]]
TWO_PARTS = [[ring((20, 0), (22, 0), (22, 2), (20, 2))], [ring((30, 0), (31, 0), (31, 1))]]

POINT_CASES = [
    (1, 1.0, 1.0, {1}),          # inside the shell
    (2, 5.0, 5.0, set()),        # inside the hole
    (3, 4.0, 5.0, set()),        # on the hole's edge
    (4, 0.0, 5.0, set()),        # on the shell's edge
    (5, 10.0, 10.0, set()),      # on a vertex
    (6, 21.0, 1.0, {2}),         # first part of a two-part region
    (7, 30.9, 0.5, {2}),         # the triangular island
    (8, 30.1, 0.5, set()),       # beside the island's diagonal
    (9, 3.999999, 5.0, {1}),     # just outside the hole
    (10, None, None, set()),     # no point
    (11, -5.0, -5.0, set()),     # outside every box
]


@pytest.fixture(scope="module")
def regions(spark):
    rows = [(1, 1, "A", SQUARE_WITH_HOLE), (2, 1, "B", TWO_PARTS)]
    return spark.createDataFrame(
        rows, "id long, type_id long, name string, geom array<array<array<struct<lon:double,lat:double>>>>"
    )


def test_containment_cases(spark, regions):
    pts = spark.createDataFrame(
        [(k, None if x is None else {"lon": x, "lat": y}) for k, x, y, _ in POINT_CASES],
        "k long, p struct<lon:double,lat:double>",
    )
    for cell in (1.0, 0.25, 7.0):
        got = {}
        for r in contained_in(pts, regions.select("id", "geom"), "k", "p", cell).collect():
            got.setdefault(r.k, set()).add(r.region_id)
        for k, _, _, want in POINT_CASES:
            assert got.get(k, set()) == want, (k, cell)


def test_area_subtracts_holes(spark, regions):
    areas = {r.id: r.a for r in regions.select("id", polygon_area(F.col("geom")).alias("a")).collect()}
    assert areas[1] == pytest.approx(100 - 4)
    assert areas[2] == pytest.approx(4 + 0.5)


def test_largest_region_per_name_ties_to_lowest_id(spark):
    sq = [[ring((0, 0), (1, 0), (1, 1), (0, 1))]]
    big = [[ring((0, 0), (2, 0), (2, 2), (0, 2))]]
    df = spark.createDataFrame(
        [(5, 1, "X", sq, None), (3, 3, "X", sq, None), (7, 2, "Y", big, None), (9, 1, "Y", sq, None)],
        "id long, type_id long, name string, geom array<array<array<struct<lon:double,lat:double>>>>, "
        "centroid struct<lon:double,lat:double>",
    )
    got = {r.name: r.region_id for r in largest_region_per_name(df).collect()}
    assert got == {"X": 3, "Y": 7}


def test_geodesic_distance(spark):
    # One degree of latitude at the equator and one of longitude at 60N on
    # the WGS84 ellipsoid, and a 90 m step.
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (60.0, 0.0, 60.0, 0.001), (10.0, 179.9995, 10.0, -179.9995)],
                               "a double, b double, c double, d double")
    out = [r.m for r in df.select(geodesic_distance_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()]
    assert out[0] == pytest.approx(110574.4, rel=2e-4)
    assert out[1] == pytest.approx(55.800, rel=1e-3)
    # Across the antimeridian the short way round.
    assert out[2] == pytest.approx(2 * 0.0005 * math.pi / 180 * 6378137 * math.cos(math.radians(10)), rel=5e-3)


def test_geodesics_near_the_antipode(spark):
    # Lengths by numeric integration along the geodesic; the first two are those of half
    # a meridian and of the equator.
    pairs = {
        (0.0, 0.0, 0.0, 180.0): 20003931.4586,
        (0.0, 10.0, 0.0, -171.0): math.radians(179) * 6378137,
        (0.0, 0.0, 0.5, 179.7): 19944127.4208,
        (0.0, 0.0, 0.5, 179.5): 19936288.5790,
        (30.0, 0.0, -30.0, 179.9): 20003008.4215,
    }
    df = spark.createDataFrame(list(pairs), "a double, b double, c double, d double")
    points = [F.col(c) for c in "abcd"]
    for r in df.select("*", geodesic_distance_m(*points).alias("m"), geodesic_distance_m(*points[2:], *points[:2]).alias("back")).collect():
        assert r.m == pytest.approx(pairs[tuple(r)[:4]], abs=1e-3)
        assert r.back == pytest.approx(r.m, abs=1e-3)


def test_both_geodesic_solutions_agree(spark):
    rng = random.Random(2)
    rows = [(rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-70, 70), rng.uniform(-180, 180)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    points = [F.col(c) for c in "abcd"]
    for r in df.select(geodesic_distance_m(*points).alias("m"), antipodal_distance_m(*points).alias("x")).collect():
        assert r.m == pytest.approx(r.x, abs=1e-3)
