"""Known trees, prediction quality, term blocks and subtrees on small cases."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from helpers import duck_over
from pyspark.sql import functions as F

from fieldspark.functions.geo import geodesic_distance_m
from fieldspark.operators.hierarchy import org_descendants, roots_frame
from fieldspark.plans.earnings import match_terms
from fieldspark.plans.known_trees import match_captures_to_trees
from fieldspark.plans.species_quality import species_model_quality
from fieldspark.sources.tables import Tables

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
CAPTURE = "id long, active boolean, approved boolean, lat double, lon double, time_created timestamp"
TREE = "id long, status string, created_at timestamp, latest_capture_id long, lat double, lon double"


def test_captures_find_the_nearest_known_tree(spark):
    later = DAY + dt.timedelta(days=1)
    captures = spark.createDataFrame([
        (1, True, True, 10.0, 179.99999, DAY),       # a tree on the other side of the meridian
        (2, True, True, 89.99999, 0.0, DAY),         # and across the pole
        (3, True, True, 20.0, 20.0, DAY),            # two equal trees; one not known yet; one dead
        (4, True, True, 50.0, 50.0, DAY),            # nothing near
        (5, True, True, None, 20.0, DAY),            # no position
        (6, True, True, 20.0, 20.0, DAY),            # already the latest of a tree
        (7, True, None, 20.0, 20.0, DAY),            # not approved
    ], CAPTURE)
    known = spark.createDataFrame([
        (10, "active", DAY, None, 10.0, -179.99999),
        (11, "active", DAY, None, 89.99999, 180.0),
        (14, "active", DAY, 6, 20.00001, 20.0),
        (13, "active", DAY, None, 20.00001, 20.0),
        (12, "active", later, None, 20.0, 20.0),
        (9, "Active", DAY, None, 20.0, 20.0),
        (8, "active", DAY, None, None, None),
    ], TREE)
    got = {r.capture_id: (r.tree_id, r.distance_m) for r in match_captures_to_trees(captures, known).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: 10, 2: 11, 3: 13, 4: None, 5: None}
    assert got[1][1] == pytest.approx(2.1926, abs=1e-3)
    assert got[2][1] == pytest.approx(2.2339, abs=1e-3)


def test_tree_pairs_are_not_sorted(spark):
    captures = spark.createDataFrame([(k, True, True, 20.0, 20.0, DAY) for k in (1, 1, None)], CAPTURE)
    known = spark.createDataFrame([(k, "active", DAY, None, 20.00001, 20.0 + k % 2 / 1e5) for k in range(9, 1, -1)], TREE)
    found = match_captures_to_trees(captures, known)
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.capture_id or 0, r.tree_id) for r in found.collect()) == [(0, None), (1, 2), (1, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_known_trees_match_a_plain_search(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    pairs = duck_over(os.path.join(data_root, folder)).execute("""
        SELECT c.id, t.id, c.lat, c.lon, t.lat, t.lon FROM trees c JOIN tree t
        ON abs(c.lat - t.lat) < 0.0001 AND t.created_at <= c.time_created AND t.status = 'active'
        WHERE c.active AND c.approved AND c.id NOT IN (SELECT latest_capture_id FROM tree WHERE latest_capture_id IS NOT NULL)
    """).fetchall()
    metres = geodesic_distance_m(F.col("lat"), F.col("lon"), F.col("la"), F.col("lo"))
    measured = spark.createDataFrame(pairs, "id long, tree_id long, lat double, lon double, la double, lo double").select("id", "tree_id", metres.alias("m"))
    want = {}
    for r in measured.collect():
        if r.m <= 6:
            want[r.id] = min(want.get(r.id, (9e9, 0)), (round(r.m, 6), r.tree_id))
    got = {r.capture_id: (round(r.distance_m, 6), r.tree_id) for r in match_captures_to_trees(t.trees, t.tree).collect() if r.tree_id is not None}
    assert got.keys() == want.keys()
    assert all(got[k][1] == want[k][1] and got[k][0] == pytest.approx(want[k][0], abs=1e-5) for k in want)


def test_prediction_quality(spark):
    species = spark.createDataFrame([(1, "Oak"), (2, " oak "), (3, "Elm"), (4, None)], "id long, name string")
    files = spark.createDataFrame([
        ("a.jpg.json", '{"oak": 0.95, "elm": 0.1}'),
        ("b.jpg.json", '{"elm": 0.65}'),
        ("c.jpg.json", "{}"),
        ("d.jpg.json", "no object"),
        ("e.jpg.json", '{"oak": 0.5, "elm": 0.5, "yew": 0.9}'),
    ], "file_name string, body string")
    trees = spark.createDataFrame(
        [(2, "x/a.jpg"), (1, "x/b.jpg"), (3, "x/c.jpg"), (3, "x/d.jpg"), (4, "x/a.jpg"), (None, "x/a.jpg"), (3, "e.jpg"), (1, None)],
        "species_id long, image_url string",
    )
    got = {(r.threshold, r.species_id): tuple(r)[2:] for r in species_model_quality(files, trees, species, (0.6, 0.4)).collect()}
    assert got == {
        (0.4, 1): (1, 1, 1, 0.5, 0.5), (0.4, 3): (0, 1, 2, 0.0, 0.0),
        (0.6, 1): (1, 0, 1, 1.0, 0.5), (0.6, 3): (0, 1, 2, 0.0, 0.0),
    }


def test_terms_of_any_length(spark):
    rng = random.Random(4)
    zone = dt.timezone.utc

    def day() -> dt.datetime:
        return DAY + dt.timedelta(days=rng.randrange(-900, 900), hours=rng.choice([0, 0, 7]))

    terms = [(i, *sorted((day(), day())), True) for i in range(6)]
    terms.append((9, dt.datetime(2025, 3, 1, tzinfo=zone), dt.datetime(9999, 12, 31, tzinfo=zone), True))
    times = [day() for _ in range(300)] + [t for x in terms for t in x[1:3]] + [dt.datetime(2900, 1, 1, tzinfo=zone)]
    captures = spark.createDataFrame(list(enumerate(times)), "id long, time_created timestamp")
    frame = spark.createDataFrame(terms, "id long, start_date timestamp, end_date timestamp, active boolean")
    want = {}
    for i, t in enumerate(times):
        inside = sorted((s, e, k) for k, s, e, _ in terms if s <= t < e)
        if inside:
            want[i] = (inside[0][2], len(inside))
    assert {r.id: (r.term_id, r.terms_matched) for r in match_terms(captures, frame).collect()} == want


def test_subtrees_of_a_long_chain_with_a_cycle(spark):
    edges = [(i, i + 1) for i in range(20)] + [(20, 0), (5, 5), (3, 4), (100, 101), (None, 7)]
    frame = spark.createDataFrame(edges, "parent_id long, child_id long")
    got = {(r.root_id, r.org_id): r.depth for r in org_descendants(frame, roots_frame(spark, [2, 101])).collect()}
    assert got == {(2, (2 + k) % 21): k for k in range(21)} | {(101, 101): 0}
