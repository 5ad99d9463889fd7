"""Single-linkage clusters equal a brute-force union-find."""

from __future__ import annotations

import random

from fieldspark.operators import clustering
from fieldspark.operators.clustering import cluster_cells, cluster_summaries, point_labels
from fieldspark.operators.components import connected_components


def brute(points, eps):
    parent = list(range(len(points)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, (_, xi, yi) in enumerate(points):
        for j in range(i + 1, len(points)):
            _, xj, yj = points[j]
            if ((xi - xj) ** 2 + (yi - yj) ** 2) ** 0.5 <= eps:
                parent[find(i)] = find(j)
    groups = {}
    for i, (k, _, _) in enumerate(points):
        groups.setdefault(find(i), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


def labels(spark, points, eps):
    df = spark.createDataFrame(points, "k long, x double, y double")
    return {r.key: (r.cluster_id, r.cluster_size) for r in point_labels(cluster_cells(df, eps, "k")).collect()}


def test_chain_on_a_parallel(spark):
    pts = [(1, 0.0, 5.0), (2, 0.004, 5.0), (3, 0.008, 5.0), (4, 0.02, 5.0)]
    assert labels(spark, pts, 0.005) == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_random_points_match_brute_force(spark):
    rnd = random.Random(7)
    pts = []
    k = 0
    # Dense spots, long chains, repeated positions and lone points.
    for cx, cy in [(0.0, 0.0), (0.05, 0.01), (-0.3, 0.2)]:
        for _ in range(60):
            k += 1
            pts.append((k, cx + rnd.gauss(0, 0.004), cy + rnd.gauss(0, 0.004)))
    for i in range(40):
        k += 1
        pts.append((k, 1.0 + i * 0.0049, 1.0 + (i % 2) * 0.0001))
    for _ in range(10):
        k += 1
        pts.append((k, pts[5][1], pts[5][2]))
    for _ in range(30):
        k += 1
        pts.append((k, rnd.uniform(-2, 2), rnd.uniform(-2, 2)))
    for eps in (0.005, 0.02):
        assert labels(spark, pts, eps) == brute(pts, eps)


def test_summaries_count_repeats(spark):
    pts = [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.001, 0.0), (4, 1.0, 1.0)]
    df = spark.createDataFrame(pts, "k long, x double, y double")
    got = sorted((r["count"], round(r.lon, 6)) for r in cluster_summaries(cluster_cells(df, 0.005, "k")).collect())
    assert got == [(1, 1.0), (3, round(0.001 / 3, 6))]


def test_dense_points_on_both_sides_of_a_border(spark):
    """Thousands of points face each other at almost exactly the linking distance."""
    rnd = random.Random(3)
    eps, k = 0.01, 4000
    for gap, clusters in ((eps * (1 - 1e-12), 1), (eps * (1 + 1e-9), 2)):
        left = [(i, -rnd.random() * eps / 2, rnd.random() * eps) for i in range(k)]
        right = [(k + i, gap + rnd.random() * eps / 2, rnd.random() * eps) for i in range(k)]
        left[7], right[9] = (7, 0.0, eps / 3), (k + 9, gap, eps / 3)
        got = labels(spark, left + right, eps)
        assert set(got.values()) == ({(0, 2 * k)} if clusters == 1 else {(0, k), (k, k)})


def test_positions_exactly_at_the_distance_link(spark):
    eps = 0.25
    pts = [(1, 0.0, 0.0), (2, 0.25, 0.0), (3, 0.25, 0.25), (4, 0.5000001, 0.25), (5, -7.0, -3.0), (6, -7.15, -3.2)]
    assert labels(spark, pts, eps) == brute(pts, eps)


def test_dense_sites_need_no_finer_cells(spark, monkeypatch):
    """Crowded neighbouring cells link by their outermost points alone."""

    def unexpected(*_):
        raise AssertionError("cells of one site were split")

    monkeypatch.setattr(clustering, "_settle_open_pairs", unexpected)
    rnd = random.Random(5)
    pts = [(i, rnd.uniform(-0.02, 0.02), rnd.uniform(-0.02, 0.02)) for i in range(6000)]
    assert set(labels(spark, pts, 0.005).values()) == {(0, 6000)}


def test_components_of_chains_stars_and_random_edges(spark):
    rnd = random.Random(9)
    chain = list(range(1000, 1200))
    rnd.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((5, k) for k in range(6, 40)), (3, 3), (41, 40), (40, 41)]
    edges += [(rnd.randrange(2000, 2150), rnd.randrange(2000, 2150)) for _ in range(80)]
    root = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in root:
        for u, v in edges:
            if u != v:
                root[u] = root[v] = min(root[u], root[v])
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert sorted((r.node, r.root) for r in got) == sorted(root.items())
