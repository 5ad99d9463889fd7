"""Job-level laws: reruns add nothing, validation blocks writes, payout
tiers, and results independent of partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldspark.functions.money import tiered_amount
from fieldspark.plans.earnings import contract_earnings
from fieldspark.plans.identity import (
    StakeholderSyncError,
    link_persons,
    sync_stakeholders,
    write_stakeholders,
)
from fieldspark.plans.maps import assign_regions
from fieldspark.plans.tokens import mint_tokens
from fieldspark.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "odd"))


def test_payout_tiers(spark):
    df = spark.createDataFrame([(n,) for n in (0, 99, 100, 199, 999, 1000, 5000)], "n long")
    got = [float(r.a) for r in df.select(tiered_amount(F.col("n")).alias("a")).collect()]
    assert got == [0, 0, 120000, 120000, 1080000, 1200000, 1200000]


def test_earnings_rerun_adds_nothing(tables):
    first = contract_earnings(tables.trees, tables.planter, tables.entity, tables.org_edges, tables.contract_terms)
    trees2 = first.trees.cache()
    stamped = trees2.where(F.col("earnings_id").isNotNull()).count()
    assert first.earnings.agg(F.sum("captures_count")).first()[0] <= stamped
    again = contract_earnings(trees2, tables.planter, tables.entity, tables.org_edges, tables.contract_terms)
    assert again.earnings.count() == 0


def test_tokens_rerun_adds_nothing(tables):
    first = mint_tokens(tables.trees, tables.planter, tables.org_edges, wallet_id="w")
    assert first.tokens.count() > 0
    assert mint_tokens(first.trees.cache(), tables.planter, tables.org_edges, wallet_id="w").tokens.count() == 0
    assert mint_tokens(tables.trees, tables.planter, tables.org_edges, wallet_id=None).tokens.count() == 0


def test_link_rerun_adds_nothing(tables):
    first = link_persons(tables.planter, tables.entity, tables.org_edges)
    assert first.entities.count() > 0
    assert link_persons(first.planter.cache(), tables.entity, tables.org_edges).entities.count() == 0


def test_assign_rerun_adds_nothing(tables):
    first = assign_regions(tables.trees, tables.geo_regions, tables.region_zoom)
    assert first.tree_region.count() > 0
    again = assign_regions(first.trees.cache(), tables.geo_regions, tables.region_zoom)
    assert again.tree_region.count() == 0


def test_results_do_not_depend_on_partitioning(spark, tables):
    base = sorted(contract_earnings(tables.trees, tables.planter, tables.entity, tables.org_edges, tables.contract_terms).earnings.collect())
    shuffled = tables.trees.repartition(7)
    again = sorted(contract_earnings(shuffled, tables.planter, tables.entity, tables.org_edges, tables.contract_terms).earnings.collect())
    assert base == again


def test_sync_validation_on_built_tables(spark, tmp_path):
    # Made-up organizations and persons: person 11 holds two planters.
    entity = spark.createDataFrame(
        [(100, "o", "Root", None, None, None, None, "org-100"), (101, "o", "Child", None, None, None, None, "org-101"),
         (10, "p", None, "A", "B", None, None, "p-10"), (11, "p", None, "C", "D", None, None, "p-11")],
        "id long, type string, name string, first_name string, last_name string, email string, phone string, stakeholder_uuid string",
    )
    edges = spark.createDataFrame([(100, 101)], "parent_id long, child_id long")
    planter = spark.createDataFrame(
        [(1, "A", "B", "a@x", "1", "f", "img1", 101, 10), (2, "C", "D", None, None, "m", "img2", 101, 11),
         (3, "C", "D", None, None, "m", "img3", 999, 11)],
        "id long, first_name string, last_name string, email string, phone string, gender string, image_url string, "
        "organization_id long, person_id long",
    )
    res = sync_stakeholders(entity, planter, edges, root=100)
    rows = {r.person_id: r for r in res.rows.collect()}
    assert rows[10].parent_stakeholder_id == "org-101" and rows[10].planter_count == 1
    assert rows[11].planter_count == 2 and rows[11].logo_url == "img2"
    with pytest.raises(StakeholderSyncError):
        write_stakeholders(res, str(tmp_path / "s"), str(tmp_path / "r"))
    assert not (tmp_path / "s").exists()
    ok = sync_stakeholders(entity, planter.where("id < 3"), edges, root=100)
    assert write_stakeholders(ok, str(tmp_path / "s2"), str(tmp_path / "r2")) == 2
    rel = {tuple(r) for r in spark.read.parquet(str(tmp_path / "r2")).collect()}
    assert rel == {("org-101", "p-10"), ("org-101", "p-11")}


def test_sketches_stay_within_their_error(spark, tables):
    from fieldspark.plans.maps import approx_distinct_planters_by_country, country_members
    from fieldspark.plans.quality import approx_planter_volume_quantiles, planter_counts

    est = {r.region_id: r.planters_estimate for r in approx_distinct_planters_by_country(tables.trees, tables.geo_regions).collect()}
    exact = {
        r.region_id: r.n
        for r in country_members(tables.trees, tables.geo_regions, ("planter_id",))
        .where(F.col("planter_id").isNotNull())
        .groupBy("region_id")
        .agg(F.count_distinct("planter_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())

    counts = sorted(r.n for r in planter_counts(tables.trees).collect())
    for r in approx_planter_volume_quantiles(tables.trees).collect():
        ranks = [i / len(counts) for i, c in enumerate(counts) if c == r.value]
        assert ranks and min(abs(x - r.q) for x in ranks) <= 0.01 + 1 / len(counts)
