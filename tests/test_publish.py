"""Write steps: slices are replaced alone, exports refuse published names,
and appended tables read back with the job's rows."""

from __future__ import annotations

import json
import os

import pytest

from fieldspark.plans.clusters import clusters_at
from fieldspark.plans.leaderboard import CONTINENT_BOARDS, GLOBAL_BOARD, country_boards
from fieldspark.plans.publish import publish_clusters, publish_export, publish_leaderboard, publish_tokens
from fieldspark.plans.tokens import mint_tokens
from fieldspark.sources.sinks import AlreadyPublished
from fieldspark.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def test_leaderboard_replaces_only_its_config(spark, tables, tmp_path):
    path = str(tmp_path / "config")
    other = spark.createDataFrame([("other-config", '{"x": 1}')], "name string, data string")
    other.write.partitionBy("name").parquet(path)
    publish_leaderboard(country_boards(tables.trees, tables.geo_regions), path)
    rows = {r.name: r.data for r in spark.read.parquet(path).collect()}
    assert rows["other-config"] == '{"x": 1}'
    doc = json.loads(rows["country-leader-board"])
    assert list(doc) == [GLOBAL_BOARD] + CONTINENT_BOARDS
    assert doc["Antarctica"] == [] and doc["Australia"] == []
    assert 0 < len(doc[GLOBAL_BOARD]) <= 10
    planted = [e["planted"] for e in doc[GLOBAL_BOARD]]
    assert planted == sorted(planted, reverse=True)


def test_clusters_replace_one_zoom(spark, tables, tmp_path):
    path = str(tmp_path / "clusters")
    old = spark.createDataFrame([(10, 5, 0.0, 0.0), (14, 1, 9.0, 9.0)], "zoom_level int, count long, lon double, lat double")
    old.write.partitionBy("zoom_level").parquet(path)
    fresh = clusters_at(tables.trees, 14, 0.005)
    publish_clusters(fresh, path, 14)
    back = spark.read.parquet(path)
    assert back.where("zoom_level = 10").count() == 1
    assert back.where("zoom_level = 14").count() == fresh.count()
    assert back.where("zoom_level = 14").agg({"count": "sum"}).first()[0] == fresh.agg({"count": "sum"}).first()[0]


def test_export_refuses_published_name(spark, tables, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    published = spark.createDataFrame([("growers-2024-01-01.csv",)], "name string")
    with pytest.raises(AlreadyPublished):
        publish_export(df, str(tmp_path / "x"), "growers-2024-01-01.csv", published)
    publish_export(df, str(tmp_path / "y"), "growers-2024-02-01.csv", published)
    assert os.path.exists(tmp_path / "y")


def test_tokens_append_and_stamp(spark, tables, tmp_path):
    res = mint_tokens(tables.trees, tables.planter, tables.org_edges, wallet_id="w-9")
    publish_tokens(res, str(tmp_path / "tokens"), str(tmp_path / "trees"))
    tokens = spark.read.parquet(str(tmp_path / "tokens"))
    trees = spark.read.parquet(str(tmp_path / "trees"))
    assert tokens.count() == res.tokens.count() > 0
    stamped = trees.join(tokens.selectExpr("tree_id AS id", "token_id AS t"), "id")
    assert stamped.where("token_id = t").count() == tokens.count()
    assert trees.count() == tables.trees.count()


def test_retry_after_a_failed_second_write_adds_nothing(spark, tables, tmp_path):
    """The second table's place is taken at first, so its write fails."""
    from fieldspark.plans.identity import link_persons, new_entity_rows
    from fieldspark.plans.publish import publish_links

    taken = tmp_path / "taken"
    taken.mkdir()
    minted = mint_tokens(tables.trees, tables.planter, tables.org_edges)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publish_tokens(minted, str(tmp_path / "tokens"), str(taken))
    publish_tokens(minted, str(tmp_path / "tokens"), str(tmp_path / "trees"))
    tokens = spark.read.parquet(str(tmp_path / "tokens"))
    assert tokens.count() == tokens.select("tree_id").distinct().count() == minted.tokens.count() > 0

    entity = str(tmp_path / "entity")
    new_entity_rows(link_persons(tables.planter, tables.entity, tables.org_edges).entities).limit(0).write.parquet(entity)
    first = link_persons(tables.planter, tables.entity, tables.org_edges)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publish_links(first, entity, str(taken))
    stored = {r.stakeholder_uuid: r.id for r in spark.read.parquet(entity).collect()}
    grown = tables.entity.unionByName(spark.read.parquet(entity), allowMissingColumns=True)
    again = link_persons(tables.planter, grown, tables.org_edges)
    publish_links(again, entity, str(tmp_path / "planter"))
    assert {r.stakeholder_uuid: r.id for r in spark.read.parquet(entity).collect()} == stored
    linked = {r.id: r.person_id for r in spark.read.parquet(str(tmp_path / "planter")).collect()}
    assert all(linked[r.planter_id] == stored[r.stakeholder_uuid] for r in first.entities.collect())


def test_handles_and_unreadable_files_are_written_once(spark, tmp_path):
    from fieldspark.plans.publish import publish_authors, quarantine_predictions

    # Bodies are made up: one object, one cut short, one with text after it.
    files = spark.createDataFrame([("a.json", '{"X": 0.9}'), ("b.json", '{"X": 0.'), ("c.json", '{"X": 1} end')], "file_name string, body string")
    for names in (["ann", "Ann"], ["ann", "bo"]):
        publish_authors(spark.createDataFrame([(n,) for n in names], "handle string"), str(tmp_path / "authors"))
        quarantine_predictions(files, str(tmp_path / "bad"))
    assert sorted(r.handle for r in spark.read.parquet(str(tmp_path / "authors")).collect()) == ["Ann", "ann", "bo"]
    assert sorted(r.file_name for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == ["b.json", "c.json"]


def test_migrated_rows_are_written_once(spark, tmp_path):
    # Made-up captures; the second has a planter without an account.
    from fieldspark.plans.migration import migrate_captures, publish_captures

    columns = "id long, uuid string, planter_id long, active boolean, approved boolean, planting_organization_id long"
    rows = [(1, "a", 5, True, True, 1), (2, "b", 6, True, True, 1), (3, "c", None, True, True, 1), (4, "d", 5, True, None, 1)]
    trees = spark.createDataFrame(rows, columns).selectExpr(
        "*", "timestamp'2024-01-01' AS time_created", "0D AS lat", "0D AS lon", "'' AS note", "'' AS image_url"
    )
    accounts = spark.createDataFrame([(8, 5), (7, 5), (1, None)], "id long, planter_id long")
    for _ in range(2):
        publish_captures(migrate_captures(trees, accounts), str(tmp_path / "captures"), str(tmp_path / "quarantine"))
    assert [(r.uuid, r.grower_account_id) for r in spark.read.parquet(str(tmp_path / "captures")).collect()] == [("a", 7)]
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()) == [2, 3]
