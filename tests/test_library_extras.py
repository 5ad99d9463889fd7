"""File sources, the earnings export and author provisioning, on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from fieldspark.plans.identity import provision_authors
from fieldspark.plans.reports import export_earnings
from fieldspark.plans.species import (
    ingest_predictions,
    read_prediction_files,
)
from fieldspark.sources.tables import Tables
from helpers import rows_of


def test_prediction_files_round_trip(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(small, "species_predictions.parquet")).to_pandas()
    table = table.drop_duplicates("file_name")
    for name, body in zip(table["file_name"], table["body"]):
        (tmp_path / name).write_text(body, encoding="utf-8")
    files = read_prediction_files(spark, str(tmp_path))
    assert files.count() == len(table)
    want = ingest_predictions(Tables(spark, small).species_predictions)
    assert rows_of(ingest_predictions(files)) == rows_of(want)


def test_export_earnings_month(spark):
    cols = ["id", "worker_id", "contract_id", "funder_id", "amount", "currency", "calculated_at", "consolidation_rule_id",
            "consolidation_period_start", "consolidation_period_end", "payment_confirmation_id", "payment_system",
            "payment_confirmed_by", "payment_confirmation_method", "paid_at", "payment_confirmed_at", "status", "batch_id"]
    paid = [dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31, 23, 59, 59, 999999),
            dt.datetime(2024, 2, 1), None]
    rows = [tuple([f"e{i}"] + [None] * 13 + [p] + [None, "paid", None]) for i, p in enumerate(paid)]
    schema = ", ".join(f"{c} {'timestamp' if c == 'paid_at' else 'string'}" for c in cols)
    name, out = export_earnings(spark.createDataFrame(rows, schema), "2024-02-15")
    assert name == "earning-2024-01.csv"
    assert sorted(r.id for r in out.collect()) == ["e1", "e2"]
    assert out.columns == cols


def test_provision_authors(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("X", "Y")], "parent_id string, child_id string")
    growers = spark.createDataFrame(
        [("w1", "A"), ("w2", "C"), ("w3", "Y"), ("w2", "B"), (None, "A"), ("w4", None)], "wallet string, organization_id string"
    )
    roots = spark.createDataFrame([("A",)], "root_id string")
    first = provision_authors(growers, edges, roots)
    assert sorted(r.handle for r in first.collect()) == ["w1", "w2"]
    assert provision_authors(growers, edges, roots, first).count() == 0
    assert sorted(r.handle for r in provision_authors(growers, edges, None).collect()) == ["w1", "w2", "w3", "w4"]
