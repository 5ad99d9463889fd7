"""Streams give their batch twin's answer however the input is cut into
files and batches, and across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from fieldspark.plans.maps import assign_regions
from fieldspark.plans.tokens import mint_tokens
from fieldspark.sources.tables import Tables, file_stream
from fieldspark.streaming import jobs
from helpers import rows_of


def land(table_path: str, folder: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files whose names sort against their arrival."""
    t = pq.read_table(table_path)
    os.makedirs(folder, exist_ok=True)
    n = t.num_rows
    names = []
    base = 1_700_000_000
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        name = os.path.join(folder, f"part-{parts - i:04d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), name)
        # The file source takes files in modification-time order; space them
        # out so that arrival order is the table order.
        os.utime(name, (base + 10 * i, base + 10 * i))
        names.append(name)
    return names


def run(query):
    query.awaitTermination()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def late_flags(times: pd.Series, allowed: pd.Timedelta) -> pd.Series:
    prior = times.cummax().shift(1)
    return (times < prior - allowed).fillna(False)


def test_daily_counts_match_batch_across_batches_and_restart(spark, small, tmp_path):
    landing = tmp_path / "landing"
    files = land(os.path.join(small, "trees.parquet"), str(landing), 6)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # First run sees half of the files, then the rest arrives.
    os.makedirs(tmp_path / "held")
    hidden = [str(tmp_path / "held" / os.path.basename(f)) for f in files[3:]]
    for f, h in zip(files[3:], hidden):
        os.rename(f, h)
    run(jobs.start_daily_counts(file_stream(spark, str(landing), "trees", 1), out, ckpt))
    for f, h in zip(files[3:], hidden):
        os.rename(h, f)
    run(jobs.start_daily_counts(file_stream(spark, str(landing), "trees", 2), out, ckpt))
    got = {r.day.isoformat(): r.capture_count for r in jobs.daily_counts(spark, out).collect()}

    df = pq.read_table(os.path.join(small, "trees.parquet")).to_pandas()
    late = late_flags(df["time_created"], pd.Timedelta(days=2))
    active = df["active"].astype("boolean").fillna(False).astype(bool)
    kept = df[~late & active]
    want = kept.groupby(kept["time_created"].dt.tz_convert("UTC").dt.date)["uuid"].nunique()
    assert got == {d.isoformat(): int(n) for d, n in want.items()}
    assert jobs.late_rows(spark, out).first()["late_rows"] == int(late.sum())


def test_tokens_and_regions_match_batch(spark, small, tmp_path):
    landing = tmp_path / "landing"
    land(os.path.join(small, "trees.parquet"), str(landing), 4)
    t = Tables(spark, small)
    stream = file_stream(spark, str(landing), "trees", 1)
    from fieldspark.operators.hierarchy import in_scope, org_scope

    scoped = in_scope(t.planter, "organization_id", org_scope(t.org_edges, 100))
    run(jobs.start_mint_tokens(stream, scoped, "w-1", str(tmp_path / "tok"), str(tmp_path / "c1")))
    batch = mint_tokens(t.trees, t.planter, t.org_edges, wallet_id="w-1").tokens
    assert rows_of(jobs.minted(spark, str(tmp_path / "tok"))) == rows_of(batch)

    run(jobs.start_region_assignment(stream, t.geo_regions, t.region_zoom, str(tmp_path / "reg"), str(tmp_path / "c2")))
    batch = assign_regions(t.trees, t.geo_regions, t.region_zoom).tree_region
    assert rows_of(jobs.assigned(spark, str(tmp_path / "reg"))) == rows_of(batch)


@pytest.mark.parametrize("per_batch", [1, 2, None])
def test_results_do_not_depend_on_batches(spark, small, tmp_path, per_batch):
    """The same counts and late rows for one, two or all files a batch."""
    land(os.path.join(small, "trees.parquet"), str(tmp_path / "trees"), 5)
    out = str(tmp_path / "days")
    run(jobs.start_daily_counts(file_stream(spark, str(tmp_path / "trees"), "trees", per_batch), out, str(tmp_path / "c1")))
    whole = str(tmp_path / "whole")
    run(jobs.start_daily_counts(Tables(spark, small).stream("trees"), whole, str(tmp_path / "c2")))
    assert rows_of(jobs.daily_counts(spark, out)) == rows_of(jobs.daily_counts(spark, whole))
    assert rows_of(jobs.late_rows(spark, out)) == rows_of(jobs.late_rows(spark, whole))


def test_stream_reads_every_part_file_of_a_table(spark, data_root, tmp_path):
    from fieldspark.sources.tables import Tables

    source = os.path.join(data_root, "sf0.001", "trees.parquet")
    trees = spark.read.parquet(source)
    trees.repartition(3).write.parquet(str(tmp_path / "trees.parquet"))
    query = Tables(spark, str(tmp_path)).stream("trees").writeStream.format("memory").queryName("all_parts").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("all_parts").count() == trees.count()
