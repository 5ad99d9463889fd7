"""Exports read back unchanged and parts respect their size bound."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import re

import pytest
from fieldspark.sources.sinks import (
    CSV_READ_OPTIONS,
    AlreadyPublished,
    refuse_if_published,
    replace_slice,
    write_csv,
    write_csv_parts,
)

# Made-up rows with awkward text: quotes, commas, newlines, padding, empty
# and NULL values, and non-ASCII letters.
ROWS = [
    (1, 'say "hi"', "a,b", dt.datetime(2024, 1, 1, 0, 0, 0)),
    (2, "line\nbreak", "  padded  ", dt.datetime(2024, 1, 2, 3, 4, 5, 600000)),
    (3, "", None, None),
    (4, "Ñandú ça", "x", dt.datetime(2024, 6, 30, 0, 0, 0)),
]
SCHEMA = "id long, a string, b string, t timestamp"


def read_back(spark, path, schema=SCHEMA):
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "out")
    write_csv(df, path, order=["id"])
    back = sorted(read_back(spark, path).collect())
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(df.collect())]
    body = open(path, encoding="utf-8", newline="").read()
    assert body.startswith("id,a,b,t\n1,") and [line[:2] for line in body.splitlines() if line[1:2] == ","] == ["1,", "2,", "3,", "4,"]
    assert '3,"",,' in body
    assert os.listdir(tmp_path) == ["out"]
    with pytest.raises(FileExistsError):
        write_csv(df, path)


def test_parts_equal_those_of_a_sequential_writer(spark, tmp_path):
    # Made-up rows: quotes, line breaks, empty and NULL text, and rows longer than a part.
    awkward = ['say "hi"', "a,b", "line\nbreak", "", None, " padded ", "ü" * 9, "#", "\\", "'"]
    rows = [(i * 7 - 900, "x" * (i % 50 if i % 97 else 9000), awkward[i % 10], dt.datetime(2024, 1, 1)) for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    path, whole, max_bytes = str(tmp_path / "parts"), str(tmp_path / "whole.csv"), 4096
    write_csv_parts(df.repartition(7), path, "id", max_bytes)
    write_csv(df, whole, ["id"])
    header, *lines = re.split(rb"(?<=\n)(?=-?[0-9]+,)", open(whole, "rb").read())
    want = [header]
    for line in lines:
        if len(want[-1]) > max_bytes:
            want.append(header)
        want[-1] += line
    got = [open(f, "rb").read() for k in range(len(want)) for f in glob.glob(os.path.join(path, f"part={k}", "*.csv"))]
    assert got == want and len(glob.glob(os.path.join(path, "part=*"))) == len(want) > 20


def test_refuses_a_published_name(spark):
    published = spark.createDataFrame([("earning-2024-01.csv",)], "name string")
    with pytest.raises(AlreadyPublished):
        refuse_if_published("earning-2024-01.csv", published)
    refuse_if_published("earning-2024-02.csv", published)


def test_replace_slice_clears_an_empty_slice(spark, tmp_path):
    path = str(tmp_path / "clusters")
    rows = spark.createDataFrame([(14, 3, 1.0, 2.0), (10, 5, 0.0, 0.0)], "zoom_level int, count long, lon double, lat double")
    rows.write.partitionBy("zoom_level").parquet(path)
    replace_slice(rows.where("false"), path, "zoom_level", 14)
    back = spark.read.parquet(path)
    assert sorted(r.zoom_level for r in back.collect()) == [10]
