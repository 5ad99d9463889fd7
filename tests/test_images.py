"""Image selection keeps to its bounds; staging and scoring judge images alone."""

import hashlib
import math
import pickle

from fieldspark.plans.images import colour_model, fetch_images, images_for_org, images_in_box, score_images, stage_images
from fieldspark.plans.species import confident_predictions, scored_as_ingested
from fieldspark.sources.files import NamedFiles
from fieldspark.sources.sinks import write_manifest

INSIDE = {"lat": -30.0, "lon": 3.0, "org": 103, "at": "2024-01-01 00:00:00"}


def captures(spark, **cases):
    rows = [(name, *(INSIDE | change).values()) for name, change in cases.items()]
    named = spark.createDataFrame(rows, "image_url string, lat double, lon double, org long, at string")
    return named.selectExpr("image_url", "lat", "lon", "org AS planting_organization_id", "CAST(at AS timestamp) AS time_created")


def urls(df):
    return sorted(r.image_url for r in df.collect())


def test_box_bounds_are_outside(spark, tmp_path):
    trees = captures(
        spark, inside={}, north={"lat": -27.0}, south={"lat": -33.0}, west={"lon": 0.0}, east={"lon": 6.0},
        first={"at": "2023-07-24 00:00:00"}, last={"at": "2024-07-24 00:00:00"}, nowhere={"lat": None}, undated={"at": None},
    )
    found = images_in_box(trees.union(trees.where("image_url = 'inside'")).union(trees.selectExpr("NULL", *trees.columns[1:])))
    assert urls(found) == ["inside", "inside"]
    write_manifest(found, str(tmp_path / "manifest"))
    assert [r["source-ref"] for r in spark.read.json(str(tmp_path / "manifest")).collect()] == ["inside", "inside"]


def test_organization_since_is_inside(spark):
    trees = captures(spark, edge={"at": "2020-10-23 00:00:00"}, before={"at": "2020-10-22 23:59:59"}, other={"org": 104}, none={"org": None}, later={})
    assert urls(images_for_org(trees)) == ["edge", "later"]


def ppm(width, height, pixels):
    return b"P6\n%d %d\n255\n" % (width, height) + bytes(pixels)


def test_staging_writes_one_file_per_name(spark, tmp_path):
    # Made-up images; three share a name and some cannot be staged.
    rows = [
        ("https://h.invalid/b/x.jpg", b"second"), ("https://h.invalid/a/x.jpg", b"first"), ("https://h.invalid/0/x.jpg", None),
        ("plain", b""), ("https://h.invalid/y.jpg?size=1&c=%20", b"query"), ("https://h.invalid/", b"no name"),
        ("https://h.invalid/..", b"up"), ("https://h.invalid/" + "n" * 300, b"long name"), ("https://h.invalid/X.jpg", b"case"),
    ]
    folder = tmp_path / "staged"
    df = spark.createDataFrame(rows, "image_url string, content binary").repartition(5)
    got = {r.image_url: r for r in stage_images(df, str(folder)).collect()}
    written = {"x.jpg": b"first", "plain": b"", "y.jpg?size=1&c=%20": b"query", "X.jpg": b"case"}
    assert {f.name: f.read_bytes() for f in folder.iterdir()} == written
    assert {r.staged_name: (r.size, r.sha256) for r in got.values() if r.staged} == {
        name: (len(content), hashlib.sha256(content).hexdigest()) for name, content in written.items()
    }
    assert all(r.error and r.size is None and r.sha256 is None for r in got.values() if not r.staged)
    assert "a/x.jpg" in got["https://h.invalid/b/x.jpg"].error


def test_a_repeated_write_leaves_one_file(tmp_path):
    files = pickle.loads(pickle.dumps(NamedFiles(str(tmp_path))))
    for _ in range(2):
        files.write("a.bin", b"same")
    (tmp_path / files.unfinished / "left-by-a-lost-task").write_bytes(b"half")
    files.discard()
    assert [f.name for f in tmp_path.iterdir()] == ["a.bin"]


def test_scoring_fails_broken_images_alone(spark):
    # Made-up pictures: all red, one pixel of each colour, and damaged ones.
    red, mixed = ppm(2, 1, [255, 0, 0] * 2), ppm(1, 3, [255, 0, 0, 0, 255, 0, 0, 0, 255])
    broken = [None, b"", b"<html>", red[:-1], red + b" ", ppm(0, 1, []), red.replace(b"255\n", b"254\n"), red.replace(b"2 1", b"2  1")]
    rows = [("red", red), ("mixed", mixed), *[(f"broken{i}", b) for i, b in enumerate(broken)]]
    df = spark.createDataFrame(rows, "image_url string, content binary").coalesce(1)
    got = {r.image_url: (r.status, r.probabilities) for r in score_images(df, colour_model).collect()}
    powers = [math.exp(6.5), math.exp(-3), math.exp(-3.5)]
    names = ["Kamo rita", "Lusena bodi", "Yako mise"]
    assert got["red"] == ("scored", {n: round(p / sum(powers), 4) for n, p in zip(names, powers)})
    powers = [math.exp(0.5), 1, math.exp(-0.5)]
    assert got["mixed"] == ("scored", {n: round(p / sum(powers), 4) for n, p in zip(names, powers)})
    assert all(got[f"broken{i}"] == ("failed", None) for i in range(len(broken)))


def test_model_is_the_callers_and_may_fail_on_one_picture(spark):
    def load():
        def model(pictures):
            if any(p.shape[0] == 3 for p in pictures):
                raise RuntimeError("too high")
            return [{"wide": float(p.shape[1])} for p in pictures]

        return model

    rows = [(str(h), ppm(2, h, [0] * 6 * h)) for h in range(1, 6)]
    scored = score_images(spark.createDataFrame(rows, "image_url string, content binary").coalesce(1), load)
    assert {r.image_url for r in scored.collect() if r.status == "scored"} == {"1", "2", "4", "5"}
    pairs = confident_predictions(scored_as_ingested(scored), 0.7)
    assert sorted(r.probability for r in pairs.collect()) == [2.0] * 4


def test_a_failed_fetch_keeps_its_row(spark):
    def fetch(url):
        if "missing" in url:
            raise FileNotFoundError(url)
        return url.encode()

    df = spark.createDataFrame([("a",), ("missing",)], "image_url string")
    assert {r.image_url: r.content for r in fetch_images(df, fetch).collect()} == {"a": b"a", "missing": None}
