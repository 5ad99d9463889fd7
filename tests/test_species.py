"""Prediction parsing and the review list on made-up prediction files."""

from __future__ import annotations

from fieldspark.plans.species import ingest_predictions, review_counts, species_review, write_back_species

# Made-up prediction files: numbers, numeric text, null, booleans, an empty
# object, a truncated file, an array, a repeated key and a repeated file.
FILES = [
    ("a.jpg.json", '{"Acacia nilotica": 0.91, "acacia nilotica": "0.75", "Mango": null, "Teak": true}'),
    ("b.png.json", '{"Neem": " 0.3", "Shea": 0.7}'),
    ("c.jpg.json", "{}"),
    ("d.jpg.json", '{"Neem": 0.9'),
    ("e.jpg.json", "[0.9]"),
    ("f.jpg.json", '{"Neem": 0.1, "Neem": 0.95}'),
    ("a.jpg.json", '{"Acacia nilotica": 0.91, "acacia nilotica": "0.75", "Mango": null, "Teak": true}'),
    ("noext.json", '{"Baobab": 0.8}'),
]


def frame(spark):
    return spark.createDataFrame(FILES, "file_name string, body string")


def test_ingest(spark):
    got = {r.file_name: r for r in ingest_predictions(frame(spark)).collect()}
    assert len(got) == 7
    assert got["a.jpg.json"].predictions == {"Acacia nilotica": 0.91, "acacia nilotica": 0.75}
    assert got["a.jpg.json"].image_name == "a.jpg" and got["a.jpg.json"].species_count == 2
    assert got["b.png.json"].predictions == {"Neem": 0.3, "Shea": 0.7}
    assert got["c.jpg.json"].parsed and got["c.jpg.json"].predictions == {}
    assert not got["d.jpg.json"].parsed and got["d.jpg.json"].species_count == 0
    assert not got["e.jpg.json"].parsed
    assert got["f.jpg.json"].predictions == {"Neem": 0.95}


def test_review(spark):
    pairs = {(r.file_name, r.species): r for r in species_review(frame(spark), 0.7, "https://x.invalid/in").pairs.collect()}
    assert set(pairs) == {
        ("a.jpg.json", "Acacia nilotica"),
        ("a.jpg.json", "acacia nilotica"),
        ("f.jpg.json", "Neem"),
        ("noext.json", "Baobab"),
    }
    r = pairs[("a.jpg.json", "acacia nilotica")]
    assert r.image_url == "https://x.invalid/in/a.jpg" and r.review_name == "a_acacia nilotica.jpg"
    assert pairs[("noext.json", "Baobab")].review_name == "noext_Baobab"
    c = review_counts(frame(spark), 0.7).first()
    assert (c.files, c.parsed_files, c.passing_pairs) == (7, 5, 4)


def test_quarantine_lists_unparsed_files(spark):
    from fieldspark.plans.species import quarantined_predictions

    got = sorted(r.file_name for r in quarantined_predictions(frame(spark)).collect())
    assert got == ["d.jpg.json", "e.jpg.json"]


def test_only_a_whole_json_object_counts_as_parsed(spark):
    from fieldspark.plans import species

    # Deliberately damaged bodies, made up for the test.
    bodies = {'{"N": 0.9}': True, '{"N": 0.9, "N": 0.8}': True, "{}": True, '{"N": 0.9} trailing': False, '{"N": 0.9}{"M": 1}': False, '{"N": 0.9},{"M": 1}': False, "{'N': 0.9}": False, "": False, "[1]": False,
              '{"a": 1}]': False, '{"a": 0.9}]]': False, '{"a": 1}],[{"b": 1}': False, '{"a": 1},': False, "null": False}
    df = spark.createDataFrame([(f"{i}.json", b) for i, b in enumerate(bodies)], "file_name string, body string")
    rows = {r.file_name: r.parsed for r in species.ingest_predictions(df).collect()}
    assert rows == {f"{i}.json": ok for i, ok in enumerate(bodies.values())}
    assert species.quarantined_predictions(df).count() == 11


def test_likeliest_species_goes_back_to_each_capture(spark):
    species = spark.createDataFrame([(3, "Neem"), (2, " neem "), (5, "Teak"), (4, "Shea"), (9, None)], "id long, name string")
    files = spark.createDataFrame(
        [("a.jpg.json", '{"NEEM ": 0.8, "Teak": 0.8, "Unknown": 0.99}')] * 2
        + [("b.jpg.json", '{"Teak": 0.7}'), ("c.jpg.json", '{"Teak": 0.9, "Shea": "0.95"}'), ("d.jpg.json", '{"Teak": 0.9')],
        "file_name string, body string",
    )
    trees = spark.createDataFrame(
        [(1, "h/x/a.jpg", 7), (2, "a.jpg", None), (3, "h/b.jpg", 7), (4, "h/c.jpg", 4), (5, "h/d.jpg", 4), (6, None, 4)],
        "id long, image_url string, species_id long",
    )
    got = sorted(tuple(r) for r in write_back_species(files, trees, species).collect())
    assert got == [(1, 2, 0.8, 7), (2, 2, 0.8, None), (4, 4, 0.95, 4)]
