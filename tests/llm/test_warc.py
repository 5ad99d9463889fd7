"""Archives read back through their index; pages are made up for the test."""

from fieldspark.llm import warc
from fieldspark.llm.tables import materialize
from fieldspark.llm.warc import CaptureIndex, capture_key, digest, read_archives, write_archives


def test_round_trip_and_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LINES", 3)
    pages = [(i, f"https://www.site{i % 4}.example.org/p/{i % 7}?q=é", f"<p>{i % 5}</p>\r\n\r\nü") for i in range(40)]
    pages += [(40, None, None), (41, "http://x.org", ""), (42, "line\r\nbreak", "z" * 200_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = materialize(write_archives(df, str(tmp_path)), "test-archives")
    rows = {r.page_id: r for r in read_archives(files).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        payload = (html or "").encode()
        want = (page, len(payload), digest(payload), "response" if page == first else "revisit", None if page == first else first)
        assert tuple(rows[page]) == want
    key = df.where("page_id = 8").select(capture_key(df.url)).first()[0]
    assert key == "org,example,site0)/p/1?q=é"
    found = [r for f in files.collect() for r in CaptureIndex(f["archive"], f["index"]).find(key)]
    assert {h["WARC-Record-ID"] for h, _ in found} == {"<urn:page:8>", "<urn:page:36>"}
    assert all(h["WARC-Target-URI"] == "https://www.site0.example.org/p/1?q=%C3%A9" and h["WARC-Date"].endswith("Z") for h, _ in found)


def test_archives_are_read_by_a_task_each(spark, tmp_path):
    pages = spark.range(2000).selectExpr("id AS page_id", "concat('http://h', id % 50, '.org') AS url", "repeat(md5(string(id % 900)), 99) AS html")
    files = materialize(write_archives(pages.repartition(4), str(tmp_path)), "test-archives")
    assert read_archives(files).rdd.getNumPartitions() == files.count()


def test_repeated_rows(spark, tmp_path):
    rows = [(2, "http://a.org", "x", 0), (2, "http://a.org", "x", 0), (1, "http://b.org", "x", 0), (1, "http://b.org", "x", 0)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, first int")
    found = read_archives(materialize(write_archives(df, str(tmp_path)), "test-archives"))
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found.collect()) == [(1, "response", None)] * 2 + [(2, "revisit", 1)] * 2


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(materialize(write_archives(df, str(tmp_path)), "test-archives")).count() == 0
