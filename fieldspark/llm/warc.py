"""Web pages as WARC archives with a two-level capture index.

Pages are sorted by their URL with the host reversed, so one site lies together,
and written as gzip members, one record each.  Every archive has an index: its
capture lines in compressed blocks, and a directory with the first key of each
block.  A lookup searches the directory, opens one block and reads one record.

A payload that another page already has is stored once; the other pages become
revisit records that name it.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.files import create, open_input
from fieldspark.llm.tables import materialize, read
from fieldspark.session import scratch_path

#: Characters that stay as they are in a URI; others are percent-encoded.
_URI = "%/:?#[]@!$&'()*+,;=-._~"

#: Capture lines per compressed index block.
LINES = 500


def capture_key(url: Column) -> Column:
    """The URL without scheme and "www.", host labels reversed: ``org,example)/path``."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(rest, F.length(host) + 1, F.length(rest)))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, sha1: str, refers_to: int | None, written: str) -> bytes:
    """One WARC record; a revisit carries the length of its payload, not the payload."""
    kind = "response" if refers_to is None else "revisit"
    body = payload if refers_to is None else b""
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {written}", f"WARC-Target-URI: {quote(url, safe=_URI)}",
        f"WARC-Payload-Digest: sha1:{sha1}", f"X-Payload-Length: {len(payload)}", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


class CaptureIndex:
    """The index of one archive: a block directory in memory, blocks on demand."""

    def __init__(self, archive: str, index: str):
        self.archive, self.index = open_input(archive), open_input(index)
        size = self.index.size()
        start = int.from_bytes(self.index.read_at(8, size - 8), "little")
        self.directory = json.loads(zlib.decompress(self.index.read_at(size - 8 - start, start)))
        self.firsts = [key for key, _, _ in self.directory]

    def block(self, k: int) -> list[list]:
        """Capture lines (key, page, offset, length) of a block, in key order."""
        _, offset, length = self.directory[k]
        return json.loads(zlib.decompress(self.index.read_at(length, offset)))

    def record(self, line: list) -> tuple[dict[str, str], bytes]:
        return parse(gzip.decompress(self.archive.read_at(line[3], line[2])))

    def find(self, key: str) -> list[tuple[dict[str, str], bytes]]:
        """All records of a capture key."""
        found, k = [], max(bisect.bisect_left(self.firsts, key) - 1, 0)
        while k < len(self.firsts) and self.firsts[k] <= key:
            lines = self.block(k)
            at = bisect.bisect_left(lines, key, key=lambda line: line[0])
            while at < len(lines) and lines[at][0] == key:
                found.append(self.record(lines[at]))
                at += 1
            k += 1
        return found


def write_archives(pages: DataFrame, folder: str, smallest: int = 0) -> DataFrame:
    """Write (page_id, url, html) below ``folder``: one row (archive, index) per file.

    Of equal payloads with at least ``smallest`` bytes, the one with the smallest
    page_id is the response.  Null html counts as empty, a null url as "".  Repeated
    rows are written each time.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.coalesce("url", F.lit(""))
    known = ["page_id", capture_key(url).alias("key"), F.sha1(html.cast("binary")).alias("sha1")]
    # Only ids and digests meet to find the first page of each payload.  Its number then
    # travels beside the page, so that pages are shuffled once.
    plain = pages.select(*known)
    first = plain.groupBy("sha1").agg(F.min("page_id").alias("first"))
    leaders = plain.join(first, "sha1").where("page_id != first").distinct()
    rows = leaders.select(*plain.columns, "first", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = rows.union(pages.select(*known, F.lit(None).cast("long").alias("first"), url.alias("url"), html.alias("html")))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, leader, led = None, None, None
        for batch in batches:
            for page, key, sha1, first, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if html is None:
                    leader, led = first, (page, sha1)
                    continue
                if archive is None:
                    stem = f"pages-{TaskContext.get().partitionId():05d}"
                    (archive, out), (index, lines_out) = create(folder, stem, ".warc.gz"), create(folder, stem, ".index")
                    at, place, lines, directory = 0, 0, [], []
                payload = html.encode()
                refers_to = leader if led == (page, sha1) and len(payload) >= smallest else None
                data = gzip.compress(record(page, url, payload, digest(payload), refers_to, written), 1, mtime=0)
                out.write(data)
                lines.append([key, page, at, len(data)])
                at += len(data)
                if len(lines) == LINES:
                    place = _close_block(lines_out, lines, directory, place)
                    lines = []
        if archive is not None:
            place = _close_block(lines_out, lines, directory, place) if lines else place
            lines_out.write(zlib.compress(json.dumps(directory).encode()) + place.to_bytes(8, "little"))
            out.close()
            lines_out.close()
            yield pa.RecordBatch.from_pydict({"archive": [archive], "index": [index]})

    # Python compares strings by code point, Spark by UTF-8 bytes: the same order.
    places = ["key", "page_id", "sha1"]
    return rows.repartitionByRange(*places).sortWithinPartitions(*places, F.desc_nulls_last("first")).mapInArrow(run, "archive string, index string")


def _close_block(out, lines: list[list], directory: list[list], place: int) -> int:
    data = zlib.compress(json.dumps(lines).encode())
    out.write(data)
    directory.append([lines[0][0], place, len(data)])
    return place + len(data)


def read_archives(files: DataFrame) -> DataFrame:
    """Every record through the index: page_id, payload_bytes, payload_digest,
    record_type, refers_to.  Payloads of responses are checked against their digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                captures = CaptureIndex(archive, index)
                for k in range(len(captures.directory)):
                    rows = []
                    for line in captures.block(k):
                        head, body = captures.record(line)
                        sha1, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                        if kind == "response" and digest(body) != sha1:
                            raise ValueError(f"damaged record of page {line[1]} in {archive}")
                        refers = head.get("WARC-Refers-To")
                        rows.append((line[1], int(head["X-Payload-Length"]), sha1, kind, refers and int(refers[10:-1])))
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                    )

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # As many partitions as archives; otherwise these short rows would share a task.
    return files.select("archive", "index").repartition(max(files.count(), 1), "archive").mapInArrow(run, schema)


def run_archives(spark: SparkSession, root: str) -> DataFrame:
    files = write_archives(read(spark, root, "pages"), scratch_path(spark, "archives"))
    return read_archives(materialize(files, "archive-files"))
