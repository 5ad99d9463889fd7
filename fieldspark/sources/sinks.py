"""Sinks: CSV exports, size-bounded CSV parts, table replacement, slice
replacement and the published-export guard.

Every writer takes the destination as an argument and writes through the
DataFrame writer, so the data never passes through the driver.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import fill_in_order

# CSV options for RFC 4180 output: quote with '"' where needed, escape
# quotes by doubling, keep spaces, write NULL as an empty field and the empty
# string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}

# Options to read such a file back with the same values: an unquoted empty
# field is NULL and a quoted empty field is the empty string (the null marker
# is a control character that never occurs in the data, so only a truly
# empty field becomes NULL).
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class AlreadyPublished(RuntimeError):
    """An export with this name is already in the catalog."""


def refuse_if_published(name: str, published: DataFrame | None) -> None:
    """Raise when ``published`` (a frame with a ``name`` column) holds
    ``name``."""
    if published is not None and published.where(F.col("name") == name).limit(1).count():
        raise AlreadyPublished(name)


def write_csv(df: DataFrame, path: str, order: list | None = None) -> None:
    """One CSV file at ``path`` with a header in the frame's column order.

    Spark writes into a new folder beside it; the one file in there then gets its name.
    With ``order`` the rows come in that order; as one file needs one writer, one task
    sorts them, on disk if they are many.
    """
    system, place = fs.FileSystem.from_uri(path)
    if system.get_file_info(place).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    rows = df.repartition(1)
    if order:
        rows = rows.sortWithinPartitions(*order)
    draft = f".unfinished-{uuid.uuid4().hex}"
    rows.write.options(**CSV_OPTIONS).csv(f"{path}{draft}")
    files = system.get_file_info(fs.FileSelector(f"{place}{draft}"))
    system.move(next(f.path for f in files if f.base_name.startswith("part-")), place)
    system.delete_dir(f"{place}{draft}")


def csv_line_bytes(df: DataFrame) -> F.Column:
    """Bytes of a row in a CSV file with its line end, as the CSV writer puts it."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "lineSep")}
    return F.octet_length(F.to_csv(F.struct(*df.columns), options)) + 1


def assign_parts(df: DataFrame, order_col: str, max_bytes: int) -> DataFrame:
    """``df`` with ``part``, the number of its CSV part from 0.

    Parts hold consecutive rows by ``order_col``, a unique long.  A new part starts
    after the row that takes a part, with its header, past ``max_bytes``.
    """
    header = len(",".join(df.columns).encode()) + 1
    sized = df.withColumn("_bytes", csv_line_bytes(df).cast("long"))
    return fill_in_order(sized, order_col, "_bytes", max(max_bytes - header, 0)).drop("_bytes")


def write_csv_parts(df: DataFrame, path: str, order_col: str, max_bytes: int = 1 << 20) -> None:
    """Write ``df`` as CSV parts of bounded size, each with a header and its
    rows in ``order_col`` order; part ``k`` lands in ``path/part=k``.  Parts
    are written in parallel, one file per part."""
    (
        assign_parts(df, order_col, max_bytes)
        .repartition("part")
        .sortWithinPartitions("part", order_col)
        .write.mode("errorifexists")
        .partitionBy("part")
        .options(**CSV_OPTIONS)
        .csv(path)
    )


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh of a table at ``path`` (a new location per run is safest:
    overwriting a path that the frame reads from destroys its input)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_slice(df: DataFrame, path: str, column: str, value) -> None:
    """Replace only the ``column = value`` partition of a table.

    Dynamic partition overwrite replaces the partitions present in ``df``;
    an empty result would leave the old slice in place, so the slice folder
    is written explicitly, which also clears it when ``df`` is empty.
    """
    slice_path = f"{path.rstrip('/')}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(slice_path)


def append_absent(df: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` lacks.

    A job that failed after this write can then run again without a second copy
    of its rows.  Null keys match each other.  A missing table is created.
    """
    try:
        there = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        old = there.select(*[F.col(k).alias(f"_old_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in key]
        df = df.join(old, same, "left_anti")
    df.write.mode("append").parquet(path)


def write_manifest(urls: DataFrame, path: str, url_col: str = "image_url") -> None:
    """One JSON line per URL under the key ``source-ref``."""
    urls.select(F.col(url_col).alias("source-ref")).write.mode("errorifexists").json(path)
