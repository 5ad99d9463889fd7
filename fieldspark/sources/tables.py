"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its schema spelled out, so nothing is inferred and a
column that changes type fails loudly at the scan instead of deep in a job.
Parquet scans keep predicate pushdown and column pruning: a job that touches
two columns of ``trees`` reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)
# parts -> rings -> vertices; the first ring of a part is its shell, later
# rings are holes, every ring closed.
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D, B, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)

SCHEMAS: dict[str, T.StructType] = {
    # One row per photo capture (not per tree).
    "trees": _schema(
        ("id", L),
        ("uuid", S),
        ("planter_id", L),
        ("planting_organization_id", L),
        ("species_id", L),
        ("time_created", TS),
        ("active", B),
        ("approved", B),
        ("lat", D),
        ("lon", D),
        ("estimated_geometric_location", POINT),
        ("cluster_regions_assigned", B),
        ("earnings_id", S),
        ("token_id", S),
        ("device_identifier", S),
        ("planter_identifier", S),
        ("note", S),
        ("image_url", S),
    ),
    # One row per grower account.
    "planter": _schema(
        ("id", L),
        ("first_name", S),
        ("last_name", S),
        ("email", S),
        ("phone", S),
        ("gender", S),
        ("image_url", S),
        ("organization_id", L),
        ("person_id", L),
    ),
    "planter_registrations": _schema(("planter_id", L), ("created_at", TS)),
    # Organizations (type 'o') and persons (type 'p').
    "entity": _schema(
        ("id", L),
        ("type", S),
        ("name", S),
        ("first_name", S),
        ("last_name", S),
        ("email", S),
        ("phone", S),
        ("stakeholder_uuid", S),
    ),
    "org_edges": _schema(("parent_id", L), ("child_id", L)),
    # type_id: 1 country, 2 continents, 3 catchments.
    "geo_regions": _schema(
        ("id", L), ("type_id", L), ("name", S), ("geom", POLYGON), ("centroid", POINT)
    ),
    "region_zoom": _schema(("region_id", L), ("zoom_level", I), ("priority", I)),
    "field_sessions": _schema(("id", S), ("created_at", TS), ("processed_at", TS)),
    "raw_capture": _schema(
        ("id", S),
        ("session_id", S),
        ("captured_at", TS),
        ("lat", D),
        ("lon", D),
        ("session_segment_id", S),
    ),
    "contract_terms": _schema(
        ("id", L), ("start_date", TS), ("end_date", TS), ("active", B)
    ),
    "tree_species": _schema(("id", L), ("name", S)),
    "species_predictions": _schema(("file_name", S), ("body", S)),
    "earnings": _schema(
        ("id", L),
        ("uuid", S),
        ("worker_id", S),
        ("contract_id", S),
        ("funder_id", S),
        ("consolidation_rule_id", S),
        ("amount", T.DecimalType(18, 2)),
        ("currency", S),
        ("calculated_at", TS),
        ("consolidation_period_start", TS),
        ("consolidation_period_end", TS),
        ("payment_confirmation_id", S),
        ("payment_system", S),
        ("payment_confirmed_by", S),
        ("payment_confirmation_method", S),
        ("paid_at", TS),
        ("payment_confirmed_at", TS),
        ("status", S),
        ("batch_id", S),
    ),
    "grower_account": _schema(
        ("id", L),
        ("planter_id", L),
        ("wallet", S),
        ("first_name", S),
        ("last_name", S),
        ("organization_id", L),
        ("author_handle", S),
    ),
    # One row per tree of the newer app; latest_capture_id is a trees id.
    "tree": _schema(
        ("id", L),
        ("uuid", S),
        ("created_at", TS),
        ("status", S),
        ("latest_capture_id", L),
        ("species_id", L),
        ("lat", D),
        ("lon", D),
    ),
    "images": _schema(("image_url", S), ("content", T.BinaryType())),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables below one folder.

    ``Tables(spark, root).trees`` is the ``trees`` scan; nothing is read until
    a job runs an action.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read table ``name`` as a file stream with its order of arrival."""
        path = table_path(self.root, name)
        if _is_folder(self.spark, path):
            return file_stream(self.spark, path, name, max_files_per_trigger)
        return file_stream(self.spark, self.root, name, max_files_per_trigger, f"{name}.parquet")


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a dataset is a folder of part files, on any storage Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def file_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, read under the
    declared schema of table ``name``, with arrival-order columns."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream_with_position(reader.parquet(folder))


def stream_with_position(df: DataFrame) -> DataFrame:
    """Add the place of each row in the order of arrival: ``_file`` and ``_row``.

    Files arrive by modification time, as the stream takes them, and those of one
    moment by path.  Names alone may sort otherwise.
    """
    arrived = F.struct(F.col("_metadata.file_modification_time").alias("at"), F.col("_metadata.file_path").alias("path"))
    return df.withColumn("_file", arrived).withColumn("_row", F.col("_metadata.row_index"))
