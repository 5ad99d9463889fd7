"""Building blocks for exactly-once ``foreachBatch`` jobs.

Every output and every piece of carried state is written under a folder
named by the micro-batch id.  A batch reads the state of the latest earlier
batch and overwrites its own folders, so a batch replayed after a restart
(Structured Streaming replays the uncommitted batch with the same id and the
same data) recomputes the same rows and replaces what a failed attempt left
behind.  Nothing is appended twice and nothing depends on batch sizes.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per block of the in-batch prefix scan over arrival order.
ARRIVAL_BLOCK = 1 << 20


def batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write (or replace) the output ``name`` of one batch."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def _read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame | None:
    """All batch folders of ``name`` with their ``batch_id``; ``None`` when
    nothing has been written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(os.path.join(root, name))
    except AnalysisException:
        return None


def read_before(
    spark: SparkSession, root: str, name: str, batch_id: int, schema: T.StructType
) -> DataFrame:
    """The state ``name`` left by the latest batch before ``batch_id``, or an
    empty frame of ``schema`` on the first batch."""
    df = _read_batches(spark, root, name, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    earlier = df.where(F.col("batch_id") < batch_id)
    # A batch may leave an empty state, so its folder counts and not its rows.
    written = [int(m[1]) for f in df.inputFiles() if (m := re.search(r"/batch_id=(\d+)/", f))]
    latest = max((b for b in written if b < batch_id), default=-1)
    return earlier.where(F.col("batch_id") == latest).drop("batch_id")


def read_all(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Every batch's output ``name`` together (empty when there is none)."""
    df = _read_batches(spark, root, name, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def prior_max_in_arrival_order(
    batch: DataFrame, value_col: str, carry, out: str, block: int = ARRIVAL_BLOCK
) -> DataFrame:
    """Add ``out`` = the greatest ``value_col`` over all earlier rows: those of
    earlier batches (``carry``, a column or literal) and those earlier in this
    batch by ``(_file, _row)``.

    Two levels, so no task holds the whole batch: a running maximum inside
    blocks of ``block`` rows of one file, plus the maxima of earlier blocks
    from a window over one summary row per block.
    """
    d = batch.withColumn("_blk", F.floor(F.col("_row") / F.lit(block)).cast("long"))
    summary = d.groupBy("_file", "_blk").agg(F.max(value_col).alias("_bmax"))
    wb = Window.orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = summary.select("_file", "_blk", F.max("_bmax").over(wb).alias("_before_blk"))
    wr = Window.partitionBy("_file", "_blk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    within = d.withColumn("_before_row", F.max(value_col).over(wr))
    return (
        within.join(earlier, ["_file", "_blk"], "left")
        .withColumn(out, F.greatest(F.col("_before_row"), F.col("_before_blk"), carry))
        .drop("_blk", "_before_row", "_before_blk")
    )
