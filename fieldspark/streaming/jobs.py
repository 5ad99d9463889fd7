"""Structured Streaming versions of the incremental jobs.

Each job is a ``foreachBatch`` sink over a file stream read in arrival
order (files by modification time, then row within the file).  Lateness is judged row by row
against the greatest event time of all earlier rows, which is carried from
batch to batch as one-row state, so the outcome does not depend on how the
stream is cut into batches.  Outputs and state are written per batch id
(see ``batches``), which makes every batch idempotent across restarts.

``run_*`` helpers replay a whole table as a stream with
``trigger(availableNow=True)`` and return the final result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_day
from ..functions.status import is_false, is_true
from ..operators.hierarchy import in_scope, org_scope
from ..operators.segments import label_segments, step_metrics, usable_captures
from ..operators.sizing import broadcast_if_small
from ..operators.spatial import best_region_per_zoom, contained_in
from ..plans.tokens import DEFAULT_WALLET, eligible_for_tokens, tokens_for
from ..session import scratch_path
from ..sources.tables import Tables
from .batches import prior_max_in_arrival_order, read_all, read_before, write_batch

MAX_SEEN = T.StructType([T.StructField("max_ts", T.TimestampType())])
LATE = T.StructType([T.StructField("late_rows", T.LongType())])
LAST_BATCH = 1 << 62


def _carry(spark: SparkSession, root: str, batch_id: int):
    state = read_before(spark, root, "max_seen", batch_id, MAX_SEEN)
    return state.select(F.max("max_ts")).scalar()


def _split_late(batch: DataFrame, ts_col: str, carry, allowed: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the batch with ``_late`` set when more than ``allowed`` before
    the greatest earlier event time, and the new greatest event time."""
    rows = prior_max_in_arrival_order(batch, ts_col, carry, "_prior")
    late = F.coalesce(F.col(ts_col) < F.col("_prior") - F.expr(f"INTERVAL {allowed}"), F.lit(False))
    flagged = rows.withColumn("_late", late)
    new_max = batch.agg(F.max(ts_col).alias("_m")).select(F.greatest(F.col("_m"), carry).alias("max_ts"))
    return flagged, new_max


def _start(stream: DataFrame, fn, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


# ---------------------------------------------------------------- daily counts

OPEN_DAY = T.StructType([T.StructField("day", T.DateType()), T.StructField("uuid", T.StringType())])
DAY_COUNT = T.StructType([T.StructField("day", T.DateType()), T.StructField("capture_count", T.LongType())])


def start_daily_counts(stream: DataFrame, out: str, checkpoint: str, allowed: str = "2 days", **kw) -> StreamingQuery:
    """Count distinct active captures per UTC day from a ``trees`` stream,
    dropping rows more than ``allowed`` behind the latest earlier row.

    The captures of a day are state only while further ones can be on time.  Then the
    day closes: its count is written and its captures are forgotten, so state covers
    the last days and not the whole stream.
    """

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.select("uuid", "time_created", "active", "_file", "_row").persist()
        try:
            carry = _carry(spark, out, batch_id)
            flagged, new_max = _split_late(b, "time_created", carry, allowed)
            flagged = flagged.persist()
            kept = flagged.where(~F.col("_late") & is_true(F.col("active")))
            seen = read_before(spark, out, "open_days", batch_id, OPEN_DAY)
            days = seen.union(kept.select(utc_day(F.col("time_created")).alias("day"), "uuid")).distinct().persist()
            safe = new_max.select(F.col("max_ts") - F.expr(f"INTERVAL {allowed}")).scalar()
            closed = F.coalesce(F.col("day") < utc_day(safe), F.lit(False))
            write_batch(_count_days(days.where(closed)), out, "days", batch_id)
            write_batch(days.where(~closed), out, "open_days", batch_id)
            write_batch(flagged.agg(F.count(F.when(F.col("_late"), 1)).alias("late_rows")), out, "late", batch_id)
            write_batch(new_max, out, "max_seen", batch_id)
            days.unpersist()
            flagged.unpersist()
        finally:
            b.unpersist()

    return _start(stream, batch_fn, checkpoint, **kw)


def _count_days(captures: DataFrame) -> DataFrame:
    return captures.groupBy("day").agg(F.count("uuid").alias("capture_count")).where(F.col("capture_count") > 0)


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Closed days, and the days still open as far as they got."""
    still_open = read_before(spark, out, "open_days", LAST_BATCH, OPEN_DAY)
    return read_all(spark, out, "days", DAY_COUNT).union(_count_days(still_open))


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, out, "late", LATE).agg(F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows"))


# ---------------------------------------------------------------- tokens

TOKENS = T.StructType(
    [
        T.StructField("tree_id", T.LongType()),
        T.StructField("capture_id", T.StringType()),
        T.StructField("wallet_id", T.StringType()),
        T.StructField("token_id", T.StringType()),
    ]
)


def start_mint_tokens(
    stream: DataFrame, scoped_planters: DataFrame, wallet_id: str | None, out: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Mint tokens for eligible captures of a ``trees`` stream.  Token ids
    derive from the capture, and each batch replaces its own output, so a
    replayed batch issues nothing twice."""
    planters = scoped_planters.select("id")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        write_batch(tokens_for(eligible_for_tokens(batch, planters), wallet_id), out, "tokens", batch_id)

    return _start(stream, batch_fn, checkpoint, **kw)


def minted(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, out, "tokens", TOKENS).dropDuplicates(["tree_id"])


# ---------------------------------------------------------------- regions

TREE_REGION = T.StructType(
    [
        T.StructField("tree_id", T.LongType()),
        T.StructField("zoom_level", T.IntegerType()),
        T.StructField("region_id", T.LongType()),
    ]
)


def start_region_assignment(
    stream: DataFrame, geo_regions: DataFrame, region_zoom: DataFrame, out: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Assign the best region per zoom to pending captures of a ``trees``
    stream, as the batch job does."""
    regions = geo_regions.select("id", "geom")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        pending = batch.where(is_true(F.col("active")) & is_false(F.col("cluster_regions_assigned")))
        pts = pending.select(F.col("id").alias("tree_id"), "estimated_geometric_location")
        pairs = contained_in(pts, regions, "tree_id", "estimated_geometric_location")
        rows = best_region_per_zoom(pairs, region_zoom).select("tree_id", "zoom_level", "region_id")
        write_batch(rows, out, "tree_region", batch_id)

    return _start(stream, batch_fn, checkpoint, **kw)


def assigned(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, out, "tree_region", TREE_REGION).dropDuplicates(["tree_id", "zoom_level"])


# ---------------------------------------------------------------- session segments

OPEN_ROWS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)
SEGMENTS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("starts_at", T.TimestampType()),
        T.StructField("ends_at", T.TimestampType()),
        T.StructField("point_count", T.LongType()),
        T.StructField("distinct_points", T.LongType()),
        T.StructField("first_id", T.StringType()),
    ]
)


def _close_segments(open_rows: DataFrame, watermark: Column, gap_s: int) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Segment the open rows of each session and split off the segments that
    no later on-time row can change.

    A later row is never older than ``watermark``.  A segment followed by a
    segment that starts before the watermark is closed: no later row can
    fall between them.  A session's last segment is closed when the
    watermark is more than ``gap_s`` past its end: any later row starts a
    new segment.  Returns the closed segments, the rows still open, and what
    to unpersist after use.
    """
    lab = label_segments(step_metrics(open_rows), gap_s=gap_s).persist()
    segs = lab.groupBy("session_id", "segment_no").agg(
        F.min("captured_at").alias("starts_at"),
        F.max("captured_at").alias("ends_at"),
        F.count("*").alias("point_count"),
        F.count_distinct("lon", "lat").alias("distinct_points"),
        F.min_by("id", F.struct("captured_at", "id")).alias("first_id"),
    )
    w = Window.partitionBy("session_id").orderBy("segment_no")
    segs = segs.withColumn("_next", F.lead("starts_at").over(w))
    closed_flag = F.when(F.col("_next").isNotNull(), F.col("_next") < watermark).otherwise(
        (F.unix_micros(watermark) - F.unix_micros("ends_at")) > F.lit(gap_s * 1_000_000)
    )
    segs = segs.withColumn("_closed", F.coalesce(closed_flag, F.lit(False))).persist()
    closed = segs.where("_closed").select(*SEGMENTS.names)
    still = lab.join(segs.where(~F.col("_closed")).select("session_id", "segment_no"), ["session_id", "segment_no"], "left_semi")
    return closed, still.select(*OPEN_ROWS.names), [segs, lab]


def start_session_segments(
    stream: DataFrame, out: str, checkpoint: str, allowed: str = "24 hours", gap_s: int = 7200, **kw
) -> StreamingQuery:
    """Segment sessions from a ``raw_capture`` stream.

    Rows more than ``allowed`` behind the latest earlier row are dropped and
    counted; the rest wait until their segment can no longer change, and each
    segment is written exactly once.  Waiting rows are the only state, so it
    covers little more than ``allowed``; ``session_segments`` numbers the segments.
    """

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.select("id", "session_id", "captured_at", "lat", "lon", "_file", "_row").persist()
        try:
            carry = _carry(spark, out, batch_id)
            flagged, new_max = _split_late(b, "captured_at", carry, allowed)
            flagged = flagged.persist()
            kept = usable_captures(flagged.where(~F.col("_late"))).select(*OPEN_ROWS.names)
            prev_open = read_before(spark, out, "open", batch_id, OPEN_ROWS)
            open_rows = prev_open.unionByName(kept).dropDuplicates(["id"]).persist()
            watermark = new_max.select(F.col("max_ts") - F.expr(f"INTERVAL {allowed}")).scalar()
            closed, still, held = _close_segments(open_rows, watermark, gap_s)
            write_batch(closed, out, "segments", batch_id)
            write_batch(still, out, "open", batch_id)
            for df in held:
                df.unpersist()
            write_batch(flagged.agg(F.count(F.when(F.col("_late"), 1)).alias("late_rows")), out, "late", batch_id)
            write_batch(new_max, out, "max_seen", batch_id)
            open_rows.unpersist()
            flagged.unpersist()
        finally:
            b.unpersist()

    return _start(stream, batch_fn, checkpoint, **kw)


def flush_sessions(spark: SparkSession, out: str, gap_s: int = 7200) -> None:
    """Close every open segment once the stream has ended, as if the watermark had
    moved past everything.  Repeating it changes nothing."""
    open_rows = read_before(spark, out, "open", LAST_BATCH, OPEN_ROWS)
    closed, _, held = _close_segments(open_rows, F.lit("9999-12-31 00:00:00").cast("timestamp"), gap_s)
    write_batch(closed, out, "flushed", 0)
    for df in held:
        df.unpersist()


def session_segments(spark: SparkSession, out: str) -> DataFrame:
    """All closed segments, numbered within their session."""
    closed = read_all(spark, out, "segments", SEGMENTS).unionByName(read_all(spark, out, "flushed", SEGMENTS))
    number = F.row_number().over(Window.partitionBy("session_id").orderBy("starts_at", "first_id"))
    return closed.select("session_id", number.alias("segment_no"), *SEGMENTS.names[1:-1])


# ---------------------------------------------------------------- runners


def _replay(spark: SparkSession, purpose: str):
    base = scratch_path(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def run_stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _replay(spark, "stream_daily_counts")
    start_daily_counts(Tables(spark, root).stream("trees"), out, ckpt).awaitTermination()
    return daily_counts(spark, out)


def run_stream_mint_tokens(spark: SparkSession, root: str, root_org: int = 100, wallet_id: str = DEFAULT_WALLET) -> DataFrame:
    t = Tables(spark, root)
    scoped = broadcast_if_small(in_scope(t.planter, "organization_id", org_scope(t.org_edges, root_org)))
    out, ckpt = _replay(spark, "stream_mint_tokens")
    start_mint_tokens(t.stream("trees"), scoped, wallet_id, out, ckpt).awaitTermination()
    return minted(spark, out)


def run_stream_region_assignment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out, ckpt = _replay(spark, "stream_region_assignment")
    start_region_assignment(t.stream("trees"), t.geo_regions, t.region_zoom, out, ckpt).awaitTermination()
    return assigned(spark, out)


def run_stream_session_segments(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _replay(spark, "stream_session_segments")
    start_session_segments(Tables(spark, root).stream("raw_capture"), out, ckpt).awaitTermination()
    flush_sessions(spark, out)
    return session_segments(spark, out)
