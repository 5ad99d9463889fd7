"""Size checks that guard broadcasts and lineage cuts for iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

# A broadcast side must stay far below executor memory.  Dimension tables
# (organizations, terms, regions exploded to grid cells) are checked against
# this bound before they are broadcast; above it the join shuffles instead.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the answer is "too big"; the join then falls back to a shuffle and
    AQE is free to split skewed partitions.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the next loop iteration.

    The frame is checkpointed to ``spark.checkpoint.dir`` (shared storage),
    so a lost executor costs a re-read, not a recomputation of every earlier
    round, and the next round's plan starts from a file scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
