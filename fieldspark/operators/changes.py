"""Table changes expressed as DataFrame transformations.

Parquet tables have no UPDATE or MERGE, and overwriting a path that is being
read destroys it.  Jobs therefore return the changed table as a new
DataFrame; callers write it to a new location (or through ``replace_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_from(
    target: DataFrame, changes: DataFrame, key: str, assignments: dict[str, str]
) -> DataFrame:
    """Set columns of ``target`` from ``changes`` where ``key`` matches.

    ``changes`` must be unique on ``key``; ``assignments`` maps a target column
    to the change column holding its new value.  Unmatched rows keep their
    values and the column order of ``target`` is preserved.
    """
    ch = changes.withColumn("_matched", F.lit(True))
    joined = target.join(ch, key, "left")
    cols = []
    for name in target.columns:
        if name in assignments:
            cols.append(
                F.when(F.col("_matched"), F.col(assignments[name]))
                .otherwise(target[name])
                .alias(name)
            )
        elif name == key:
            cols.append(F.col(key))
        else:
            cols.append(target[name])
    return joined.select(*cols)


def set_flag(target: DataFrame, matches: DataFrame, key: str, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on rows of ``target`` whose key is in
    ``matches`` (a frame with the key column, duplicates allowed)."""
    m = matches.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(m, target[key] == m["_k"], "left")
    return joined.select(
        *[
            (F.when(F.col("_hit"), F.lit(value)).otherwise(target[c]).alias(c) if c == column else target[c])
            for c in target.columns
        ]
    )


def insert_if_absent(existing: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` (first per key) whose key is not in ``existing``."""
    return new.dropDuplicates(key).join(existing.select(*key), key, "left_anti")
