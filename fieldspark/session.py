"""Session helpers: a local session for development and the checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "fieldspark",
) -> SparkSession:
    """A local session configured the way the jobs expect.

    Times are UTC, AQE is on (coalescing, skew joins), the web UI is off and
    Arrow carries pandas batches.  ``checkpoint_dir`` becomes
    ``spark.checkpoint.dir``; on a cluster that setting comes from the
    cluster configuration instead and this helper is not used.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming queries keep their
    checkpoints and state below it.  The setting (or a checkpoint folder set
    on the context) must name storage every executor can reach; a missing
    setting is an error rather than a silent fall back to a machine-local
    folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)
