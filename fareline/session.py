"""Session helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip times are UTC wall-clock times; calendar dates, hour truncation and
    epoch milliseconds must not shift with the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_names(spark: SparkSession) -> None:
    """Let JSON objects repeat a name; the last value counts, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write under it, so that a
    lost executor never loses state.  When the setting is absent and Spark runs
    in local mode (tests, a laptop), a private folder is created and recorded in
    the session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fareline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def durable(df):
    """Materialise a small derived table once in the shared checkpoint folder.

    Later uses read the stored copy instead of recomputing its lineage, and a
    lost executor cannot lose it (unlike a local checkpoint or a cache).
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
