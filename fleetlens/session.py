"""Session helpers: a configured SparkSession, shared scratch folders and materialisation.

Jobs that materialise tables (loads, rebuilt models, streams) write under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.  Only
when the setting is absent (local runs, tests) does ``checkpoint_dir`` pick a
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a route table whose waypoints are shipped whole to every
# executor.  Model tables are bounded by the number
# of lines, directions, segments and hours, not by the ping volume; the check
# guards against a misconfigured run where they are not.
BROADCAST_MAX_ROWS = 500_000
# Largest row count of a table that is broadcast to a join.  Besides the rows
# themselves the driver then holds a hash table of them, and one plan may have
# a dozen such joins.
JOIN_MAX_ROWS = 100_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fleetlens",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI).

    ``driver_memory`` matters in local mode only, where the driver JVM also
    runs the tasks.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        # The status store keeps every finished query's plan even with the UI off; the
        # jobs build deep expression trees, so only recent history is kept.
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.retainedJobs", "100")
        .config("spark.ui.retainedStages", "100")
        .config("spark.ui.retainedTasks", "10000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    Only when no folder is configured (local runs, tests) is a local one
    created and set for the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name for a table materialised by this run, under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "fleetlens-tables", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used at reuse points (model tables read by several later stages, loop
    iterations) so that a lost executor does not force the whole upstream
    plan to rerun, and so that later plans start from a small scan.  Unlike
    an RDD checkpoint, the write computes the plan once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` in a written table, with a ``row_id`` that tells equal rows apart."""
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()), "numbered")


def broadcast_if_small(df: DataFrame, max_rows: int = JOIN_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is at most ``max_rows``, else ``df`` to be joined by a shuffle.

    Call it on materialised model tables, where the count is cheap.  Past the
    bound the shuffle join is asked for: a long table of repeating values
    takes so few bytes on disk that Spark would broadcast it all the same,
    and the driver would hold every row.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")
