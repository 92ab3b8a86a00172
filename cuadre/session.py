"""Spark session helpers and the shared working folder.

Jobs that write intermediate tables, stream checkpoints or sinks place them under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
storage every executor can reach (HDFS, S3, ...), so a lost executor never takes
written results with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "cuadre",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at runtime; the session time zone is pinned to UTC so that
    date arithmetic on ``extracted_at`` is the same on every machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and default outputs.

    It is the session's ``spark.checkpoint.dir``. When that is unset, a
    ``cuadre-work`` folder under the session's warehouse directory is used:
    the warehouse holds the catalog's tables, so it is on storage the whole
    cluster reaches. On a cluster a ``file:`` warehouse is refused, as executors
    on other machines could not read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        active = spark.sparkContext.getCheckpointDir()
        root = active.rsplit("/", 1)[0] if active else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse}/cuadre-work"
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/cuadre-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    Later steps read the written rows instead of recomputing the plan, and the
    lineage is cut there: a lost executor costs a re-read, not a re-run of the
    joins. The plan is computed once (unlike an uncached ``checkpoint()``,
    which computes it a second time to write it).
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
