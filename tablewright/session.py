"""Session helpers: building a session, naming scratch space and relations."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tablewright",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the library relies on.

    Timestamps are read and written in UTC and adaptive execution is on, so
    shuffle partition counts follow the data at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def unique_name(prefix: str) -> str:
    """A relation or schema name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream progress.

    The cluster names it in ``spark.checkpoint.dir``; without that setting the
    warehouse folder, which every executor can reach, holds it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the scratch root, for one run's progress or state."""
    return f"{scratch_root(spark)}/{unique_name(purpose)}"


def keep(df: DataFrame) -> DataFrame:
    """Persist rows that several jobs read, in as few partitions as their size needs.

    By default Spark keeps every shuffle partition of persisted rows, however small, and
    each job over them then runs as many tasks and writes as many files.
    """
    spark, name = df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    previous = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        spark.conf.set(name, previous)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the shared scratch root when unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(spark) + "/rdd")
