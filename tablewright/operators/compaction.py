"""Merging the small files that many small writes leave in a partitioned table.

What to merge is planned from the files' sizes. A partition's rows are staged
whole and then written over it, so a merge that stops is finished or undone by the
table's next writer (``materialize.recover``). One writer per table is assumed:
a stream merges between its triggers or while it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .materialize import in_partitions, publish_partitions, recover, stage_partitions
from .relations import RelationError, RelationName, partition_columns

FILE_BYTES = 128 * 1024 * 1024


def partition_files(spark: SparkSession, target: RelationName, partition_col: str, file_bytes: int) -> DataFrame:
    """``partition, n_files, n_wanted`` of each partition that holds rows.

    ``n_wanted`` is smaller than ``n_files`` where merging pays: where all data fit
    one file, or where two or more files are under half of ``file_bytes``.
    """
    spark.sql(f"REFRESH TABLE {target.quoted}")
    # Only the files' footers are read, as no stored column is.
    files = spark.table(target.quoted).select(
        F.col(partition_col).alias("partition"), "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("file_size").alias("n_bytes"),
        F.count_if(F.col("file_size") < file_bytes / 2).alias("n_small"))
    pays = (F.col("n_files") > 1) & ((F.col("n_bytes") <= file_bytes) | (F.col("n_small") > 1))
    fewer = F.least(F.ceil(F.col("n_bytes") / file_bytes), F.col("n_files") - 1)
    return sizes.select("partition", "n_files", F.when(pays, fewer).otherwise(F.col("n_files")).alias("n_wanted"))


def merge_files(spark: SparkSession, target: RelationName, partition_col: str, wanted: dict) -> None:
    """Rewrite partitions so that each has the ``wanted`` number of files, and leave all others.

    A large partition's rows are spread evenly over its files, each written by one task.
    """
    stored = spark.table(target.quoted)
    file_col = next(name for name in ("file_number", *(f"file_number_{i}" for i in range(len(stored.columns))))
                    if name not in {c.lower() for c in stored.columns})
    plan, total = [], 0
    for value, n_files in wanted.items():
        plan.append((value, total, n_files))
        total += n_files
    part_type = stored.schema[partition_col].dataType.simpleString()
    # One row per partition.
    files = F.broadcast(spark.createDataFrame(plan, f"_partition {part_type}, _first int, _files int"))
    place = F.pmod(F.xxhash64("_path", "_row"), F.col("_files"))
    rows = (stored.where(in_partitions(partition_col, list(wanted)))
            .select(*stored.columns, F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.row_index").alias("_row"))
            .join(files, F.col(partition_col).eqNullSafe(F.col("_partition")))
            .select(*stored.columns, (F.col("_first") + place).cast("int").alias(file_col)))
    staged = stage_partitions(spark, target, rows, partition_col, list(wanted), {}, files=(file_col, total))
    publish_partitions(spark, staged, target)


def compact_table(spark: SparkSession, target: str | RelationName, *, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files within each partition; the rows stay as they are.

    Returns ``partition, files_before, files_after`` for every partition. One whose data
    fit ``file_bytes`` ends with a single file, none gets more files than it had,
    and compact ones aren't touched. Merged files may compress better than planned;
    then they are merged again, so that a second call changes nothing. An
    earlier call that stopped is finished or undone first. The table must be partitioned by
    one column, which may be NULL. Without rows there is nothing to report.
    """
    rel = target if isinstance(target, RelationName) else RelationName.parse(spark, target)
    recover(spark, rel)
    parts = partition_columns(spark, rel)
    if len(parts) != 1:
        raise RelationError(f"{rel} has {len(parts)} partition columns, not one")
    before: dict | None = None
    while True:
        found = partition_files(spark, rel, parts[0], file_bytes).collect()
        after = {r["partition"]: r["n_files"] for r in found}
        before = after if before is None else before
        wanted = {r["partition"]: r["n_wanted"] for r in found if r["n_wanted"] < r["n_files"]}
        if not wanted:
            break
        merge_files(spark, rel, parts[0], wanted)
    part_type = spark.table(rel.quoted).schema[parts[0]].dataType.simpleString()
    return spark.createDataFrame([(value, n, after[value]) for value, n in before.items()],
                                 f"partition {part_type}, files_before long, files_after long")
