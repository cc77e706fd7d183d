"""Erasing what stored tables say about given people, without losing a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.membership import with_membership
from .materialize import in_partitions, publish_partitions, recover, replace_table, stage_partitions, staging_name
from .relations import RelationName, partition_columns


def _erase_in(spark: SparkSession, table: RelationName, people: DataFrame, key: str, columns: list[str]) -> int:
    stored = spark.table(table.quoted)
    parts = partition_columns(spark, table)
    says = reduce(Column.__or__, [F.col(c).isNotNull() for c in columns])
    telling = stored.where(says).select(key, *[p for p in parts if p != key])
    found = (telling.groupBy(*telling.columns).count().join(people, F.col(key) == F.col("_person"), "left_semi")
             .groupBy(*parts).agg(F.sum("count").alias("count")).where("count > 0").collect())
    erased = sum(row["count"] for row in found)
    if not erased:
        return 0

    def without(rows: DataFrame) -> DataFrame:
        return with_membership(rows, key, people, "_theirs").select(*[
            F.when(~F.col("_theirs"), F.col(c)).alias(c) if c in columns else F.col(c) for c in stored.columns])

    if len(parts) == 1:
        touched = [row[0] for row in found]
        rows = without(stored.where(in_partitions(parts[0], touched)))
        publish_partitions(spark, stage_partitions(spark, table, rows, parts[0], touched, {}), table)
    else:
        replace_table(spark, table, without(stored))
    return erased


def erase(spark: SparkSession, target: str | RelationName, people: DataFrame, *, key: str,
          columns: list[str]) -> dict[str, int]:
    """Set ``columns`` to NULL in every row whose ``key`` is in ``people``; all else stays.

    Returns the number of rows that said something, for the target and each stage that
    other jobs keep beside it; these are cleaned too. The old files go with the swap.
    Of a table partitioned by one column, only partitions with such rows are
    rewritten. A stopped run is finished or undone by the next one, and a
    repeated one finds nothing. Rows with a NULL key stay as they are. File systems
    that keep deleted files in a trash folder must be told not to.
    """
    rel = target if isinstance(target, RelationName) else RelationName.parse(spark, target)
    recover(spark, rel)
    people = people.select(F.col(key).alias("_person")).where("_person IS NOT NULL").distinct()
    stages = [rel.sibling(r.tableName) for r in spark.sql(f"SHOW TABLES IN `{rel.schema}` LIKE 'tmp__*'").collect()
              if r.tableName.lower().startswith(staging_name(rel, "").identifier.lower())]
    erased = {}
    for table in [rel, *stages]:
        present = set(spark.table(table.quoted).columns)
        there = [c for c in columns if c in present]
        if key in present and there:
            erased[table.identifier] = _erase_in(spark, table, people, key, there)
    return erased
