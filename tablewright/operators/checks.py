"""Data tests: each returns the violating rows or keys; a test passes when empty.

Counting forms (``*_failures``) pre-aggregate before any join, so one key that
holds a large share of the rows is combined map-side and never lands whole in
one task. Joins against a parent key set let adaptive execution decide at run
time: a key set under the broadcast threshold is broadcast, a larger one is
shuffled, with the child rows of each key dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.membership import with_membership


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL, all columns, repeats kept."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Non-NULL keys found in more than one row, with ``n_rows``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    keyed = df.where(cond)
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside the list (compared exactly), with ``n_rows``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


def _parent_keys(parent: DataFrame, field: str) -> DataFrame:
    return parent.select(F.col(field).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key, repeats kept."""
    keyed = child.where(F.col(column).isNotNull())
    return with_membership(keyed, column, parent.select(field), "_has_parent").where("NOT _has_parent").drop("_has_parent")


# ------------------------------------------------------------ failure counts

def count_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failures"))


def count_unique(df: DataFrame, column: str) -> DataFrame:
    return unique(df, column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def count_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return (accepted_values(df, column, values)
            .agg(F.count(F.lit(1)).cast("bigint").alias("failures")))


def count_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent, counted per key first."""
    per_key = (child.where(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("_child_key"))
               .agg(F.count(F.lit(1)).alias("_n")))
    orphans = per_key.join(_parent_keys(parent, field),
                           F.col("_child_key") == F.col("_parent_key"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures"))


@dataclass(frozen=True)
class DataTest:
    """One declared test: a name and a one-row frame holding its failure count."""
    name: str
    failures: DataFrame


@dataclass
class SuiteResult:
    results: DataFrame
    failed: bool


def run_tests(spark: SparkSession, tests: Sequence[DataTest]) -> SuiteResult:
    """Run every test, even when others fail, and report each count and status.

    The run has failed when any test has failures. All counts are computed in
    one Spark job (a union of one-row aggregates); only the small summary is
    read back to decide the run's outcome.
    """
    parts = [t.failures.select(F.lit(t.name).alias("test_name"), "failures") for t in tests]
    frame = parts[0]
    for p in parts[1:]:
        frame = frame.unionByName(p)
    frame = frame.select("test_name", F.col("failures").cast("bigint").alias("failures"),
                         F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
    rows = frame.collect()
    results = spark.createDataFrame(rows, frame.schema)
    return SuiteResult(results=results, failed=any(r["status"] == "fail" for r in rows))
