"""Row history (type 2 slowly changing dimensions) kept run by run.

A history table holds every version of every key with ``valid_from``
(inclusive) and ``valid_to`` (exclusive, NULL while the version is open).
Each run compares the open versions with the run's rows, one row per key:

- timestamp strategy: a version opens when the key's ``updated_at`` advances;
  the old version closes at the new stamp, and the new one starts there;
- check strategy: a version opens when any tracked column differs (NULL
  equal to NULL); both ends are the run's ``as_of`` time; with hard deletes
  an open version whose key is missing from the run closes at ``as_of``.

A run is one full outer join of open versions with the run's rows on the
key, one row per key on each side, so no key is hot however skewed the
facts that reference it. Closed versions pass through unchanged. The new
history is published through stage-and-swap, so a run applies all its
closes and opens or none. The last applied run is recorded on the table; a
run that is not newer changes nothing, so repeated or restarted runs are
harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timestamps import ntz_lit
from .materialize import create_table_as, recover, replace_table
from .relations import RelationName, relation_type, table_properties

LAST_RUN_PROPERTY = "snapshot.last_run"


def _as_name(spark: SparkSession, name: str | RelationName) -> RelationName:
    return name if isinstance(name, RelationName) else RelationName.parse(spark, name)


def history_schema(rows: DataFrame) -> T.StructType:
    return T.StructType(list(rows.schema.fields) + [
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("valid_to", T.TimestampNTZType(), True)])


def last_run(spark: SparkSession, target: RelationName) -> str | None:
    if relation_type(spark, target) != "table":
        return None
    return table_properties(spark, target).get(LAST_RUN_PROPERTY)


def _run_key(run: str | int | dt.datetime) -> str:
    if isinstance(run, dt.datetime):
        return run.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(run, int):
        return f"{run:020d}"
    return str(run)


def next_history(history: DataFrame, rows: DataFrame, key: str, opens: Column,
                 opened_at: Column, closes_missing: Column | None) -> DataFrame:
    """The history after one run.

    ``rows`` has one row per key with the history's data columns.
    ``opens`` (over the joined ``o_*`` and ``r_*`` columns) says whether the
    run's row opens a new version; ``opened_at`` is when. ``closes_missing``
    is when an open version without a run row closes (None: it stays open).
    """
    data_cols = rows.columns
    open_ = history.where(F.col("valid_to").isNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in history.columns])
    closed = history.where(F.col("valid_to").isNotNull())
    r = rows.select(*[F.col(c).alias(f"r_{c}") for c in data_cols])
    j = open_.join(r, F.col(f"o_{key}") == F.col(f"r_{key}"), "full_outer")
    has_old = F.col(f"o_{key}").isNotNull()
    has_new = F.col(f"r_{key}").isNotNull()
    new_open = has_new & (~has_old | opens)
    old_end = F.when(has_new & has_old & opens, opened_at)
    if closes_missing is not None:
        old_end = old_end.when(~has_new, closes_missing)
    old = F.when(has_old, F.struct(
        *[F.col(f"o_{c}").alias(c) for c in data_cols],
        F.col("o_valid_from").alias("valid_from"),
        old_end.cast("timestamp_ntz").alias("valid_to")))
    new = F.when(new_open, F.struct(
        *[F.col(f"r_{c}").alias(c) for c in data_cols],
        opened_at.cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    changed = (j.select(F.explode(F.array(old, new)).alias("v"))
               .where(F.col("v").isNotNull()).select("v.*"))
    return closed.unionByName(changed)


def _apply(spark: SparkSession, target: RelationName, rows: DataFrame, key: str,
           run: str | int | dt.datetime | None, build) -> RelationName:
    recover(spark, target)
    run_key = _run_key(run) if run is not None else None
    prev = last_run(spark, target)
    if run_key is not None and prev is not None and run_key <= prev:
        return target
    props = {LAST_RUN_PROPERTY: run_key} if run_key is not None else {}
    if relation_type(spark, target) is None:
        empty = spark.createDataFrame([], history_schema(rows))
        create_table_as(spark, target, build(empty), properties=props)
        return target
    history = spark.table(target.quoted)
    replace_table(spark, target, build(history), properties=props)
    return target


def snapshot_timestamp(spark: SparkSession, target: str | RelationName, rows: DataFrame, *,
                       key: str, updated_at: str = "updated_at",
                       run: str | int | dt.datetime | None = None) -> RelationName:
    """Apply one run under the timestamp strategy.

    ``rows`` holds one row per key with a non-NULL ``updated_at``. A key's
    version opens at its ``updated_at``; a greater stamp closes it there and
    opens the next. An equal or older stamp changes nothing.
    """
    rel = _as_name(spark, target)

    def build(history: DataFrame) -> DataFrame:
        opens = F.col(f"r_{updated_at}") > F.col(f"o_{updated_at}")
        return next_history(history, rows, key, opens, F.col(f"r_{updated_at}"), None)

    return _apply(spark, rel, rows, key, run, build)


def snapshot_check(spark: SparkSession, target: str | RelationName, rows: DataFrame, *,
                   key: str, check_cols: Sequence[str], as_of: dt.datetime,
                   hard_deletes: bool = False,
                   run: str | int | dt.datetime | None = None) -> RelationName:
    """Apply one run under the check strategy at time ``as_of``.

    A version opens when any of ``check_cols`` differs from the open version
    (compared exactly, NULL equal to NULL). With ``hard_deletes`` a key
    missing from the run has its open version closed at ``as_of``; if it
    returns, a new version opens even with equal values.
    """
    rel = _as_name(spark, target)
    at = ntz_lit(as_of)

    def build(history: DataFrame) -> DataFrame:
        opens = F.lit(False)
        for c in check_cols:
            opens = opens | ~F.col(f"r_{c}").eqNullSafe(F.col(f"o_{c}"))
        return next_history(history, rows, key, opens, at, at if hard_deletes else None)

    return _apply(spark, rel, rows, key, run if run is not None else as_of, build)
