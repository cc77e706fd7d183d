"""Watching the loads: how fresh the sources are, and how far stored tables have drifted."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timestamps import micros_between, ntz_lit
from ..functions.versions import first_per_key, greatest_first
from ..sources.declared import Sources
from ..sources.tables import Tables
from .lifecycle import ledger_sources
from .loads import INCREMENTAL_APPEND_SQL, incremental_append_run

log = logging.getLogger(__name__)

# ----------------------------------------------------------- source_freshness

#: The column that tells when a source's rows were loaded.
LOAD_TIMES = {("raw", "postings"): "loaded_at", ("raw", "account_extracts"): "extracted_at"}

SOURCE_FRESHNESS_SQL = """
WITH s AS (SELECT 'raw.postings' AS source_name, max(loaded_at) AS m FROM postings
           UNION ALL SELECT 'raw.account_extracts', max(extracted_at) FROM account_extracts)
SELECT source_name, m AS max_loaded_at,
       CAST(floor(epoch_us(TIMESTAMP '2025-07-01') / 1000000.0 - epoch_us(m) / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN m IS NULL OR m < TIMESTAMP '2025-06-28' THEN 'error'
            WHEN m < TIMESTAMP '2025-06-30' THEN 'warn' ELSE 'pass' END AS status
FROM s
"""


class StaleSources(Exception):
    """Sources whose newest data is older than their error limit, or that have none."""


def freshness(sources: Sources, load_times: dict[tuple[str, str], str], at: dt.datetime,
              warn_after: dt.timedelta, error_after: dt.timedelta) -> DataFrame:
    """``source_name, max_loaded_at, age_seconds, status`` of each source at the time ``at``.

    An age beyond a limit gives ``warn`` or ``error``, as does a source without
    rows (``error``); otherwise the status is ``pass``.
    """
    newest = reduce(DataFrame.unionByName, [
        sources.read(*name).agg(F.max(column).alias("max_loaded_at"))
        .select(F.lit(".".join(name)).alias("source_name"), "max_loaded_at")
        for name, column in load_times.items()])
    age = micros_between("max_loaded_at", ntz_lit(at))

    def beyond(limit: dt.timedelta) -> Column:
        return age > limit // dt.timedelta(microseconds=1)

    return newest.select(
        "source_name", "max_loaded_at", F.floor(age / F.lit(1_000_000)).cast("long").alias("age_seconds"),
        F.when(age.isNull() | beyond(error_after), "error").when(beyond(warn_after), "warn")
        .otherwise("pass").alias("status"))


def require_fresh(report: DataFrame) -> None:
    """Fail if any source of a freshness report has the status error."""
    stale = [r.source_name for r in report.where(F.col("status") == "error").collect()]
    if stale:
        raise StaleSources(f"no fresh data in {', '.join(sorted(stale))}")


def source_freshness(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2025, 7, 1),
                     warn_after: dt.timedelta = dt.timedelta(hours=24),
                     error_after: dt.timedelta = dt.timedelta(hours=72)) -> DataFrame:
    """Age of the newest postings and account extracts; a source beyond its limit is logged as an error."""
    report = freshness(ledger_sources(spark, root), LOAD_TIMES, at, warn_after, error_after)
    try:
        require_fresh(report)
    except StaleSources as stale:
        log.error("source check failed: %s", stale)
    return report


# --------------------------------------------------- incremental_drift_audit

INCREMENTAL_DRIFT_AUDIT_SQL = f"""
WITH s AS ({INCREMENTAL_APPEND_SQL}),
r AS (SELECT * FROM postings
      QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC, amount DESC NULLS LAST,
              memo DESC NULLS LAST, account_id DESC NULLS LAST, branch_code DESC NULLS LAST,
              entry_type DESC NULLS LAST, currency DESC NULLS LAST, booked_at DESC) = 1),
j AS (SELECT r.entry_id, any_value(r.booked_at) AS booked_at, count(s.entry_id) AS n,
             count(*) FILTER (s.entry_id IS NOT NULL AND (
               r.account_id IS DISTINCT FROM s.account_id OR r.branch_code IS DISTINCT FROM s.branch_code
               OR r.entry_type IS DISTINCT FROM s.entry_type OR r.amount IS DISTINCT FROM s.amount
               OR r.currency IS DISTINCT FROM s.currency OR r.booked_at IS DISTINCT FROM s.booked_at
               OR r.memo IS DISTINCT FROM s.memo)) AS n_unlike
      FROM r LEFT JOIN s ON s.entry_id = r.entry_id GROUP BY 1)
SELECT CAST(date_trunc('month', booked_at) AS DATE) AS month, count(*) AS n_entries,
       count(*) FILTER (n = 0) AS n_missing, count(*) FILTER (n > 0 AND n_unlike = 0) AS n_equal,
       count(*) FILTER (n_unlike > 0) AS n_changed, count(*) FILTER (n > 1) AS n_repeated
FROM j GROUP BY 1
"""

#: Values that must agree; when and by which load a row came may differ.
AUDITED_COLUMNS = ["account_id", "branch_code", "entry_type", "amount", "currency", "booked_at", "memo"]


def drift(stored: DataFrame, postings: DataFrame) -> DataFrame:
    """Per booking month of a full rebuild: how its entries are stored.

    ``n_missing`` entries have no stored row, ``n_equal`` only equal ones, and
    ``n_changed`` at least one that differs; ``n_repeated`` have several. Both
    sides meet in one shuffle by entry. Of their values only fingerprints of two
    independent 64-bit hashes go through it.
    """
    def print_of(rows: DataFrame) -> DataFrame:
        # A hash skips NULLs, so their places are hashed too.
        places = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in AUDITED_COLUMNS])
        values = [places, *AUDITED_COLUMNS]
        return rows.withColumn("print", F.struct(F.xxhash64(*values).alias("a"),
                                                 F.xxhash64(F.lit("again"), *values[::-1]).alias("b")))

    order = greatest_first("loaded_at", "amount", "memo", "account_id", "branch_code", "entry_type",
                           "currency", "booked_at")
    rebuilt = print_of(first_per_key(postings, ["entry_id"], order)).select(
        "entry_id", F.trunc("booked_at", "month").alias("month"), "print")
    kept = (print_of(stored).groupBy(F.col("entry_id").alias("stored_id"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("print").alias("least"), F.max("print").alias("most")))
    missing = F.col("n").isNull()
    equal = (F.col("least") == F.col("print")) & (F.col("most") == F.col("print"))
    return (rebuilt.join(kept, F.col("entry_id") == F.col("stored_id"), "left").groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_entries"), F.count_if(missing).alias("n_missing"),
                 F.count_if(~missing & equal).alias("n_equal"), F.count_if(~missing & ~equal).alias("n_changed"),
                 F.count_if(F.col("n") > 1).alias("n_repeated")))


def incremental_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the append-only postings table has drifted from a full rebuild, per booking month."""
    return drift(incremental_append_run(spark, root), Tables(spark, root).postings)
