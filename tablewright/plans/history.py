"""Account history from the account master extracts, and jobs that read it.

Each extract run is applied in rising extract_id order to a history table:

- by timestamp: per account the row with the greatest updated_at (NULL
  stamps ignored; ties to the row smallest in the tracked columns); a version
  opens when updated_at advances;
- by check: per account the row smallest in the tracked columns; a version
  opens when a tracked column changes, at the run's time (its greatest
  extracted_at); optionally accounts missing from a run are closed.

Jobs that only read the history compute it from all runs at once.

The list of runs is read to the driver to schedule them (one small row per
run); every run's work is a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.versions import (
    ACCOUNT_COLUMNS,
    TRACKED_COLUMNS,
    check_rows,
    first_per_key,
    latest_postings,
    timestamp_rows,
    tracked_order,
)
from ..operators.relations import RelationName, create_schema
from ..operators.snapshots import snapshot_check, snapshot_timestamp
from ..session import unique_name
from ..sources.tables import Tables
from .accounts import CHECK_ROWS_SQL
from .ledger import LATEST_POSTINGS_SQL

HISTORY_COLUMNS = ACCOUNT_COLUMNS + ["valid_from", "valid_to"]


def extract_runs(extracts: DataFrame) -> list[tuple[int, object]]:
    """(extract_id, as_of) per run in rising order; as_of is its greatest extracted_at."""
    rows = (extracts.groupBy("extract_id").agg(F.max("extracted_at").alias("as_of"))
            .orderBy("extract_id").collect())
    return [(r["extract_id"], r["as_of"]) for r in rows]


def apply_timestamp_runs(spark: SparkSession, extracts: DataFrame, target: RelationName) -> RelationName:
    """Apply every extract run, in order, to a timestamp-strategy history."""
    for run_id, _ in extract_runs(extracts):
        run = extracts.where(F.col("extract_id") == run_id)
        rows = timestamp_rows(run, keys=["account_id"]).select(*ACCOUNT_COLUMNS)
        snapshot_timestamp(spark, target, rows, key="account_id", run=int(run_id))
    return target


def apply_check_runs(spark: SparkSession, extracts: DataFrame, target: RelationName,
                     hard_deletes: bool = False) -> RelationName:
    """Apply every extract run, in order, to a check-strategy history."""
    for run_id, as_of in extract_runs(extracts):
        run = extracts.where(F.col("extract_id") == run_id)
        rows = check_rows(run, keys=["account_id"]).select(*ACCOUNT_COLUMNS)
        snapshot_check(spark, target, rows, key="account_id", check_cols=TRACKED_COLUMNS,
                       as_of=as_of, hard_deletes=hard_deletes, run=int(run_id))
    return target


def _history_table(spark: SparkSession, name: str) -> RelationName:
    schema = unique_name("tw_snapshots")
    create_schema(spark, schema)
    return RelationName(schema, name)


def timestamp_history(spark: SparkSession, root: str) -> RelationName:
    extracts = Tables(spark, root).account_extracts
    return apply_timestamp_runs(spark, extracts, _history_table(spark, "accounts_history"))


def snapshot_timestamp_run(spark: SparkSession, root: str) -> DataFrame:
    """Account history by timestamp after applying every extract run."""
    rel = timestamp_history(spark, root)
    return spark.table(rel.quoted).select(*HISTORY_COLUMNS)


def snapshot_check_run(spark: SparkSession, root: str) -> DataFrame:
    """Account history by tracked columns after applying every extract run."""
    extracts = Tables(spark, root).account_extracts
    rel = apply_check_runs(spark, extracts, _history_table(spark, "accounts_history_check"))
    return spark.table(rel.quoted).select(*HISTORY_COLUMNS)


def snapshot_hard_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Check-strategy history that also closes accounts missing from a run."""
    extracts = Tables(spark, root).account_extracts
    rel = apply_check_runs(spark, extracts, _history_table(spark, "accounts_history_deletes"),
                           hard_deletes=True)
    return spark.table(rel.quoted).select(*HISTORY_COLUMNS)


def timestamp_versions(extracts: DataFrame) -> DataFrame:
    """The history by timestamp of all runs at once, without storing any run.

    A run's row opens a version when its stamp is later than those of all the
    account's earlier runs, and closes the version before it. Both windows and
    the choice of rows share one shuffle by account.
    """
    runs = Window.partitionBy("account_id").orderBy("extract_id")
    before = F.max("updated_at").over(runs.rowsBetween(Window.unboundedPreceding, -1))
    rows = timestamp_rows(extracts.where(F.col("account_id").isNotNull()).repartition("account_id"))
    opened = (rows.withColumn("_before", before)
              .where(F.col("_before").isNull() | (F.col("updated_at") > F.col("_before"))))
    return opened.select(*ACCOUNT_COLUMNS, F.col("updated_at").alias("valid_from"),
                         F.lead("updated_at").over(runs).alias("valid_to"))


def current_accounts(extracts: DataFrame) -> DataFrame:
    """The version of each account that is open after all runs.

    That is the account's row with the latest stamp, from the first run that
    brought it.
    """
    stamped = extracts.where(F.col("account_id").isNotNull() & F.col("updated_at").isNotNull())
    order = [F.col("updated_at").desc(), F.col("extract_id").asc(), *tracked_order()]
    return (first_per_key(stamped, ["account_id"], order)
            .select(*ACCOUNT_COLUMNS, F.col("updated_at").alias("valid_from")))


def account_current(spark: SparkSession, root: str) -> DataFrame:
    """The current account dimension from all extract runs."""
    return current_accounts(Tables(spark, root).account_extracts)


def with_account_version(postings: DataFrame, history: DataFrame) -> DataFrame:
    """Each latest posting with the account version valid when it was booked.

    The join is on account_id with the validity interval as a filter; each
    account has few versions, so the equi-join carries the work and adaptive
    execution splits the partitions of hot accounts.
    """
    latest = latest_postings(postings).where(F.col("account_id").isNotNull()).select(
        "entry_id", "account_id", "booked_at", "amount")
    v = history.select(F.col("account_id").alias("_v_acct"), "valid_from", "valid_to",
                       "tier", "status", F.col("branch_code").alias("account_branch"))
    cond = ((F.col("account_id") == F.col("_v_acct"))
            & (F.col("valid_from") <= F.col("booked_at"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("booked_at"))))
    return (latest.join(v, cond, "left")
            .select("entry_id", "account_id", "booked_at", "amount", "tier", "status",
                    "account_branch"))


def postings_with_account_version(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time join of postings with the timestamp account history."""
    t = Tables(spark, root)
    return with_account_version(t.postings, timestamp_versions(t.account_extracts))


# ------------------------------------------------------- set-based statements

_TS_ROWS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, extract_id ORDER BY updated_at DESC,
         holder_name NULLS FIRST, email NULLS FIRST, status NULLS FIRST, tier NULLS FIRST,
         credit_limit NULLS FIRST, branch_code NULLS FIRST, extracted_at NULLS FIRST) AS _rn
  FROM account_extracts WHERE updated_at IS NOT NULL) WHERE _rn = 1
"""

_COLS = ", ".join(ACCOUNT_COLUMNS)

# The timestamp history stated over all runs at once: a run's row opens a
# version when its stamp exceeds every earlier chosen stamp of the account.
SNAPSHOT_TIMESTAMP_SQL = f"""
WITH r AS ({_TS_ROWS_SQL}),
m AS (SELECT *, max(updated_at) OVER (PARTITION BY account_id ORDER BY extract_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM r),
v AS (SELECT * FROM m WHERE prev_max IS NULL OR updated_at > prev_max)
SELECT {_COLS}, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY account_id ORDER BY extract_id) AS valid_to
FROM v
"""

ACCOUNT_CURRENT_SQL = f"""
SELECT {_COLS}, valid_from FROM ({SNAPSHOT_TIMESTAMP_SQL}) WHERE valid_to IS NULL
"""

_DIFF = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in TRACKED_COLUMNS)
_PREV = ", ".join(f"lag({c}) OVER (PARTITION BY account_id ORDER BY extract_id) AS prev_{c}"
                  for c in TRACKED_COLUMNS)

# The check history over all runs at once: a row opens a version when it is
# the account's first or differs from the account's previous row.
SNAPSHOT_CHECK_SQL = f"""
WITH runs AS (SELECT extract_id, max(extracted_at) AS as_of FROM account_extracts GROUP BY 1),
r AS (SELECT *, lag(extract_id) OVER (PARTITION BY account_id ORDER BY extract_id) AS prev_id,
             {_PREV}
      FROM (SELECT c.*, runs.as_of FROM ({CHECK_ROWS_SQL}) c JOIN runs USING (extract_id))),
v AS (SELECT * FROM r WHERE prev_id IS NULL OR {_DIFF})
SELECT {_COLS}, as_of AS valid_from,
       lead(as_of) OVER (PARTITION BY account_id ORDER BY extract_id) AS valid_to
FROM v
"""

# With hard deletes a version also ends at the first run that lacks the account.
SNAPSHOT_HARD_DELETES_SQL = f"""
WITH runs AS (SELECT extract_id, max(extracted_at) AS as_of,
                     lead(extract_id) OVER (ORDER BY extract_id) AS run_after,
                     lag(extract_id) OVER (ORDER BY extract_id) AS run_before
              FROM account_extracts GROUP BY 1),
r AS (SELECT *, lag(extract_id) OVER (PARTITION BY account_id ORDER BY extract_id) AS prev_id,
             {_PREV}
      FROM (SELECT c.*, runs.as_of, runs.run_after, runs.run_before
            FROM ({CHECK_ROWS_SQL}) c JOIN runs USING (extract_id))),
o AS (SELECT *, CASE WHEN prev_id IS NULL OR prev_id <> run_before OR {_DIFF} THEN 1 ELSE 0 END AS opens
      FROM r),
g AS (SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY extract_id) AS version_no FROM o),
ends AS (SELECT account_id, version_no, min(extract_id) AS first_id, max(extract_id) AS last_id
         FROM g GROUP BY 1, 2)
SELECT {", ".join("g." + c for c in ACCOUNT_COLUMNS)}, g.as_of AS valid_from,
       (SELECT runs.as_of FROM runs WHERE runs.extract_id = lr.run_after) AS valid_to
FROM ends e
JOIN g ON g.account_id = e.account_id AND g.extract_id = e.first_id
JOIN runs lr ON lr.extract_id = e.last_id
"""

POSTINGS_WITH_ACCOUNT_VERSION_SQL = f"""
WITH latest AS ({LATEST_POSTINGS_SQL}),
h AS ({SNAPSHOT_TIMESTAMP_SQL})
SELECT p.entry_id, p.account_id, p.booked_at, p.amount, h.tier, h.status, h.branch_code AS account_branch
FROM latest p LEFT JOIN h ON h.account_id = p.account_id AND h.valid_from <= p.booked_at
  AND (h.valid_to IS NULL OR h.valid_to > p.booked_at)
WHERE p.account_id IS NOT NULL
"""
