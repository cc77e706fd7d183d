"""Analyses of the account master extracts.

Each extract run holds every account that exists then. Per account and run,
one row is used: the one smallest in the tracked columns (holder_name, email,
status, tier, credit_limit, branch_code) by code point, NULLs first. Runs are
compared per account with windows partitioned by account_id; an account has
one row per run, so no window group grows with the data beyond the number of
runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import decimal_text_ok, parse_decimal_text
from ..functions.versions import TRACKED_COLUMNS, check_rows
from ..sources.tables import Tables

# One row per (account_id, extract_id), as SQL over account_extracts.
CHECK_ROWS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, extract_id ORDER BY
         holder_name NULLS FIRST, email NULLS FIRST, status NULLS FIRST, tier NULLS FIRST,
         credit_limit NULLS FIRST, branch_code NULLS FIRST, updated_at NULLS FIRST,
         extracted_at NULLS FIRST) AS _rn
  FROM account_extracts) WHERE _rn = 1
"""

_DIFF_SQL = " OR ".join(f"c.{c} IS DISTINCT FROM c.prev_{c}" for c in TRACKED_COLUMNS)
_PREV_SQL = ", ".join(
    f"lag({c}) OVER (PARTITION BY account_id ORDER BY extract_id) AS prev_{c}" for c in TRACKED_COLUMNS)


def by_account(extracts: DataFrame) -> DataFrame:
    """Hash-partition extract rows by account once.

    The per-run row pick (by account and extract) and the run-to-run windows
    (by account) both accept that partitioning, so the whole analysis needs
    one shuffle.
    """
    return extracts.repartition("account_id")


def with_previous(rows: DataFrame) -> DataFrame:
    """Add each account's previous run and that run's tracked values (``prev_*``)."""
    w = Window.partitionBy("account_id").orderBy("extract_id")
    out = rows.withColumn("prev_extract_id", F.lag("extract_id").over(w))
    out = out.withColumn("prev_updated_at", F.lag("updated_at").over(w))
    for c in TRACKED_COLUMNS:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def _changed():
    cond = F.lit(False)
    for c in TRACKED_COLUMNS:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return cond


# --------------------------------------------------------- account_change_log

ACCOUNT_CHANGE_LOG_SQL = f"""
WITH c AS (SELECT *, lag(extract_id) OVER (PARTITION BY account_id ORDER BY extract_id) AS prev_id,
                  {_PREV_SQL}
           FROM ({CHECK_ROWS_SQL}))
""" + "\nUNION ALL\n".join(
    f"SELECT account_id, extract_id, '{c}' AS column_name, prev_{c} AS old_value, {c} AS new_value "
    f"FROM c WHERE prev_id IS NOT NULL AND {c} IS DISTINCT FROM prev_{c}"
    for c in TRACKED_COLUMNS)


def account_change_log_frame(extracts: DataFrame) -> DataFrame:
    """One row per tracked column that changed between an account's consecutive runs."""
    rows = with_previous(check_rows(by_account(extracts))).where(F.col("prev_extract_id").isNotNull())
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"prev_{c}").alias("old_value"),
                 F.col(c).alias("new_value"),
                 (~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).alias("_diff"))
        for c in TRACKED_COLUMNS])
    return (rows.select("account_id", "extract_id", F.explode(changes).alias("ch"))
            .where(F.col("ch._diff"))
            .select("account_id", "extract_id", "ch.column_name", "ch.old_value", "ch.new_value"))


def account_change_log(spark: SparkSession, root: str) -> DataFrame:
    return account_change_log_frame(Tables(spark, root).account_extracts)


# ------------------------------------------------------- snapshot_stale_stamps

SNAPSHOT_STALE_STAMPS_SQL = f"""
WITH c AS (SELECT *, lag(extract_id) OVER (PARTITION BY account_id ORDER BY extract_id) AS prev_id,
                  lag(updated_at) OVER (PARTITION BY account_id ORDER BY extract_id) AS prev_updated_at,
                  {_PREV_SQL}
           FROM ({CHECK_ROWS_SQL}))
SELECT account_id, extract_id, prev_updated_at, updated_at FROM c
WHERE prev_id IS NOT NULL AND ({_DIFF_SQL})
  AND (updated_at IS NULL OR prev_updated_at IS NULL OR updated_at <= prev_updated_at)
"""


def snapshot_stale_stamps_frame(extracts: DataFrame) -> DataFrame:
    """Account changes whose updated_at did not advance (or is NULL on either side)."""
    rows = with_previous(check_rows(by_account(extracts))).where(F.col("prev_extract_id").isNotNull())
    advanced = F.coalesce(F.col("updated_at") > F.col("prev_updated_at"), F.lit(False))
    return (rows.where(_changed() & ~advanced)
            .select("account_id", "extract_id", "prev_updated_at", "updated_at"))


def snapshot_stale_stamps(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_stale_stamps_frame(Tables(spark, root).account_extracts)


# ------------------------------------------------------- extract_run_summary

EXTRACT_RUN_SUMMARY_SQL = f"""
WITH runs AS (SELECT extract_id, lag(extract_id) OVER (ORDER BY extract_id) AS run_before,
                     lead(extract_id) OVER (ORDER BY extract_id) AS run_after
              FROM (SELECT DISTINCT extract_id FROM account_extracts)),
c AS (SELECT *, lag(extract_id) OVER (PARTITION BY account_id ORDER BY extract_id) AS prev_id,
             lead(extract_id) OVER (PARTITION BY account_id ORDER BY extract_id) AS next_id,
             {_PREV_SQL}
      FROM ({CHECK_ROWS_SQL})),
j AS (SELECT c.*, r.run_before, r.run_after FROM c JOIN runs r ON r.extract_id = c.extract_id),
per_run AS (
  SELECT extract_id, count(*) AS n_accounts,
         count(*) FILTER (WHERE prev_id IS NULL) AS n_new,
         count(*) FILTER (WHERE prev_id IS NOT NULL AND prev_id <> run_before) AS n_back,
         count(*) FILTER (WHERE prev_id = run_before AND ({_DIFF_SQL})) AS n_changed,
         count(*) FILTER (WHERE prev_id = run_before AND NOT ({_DIFF_SQL})) AS n_unchanged
  FROM j c GROUP BY extract_id),
vanished AS (
  SELECT run_after AS extract_id, count(*) AS n_vanished FROM j
  WHERE run_after IS NOT NULL AND (next_id IS NULL OR next_id <> run_after) GROUP BY 1)
SELECT r.extract_id, r.n_accounts, r.n_new, r.n_back, r.n_changed, r.n_unchanged,
       coalesce(v.n_vanished, 0) AS n_vanished
FROM per_run r LEFT JOIN vanished v ON v.extract_id = r.extract_id
"""


def extract_run_summary_frame(extracts: DataFrame) -> DataFrame:
    """Per extract: accounts new, back, changed, unchanged and vanished against the run before."""
    rows = check_rows(by_account(extracts))
    wr = Window.orderBy("extract_id")
    runs = (rows.select("extract_id").distinct()
            .select(F.col("extract_id").alias("_run"),
                    F.lag("extract_id").over(wr).alias("_run_before"),
                    F.lead("extract_id").over(wr).alias("_run_after")))
    wa = Window.partitionBy("account_id").orderBy("extract_id")
    c = (with_previous(rows).withColumn("next_extract_id", F.lead("extract_id").over(wa))
         .join(runs, F.col("extract_id") == F.col("_run")))
    in_before = F.col("prev_extract_id") == F.col("_run_before")
    per_run = (c.groupBy("extract_id")
               .agg(F.count(F.lit(1)).alias("n_accounts"),
                    F.count_if(F.col("prev_extract_id").isNull()).alias("n_new"),
                    F.count_if(F.col("prev_extract_id").isNotNull() & ~in_before).alias("n_back"),
                    F.count_if(in_before & _changed()).alias("n_changed"),
                    F.count_if(in_before & ~_changed()).alias("n_unchanged")))
    vanished = (c.where(F.col("_run_after").isNotNull()
                        & (F.col("next_extract_id").isNull()
                           | (F.col("next_extract_id") != F.col("_run_after"))))
                .groupBy(F.col("_run_after").alias("_v_run"))
                .agg(F.count(F.lit(1)).alias("_n_vanished")))
    return (per_run.join(vanished, F.col("extract_id") == F.col("_v_run"), "left")
            .select("extract_id", "n_accounts", "n_new", "n_back", "n_changed", "n_unchanged",
                    F.coalesce("_n_vanished", F.lit(0)).cast("bigint").alias("n_vanished")))


def extract_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return extract_run_summary_frame(Tables(spark, root).account_extracts)


# --------------------------------------------------------- credit limit text

RETYPE_FAILURES_SQL = r"""
SELECT credit_limit AS value, count(*) AS n_rows FROM account_extracts
WHERE credit_limit IS NOT NULL
  AND NOT regexp_matches(trim(credit_limit), '^[+-]?[0-9]{1,10}(\.[0-9]+)?$')
GROUP BY credit_limit
"""

CREDIT_LIMIT_CLEAN_SQL = r"""
SELECT account_id, extract_id, credit_limit AS credit_limit_text,
       CASE WHEN regexp_matches(trim(credit_limit), '^[+-]?[0-9]{1,10}(\.[0-9]+)?$')
            THEN CAST(trim(credit_limit) AS DECIMAL(12,2)) END AS credit_limit,
       credit_limit IS NULL
         OR regexp_matches(trim(credit_limit), '^[+-]?[0-9]{1,10}(\.[0-9]+)?$') AS parse_ok
FROM account_extracts
"""


def retype_failures_frame(extracts: DataFrame, column: str = "credit_limit") -> DataFrame:
    """Distinct stored values that would fail a retype to decimal(12,2), with counts."""
    return (extracts.where(F.col(column).isNotNull() & ~decimal_text_ok(column))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))


def retype_failures(spark: SparkSession, root: str) -> DataFrame:
    return retype_failures_frame(Tables(spark, root).account_extracts)


def credit_limit_clean_frame(extracts: DataFrame) -> DataFrame:
    """Text credit limits parsed to decimals, unparseable values kept visible."""
    ok = decimal_text_ok("credit_limit")
    return extracts.select(
        "account_id", "extract_id", F.col("credit_limit").alias("credit_limit_text"),
        parse_decimal_text("credit_limit").alias("credit_limit"),
        (F.col("credit_limit").isNull() | F.coalesce(ok, F.lit(False))).alias("parse_ok"))


def credit_limit_clean(spark: SparkSession, root: str) -> DataFrame:
    return credit_limit_clean_frame(Tables(spark, root).account_extracts)


# --------------------------------------------- snapshot_check_deletes_report

_TRACKED_SQL = ", ".join(TRACKED_COLUMNS)

SNAPSHOT_CHECK_DELETES_REPORT_SQL = f"""
WITH feed AS (SELECT account_id, CAST(extract_id AS BIGINT) AS extract_id, extracted_at, {_TRACKED_SQL}
              FROM account_extracts
              UNION ALL SELECT account_id, extract_id, extracted_at, {_TRACKED_SQL} FROM account_extracts_next),
runs AS (SELECT extract_id, max(extracted_at) AS as_of, row_number() OVER (ORDER BY extract_id) AS no
         FROM feed GROUP BY 1),
picked AS (SELECT account_id, runs.*, row({_TRACKED_SQL}) AS vals
           FROM (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY account_id, extract_id
                 ORDER BY {", ".join(c + " NULLS FIRST" for c in TRACKED_COLUMNS)}) = 1) JOIN runs USING (extract_id)),
present AS (SELECT *, lag(no) OVER w AS before, lead(no) OVER w AS after, lag(vals) OVER w AS old
            FROM picked WINDOW w AS (PARTITION BY account_id ORDER BY no)),
opened AS (SELECT account_id, no, as_of FROM present
           WHERE before IS NULL OR before < no - 1 OR vals IS DISTINCT FROM old)
SELECT runs.extract_id, p.account_id, 'closed' AS event, runs.as_of,
       (SELECT max(o.as_of) FROM opened o WHERE o.account_id = p.account_id AND o.no <= p.no) AS valid_from
FROM present p JOIN runs ON runs.no = p.no + 1 WHERE after IS NULL OR after > p.no + 1
UNION ALL
SELECT extract_id, account_id, 'returned', as_of, as_of FROM present WHERE before < no - 1
"""


def vanished_and_returned(extracts: DataFrame) -> DataFrame:
    """Per run, the accounts whose open version closes because the run lacks them, and those back.

    One row per run and account: ``closed`` with the start of the version that
    closed, or ``returned``. All follows from the gaps in each account's runs.
    """
    order = Window.orderBy("extract_id")
    runs = (extracts.groupBy("extract_id").agg(F.max("extracted_at").alias("as_of"))
            .select(F.col("extract_id").alias("_run"), "as_of", F.row_number().over(order).alias("no"),
                    F.lead("extract_id").over(order).alias("next_run"),
                    F.lead("as_of").over(order).alias("next_as_of")))
    rows = (with_previous(check_rows(by_account(extracts.where(F.col("account_id").isNotNull()))))
            .join(runs, F.col("extract_id") == F.col("_run")))
    w = Window.partitionBy("account_id").orderBy("extract_id")
    back = F.lag("no").over(w) < F.col("no") - 1
    rows = rows.withColumn("back", F.coalesce(back, F.lit(False)))
    opens = F.col("prev_extract_id").isNull() | F.col("back") | _changed()
    goes = F.col("next_run").isNotNull() & (F.coalesce(F.lead("no").over(w), F.lit(0)) != F.col("no") + 1)

    def event(name: str, run: str, as_of: str, valid_from: str):
        return F.struct(F.col(run).cast("long").alias("extract_id"), "account_id", F.lit(name).alias("event"),
                        F.col(as_of).alias("as_of"), F.col(valid_from).alias("valid_from"))

    return (rows.withColumn("goes", goes)
            .withColumn("opened", F.last(F.when(opens, F.col("as_of")), ignorenulls=True).over(w))
            .select(F.explode(F.array_compact(F.array(
                F.when(F.col("goes"), event("closed", "next_run", "next_as_of", "opened")),
                F.when(F.col("back"), event("returned", "extract_id", "as_of", "as_of"))))).alias("e"))
            .select("e.*"))


def snapshot_check_deletes_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that vanished from or came back in each extract of both extract tables."""
    t = Tables(spark, root)
    return vanished_and_returned(t.account_extracts.unionByName(t.account_extracts_next))
