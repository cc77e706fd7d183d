"""The ledger warehouse project: its SQL models, built in dependency order.

Sources: the raw posting feed, account extracts and branch list. Models:

- ``stg_postings`` (view): postings with trimmed, upper-cased branch and
  currency codes;
- ``postings_latest`` (table): the latest version of each entry_id;
- ``account_day_totals`` (table): postings per account and booking day;
- ``branch_monthly_totals`` (table): monthly totals per branch and currency
  with the branch's region;
- ``accounts_current`` (table): each account's row in the last extract;
- ``account_daily_balance`` (view): running daily balance per account and
  currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.versions import latest_posting_order
from ..operators import checks
from ..operators.incremental import LAST_RUN_PROPERTY, merge_run
from ..operators.materialize import recover, replace_table
from ..operators.project import Model, Step, build_project, run_project
from ..operators.relations import RelationName, relation_type, table_properties
from ..session import unique_name
from ..sources.tables import Tables
from .data_tests import ACCOUNT_STATUSES
from .history import apply_check_runs
from .ledger import exchange_rates, ledger_monthly_eur_frame
from .lifecycle import ledger_sources

LEDGER_MODELS = [
    Model("stg_postings", """
        SELECT entry_id, account_id, upper(trim(branch_code)) AS branch_code, entry_type, amount,
               upper(trim(currency)) AS currency, booked_at, loaded_at, batch_id, memo
        FROM {raw_postings}""", "view",
          description="Postings with cleaned branch and currency codes."),
    Model("postings_latest", """
        SELECT entry_id, account_id, branch_code, entry_type, amount, currency, booked_at,
               loaded_at, batch_id, memo
        FROM (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC,
                     amount DESC NULLS LAST, memo DESC NULLS LAST) AS rn
              FROM {stg_postings})
        WHERE rn = 1""", "table",
          description="Latest version of each posting.",
          columns={"entry_id": "Journal number; one row per entry."}),
    Model("account_day_totals", """
        SELECT account_id, to_date(booked_at) AS booked_day, count(*) AS n_postings,
               CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
        FROM {raw_postings} GROUP BY 1, 2""", "table",
          description="Postings per account and booking day."),
    Model("branch_monthly_totals", """
        SELECT m.month, m.branch_code, m.currency, b.region, m.n_postings, m.total_amount
        FROM (SELECT trunc(booked_at, 'MM') AS month, branch_code, currency,
                     count(*) AS n_postings, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
              FROM {postings_latest} GROUP BY 1, 2, 3) m
        LEFT JOIN {raw_branches} b ON b.branch_code = m.branch_code""", "table",
          description="Monthly posting totals per branch and currency."),
    Model("accounts_current", """
        SELECT account_id, holder_name, status, tier, branch_code
        FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY holder_name NULLS FIRST,
                     email NULLS FIRST, status NULLS FIRST, tier NULLS FIRST,
                     credit_limit NULLS FIRST, branch_code NULLS FIRST) AS rn
              FROM {raw_account_extracts}
              WHERE extract_id = (SELECT max(extract_id) FROM {raw_account_extracts}))
        WHERE rn = 1""", "table",
          description="Each account's row in the last extract."),
    Model("account_daily_balance", """
        SELECT account_id, currency, day, day_amount,
               sum(day_amount) OVER (PARTITION BY account_id, currency ORDER BY day
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
        FROM (SELECT account_id, currency, to_date(booked_at) AS day,
                     CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS day_amount
              FROM {postings_latest} WHERE account_id IS NOT NULL GROUP BY 1, 2, 3)""", "view",
          description="Running daily balance per account and currency."),
]


def project_run(spark: SparkSession, root: str) -> DataFrame:
    """Build the ledger project's models in dependency order and report each one's status."""
    sources = ledger_sources(spark, root)
    names = {f"raw_{t}": sources.sql_name("raw", t) for t in ("postings", "account_extracts", "branches")}
    return run_project(spark, LEDGER_MODELS, names, unique_name("tw_project"))


def upsert_new_loads(spark: SparkSession, postings: DataFrame, target: RelationName) -> RelationName:
    """Upsert the postings of all loads that the target doesn't hold yet, in one run."""
    recover(spark, target)
    if relation_type(spark, target) == "table":
        done = int(table_properties(spark, target)[LAST_RUN_PROPERTY])
        postings = postings.where(F.col("batch_id") > done)
    newest = postings.agg(F.max("batch_id")).first()[0]
    if newest is None and relation_type(spark, target) == "table":
        return target
    return merge_run(spark, target, postings, key="entry_id", order=latest_posting_order(), run=newest or 0)


def warehouse_steps(t: Tables) -> list[Step]:
    """The ledger warehouse with its lookup file, account history, upserted postings and data tests."""
    return [
        Step("fx_rates", "seed", lambda spark, target, _: replace_table(spark, target, exchange_rates(t.upload_lines)),
             description="Uploaded exchange rates to the euro."),
        Step("account_history", "snapshot",
             lambda spark, target, _: apply_check_runs(spark, t.account_extracts, target),
             description="Every version of each account."),
        Step("postings_latest", "incremental",
             lambda spark, target, _: upsert_new_loads(spark, t.postings, target),
             description="Latest version of each posting.",
             columns={"entry_id": "Journal number; one row per entry."}),
        Step("unique_entry_id", "test",
             lambda spark, _, names: checks.count_unique(spark.table(names["postings_latest"]), "entry_id"),
             reads=["postings_latest"]),
        Step("monthly_eur", "table",
             lambda spark, target, names: replace_table(spark, target, ledger_monthly_eur_frame(
                 spark.table(names["postings_latest"]), t.branches, spark.table(names["fx_rates"]))),
             reads=["postings_latest", "fx_rates"], description="Monthly totals per region in euros."),
        Step("open_accounts", "view", "SELECT * FROM {account_history} WHERE valid_to IS NULL",
             description="The version of each account that is valid now."),
        Step("accepted_status", "test",
             lambda spark, _, names: checks.count_accepted_values(spark.table(names["open_accounts"]), "status",
                                                                  ACCOUNT_STATUSES),
             reads=["open_accounts"]),
        Step("branch_accounts", "table",
             "SELECT branch_code, count(*) AS n_accounts FROM {open_accounts} GROUP BY branch_code",
             header=["SET spark.sql.ansi.enabled = true"], description="Accounts of each branch."),
    ]


def project_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and test the whole ledger warehouse; what depends on a failed test is skipped."""
    report = build_project(spark, warehouse_steps(Tables(spark, root)), {}, unique_name("tw_project"))
    return report.select("node_name", "kind", "status", "n_rows")
