"""Month ends: closing the ledger month by month, and what accounts held then.

A treasury account can hold a large share of all postings. Its rows are summed per
month before any window or join over accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import clean_code
from ..functions.versions import first_per_key, greatest_first
from ..operators.materialize import publish_partitions, recover, replace_table, stage_partitions
from ..operators.relations import RelationName, create_schema, relation_type, table_properties
from ..session import unique_name
from ..sources.tables import Tables
from .history import SNAPSHOT_TIMESTAMP_SQL, timestamp_versions
from .ledger import exchange_rates, with_latest_rate
from .seeds import SEED_FX_RATES_SQL

# ------------------------------------------------ account_month_end_positions

ACCOUNT_MONTH_END_POSITIONS_SQL = f"""
WITH fx_rates AS ({SEED_FX_RATES_SQL}),
h AS ({SNAPSHOT_TIMESTAMP_SQL}),
p AS (
  SELECT account_id, upper(trim(currency)) AS ccy, CAST(date_trunc('month', booked_at) AS DATE) AS month, amount
  FROM (SELECT * FROM postings
        QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC, amount DESC NULLS LAST,
                memo DESC NULLS LAST, booked_at DESC, account_id DESC NULLS LAST, currency DESC NULLS LAST) = 1)
  WHERE account_id IS NOT NULL),
pairs AS (SELECT account_id, ccy, min(month) AS first_month FROM p GROUP BY 1, 2),
months AS (
  SELECT account_id, ccy, CAST(unnest(generate_series(first_month, (SELECT max(month) FROM p), INTERVAL 1 MONTH))
                               AS DATE) AS month
  FROM pairs),
b AS (
  SELECT m.account_id, m.ccy, m.month, count(p.month) FILTER (p.month = m.month) AS n_postings,
         CAST(coalesce(sum(p.amount), 0) AS DECIMAL(25,2)) AS balance
  FROM months m JOIN p ON p.account_id = m.account_id AND p.ccy IS NOT DISTINCT FROM m.ccy AND p.month <= m.month
  GROUP BY 1, 2, 3),
r AS (
  SELECT upper(trim(currency)) AS ccy, rate_date, arg_max(rate_to_eur, (file_name, line_no)) AS rate
  FROM fx_rates WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND rate_to_eur IS NOT NULL GROUP BY 1, 2),
v AS (SELECT b.*, CASE WHEN b.ccy = 'EUR' THEN 1 ELSE r.rate END AS rate
      FROM b ASOF LEFT JOIN r ON b.ccy = r.ccy AND last_day(b.month) >= r.rate_date)
SELECT v.account_id, v.ccy AS currency, v.month, v.n_postings, v.balance,
       CAST(round(CAST(v.balance AS DECIMAL(20,2)) * CAST(v.rate AS DECIMAL(12,6)), 2) AS DECIMAL(25,2)) AS balance_eur,
       h.tier, h.branch_code AS account_branch
FROM v LEFT JOIN h ON h.account_id = v.account_id AND h.valid_from < v.month + INTERVAL 1 MONTH
  AND (h.valid_to IS NULL OR h.valid_to >= v.month + INTERVAL 1 MONTH)
"""


def month_end_positions(postings: DataFrame, rates: DataFrame, history: DataFrame) -> DataFrame:
    """Balance of each account and currency at every month's end since its first posting.

    Balances are also given in euros at the last day's rate, beside the account's
    tier and branch at that moment. Months run up to the latest one with postings.
    """
    order = greatest_first("loaded_at", "amount", "memo", "booked_at", "account_id", "currency")
    booked = (first_per_key(postings, ["entry_id"], order).where(F.col("account_id").isNotNull())
              .groupBy("account_id", clean_code("currency").alias("currency"),
                       F.trunc("booked_at", "month").alias("booked_month"))
              .agg(F.count(F.lit(1)).alias("n_booked"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    months = Window.partitionBy("account_id", "currency").orderBy("booked_month")
    last = F.coalesce(F.add_months(F.lead("booked_month").over(months), -1), F.col("_latest"))
    # A month's balance also holds for the months without postings that follow it.
    filled = (booked.withColumn("_latest", booked.agg(F.max("booked_month")).scalar())
              .withColumn("balance", F.sum("amount").over(months).cast("decimal(25,2)"))
              .withColumn("_last", last)
              .withColumn("month", F.explode(F.sequence("booked_month", "_last", F.expr("INTERVAL 1 MONTH"))))
              .select("account_id", "currency", "month", F.last_day("month").alias("day"), "balance",
                      F.when(F.col("month") == F.col("booked_month"), F.col("n_booked")).otherwise(0)
                      .alias("n_postings")))
    after = F.add_months("month", 1).cast("timestamp_ntz")
    versions = history.select(F.col("account_id").alias("_account"), "valid_from", "valid_to", "tier",
                              F.col("branch_code").alias("account_branch"))
    valid = ((F.col("account_id") == F.col("_account")) & (F.col("valid_from") < after)
             & (F.col("valid_to").isNull() | (F.col("valid_to") >= after)))
    return with_latest_rate(filled, rates).join(versions, valid, "left").select(
        "account_id", "currency", "month", "n_postings", "balance",
        (F.col("balance") * F.col("rate")).cast("decimal(25,2)").alias("balance_eur"), "tier", "account_branch")


def account_month_end_positions(spark: SparkSession, root: str) -> DataFrame:
    """Month-end positions from the stored postings, account extracts and uploaded rates."""
    t = Tables(spark, root)
    return month_end_positions(t.postings, exchange_rates(t.upload_lines), timestamp_versions(t.account_extracts))


# ------------------------------------------------------------ month_end_close

#: The last month that was closed, published with its rows.
LAST_CLOSE_PROPERTY = "ledger.last_close"

MONTH_END_CLOSE_SQL = """
WITH closes AS (
  SELECT close_month, lag(close_month) OVER (ORDER BY close_month) AS previous
  FROM (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS close_month FROM postings)),
ledger AS (
  SELECT c.close_month, p.* FROM closes c JOIN postings p ON p.loaded_at < c.close_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY c.close_month, entry_id ORDER BY loaded_at DESC, amount DESC NULLS LAST,
          memo DESC NULLS LAST, booked_at DESC, currency DESC NULLS LAST) = 1),
t AS (SELECT close_month, CAST(date_trunc('month', booked_at) AS DATE) AS booked_month, currency,
             count(*) AS n, coalesce(sum(amount), 0) AS total
      FROM ledger GROUP BY 1, 2, 3),
both_closes AS (
  SELECT close_month, booked_month, currency, n, total, 0 AS before FROM t
  UNION ALL
  SELECT c.close_month, t.booked_month, t.currency, 0, 0, t.total
  FROM closes c JOIN t ON t.close_month = c.previous)
SELECT close_month, booked_month, currency, CAST(sum(n) AS BIGINT) AS n_postings,
       CAST(sum(total) AS DECIMAL(25,2)) AS total_amount, CAST(sum(total) - sum(before) AS DECIMAL(25,2)) AS adjustment
FROM both_closes GROUP BY 1, 2, 3
"""


def _totals(entries: DataFrame, sign: int) -> DataFrame:
    return (entries.groupBy(F.trunc("booked_at", "month").alias("booked_month"), "currency")
            .agg((F.count(F.lit(1)) * sign).alias("n_postings"),
                 (F.coalesce(F.sum("amount"), F.lit(0)) * sign).cast("decimal(25,2)").alias("adjustment")))


def closed_month(postings: DataFrame, previous: DataFrame | None, month) -> DataFrame:
    """Totals per booked month and currency once ``month`` is closed, from the ``previous`` close.

    Only entries that were loaded in the month can change a total: their new
    versions are added and the ones that they replace taken away.
    """
    order = greatest_first("loaded_at", "amount", "memo", "booked_at", "currency")
    loaded = F.trunc("loaded_at", "month")
    fresh = postings.where(loaded == F.lit(month))
    replaced = (postings.where(loaded < F.lit(month))
                .join(fresh.select("entry_id").distinct(), "entry_id", "left_semi"))
    changes = (_totals(first_per_key(fresh, ["entry_id"], order), 1)
               .unionByName(_totals(first_per_key(replaced, ["entry_id"], order), -1))
               .withColumn("total_amount", F.col("adjustment")))
    if previous is not None:
        stood = previous.where("n_postings > 0").select(
            "booked_month", "currency", "n_postings", F.lit(0).cast("decimal(25,2)").alias("adjustment"), "total_amount")
        changes = changes.unionByName(stood)
    return changes.groupBy("booked_month", "currency").agg(
        F.sum("n_postings").alias("n_postings"), F.sum("total_amount").cast("decimal(25,2)").alias("total_amount"),
        F.sum("adjustment").cast("decimal(25,2)").alias("adjustment")).select(
        F.lit(month).alias("close_month"), "booked_month", "currency", "n_postings", "total_amount", "adjustment")


def run_closes(spark: SparkSession, postings: DataFrame, target: RelationName) -> RelationName:
    """Close every month with loads that isn't closed yet, in order.

    Each close is one partition of the target, published whole with its month; a
    close that stopped is finished or undone first. Closed months never change: rows
    that arrive later for a closed load month are not looked at.
    """
    recover(spark, target)
    months = sorted(r[0] for r in postings.select(F.trunc("loaded_at", "month")).distinct().collect())
    for month in months:
        exists = relation_type(spark, target) is not None
        last = table_properties(spark, target)[LAST_CLOSE_PROPERTY] if exists else None
        if last is not None and month.isoformat() <= last:
            continue
        done = {LAST_CLOSE_PROPERTY: month.isoformat()}
        if not exists:
            replace_table(spark, target, closed_month(postings, None, month), partition_by=["close_month"],
                          properties=done)
            continue
        previous = spark.table(target.quoted).where(F.col("close_month") == F.lit(last).cast("date"))
        rows = closed_month(postings, previous, month)
        publish_partitions(spark, stage_partitions(spark, target, rows, "close_month", [month], done), target)
    return target


def month_end_close(spark: SparkSession, root: str) -> DataFrame:
    """All closes of the stored postings: frozen totals, and adjustments of earlier months."""
    schema = unique_name("tw_closes")
    create_schema(spark, schema)
    target = run_closes(spark, Tables(spark, root).postings, RelationName(schema, "month_end_close"))
    return spark.table(target.quoted).select("close_month", "booked_month", "currency", "n_postings", "total_amount",
                                             "adjustment")
