"""Reports over the posting feed.

Most reports read the latest version of each posting (see
``functions.versions.latest_postings``): resends and corrections of an
entry_id replace its earlier versions.

Skew: one treasury account can hold a large share of all postings. Every
report here aggregates by its grouping keys before any window or join, so
the hot account is combined map-side into a handful of rows (one per day or
month) and no task receives its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import clean_code
from ..functions.timestamps import micros_between, ntz_lit
from ..functions.versions import check_rows, first_per_key, greatest_first, latest_postings
from ..operators.seeds import loaded_records
from ..sources.tables import Tables
from .seeds import SEED_FX_RATES_SQL, SEED_TYPES, TOPIC_COLUMNS

# Latest version of each entry_id, as SQL over a table named postings.
LATEST_POSTINGS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC,
         amount DESC NULLS LAST, memo DESC NULLS LAST, account_id NULLS FIRST,
         branch_code NULLS FIRST, entry_type NULLS FIRST, currency NULLS FIRST,
         booked_at NULLS FIRST, batch_id NULLS FIRST) AS _rn
  FROM postings) WHERE _rn = 1
"""


# ------------------------------------------------------ account_daily_balance

ACCOUNT_DAILY_BALANCE_SQL = f"""
WITH latest AS ({LATEST_POSTINGS_SQL}),
day AS (
  SELECT account_id, currency, CAST(booked_at AS DATE) AS day,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS day_amount
  FROM latest WHERE account_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT account_id, currency, day, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY account_id, currency ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(25,2)) AS balance
FROM day
"""


def account_daily_balance_frame(postings: DataFrame) -> DataFrame:
    """Per account, currency and booking day: the day's sum and the running balance."""
    latest = latest_postings(postings).where(F.col("account_id").isNotNull())
    daily = (latest.groupBy("account_id", "currency", F.to_date("booked_at").alias("day"))
             .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("day_amount")))
    w = (Window.partitionBy("account_id", "currency").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("balance", F.sum("day_amount").over(w).cast("decimal(25,2)"))


def account_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    return account_daily_balance_frame(Tables(spark, root).postings)


# ------------------------------------------------------ branch_monthly_totals

BRANCH_MONTHLY_TOTALS_SQL = f"""
WITH latest AS ({LATEST_POSTINGS_SQL}),
m AS (
  SELECT CAST(date_trunc('month', booked_at) AS DATE) AS month,
         upper(trim(branch_code)) AS branch_code, upper(trim(currency)) AS currency,
         count(*) AS n_postings, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
  FROM latest GROUP BY 1, 2, 3)
SELECT m.month, m.branch_code, m.currency, b.region, m.n_postings, m.total_amount
FROM m LEFT JOIN branches b ON b.branch_code = m.branch_code
"""


def branch_monthly_totals_frame(postings: DataFrame, branches: DataFrame) -> DataFrame:
    """Monthly counts and sums per cleaned branch code and currency, with the branch's region."""
    latest = latest_postings(postings)
    monthly = (latest.groupBy(F.trunc("booked_at", "month").alias("month"),
                              clean_code("branch_code").alias("branch_code"),
                              clean_code("currency").alias("currency"))
               .agg(F.count(F.lit(1)).alias("n_postings"),
                    F.sum("amount").cast("decimal(25,2)").alias("total_amount")))
    regions = branches.select(F.col("branch_code").alias("_code"), "region").dropDuplicates(["_code"])
    return (monthly.join(regions, F.col("branch_code") == F.col("_code"), "left")
            .select("month", "branch_code", "currency", "region", "n_postings", "total_amount"))


def branch_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return branch_monthly_totals_frame(t.postings, t.branches)


# ------------------------------------------------------- top_accounts_monthly

TOP_ACCOUNTS_MONTHLY_SQL = f"""
WITH latest AS ({LATEST_POSTINGS_SQL}),
m AS (
  SELECT CAST(date_trunc('month', booked_at) AS DATE) AS month, account_id,
         CAST(sum(abs(amount)) AS DECIMAL(25,2)) AS abs_total
  FROM latest WHERE account_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY abs_total DESC) AS INT) AS rank FROM m)
SELECT month, account_id, abs_total, rank FROM r WHERE rank <= 10
"""


def top_accounts_monthly_frame(postings: DataFrame, top: int = 10) -> DataFrame:
    """The accounts with the greatest absolute volume per month, ties at the last place included.

    ``rank() <= top`` lets Spark keep only each partition's local leaders
    before the shuffle by month, so a month's task never sorts all accounts.
    """
    latest = latest_postings(postings).where(
        F.col("account_id").isNotNull() & F.col("amount").isNotNull())
    monthly = (latest.groupBy(F.trunc("booked_at", "month").alias("month"), "account_id")
               .agg(F.sum(F.abs("amount")).cast("decimal(25,2)").alias("abs_total")))
    w = Window.partitionBy("month").orderBy(F.col("abs_total").desc())
    return (monthly.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top))


def top_accounts_monthly(spark: SparkSession, root: str) -> DataFrame:
    return top_accounts_monthly_frame(Tables(spark, root).postings)


# ----------------------------------------------------------- dormant_accounts

DORMANT_SINCE = dt.datetime(2025, 4, 1)

DORMANT_ACCOUNTS_SQL = """
WITH last_run AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY holder_name NULLS FIRST,
           email NULLS FIRST, status NULLS FIRST, tier NULLS FIRST, credit_limit NULLS FIRST,
           branch_code NULLS FIRST, updated_at NULLS FIRST, extracted_at NULLS FIRST) AS _rn
    FROM account_extracts WHERE extract_id = (SELECT max(extract_id) FROM account_extracts))
  WHERE _rn = 1)
SELECT account_id, holder_name, branch_code FROM last_run
WHERE status = 'ACTIVE'
  AND account_id NOT IN (SELECT account_id FROM postings
                         WHERE booked_at >= TIMESTAMP '2025-04-01' AND account_id IS NOT NULL)
"""


def dormant_accounts_frame(extracts: DataFrame, postings: DataFrame,
                           since: dt.datetime = DORMANT_SINCE) -> DataFrame:
    """Accounts active in the last extract with no posting booked on or after ``since``."""
    last_id = extracts.agg(F.max("extract_id").alias("_last"))
    last = extracts.join(last_id, F.col("extract_id") == F.col("_last"), "left_semi")
    chosen = check_rows(last).where(F.col("status") == "ACTIVE")
    recent = (postings.where(F.col("booked_at") >= ntz_lit(since))
              .where(F.col("account_id").isNotNull())
              .select(F.col("account_id").alias("_acct")).distinct())
    return (chosen.join(recent, F.col("account_id") == F.col("_acct"), "left_anti")
            .select("account_id", "holder_name", "branch_code"))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dormant_accounts_frame(t.account_extracts, t.postings)


# -------------------------------------------------------- late_postings_report

LATE_POSTINGS_REPORT_SQL = """
WITH b AS (SELECT batch_id, max(booked_at) AS mx FROM postings GROUP BY 1),
c AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                                     AND 1 PRECEDING) AS prev_max FROM b)
SELECT p.batch_id, count(*) AS n_rows,
       count(*) FILTER (WHERE c.prev_max IS NOT NULL AND p.booked_at <= c.prev_max) AS n_late,
       CAST(floor(max(date_diff('microsecond', p.booked_at, p.loaded_at)) / 3600000000) AS BIGINT)
         AS max_lag_hours
FROM postings p JOIN c ON p.batch_id = c.batch_id
GROUP BY p.batch_id
"""


def late_postings_report_frame(postings: DataFrame) -> DataFrame:
    """Per daily load: rows, rows a booked_at cursor would skip as late, and the greatest lag.

    The cursor before a load is the greatest booked_at of all earlier loads:
    one row per load is aggregated first, the running maximum is taken over
    those few rows, and the result joins back to the postings.
    """
    per_batch = postings.groupBy("batch_id").agg(F.max("booked_at").alias("_mx"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    cursor = per_batch.select(F.col("batch_id").alias("_b"), F.max("_mx").over(w).alias("_prev"))
    lag = micros_between("booked_at", "loaded_at")
    return (postings.join(cursor, F.col("batch_id") == F.col("_b"))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_prev").isNotNull() & (F.col("booked_at") <= F.col("_prev")))
                 .alias("n_late"),
                 F.floor(F.max(lag) / F.lit(3600000000)).cast("bigint").alias("max_lag_hours")))


def late_postings_report(spark: SparkSession, root: str) -> DataFrame:
    return late_postings_report_frame(Tables(spark, root).postings)


# ------------------------------------------------------ postings_redeliveries

POSTINGS_REDELIVERIES_SQL = """
SELECT entry_id, count(*) AS n_rows,
       count(DISTINCT (amount, memo)) AS n_versions,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM postings GROUP BY entry_id HAVING count(*) > 1
"""


def postings_redeliveries_frame(postings: DataFrame) -> DataFrame:
    """Per entry_id delivered more than once: rows, distinct (amount, memo) versions, batch span."""
    return (postings.groupBy("entry_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct("amount", "memo")).alias("n_versions"),
                 F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
            .where(F.col("n_rows") > 1))


def postings_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    return postings_redeliveries_frame(Tables(spark, root).postings)


# --------------------------------------------------------- ledger_monthly_eur

LEDGER_MONTHLY_EUR_SQL = f"""
WITH fx_rates AS ({SEED_FX_RATES_SQL}),
p AS (
  SELECT *, CAST(booked_at AS DATE) AS day, upper(trim(currency)) AS ccy FROM postings
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC, amount DESC NULLS LAST,
          memo DESC NULLS LAST, booked_at DESC, branch_code DESC NULLS LAST, currency DESC NULLS LAST) = 1),
r AS (
  SELECT upper(trim(currency)) AS ccy, rate_date, arg_max(rate_to_eur, (file_name, line_no)) AS rate
  FROM fx_rates WHERE currency IS NOT NULL AND rate_date IS NOT NULL AND rate_to_eur IS NOT NULL GROUP BY 1, 2),
c AS (SELECT p.*, CASE WHEN p.ccy = 'EUR' THEN 1 ELSE r.rate END AS rate
      FROM p ASOF LEFT JOIN r ON p.ccy = r.ccy AND p.day >= r.rate_date)
SELECT CAST(date_trunc('month', booked_at) AS DATE) AS month, b.region, count(*) AS n_postings,
       count(*) FILTER (c.amount IS NOT NULL AND c.rate IS NULL) AS n_unconverted,
       CAST(round(sum(CAST(c.amount * CAST(c.rate AS DECIMAL(12,6)) AS DECIMAL(38,8))), 2) AS DECIMAL(25,2))
         AS total_eur
FROM c LEFT JOIN branches b ON b.branch_code = upper(trim(c.branch_code))
GROUP BY 1, 2
"""


def with_latest_rate(rows: DataFrame, rates: DataFrame, currency: str = "currency", day: str = "day") -> DataFrame:
    """``rows`` with ``rate``, that of their currency on the latest day up to their own; 1 for EUR.

    ``rates`` has ``currency, rate_date, rate_to_eur, file_name, line_no``; of several
    for a day, the one with the greatest file name and line counts. ``rows`` should
    be totals per day: then a currency has a few rows a day, however many postings
    it has. Rates and asked days lie in one order, along which the last rate is
    carried forward.
    """
    known = (rates.where(F.col("currency").isNotNull() & F.col("rate_date").isNotNull()
                         & F.col("rate_to_eur").isNotNull())
             .groupBy(clean_code("currency").alias("_currency"), F.col("rate_date").alias("_day"))
             .agg(F.max_by("rate_to_eur", F.struct("file_name", "line_no")).alias("_rate")))
    asked = rows.select(F.col(currency).alias("_currency"), F.col(day).alias("_day")).distinct()
    # A day's own rate counts for it, so both share one row.
    days = asked.withColumn("_asked", F.lit(True)).join(known, ["_currency", "_day"], "full_outer")
    along = Window.partitionBy("_currency").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    carried = (days.withColumn("_rate", F.last("_rate", ignorenulls=True).over(along))
               .where("_asked").drop("_asked"))
    rate = F.when(F.col(currency) == "EUR", F.lit(1)).otherwise(F.col("_rate")).cast("decimal(12,6)")
    return (rows.join(carried, (F.col(currency) == F.col("_currency")) & (F.col(day) == F.col("_day")), "left")
            .withColumn("rate", rate).drop("_currency", "_day", "_rate"))


def ledger_monthly_eur_frame(postings: DataFrame, branches: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly totals per region in euros, each posting at the latest rate up to its booking day."""
    order = greatest_first("loaded_at", "amount", "memo", "booked_at", "branch_code", "currency")
    daily = (first_per_key(postings, ["entry_id"], order)
             .groupBy(F.to_date("booked_at").alias("day"), clean_code("branch_code").alias("branch_code"),
                      clean_code("currency").alias("currency"))
             .agg(F.count(F.lit(1)).alias("n_postings"), F.count("amount").alias("n_amounts"),
                  F.sum("amount").alias("amount")))
    regions = branches.select(F.col("branch_code").alias("_code"), "region").dropDuplicates(["_code"])
    in_eur = F.col("amount").cast("decimal(25,2)") * F.col("rate")
    return (with_latest_rate(daily, rates)
            .join(regions, F.col("branch_code") == F.col("_code"), "left")
            .groupBy(F.trunc("day", "month").alias("month"), "region")
            .agg(F.sum("n_postings").alias("n_postings"),
                 F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("n_amounts"))), F.lit(0)).alias("n_unconverted"),
                 F.sum(in_eur).cast("decimal(25,2)").alias("total_eur")))


def exchange_rates(upload_lines: DataFrame) -> DataFrame:
    """The records of all fx_rates files that load cleanly."""
    return loaded_records(upload_lines, SEED_TYPES, "fx_rates", TOPIC_COLUMNS["fx_rates"])


def ledger_monthly_eur(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals per region in euros, with the uploaded exchange rates."""
    t = Tables(spark, root)
    return ledger_monthly_eur_frame(t.postings, t.branches, exchange_rates(t.upload_lines))
