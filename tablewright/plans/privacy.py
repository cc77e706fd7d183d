"""Erasing the personal data of account holders who have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.versions import POSTING_COLUMNS
from ..operators.erasure import erase
from ..operators.materialize import create_table_as
from ..operators.relations import RelationName, create_schema
from ..session import unique_name
from ..sources.tables import Tables
from .history import apply_check_runs

PERSONAL_DATA_ERASURE_SQL = """
WITH feed AS (SELECT account_id, extract_id FROM account_extracts
              UNION ALL SELECT account_id, extract_id FROM account_extracts_next),
departed AS (SELECT account_id FROM feed WHERE account_id IS NOT NULL GROUP BY 1
             HAVING max(extract_id) < (SELECT max(extract_id) FROM feed))
SELECT p.* REPLACE (CASE WHEN d.account_id IS NULL THEN p.memo END AS memo)
FROM postings p LEFT JOIN departed d ON d.account_id = p.account_id
"""


def departed_accounts(extracts: DataFrame) -> DataFrame:
    """``account_id`` of accounts that the last extract lacks, whatever their status was."""
    last = extracts.agg(F.max("extract_id")).scalar()
    return (extracts.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.max("extract_id").alias("seen")).where(F.col("seen") < last).select("account_id"))


def personal_data_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Clean the stored postings and account history of departed holders; returns the postings.

    The number of rows erased in each table is kept in ``erasure_report`` beside them.
    """
    t = Tables(spark, root)
    extracts = t.account_extracts.unionByName(t.account_extracts_next)
    schema = unique_name("tw_privacy")
    create_schema(spark, schema)
    postings, history = RelationName(schema, "postings"), RelationName(schema, "accounts_history")
    create_table_as(spark, postings, t.postings.withColumn("booked_month", F.trunc("booked_at", "month")),
                    partition_by=["booked_month"])
    apply_check_runs(spark, extracts, history, hard_deletes=True)
    departed = departed_accounts(extracts)
    erased = erase(spark, postings, departed, key="account_id", columns=["memo"])
    erased |= erase(spark, history, departed, key="account_id", columns=["holder_name", "email"])
    create_table_as(spark, postings.sibling("erasure_report"),
                    spark.createDataFrame(list(erased.items()), "table_name string, n_erased long"))
    return spark.table(postings.quoted).select(*POSTING_COLUMNS)
