"""Data tests declared on the raw ledger tables, and row validation with quarantine.

Declared tests: entry_type of postings is never NULL and takes only the five
accepted values; entry_id of postings is unique; every account_id of postings
has an account in account_extracts and every branch_code a branch; updated_at
of account_extracts is never NULL and status takes only the four accepted
values; branch_code of branches is unique. Values compare exactly, so case
and spaces matter.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.membership import with_membership
from ..operators import checks
from ..operators.materialize import create_table_as
from ..operators.relations import RelationName, create_schema
from ..session import ensure_checkpoint_dir, unique_name
from ..sources.tables import Tables

log = logging.getLogger(__name__)

# Accepted entry types of postings.
ENTRY_TYPES = ["DEBIT", "CREDIT", "FEE", "INTEREST", "REVERSAL"]
# Accepted account statuses of the account master.
ACCOUNT_STATUSES = ["ACTIVE", "DORMANT", "BLOCKED", "CLOSED"]

CHECK_NOT_NULL_SQL = "SELECT * FROM postings WHERE entry_type IS NULL"
CHECK_UNIQUE_SQL = """
SELECT entry_id, count(*) AS n_rows FROM postings WHERE entry_id IS NOT NULL
GROUP BY entry_id HAVING count(*) > 1
"""
CHECK_ACCEPTED_VALUES_SQL = """
SELECT entry_type, count(*) AS n_rows FROM postings
WHERE entry_type IS NOT NULL AND entry_type NOT IN ('DEBIT','CREDIT','FEE','INTEREST','REVERSAL')
GROUP BY entry_type
"""
CHECK_RELATIONSHIPS_SQL = """
SELECT p.* FROM postings p
WHERE p.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_extracts a WHERE a.account_id = p.account_id)
"""


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Postings rows whose entry_type is NULL."""
    return checks.not_null(Tables(spark, root).postings, "entry_type")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Each entry_id of postings found in more than one row, with its count."""
    return checks.unique(Tables(spark, root).postings, "entry_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Each postings entry_type outside the accepted list, with its count."""
    return checks.accepted_values(Tables(spark, root).postings, "entry_type", ENTRY_TYPES)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Postings rows whose account_id has no account in account_extracts."""
    t = Tables(spark, root)
    return checks.relationships(t.postings, "account_id", t.account_extracts, "account_id")


def declared_tests(spark: SparkSession, root: str) -> list[checks.DataTest]:
    t = Tables(spark, root)
    p, a, b = t.postings, t.account_extracts, t.branches
    return [
        checks.DataTest("not_null_postings_entry_type", checks.count_not_null(p, "entry_type")),
        checks.DataTest("unique_postings_entry_id", checks.count_unique(p, "entry_id")),
        checks.DataTest("accepted_values_postings_entry_type",
                        checks.count_accepted_values(p, "entry_type", ENTRY_TYPES)),
        checks.DataTest("relationships_postings_account_id",
                        checks.count_relationships(p, "account_id", a, "account_id")),
        checks.DataTest("relationships_postings_branch_code",
                        checks.count_relationships(p, "branch_code", b, "branch_code")),
        checks.DataTest("not_null_account_extracts_updated_at",
                        checks.count_not_null(a, "updated_at")),
        checks.DataTest("accepted_values_account_extracts_status",
                        checks.count_accepted_values(a, "status", ACCOUNT_STATUSES)),
        checks.DataTest("unique_branches_branch_code", checks.count_unique(b, "branch_code")),
    ]


SCHEMA_TEST_RUN_SQL = """
SELECT 'not_null_postings_entry_type' AS test_name,
       (SELECT count(*) FROM postings WHERE entry_type IS NULL) AS failures
UNION ALL SELECT 'unique_postings_entry_id',
       (SELECT count(*) FROM (SELECT entry_id FROM postings WHERE entry_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'accepted_values_postings_entry_type',
       (SELECT count(DISTINCT entry_type) FROM postings
        WHERE entry_type NOT IN ('DEBIT','CREDIT','FEE','INTEREST','REVERSAL'))
UNION ALL SELECT 'relationships_postings_account_id',
       (SELECT count(*) FROM postings p WHERE p.account_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM account_extracts a WHERE a.account_id = p.account_id))
UNION ALL SELECT 'relationships_postings_branch_code',
       (SELECT count(*) FROM postings p WHERE p.branch_code IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM branches b WHERE b.branch_code = p.branch_code))
UNION ALL SELECT 'not_null_account_extracts_updated_at',
       (SELECT count(*) FROM account_extracts WHERE updated_at IS NULL)
UNION ALL SELECT 'accepted_values_account_extracts_status',
       (SELECT count(DISTINCT status) FROM account_extracts
        WHERE status NOT IN ('ACTIVE','DORMANT','BLOCKED','CLOSED'))
UNION ALL SELECT 'unique_branches_branch_code',
       (SELECT count(*) FROM (SELECT branch_code FROM branches WHERE branch_code IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1))
"""
SCHEMA_TEST_RUN_SQL = f"""
SELECT test_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({SCHEMA_TEST_RUN_SQL})
"""


def run_declared_tests(spark: SparkSession, root: str) -> checks.SuiteResult:
    """The results of every declared test, and whether the run as a whole ``failed``."""
    return checks.run_tests(spark, declared_tests(spark, root))


def schema_test_run(spark: SparkSession, root: str) -> DataFrame:
    """Run every declared test and report its failure count and status; a failed run is logged as an error."""
    suite = run_declared_tests(spark, root)
    if suite.failed:
        log.error("data tests failed")
    return suite.results


# ------------------------------------------------------------- validation

POSTINGS_VALIDATED_SQL = """
SELECT p.* FROM postings p
WHERE p.entry_type IS NOT NULL
  AND p.entry_type IN ('DEBIT','CREDIT','FEE','INTEREST','REVERSAL')
  AND (p.account_id IS NULL OR EXISTS (SELECT 1 FROM account_extracts a WHERE a.account_id = p.account_id))
  AND (p.branch_code IS NULL OR EXISTS (SELECT 1 FROM branches b WHERE b.branch_code = p.branch_code))
"""


def failure_reasons(postings: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Postings with ``reasons``: the row tests each row fails (empty when it passes)."""
    flagged = with_membership(postings, "account_id", accounts.select("account_id"), "_acct_ok")
    flagged = with_membership(flagged, "branch_code", branches.select("branch_code"), "_br_ok")
    reasons = F.filter(F.array(
        F.when(F.col("entry_type").isNull(), F.lit("null_type")),
        F.when(F.col("entry_type").isNotNull() & ~F.col("entry_type").isin(ENTRY_TYPES),
               F.lit("bad_type")),
        F.when(F.col("account_id").isNotNull() & ~F.col("_acct_ok"), F.lit("orphan_account")),
        F.when(F.col("branch_code").isNotNull() & ~F.col("_br_ok"), F.lit("orphan_branch")),
    ), lambda r: r.isNotNull())
    return flagged.select(*[F.col(c) for c in postings.columns], reasons.alias("reasons"))


def validate_postings(spark: SparkSession, postings: DataFrame, accounts: DataFrame,
                      branches: DataFrame, schema: str) -> tuple[RelationName, RelationName]:
    """Split postings into a table of passing rows and a quarantine with reasons.

    The tested rows are checkpointed once to the shared checkpoint folder, so
    both writes read the same rows and the joins run once; every input row
    lands in exactly one of the two tables.
    """
    ensure_checkpoint_dir(spark)
    tested = failure_reasons(postings, accounts, branches).checkpoint(eager=True)
    valid = create_table_as(spark, RelationName(schema, "postings_valid"),
                            tested.where(F.size("reasons") == 0).drop("reasons"))
    quarantine = create_table_as(spark, RelationName(schema, "postings_quarantine"),
                                 tested.where(F.size("reasons") > 0))
    return valid, quarantine


def postings_validated(spark: SparkSession, root: str) -> DataFrame:
    """Postings rows that pass every row test; failures go to a quarantine table."""
    t = Tables(spark, root)
    schema = unique_name("tw_validate")
    create_schema(spark, schema)
    valid, _ = validate_postings(spark, t.postings, t.account_extracts, t.branches, schema)
    return spark.table(valid.quoted)
