import pytest
from pyspark.sql import functions as F

from tablewright.functions.versions import ACCOUNT_COLUMNS, timestamp_rows
from tablewright.operators.snapshots import snapshot_timestamp
from tablewright.plans import history
from tablewright.sources.tables import Tables

from .compare import assert_same, normalize

CASES = [
    (history.snapshot_timestamp_run, history.SNAPSHOT_TIMESTAMP_SQL),
    (history.snapshot_check_run, history.SNAPSHOT_CHECK_SQL),
    (history.snapshot_hard_deletes, history.SNAPSHOT_HARD_DELETES_SQL),
    (history.account_current, history.ACCOUNT_CURRENT_SQL),
    (history.postings_with_account_version, history.POSTINGS_WITH_ACCOUNT_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_history_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


def test_history_invariants_and_rerun(spark, root_odd):
    rel = history.timestamp_history(spark, root_odd)
    h = spark.table(rel.quoted)
    open_per_key = h.where(F.col("valid_to").isNull()).groupBy("account_id").count()
    assert open_per_key.where("count > 1").count() == 0
    bad = h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
    assert bad.count() == 0
    before = normalize(h.collect())
    at_once = history.timestamp_versions(Tables(spark, root_odd).account_extracts)
    assert normalize(at_once.select(*h.columns).collect()) == before
    extracts = Tables(spark, root_odd).account_extracts
    # Repeating the last run, and an older one, changes nothing.
    for run_id in (8, 3):
        rows = timestamp_rows(extracts.where(F.col("extract_id") == run_id)).select(*ACCOUNT_COLUMNS)
        snapshot_timestamp(spark, rel, rows, key="account_id", run=run_id)
    assert normalize(spark.table(rel.quoted).collect()) == before
