"""Erasing personal data, on small rows made up for the tests."""

import glob

import pytest

from tablewright.operators import erasure, materialize
from tablewright.operators.relations import RelationName, create_schema
from tablewright.plans import privacy
from tablewright.session import unique_name

from .compare import assert_same

ROWS = [(1, "made-up secret one", "x", "a"), (1, None, "x", "a"), (2, "stays", "x", "b"), (None, "nobody's", "x", "a"),
        (3, "made-up secret three", None, None), (3, "made-up secret three", None, None)]
CLEAN = [(1, None, "x", "a"), (1, None, "x", "a"), (2, "stays", "x", "b"), (None, "nobody's", "x", "a"),
         (3, None, None, None), (3, None, None, None)]


@pytest.fixture
def target(spark):
    schema = unique_name("erasure")
    create_schema(spark, schema)
    return RelationName(schema, "people")


def secrets_in_files(spark, target):
    """Files of the schema, hidden ones included, that hold a secret."""
    folder = spark.catalog.getDatabase(target.schema).locationUri.removeprefix("file:")
    files = glob.glob(f"{folder}/**/*", recursive=True, include_hidden=True)
    return [f for f in files if f.endswith(".parquet") and b"made-up secret" in open(f, "rb").read()]


@pytest.mark.parametrize("partition_by", [[], ["part"], ["other", "part"]])
@pytest.mark.parametrize("stopped", [False, True])
def test_no_text_is_left_and_no_row_lost(spark, target, monkeypatch, partition_by, stopped):
    table = spark.createDataFrame(ROWS, "id long, text string, other string, part string")
    materialize.create_table_as(spark, target, table, partition_by=partition_by)
    stage = materialize.stage(spark, target, table.select("id", "text"), "kept")
    people = spark.createDataFrame([(1,), (3,), (3,), (4,), (None,)], "id long")
    assert secrets_in_files(spark, target)
    if stopped and len(partition_by) == 1:
        with monkeypatch.context() as patched:
            patched.setattr(erasure, "publish_partitions", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                erasure.erase(spark, target, people, key="id", columns=["text"])
        expected = {"people": 0, stage.identifier: 3}  # the target is finished before rows are counted
    else:
        expected = {"people": 3, stage.identifier: 3}
    assert erasure.erase(spark, target, people, key="id", columns=["text"]) == expected
    found = spark.table(target.quoted).select("id", "text", "other", "part").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(CLEAN, key=repr)
    assert not secrets_in_files(spark, target)
    again = erasure.erase(spark, target, people, key="id", columns=["text"])
    assert set(again.values()) == {0}


def test_departed_holders(spark, root_odd):
    extracts = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2), (1, 3), (2, 3), (None, 1)],
                                     "account_id long, extract_id int")
    assert [r.account_id for r in privacy.departed_accounts(extracts).collect()] == [3]
    assert assert_same(privacy.personal_data_erasure(spark, root_odd), privacy.PERSONAL_DATA_ERASURE_SQL, root_odd)
