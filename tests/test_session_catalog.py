from tablewright.operators.catalog import catalog_report, session_relation_columns, session_relation_list
from tablewright.operators.relations import RelationName, create_schema
from tablewright.plans import session_catalog
from tablewright.session import unique_name

from .compare import assert_same, normalize


def test_relation_drop_leaves_the_rest(spark, root_small):
    df = session_catalog.relation_drop(spark, root_small)
    assert normalize(df.select("database", "name", "table_type").collect()) == [
        ("spark_catalog", "account_counts", "table"), ("spark_catalog", "accounts", "view")]


def test_schema_lifecycle_steps(spark, root_small):
    assert_same(session_catalog.schema_lifecycle(spark, root_small),
                session_catalog.SCHEMA_LIFECYCLE_SQL, root_small)


def test_catalog_report_columns_and_docs(spark, root_small):
    df = session_catalog.catalog_report(spark, root_small)
    assert len(df.columns) == 27
    rows = df.collect()
    assert len(rows) == 3 + 5 + 2
    by = {(r["table_name"], r["column_name"]): r for r in rows}
    cust = by[("customer", "c_name")]
    assert cust["table_comment"] == "Customer master"
    assert cust["column_comment"] == "Customer name"
    assert cust["stats:file_type:value"] == "parquet" and cust["stats:file_type:include"] == 1
    assert cust["stats:column_count:value"] == 5
    assert cust["stats:system_table_name:include"] == 0
    view = by[("customer_nation", "n_name")]
    assert view["table_type"] == "view" and view["stats:file_type:include"] == 0
    assert view["table_comment"] == "Customers with their nation"
    assert [r["column_index"] for r in rows if r["table_name"] == "nation"] == [1, 2, 3]


def test_empty_schema_list_gives_empty_report(spark):
    df = catalog_report(spark, [])
    assert df.count() == 0 and len(df.columns) == 27


def test_typed_relation_columns(spark):
    schema = unique_name("tw_typed")
    create_schema(spark, schema)
    spark.sql(f"CREATE TABLE {schema}.typed (id int, code char(4), name varchar(20), "
              f"amount decimal(9,2), seen_at timestamp_ntz, tags array<string>) USING parquet")
    got = [tuple(r) for r in session_relation_columns(spark, RelationName(schema, "typed")).collect()]
    assert got == [("id", "int", None, None, None, 1), ("code", "char(4)", 4, None, None, 2),
                   ("name", "varchar(20)", 20, None, None, 3), ("amount", "decimal(9,2)", None, 9, 2, 4),
                   ("seen_at", "timestamp_ntz", None, None, None, 5), ("tags", "array<string>", None, None, None, 6)]
    assert session_relation_columns(spark, RelationName(schema, "missing")).count() == 0
    assert session_relation_list(spark, "no_such_schema_here").count() == 0
