"""Jobs over the session catalog: dropping relations, a schema's life cycle and
the catalog report, each over relations built from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ..operators import materialize as mat
from ..operators.catalog import catalog_report as report_frame
from ..operators.catalog import session_relation_list
from ..operators.docs import document_relation
from ..operators.relations import RelationName, create_schema, drop_relation, drop_schema, schema_exists
from ..session import unique_name
from ..sources.tables import Tables


def relation_drop(spark: SparkSession, root: str) -> DataFrame:
    """Drop a table, a view over it and a missing name; list what the schema still holds."""
    postings = Tables(spark, root).postings
    schema = unique_name("tw_drop")
    create_schema(spark, schema)
    t = mat.create_table_as(spark, RelationName(schema, "postings_copy"), postings)
    v = mat.create_view_as(spark, RelationName(schema, "fees"),
                           f"SELECT * FROM {t.quoted} WHERE entry_type = 'FEE'")
    kept = mat.create_table_as(spark, RelationName(schema, "account_counts"),
                               postings.groupBy("account_id").count())
    mat.create_view_as(spark, RelationName(schema, "accounts"), f"SELECT account_id FROM {kept.quoted}")
    for rel in (v, t, RelationName(schema, "never_built")):
        drop_relation(spark, rel)
    return session_relation_list(spark, schema)


def schema_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Create a build schema twice, fill it, drop it twice; report existence at each step."""
    postings = Tables(spark, root).postings
    name = unique_name("tw_life")
    steps = []

    def record(step: int, action: str) -> None:
        n = len(session_relation_list(spark, name).collect()) if schema_exists(spark, name) else 0
        steps.append((step, action, 1 if schema_exists(spark, name.upper()) else 0, n))

    create_schema(spark, name)
    record(1, "create")
    create_schema(spark, name.upper())
    record(2, "create again")
    t = mat.create_table_as(spark, RelationName(name, "postings_copy"), postings)
    mat.create_view_as(spark, RelationName(name, "fees"), f"SELECT * FROM {t.quoted} WHERE entry_type = 'FEE'")
    record(3, "fill")
    drop_schema(spark, name.upper())
    record(4, "drop")
    drop_schema(spark, name)
    record(5, "drop again")
    return spark.createDataFrame(steps, "step int, action string, schema_exist int, n_relations int")


SCHEMA_LIFECYCLE_SQL = """
SELECT * FROM (VALUES (1, 'create', 1, 0), (2, 'create again', 1, 0), (3, 'fill', 1, 2),
                      (4, 'drop', 0, 0), (5, 'drop again', 0, 0))
  AS t(step, action, schema_exist, n_relations)
"""

def catalog_report(spark: SparkSession, root: str) -> DataFrame:
    """The catalog report of a build schema holding copies of nation and customer and a view."""
    t = Tables(spark, root)
    schema = unique_name("tw_report")
    create_schema(spark, schema)
    nation = mat.create_table_as(spark, RelationName(schema, "nation"), t.nation)
    customer = mat.create_table_as(spark, RelationName(schema, "customer"), t.customer)
    view = mat.create_view_as(spark, RelationName(schema, "customer_nation"),
                              f"SELECT c.c_custkey, n.n_name FROM {customer.quoted} c "
                              f"JOIN {nation.quoted} n ON c.c_nationkey = n.n_nationkey")
    document_relation(spark, customer, "Customers", "Customer master", {"c_name": "Customer name"})
    document_relation(spark, view, "Customers with their nation")
    return report_frame(spark, [schema])
