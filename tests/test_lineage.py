"""What views read, on small definitions made up for the tests."""

from tablewright.plans.lineage import lineage, relations_read


def test_relations_of_a_query(spark):
    assert relations_read(spark, """-- from nowhere
        CREATE OR REPLACE VIEW s.v (x) AS WITH c AS (SELECT * FROM s.t1, U)
        SELECT (SELECT max(x) FROM "S"."Quoted") AS x FROM c JOIN db.s.t2 ON c.x IN (SELECT y FROM t3)
        UNION ALL SELECT 1 FROM t4 WHERE 'from k' = a /* from z */""") == {
            ("s", "t1"), (None, "u"), ("s", "quoted"), ("s", "t2"), (None, "t3"), (None, "t4")}
    assert relations_read(spark, "SELECT 1") == set()


def test_shortest_chains_also_in_a_circle(spark):
    chain = [("s", f"v{i} ", f"SELECT * FROM V{i + 1}") for i in range(9)]
    views = spark.createDataFrame(
        [*chain, ("S", "V9", "CREATE VIEW S.V9 AS SELECT * FROM s.v0 JOIN other.gone"), ("s", "far", "SELECT * FROM v0, v5")],
        "table_schema string, table_name string, view_definition string")
    tables = spark.createDataFrame([("S ", f"V{i}") for i in range(10)], "table_schema string, table_name string")
    found = {(r.view_name, r.source_schema, r.source_name): (r.depth, r.source_exists)
             for r in lineage(views, tables).collect()}
    expected = {(f"v{i}", "s", f"v{j}"): ((j - i) % 10 or 10, True) for i in range(10) for j in range(10)}
    expected |= {(f"v{i}", "other", "gone"): (10 - i, False) for i in range(10)}
    expected |= {("far", "s", f"v{j}"): (j + 1 if j < 5 else j - 4, True) for j in range(10)}
    expected[("far", "other", "gone")] = (6, False)
    assert found == expected
    assert lineage(views.limit(0), tables).count() == 0
