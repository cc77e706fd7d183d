"""Revenue per nation and order year, stored as a table.

The model joins every line item to its order, the order's customer and the
customer's nation. Lines without a match drop out (inner joins); repeated
lines count each time. Revenue is computed in decimals so the sums are
exact: price as decimal(12,2) times (1 - discount as decimal(4,2)), summed
and cast to decimal(18,4).

At scale lineitem and orders are the big sides and join on the order key
(a shuffle join, which adaptive execution may turn into a broadcast when the
filtered side is small); customer and nation are dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import create_table_as
from ..operators.relations import RelationName, create_schema
from ..session import unique_name
from ..sources.tables import Tables

# The same model as plain SQL over tables of these names.
NATION_REVENUE_SQL = """
SELECT n_name AS nation,
       CAST(year(o_orderdate) AS INT) AS order_year,
       count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2))
                * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DECIMAL(18,4)) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY 1, 2
"""


def nation_revenue(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                   nation: DataFrame) -> DataFrame:
    """Revenue and line count per (nation, order year)."""
    li = lineitem.select("l_orderkey",
                         F.col("l_extendedprice").cast("decimal(12,2)").alias("price"),
                         F.col("l_discount").cast("decimal(4,2)").alias("discount"))
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    c = customer.select("c_custkey", "c_nationkey")
    n = nation.select("n_nationkey", "n_name")
    joined = (li.join(o, li.l_orderkey == o.o_orderkey)
              .join(c, o.o_custkey == c.c_custkey)
              .join(n, c.c_nationkey == n.n_nationkey))
    return (joined
            .groupBy(F.col("n_name").alias("nation"),
                     F.year("o_orderdate").cast("int").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(F.col("price") * (F.lit(1) - F.col("discount")))
                 .cast("decimal(18,4)").alias("revenue")))


def build_nation_revenue(spark: SparkSession, root: str, target: str | RelationName,
                         sql_header=None) -> DataFrame:
    """Store the nation revenue model as a new table and read it back."""
    t = Tables(spark, root)
    rel = create_table_as(spark, target,
                          nation_revenue(t.lineitem, t.orders, t.customer, t.nation),
                          sql_header=sql_header)
    return spark.table(rel.quoted)


def table_create_as(spark: SparkSession, root: str) -> DataFrame:
    """Build the nation revenue table in a new build schema and read it back."""
    schema = unique_name("tw_build")
    create_schema(spark, schema)
    return build_nation_revenue(spark, root, RelationName(schema, "nation_revenue"))
