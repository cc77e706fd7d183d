"""What every view of the host reads, directly and through other views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables

# How Spark's parser names, in its plans, the relations a query reads and its own subqueries.
_RELATION = re.compile(r"'UnresolvedRelation \[(.*?)\], \[")
_SUBQUERY_NAMES = re.compile(r"\bCTE \[(.*?)\]")

_QUOTED_NAMES = {"spark.sql.ansi.enabled": "true", "spark.sql.ansi.doubleQuotedIdentifiers": "true"}


def relations_read(spark: SparkSession, sql: str) -> set[tuple[str | None, str]]:
    """(schema, name) of each relation that a query or view definition reads, in lower case.

    The schema is None where the text names none. Spark's own parser reads the
    text; nothing is looked up or run.
    """
    before = {name: spark.conf.get(name) for name in _QUOTED_NAMES}
    try:
        for name, value in _QUOTED_NAMES.items():
            spark.conf.set(name, value)
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql).toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    own = {name.strip().lower() for names in _SUBQUERY_NAMES.findall(plan) for name in names.split(",")}
    found = set()
    for text in _RELATION.findall(plan):
        *schema, name = [part.strip().lower() for part in text.split(", ")]
        if schema or name not in own:
            found.add((schema[-1] if schema else None, name))
    return found


def reachable(links: DataFrame) -> DataFrame:
    """``view, source, depth`` for all that a view reads through any chain of views.

    ``links`` has ``view, source`` of direct reads. Chains are joined end to end,
    so each round doubles their length; the shortest between two relations stays.
    It ends when a round changes nothing, also where views read each other in a circle.
    """
    ensure_checkpoint_dir(links.sparkSession)
    found = links.distinct().withColumn("depth", F.lit(1)).checkpoint()
    state = None
    while state != (state := tuple(found.agg(F.count("*"), F.sum("depth")).first())):
        further = found.select(F.col("view").alias("source"), F.col("source").alias("beyond"),
                               F.col("depth").alias("more"))
        longer = found.join(further, "source").select("view", F.col("beyond").alias("source"),
                                                      (F.col("depth") + F.col("more")).alias("depth"))
        found = found.unionByName(longer).groupBy("view", "source").agg(F.min("depth").alias("depth")).checkpoint()
    return found


def lineage(views: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per view and relation that it reads, with the length of the shortest chain.

    The texts of the views come to the driver one after the other, because only
    there Spark's parser can be called.
    """
    spark = views.sparkSession
    links = []
    for row in views.select("table_schema", "table_name", "view_definition").toLocalIterator():
        schema, name = row.table_schema.strip().lower(), row.table_name.strip().lower()
        links += [((schema, name), (source_schema or schema, source))
                  for source_schema, source in relations_read(spark, row.view_definition)]
    relation = "struct<schema: string, name: string>"
    found = reachable(spark.createDataFrame(links, f"view {relation}, source {relation}"))
    stored = tables.select(F.struct(F.lower(F.trim("table_schema")).alias("schema"),
                                    F.lower(F.trim("table_name")).alias("name")).alias("source")).distinct()
    return (found.join(stored.withColumn("stored", F.lit(True)), "source", "left")
            .select(F.col("view.schema").alias("view_schema"), F.col("view.name").alias("view_name"),
                    F.col("source.schema").alias("source_schema"), F.col("source.name").alias("source_name"),
                    F.col("depth").cast("int").alias("depth"),
                    F.coalesce("stored", F.lit(False)).alias("source_exists")))


def view_lineage(spark: SparkSession, root: str) -> DataFrame:
    """For every view on the host, the relations that it reads, directly or through other views."""
    t = Tables(spark, root)
    return lineage(t.catalog_views, t.catalog_tables)
