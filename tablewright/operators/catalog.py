"""Reports over the session catalog: relations, columns and a full catalog report.

Catalog metadata is read on the driver (it is metadata, one row per relation
or column); the report's joins, filters and sorts run in Spark on two small
DataFrames, one of relations and one of columns.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .relations import RelationName, describe_view, list_relations, table_properties

CHAR_VARCHAR_KEY = "__CHAR_VARCHAR_TYPE_STRING"
LENGTH_TYPE = re.compile(r"^(?:var)?char\((\d+)\)$")
DECIMAL_TYPE = re.compile(r"^decimal\((\d+),(\d+)\)$")

RELATION_LIST_SCHEMA = "database string, name string, schema string, table_type string"
COLUMNS_SCHEMA = ("name string, type string, character_maximum_length int, numeric_precision int, "
                  "numeric_scale int, ordinal int")


def column_type(field: T.StructField) -> str:
    """The declared type: char/varchar lengths survive in field metadata."""
    return field.metadata.get(CHAR_VARCHAR_KEY) or field.dataType.simpleString()


def column_rows(spark: SparkSession, rel: RelationName) -> list[tuple]:
    """(name, type, length, precision, scale, ordinal) for each column of a relation."""
    out = []
    for i, f in enumerate(spark.table(rel.quoted).schema.fields, start=1):
        t = column_type(f)
        length = LENGTH_TYPE.match(t)
        dec = DECIMAL_TYPE.match(t)
        out.append((f.name.lower(), t, int(length.group(1)) if length else None,
                    int(dec.group(1)) if dec else None, int(dec.group(2)) if dec else None, i))
    return out


def session_relation_list(spark: SparkSession, schema: str) -> DataFrame:
    """database, name, schema, table_type of a schema's tables and views (no temp views)."""
    rows = [("spark_catalog", name, schema.lower(), kind) for name, kind in list_relations(spark, schema)]
    return spark.createDataFrame(rows, RELATION_LIST_SCHEMA)


def session_relation_columns(spark: SparkSession, relation: str | RelationName) -> DataFrame:
    """A relation's columns in order; a missing relation gives no rows."""
    rel = relation if isinstance(relation, RelationName) else RelationName.parse(spark, relation)
    if not spark.catalog.tableExists(rel.quoted):
        return spark.createDataFrame([], COLUMNS_SCHEMA)
    return spark.createDataFrame(column_rows(spark, rel), COLUMNS_SCHEMA)


STATS = [
    ("file_type", "File Type", "Type of file"),
    ("system_table_name", "System Table Name",
     "A 10-character name that is generated by the system automatically when not defined"),
    ("column_count", "Column Count", "Number of columns in the table"),
    ("last_altered_timestamp", "Last Altered Timestamp", "Last time table was modified"),
]


def statistics() -> list[Column]:
    """Label, description, value and presence of each statistic, for rows that hold them by key."""
    return [part for key, label, description in STATS for part in (
        F.lit(label).alias(f"stats:{key}:label"),
        F.lit(description).alias(f"stats:{key}:description"),
        F.col(key).alias(f"stats:{key}:value"),
        F.col(key).isNotNull().cast("int").alias(f"stats:{key}:include"))]


TABLES_SCHEMA = T.StructType([
    T.StructField("table_database", T.StringType()), T.StructField("table_schema", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("table_type", T.StringType()),
    T.StructField("table_comment", T.StringType()), T.StructField("table_owner", T.StringType()),
    T.StructField("file_type", T.StringType()), T.StructField("system_table_name", T.StringType()),
    T.StructField("column_count", T.LongType()),
    T.StructField("last_altered_timestamp", T.TimestampNTZType()),
])
COLS_SCHEMA = T.StructType([
    T.StructField("c_schema", T.StringType()), T.StructField("c_table", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("column_index", T.IntegerType()),
    T.StructField("column_type", T.StringType()), T.StructField("column_comment", T.StringType()),
])


def _parse_time(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%a %b %d %H:%M:%S %Z %Y"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def catalog_report(spark: SparkSession, schemas: list[str]) -> DataFrame:
    """One row per column of every table and view in ``schemas``, with table statistics.

    An empty schema list gives an empty report with the same columns.
    """
    tables, columns = [], []
    for schema in sorted({s.lower() for s in schemas}):
        for name, kind in list_relations(spark, schema):
            rel = RelationName(schema, name)
            info = describe_view(spark, rel)
            props = table_properties(spark, rel)
            fields = spark.table(rel.quoted).schema.fields
            label = props.get("label")
            comment = info.get("Comment")
            altered = _parse_time(props.get("last_altered")) or _parse_time(info.get("Created Time"))
            tables.append(("spark_catalog", schema, name, kind, label or comment, info.get("Owner") or None,
                           info.get("Provider") if kind == "table" else None, None, len(fields), altered))
            for i, f in enumerate(fields, start=1):
                columns.append((schema, name, f.name.lower(), i, column_type(f), f.metadata.get("comment")))
    t = spark.createDataFrame(tables, TABLES_SCHEMA)
    c = spark.createDataFrame(columns, COLS_SCHEMA)
    return (t.join(c, (F.col("table_schema") == F.col("c_schema")) & (F.col("table_name") == F.col("c_table")))
            .select("table_database", "table_schema", "table_name", "table_type", "table_comment",
                    "table_owner", *statistics(), "column_name", "column_index", "column_type", "column_comment",
                    F.lit(None).cast("string").alias("system_column_name"))
            .orderBy("table_schema", "table_name", "column_index"))
