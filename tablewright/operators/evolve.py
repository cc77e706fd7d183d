"""Changing a stored column's type.

The table is rebuilt with the column converted and moved to the last place
(before partition columns, which Spark always keeps last), then swapped in.
A value that does not convert fails the build, whatever the session's ANSI
mode, so the table stays exactly as it was. Comments and properties of
the table and its columns carry over. Views created with schema evolution
follow the new type on their next read.

For ``char(n)``/``varchar(n)`` targets the stage is declared with the new
column type and filled with ``insertInto``, which enforces the length; a
plain cast would not.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .catalog import column_type
from .materialize import apply_docs, relation_docs, replace_table, staging_name, swap_in
from .relations import RelationError, RelationName, drop_relation, partition_columns, quote_ident, relation_type


def _as_name(spark: SparkSession, name: str | RelationName) -> RelationName:
    return name if isinstance(name, RelationName) else RelationName.parse(spark, name)


def _converted(col: str, new_type: str) -> Column:
    """The column's value as ``new_type``; an error for a value that has none."""
    value = F.col(quote_ident(col))
    new = value.try_cast(new_type)
    message = F.concat(F.lit(f"{col} has a value that is no {new_type}: "), value.cast("string"))
    return F.when(value.isNull() | new.isNotNull(), new).otherwise(F.raise_error(message).cast(new_type))


def retype_column(spark: SparkSession, table: str | RelationName, column: str, new_type: str) -> RelationName:
    """Convert every value of ``column`` to ``new_type``; all values convert or none."""
    rel = _as_name(spark, table)
    if relation_type(spark, rel) != "table":
        raise RelationError(f"{rel} is not a table")
    df = spark.table(rel.quoted)
    names = {c.lower(): c for c in df.columns}
    if column.lower() not in names:
        raise RelationError(f"{rel} has no column {column}")
    col = names[column.lower()]
    parts = partition_columns(spark, rel)
    others = [c for c in df.columns if c != col and c not in parts]
    target_type = T._parse_datatype_string(new_type)
    if isinstance(target_type, (T.CharType, T.VarcharType)):
        return _retype_bounded(spark, rel, df, col, new_type, others, parts)
    comment = df.schema[col].metadata.get("comment")
    converted = _converted(col, new_type)
    select = [F.col(c) for c in others] + [converted.alias(col, metadata={"comment": comment}
                                                         if comment else {})]
    select += [F.col(c) for c in parts]
    return replace_table(spark, rel, df.select(*select), partition_by=parts or None)


def _retype_bounded(spark, rel, df, col, new_type, others, parts):
    staged = staging_name(rel, "retype")
    drop_relation(spark, staged)
    fields = [f for f in df.schema.fields if f.name != col and f.name not in parts]
    ddl_cols = [f"{quote_ident(f.name)} {column_type(f)}" for f in fields]
    ddl_cols.append(f"{quote_ident(col)} {new_type}")
    ddl_cols += [f"{quote_ident(p)} {df.schema[p].dataType.simpleString()}" for p in parts]
    part_clause = f" PARTITIONED BY ({', '.join(quote_ident(p) for p in parts)})" if parts else ""
    comment, props, cols = relation_docs(spark, rel)
    spark.sql(f"CREATE TABLE {staged.quoted} ({', '.join(ddl_cols)}) USING parquet{part_clause}")
    try:
        df.select(*others, col, *parts).write.insertInto(staged.quoted)
        apply_docs(spark, staged, comment, props, cols)
    except Exception:
        drop_relation(spark, staged)
        raise
    swap_in(spark, staged, rel)
    return rel
