"""Turning queries into stored relations, and replacing them safely.

Tables are Parquet tables in the session catalog. Rows never pass through the
driver: every build is a distributed write of a Spark plan.

Replacing a table (``replace_table``) follows stage-and-swap:

1. write the new contents to a staging table beside the target, carrying its
   partitioning, comments and properties; a failed write drops the stage and
   leaves the target untouched;
2. rename the target to a backup name (partitions repaired at once);
3. rename the stage to the target name (repaired and refreshed);
4. drop the backup.

The renames are not atomic. A later run that finds a backup and no target
restores the backup; one that finds both drops the backup (step 3 finished).
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import ntz_lit
from ..session import unique_name
from .relations import (
    RelationError,
    RelationExists,
    RelationName,
    create_view_from_text,
    drop_relation,
    is_external,
    partition_columns,
    relation_type,
    rename_relation,
    set_properties,
    table_properties,
)

LAST_ALTERED = "last_altered"

#: On a complete stage of partitions: what publishing it does besides writing its rows.
PUBLISH_PROPERTY = "stage.publish"

Query = str | DataFrame | Callable[[], DataFrame]


def _as_name(spark: SparkSession, name: str | RelationName) -> RelationName:
    return name if isinstance(name, RelationName) else RelationName.parse(spark, name)


def run_header(spark: SparkSession, sql_header: Iterable[str] | str | None) -> None:
    """Run statements that must precede a build, such as session settings."""
    if not sql_header:
        return
    if isinstance(sql_header, str):
        sql_header = [sql_header]
    for stmt in sql_header:
        if stmt and stmt.strip():
            spark.sql(stmt)


def to_frame(spark: SparkSession, query: Query) -> DataFrame:
    if isinstance(query, DataFrame):
        return query
    if callable(query):
        return query()
    return spark.sql(query)


def _now_text() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def create_table_as(spark: SparkSession, name: str | RelationName, query: Query, *,
                    sql_header: Iterable[str] | str | None = None,
                    partition_by: Iterable[str] | None = None,
                    comment: str | None = None,
                    properties: dict[str, str] | None = None) -> RelationName:
    """Run a SELECT (SQL text or DataFrame) and store its rows as a new table.

    Header statements run first. An existing name is an error and is left
    untouched.
    """
    rel = _as_name(spark, name)
    run_header(spark, sql_header)
    if relation_type(spark, rel) is not None:
        raise RelationExists(f"{rel} already exists")
    df = to_frame(spark, query)
    writer = df.write.format("parquet").mode("errorifexists")
    parts = list(partition_by or [])
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(rel.quoted)
    props = dict(properties or {})
    props[LAST_ALTERED] = _now_text()
    set_properties(spark, rel, props)
    if comment:
        spark.sql(f"COMMENT ON TABLE {rel.quoted} IS :c", args={"c": comment})
    return rel


def create_view_as(spark: SparkSession, name: str | RelationName, sql: str, *,
                   sql_header: Iterable[str] | str | None = None) -> RelationName:
    """Store a SELECT as a view; an existing name is an error.

    The view follows type and column changes of the tables it reads.
    """
    rel = _as_name(spark, name)
    run_header(spark, sql_header)
    if relation_type(spark, rel) is not None:
        raise RelationExists(f"{rel} already exists")
    spark.sql(f"CREATE VIEW {rel.quoted} WITH SCHEMA EVOLUTION AS {sql}")
    return rel


def refresh_view(spark: SparkSession, name: str | RelationName, sql: str, *,
                 sql_header: Iterable[str] | str | None = None) -> RelationName:
    """Create or replace a view in place of whatever holds the name.

    A table with the name is dropped once the view exists; if the view can't be
    created, the table stays.
    """
    rel = _as_name(spark, name)
    run_header(spark, sql_header)
    recover(spark, rel)
    if relation_type(spark, rel) != "table":
        create_view_from_text(spark, rel, sql, replace=True)
        return rel
    bak = backup_name(rel)
    rename_relation(spark, rel, bak)
    try:
        create_view_from_text(spark, rel, sql, replace=True)
    except Exception:
        rename_relation(spark, bak, rel)
        raise
    drop_relation(spark, bak)
    return rel


def append(spark: SparkSession, target: str | RelationName, source: str | RelationName | DataFrame) -> None:
    """Append every row of a relation to a table, matching columns by position.

    Repeated rows are kept. A source with another column count, a value that
    does not fit a column's type or length, or a failed write leaves the
    target unchanged: the write commits its files only when every task
    succeeded.
    """
    dst = _as_name(spark, target)
    if relation_type(spark, dst) != "table":
        raise RelationError(f"{dst} is not a table")
    src = source if isinstance(source, DataFrame) else spark.table(_as_name(spark, source).quoted)
    n_target = len(spark.table(dst.quoted).columns)
    if len(src.columns) != n_target:
        raise RelationError(f"{dst} has {n_target} columns, the source {len(src.columns)}")
    src.write.insertInto(dst.quoted)
    set_properties(spark, dst, {LAST_ALTERED: _now_text()})


def staging_name(target: RelationName, suffix: str) -> RelationName:
    """The stage of a target: same schema, named from the target and the suffix."""
    return target.sibling(f"tmp__{target.identifier}__{suffix}")


def backup_name(target: RelationName) -> RelationName:
    return target.sibling(f"bak__{target.identifier}")


def stage(spark: SparkSession, target: str | RelationName, query: Query, suffix: str, *,
          partition_by: Iterable[str] | None = None) -> RelationName:
    """Store an intermediate result as a real table beside its target.

    The stage holds rows, not a query, so later input changes do not alter it.
    An existing stage of the same target and suffix is replaced.
    """
    rel = staging_name(_as_name(spark, target), suffix)
    drop_relation(spark, rel)
    return create_table_as(spark, rel, query, partition_by=partition_by)


def recover(spark: SparkSession, target: str | RelationName) -> None:
    """Finish or undo a swap that stopped, and drop what it staged.

    Writers call this before they look whether the target exists: between the
    renames of a swap, the backup alone holds the rows.
    """
    rel = _as_name(spark, target)
    partitions, *others = [staging_name(rel, suffix).identifier.lower()
                           for suffix in ("partitions", "swap", "retype")]
    for row in spark.sql(f"SHOW TABLES IN {_q(rel.schema)} LIKE 'tmp__*'").collect():
        staged = rel.sibling(row.tableName)
        if row.tableName.lower().startswith(partitions) and PUBLISH_PROPERTY in table_properties(spark, staged):
            publish_partitions(spark, staged, rel)
        elif row.tableName.lower().startswith((partitions, *others)):
            drop_relation(spark, staged)
    bak = backup_name(rel)
    if relation_type(spark, bak) is None:
        return
    if relation_type(spark, rel) is None:
        rename_relation(spark, bak, rel)
    else:
        drop_relation(spark, bak)


def in_partitions(partition_col: str, values: list) -> Column:
    """Whether a row lies in one of the partitions, of which NULL may be one."""
    inside = F.col(partition_col).isin([v for v in values if v is not None])
    return inside | F.col(partition_col).isNull() if None in values else inside


def stage_partitions(spark: SparkSession, target: RelationName, rows: DataFrame, partition_col: str,
                     touched: list, properties: dict[str, str],
                     files: tuple[str, int] | None = None) -> RelationName:
    """Store the whole new contents of the ``touched`` partitions beside the target.

    Once complete, the stage says what publishing it takes: which touched
    partitions are left without rows, and the properties that the target gets.
    ``files`` names a further column of ``rows`` with the number, from 0, of the file
    that is to hold the row, and says how many files there are.
    """
    staged = create_table_as(spark, staging_name(target, unique_name("partitions")), rows,
                             partition_by=[partition_col])
    filled = {r[0] for r in spark.table(staged.quoted).select(F.col(partition_col).cast("string"))
              .distinct().collect()}
    values = spark.createDataFrame([(v,) for v in touched], rows.select(partition_col).schema)
    texts = [r[0] for r in values.select(F.col(partition_col).cast("string")).collect()]
    todo = {"column": partition_col, "emptied": [t for t in texts if t not in filled], "properties": properties,
            "files": files}
    set_properties(spark, staged, {PUBLISH_PROPERTY: json.dumps(todo)})
    return staged


def overwrite_partitions(spark: SparkSession, target: RelationName, rows: DataFrame) -> None:
    """Write rows over the partitions that they are in, and leave all others."""
    mode = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.select(*spark.table(target.quoted).columns).write.insertInto(target.quoted, overwrite=True)
    finally:
        spark.conf.set(mode, previous)


def publish_partitions(spark: SparkSession, staged: RelationName, target: RelationName) -> None:
    """Write complete partitions over the target's, and drop the stage.

    Spark deletes a partition's old files before the new ones are in place. The
    stage holds all their rows until the end, so a stopped run is finished by
    doing the same again.
    """
    todo = json.loads(table_properties(spark, staged)[PUBLISH_PROPERTY])
    rows = spark.table(staged.quoted)
    if todo.get("files"):
        file_col, n_files = todo["files"]
        rows = rows.repartitionById(n_files, F.col(file_col))
    overwrite_partitions(spark, target, rows)
    for value in todo["emptied"]:
        literal = "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        spark.sql(f"ALTER TABLE {target.quoted} DROP IF EXISTS PARTITION ({_q(todo['column'])} = {literal})")
    spark.sql(f"REFRESH TABLE {target.quoted}")
    set_properties(spark, target, {**todo["properties"], LAST_ALTERED: _now_text()})
    drop_relation(spark, staged)


def relation_docs(spark: SparkSession, rel: RelationName) -> tuple[str | None, dict[str, str], dict[str, str]]:
    """(comment, properties, column comments) of a relation."""
    info = spark.catalog.getTable(rel.dotted)
    props = table_properties(spark, rel)
    cols = {f.name.lower(): f.metadata["comment"]
            for f in spark.table(rel.quoted).schema.fields if f.metadata.get("comment")}
    return info.description, props, cols


def apply_docs(spark: SparkSession, rel: RelationName, comment: str | None,
               props: dict[str, str], column_comments: dict[str, str]) -> None:
    if props:
        set_properties(spark, rel, props)
    if comment:
        spark.sql(f"COMMENT ON TABLE {rel.quoted} IS :c", args={"c": comment})
    present = {c.lower(): c for c in spark.table(rel.quoted).columns}
    for col, text in column_comments.items():
        if col.lower() in present and text:
            spark.sql(f"ALTER TABLE {rel.quoted} ALTER COLUMN {_q(present[col.lower()])} COMMENT :c",
                      args={"c": text})


def _q(col: str) -> str:
    return "`" + col.replace("`", "``") + "`"


def swap_in(spark: SparkSession, staged: RelationName, target: RelationName) -> None:
    """Publish a complete stage under the target name (steps 2 to 4)."""
    bak = backup_name(target)
    drop_relation(spark, bak)
    had_target = relation_type(spark, target) is not None
    if had_target:
        rename_relation(spark, target, bak)
    rename_relation(spark, staged, target)
    if had_target:
        drop_relation(spark, bak)


def replace_table(spark: SparkSession, target: str | RelationName, query: Query, *,
                  partition_by: Iterable[str] | None = None,
                  sql_header: Iterable[str] | str | None = None,
                  keep_docs: bool = True,
                  suffix: str = "swap",
                  properties: dict[str, str] | None = None,
                  prepare: Callable[[RelationName], None] | None = None,
                  fail_after: str | None = None) -> RelationName:
    """Rebuild a table in full from its query through stage-and-swap.

    Readers see the old contents until the swap and the new ones after it; a
    failed build keeps the old table. Partitioning, comments and properties
    of the old table carry over; ``properties`` are set on top, in the same
    publish. ``prepare`` gets the complete stage before the swap, for example to
    document it; if it fails, the old table stays. ``fail_after`` ('stage' or 'backup') stops
    the swap at that step, to exercise recovery.
    """
    rel = _as_name(spark, target)
    run_header(spark, sql_header)
    recover(spark, rel)
    kind = relation_type(spark, rel)
    if kind == "view":
        raise RelationError(f"{rel} is a view; use refresh_view")
    docs = None
    parts = list(partition_by) if partition_by is not None else None
    if kind == "table":
        if is_external(spark, rel):
            raise RelationError(f"{rel} is external; its files are not ours to replace")
        docs = relation_docs(spark, rel) if keep_docs else None
        if parts is None:
            parts = partition_columns(spark, rel)
    # A new name for each run: tasks of a failed one may still write to its folder.
    staged = staging_name(rel, unique_name(suffix))
    try:
        create_table_as(spark, staged, query, partition_by=parts or None)
        if docs:
            comment, props, cols = docs
            props = {k: v for k, v in props.items() if k != LAST_ALTERED}
            apply_docs(spark, staged, comment, props, cols)
        if properties:
            set_properties(spark, staged, properties)
        if prepare:
            prepare(staged)
    except Exception:
        drop_relation(spark, staged)
        raise
    if fail_after == "stage":
        raise RelationError("stopped after staging")
    bak = backup_name(rel)
    drop_relation(spark, bak)
    if kind is not None:
        rename_relation(spark, rel, bak)
    if fail_after == "backup":
        raise RelationError("stopped after the backup rename")
    rename_relation(spark, staged, rel)
    if kind is not None:
        drop_relation(spark, bak)
    return rel


def with_load_time(df: DataFrame, column: str = "load_ts",
                   at: dt.datetime | str | None = None) -> DataFrame:
    """Stamp every row with one load time.

    With ``at`` the stamp is that fixed time; otherwise it is the time the
    query starts, which Spark evaluates once per query, so all rows agree.
    """
    if at is None:
        value: Column = F.current_timestamp().cast("timestamp_ntz")
    else:
        value = ntz_lit(at)
    return df.withColumn(column, value)
