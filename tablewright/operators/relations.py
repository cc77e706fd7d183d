"""Relations in the session catalog: names, types, schemas, rename and drop.

Names are case-insensitive, as in Spark's catalog. A relation is addressed as
``schema.identifier``; an unqualified name uses the current schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


class RelationError(Exception):
    """A relation operation that cannot proceed."""


class RelationExists(RelationError):
    pass


def quote_ident(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


@dataclass(frozen=True)
class RelationName:
    schema: str
    identifier: str

    @classmethod
    def parse(cls, spark: SparkSession, name: str) -> RelationName:
        parts = [p.strip("`") for p in name.split(".")]
        if len(parts) == 1:
            return cls(spark.catalog.currentDatabase().lower(), parts[0].lower())
        return cls(parts[-2].lower(), parts[-1].lower())

    @property
    def quoted(self) -> str:
        return f"{quote_ident(self.schema)}.{quote_ident(self.identifier)}"

    @property
    def dotted(self) -> str:
        return f"{self.schema}.{self.identifier}"

    def sibling(self, identifier: str) -> RelationName:
        return RelationName(self.schema, identifier.lower())

    def __str__(self) -> str:
        return self.dotted


def relation_type(spark: SparkSession, name: str | RelationName) -> str | None:
    """'table', 'view' or None when nothing holds the name."""
    rel = name if isinstance(name, RelationName) else RelationName.parse(spark, name)
    if not spark.catalog.databaseExists(rel.schema):
        return None
    if not spark.catalog.tableExists(rel.quoted):
        return None
    info = spark.catalog.getTable(rel.dotted)
    return "view" if info.tableType == "VIEW" else "table"


def is_external(spark: SparkSession, rel: RelationName) -> bool:
    return spark.catalog.getTable(rel.dotted).tableType == "EXTERNAL"


def partition_columns(spark: SparkSession, rel: RelationName) -> list[str]:
    """Partition columns of a table, in order (read from DESCRIBE, which is cheap)."""
    rows = spark.sql(f"DESCRIBE TABLE {rel.quoted}").collect()
    out, in_section = [], False
    for r in rows:
        name = (r["col_name"] or "").strip()
        if name == "# Partition Information":
            in_section = True
            continue
        if in_section:
            if not name or (name.startswith("#") and name != "# col_name"):
                break
            if name != "# col_name":
                out.append(name)
    return out


def drop_relation(spark: SparkSession, name: str | RelationName) -> bool:
    """Drop a table or view; a missing name does nothing. Returns whether it dropped."""
    rel = name if isinstance(name, RelationName) else RelationName.parse(spark, name)
    kind = relation_type(spark, rel)
    if kind is None:
        return False
    spark.sql(f"DROP {'VIEW' if kind == 'view' else 'TABLE'} {rel.quoted}")
    return True


def describe_view(spark: SparkSession, rel: RelationName) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {rel.quoted}").collect()
    return {r["col_name"]: r["data_type"] for r in rows if r["col_name"]}


def repair_partitions(spark: SparkSession, rel: RelationName) -> None:
    """Point a partitioned table's partitions at its current folder.

    After a rename, the catalog's partition entries still name the old
    folder, so the table reads as empty and dropping the old name's successor
    can delete the data. Syncing right after each rename prevents both.
    """
    if partition_columns(spark, rel):
        spark.sql(f"MSCK REPAIR TABLE {rel.quoted} SYNC PARTITIONS")
        spark.sql(f"REFRESH TABLE {rel.quoted}")


def rename_relation(spark: SparkSession, source: str | RelationName,
                    target: str | RelationName, view_sql: str | None = None) -> bool:
    """Publish a table or view under a new name; a missing source does nothing.

    A table stays in its schema and takes only the new identifier; its
    partitions are repaired at once. A view is recreated under the full new
    name, from its stored text or from ``view_sql`` when the view is to read
    renamed relations, with its comment and properties; the old view is
    dropped.
    """
    src = source if isinstance(source, RelationName) else RelationName.parse(spark, source)
    dst = target if isinstance(target, RelationName) else RelationName.parse(spark, target)
    kind = relation_type(spark, src)
    if kind is None:
        return False
    if kind == "table":
        new = src.sibling(dst.identifier)
        if relation_type(spark, new) is not None:
            raise RelationExists(f"cannot rename {src} to {new}: the name is taken")
        spark.sql(f"ALTER TABLE {src.quoted} RENAME TO {new.quoted}")
        repair_partitions(spark, new)
        return True
    if relation_type(spark, dst) is not None:
        raise RelationExists(f"cannot rename {src} to {dst}: the name is taken")
    try:
        info = describe_view(spark, src)
    except Exception:
        if view_sql is None:
            raise
        info = {}
    props = view_properties(spark, src)
    if view_sql is not None:
        create_view_from_text(spark, dst, view_sql)
    else:
        create_view_from_text(spark, dst, info["View Text"],
                              info.get("View Catalog and Namespace", ""),
                              columns=view_column_comments(spark, src))
    if props:
        set_properties(spark, dst, props)
    comment = info.get("Comment")
    if comment:
        spark.sql(f"ALTER VIEW {dst.quoted} SET TBLPROPERTIES ('comment' = :c)",
                  args={"c": comment})
    spark.sql(f"DROP VIEW {src.quoted}")
    return True


def view_column_comments(spark: SparkSession, rel: RelationName) -> list[tuple[str, str | None]]:
    schema = spark.table(rel.quoted).schema
    return [(f.name, f.metadata.get("comment")) for f in schema.fields]


def create_view_from_text(spark: SparkSession, rel: RelationName, text: str,
                          namespace: str = "", columns: list[tuple[str, str | None]] | None = None,
                          replace: bool = False) -> None:
    """Create a view from SQL text, resolving unqualified names as it was written.

    ``namespace`` is the view's stored 'catalog.schema'. Column comments are
    declared in a column list; the view follows type and order changes of its
    base tables (schema evolution).
    """
    collist = ""
    if columns and any(c for _, c in columns):
        parts = []
        for name, comment in columns:
            if comment:
                parts.append(f"{quote_ident(name)} COMMENT '{_sql_string(comment)}'")
            else:
                parts.append(quote_ident(name))
        collist = " (" + ", ".join(parts) + ")"
    mode = " WITH SCHEMA EVOLUTION"
    verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW"
    previous = spark.catalog.currentDatabase()
    ns = namespace.split(".")[-1] if namespace else previous
    try:
        if ns and ns != previous and spark.catalog.databaseExists(ns):
            spark.catalog.setCurrentDatabase(ns)
        spark.sql(f"{verb} {rel.quoted}{collist}{mode} AS {text}")
    finally:
        spark.catalog.setCurrentDatabase(previous)


def _sql_string(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


RESERVED_PROPERTY_PREFIXES = ("spark.sql.", "transient_lastDdlTime", "view.", "comment",
                              "__", "option.")


def table_properties(spark: SparkSession, rel: RelationName) -> dict[str, str]:
    """User properties of a relation, without Spark's own bookkeeping keys."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {rel.quoted}").collect()
    return {r["key"]: r["value"] for r in rows
            if not r["key"].startswith(RESERVED_PROPERTY_PREFIXES)}


def view_properties(spark: SparkSession, rel: RelationName) -> dict[str, str]:
    return table_properties(spark, rel)


def set_properties(spark: SparkSession, rel: RelationName, props: dict[str, str]) -> None:
    if not props:
        return
    kind = relation_type(spark, rel)
    verb = "VIEW" if kind == "view" else "TABLE"
    args = {}
    assigns = []
    for i, (k, v) in enumerate(sorted(props.items())):
        args[f"k{i}"] = v
        assigns.append(f"'{_sql_string(k)}' = :k{i}")
    spark.sql(f"ALTER {verb} {rel.quoted} SET TBLPROPERTIES ({', '.join(assigns)})", args=args)


# ---------------------------------------------------------------- schemas

def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a build schema; does nothing when it exists."""
    loc = f" LOCATION '{_sql_string(location)}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_ident(schema.lower())}{loc}")


def schema_exists(spark: SparkSession, schema: str) -> bool:
    return spark.catalog.databaseExists(schema.lower())


def list_schemas(spark: SparkSession) -> list[str]:
    return sorted({d.name.lower() for d in spark.catalog.listDatabases()})


def list_relations(spark: SparkSession, schema: str) -> list[tuple[str, str]]:
    """(identifier, 'table' | 'view') for each stored relation of a schema; temp views excluded."""
    if not schema_exists(spark, schema):
        return []
    out = []
    for t in spark.catalog.listTables(schema.lower()):
        if t.isTemporary:
            continue
        out.append((t.name.lower(), "view" if t.tableType == "VIEW" else "table"))
    return sorted(out)


def drop_schema(spark: SparkSession, schema: str) -> None:
    """Tear down a schema with all its relations; a missing schema does nothing.

    Views go first so no view outlives the table it reads.
    """
    if not schema_exists(spark, schema):
        return
    rels = list_relations(spark, schema)
    for name, kind in sorted(rels, key=lambda r: r[1] != "view"):
        drop_relation(spark, RelationName(schema.lower(), name))
    spark.sql(f"DROP SCHEMA IF EXISTS {quote_ident(schema.lower())} CASCADE")
