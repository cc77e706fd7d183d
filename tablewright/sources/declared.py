"""Declared sources: logical names for stored data that models read.

A project declares each source as ``source.table`` pointing at stored
Parquet data (or at an existing relation). Declaring registers a persistent
view ``<source>.<table>`` over the data, so SQL models and views can refer
to it by name. Models that use an undeclared source fail before any model
runs, with an error naming the source.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..operators.relations import RelationName, create_schema, quote_ident, relation_type
from .tables import table_path


class SourceNotFound(LookupError):
    """A model refers to a source schema or table that is not declared."""


def _sql_path(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


@dataclass
class Sources:
    """A project's declared sources.

    ``suffix`` separates the physical schemas of concurrent projects: source
    ``raw`` is stored as schema ``raw<suffix>``.
    """
    spark: SparkSession
    suffix: str = ""
    declared: dict[tuple[str, str], str] = field(default_factory=dict)

    def declare(self, source: str, table: str, path: str | None = None,
                relation: str | None = None) -> RelationName:
        """Declare ``source.table`` over Parquet files at ``path`` or an existing relation."""
        if (path is None) == (relation is None):
            raise ValueError("give exactly one of path and relation")
        rel = RelationName(source.lower() + self.suffix, table.lower())
        create_schema(self.spark, rel.schema)
        body = (f"SELECT * FROM parquet.{_sql_path(path)}" if path is not None
                else f"SELECT * FROM {relation}")
        if relation_type(self.spark, rel) == "view":
            self.spark.sql(f"DROP VIEW {rel.quoted}")
        self.spark.sql(f"CREATE VIEW {rel.quoted} AS {body}")
        self.declared[(source.lower(), table.lower())] = path or relation
        return rel

    def name(self, source: str, table: str) -> RelationName:
        """The relation a source resolves to; an undeclared source is an error."""
        key = (source.lower(), table.lower())
        if key not in self.declared:
            known = sorted({s for s, _ in self.declared})
            if key[0] not in known:
                raise SourceNotFound(f"source '{source}.{table}': schema '{source}' is not declared "
                                     f"(declared: {', '.join(known) or 'none'})")
            raise SourceNotFound(f"source '{source}.{table}': table '{table}' is not declared "
                                 f"in source '{source}'")
        return RelationName(key[0] + self.suffix, key[1])

    def read(self, source: str, table: str) -> DataFrame:
        """Scan the stored data of a declared source."""
        return self.spark.table(self.name(source, table).quoted)

    def check(self, refs: Iterable[tuple[str, str]]) -> None:
        """Fail early, before any model runs, if any referenced source is undeclared."""
        for source, table in refs:
            self.name(source, table)

    def sql_name(self, source: str, table: str) -> str:
        rel = self.name(source, table)
        return f"{quote_ident(rel.schema)}.{quote_ident(rel.identifier)}"


def declare_tables(spark: SparkSession, root: str, source: str, tables: Iterable[str],
                   suffix: str = "") -> Sources:
    """Declare every named table of a data folder under one source name."""
    s = Sources(spark, suffix)
    for t in tables:
        s.declare(source, t, path=table_path(root, t))
    return s
