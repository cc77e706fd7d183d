"""A project: models built in dependency order, each reported with its status.

A model is SQL text whose ``{name}`` placeholders name declared sources
(``{raw_postings}``) or other models (``{postings_latest}``); the references
define the dependency order. Tables are rebuilt through stage-and-swap,
views are created or replaced. A model whose upstream failed is skipped;
every other model still runs.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .docs import document_relation
from .materialize import refresh_view, replace_table, run_header
from .relations import RelationName, create_schema

PLACEHOLDER = re.compile(r"\{([a-z_][a-z0-9_]*)\}")


@dataclass
class Model:
    name: str
    sql: str
    materialized: str = "table"
    description: str | None = None
    columns: dict[str, str] = field(default_factory=dict)

    def refs(self) -> set[str]:
        return set(PLACEHOLDER.findall(self.sql))


REPORT_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("materialized", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("message", T.StringType()),
])


def build_order(models: list[Model], sources: dict[str, str]) -> list[str]:
    names = {m.name for m in models}
    graph = {}
    for m in models:
        unknown = m.refs() - names - set(sources)
        if unknown:
            raise KeyError(f"model {m.name} refers to undeclared {sorted(unknown)}")
        graph[m.name] = m.refs() & names
    return list(TopologicalSorter(graph).static_order())


def run_project(spark: SparkSession, models: list[Model], sources: dict[str, str],
                schema: str) -> DataFrame:
    """Build every model in dependency order into ``schema``; one report row per model.

    ``sources`` maps placeholder names to the relations of declared sources.
    """
    create_schema(spark, schema)
    by_name = {m.name: m for m in models}
    order = build_order(models, sources)
    names = dict(sources)
    names.update({n: RelationName(schema, n).quoted for n in order})
    status: dict[str, str] = {}
    report = []
    for name in order:
        m = by_name[name]
        rel = RelationName(schema, name)
        failed_up = [r for r in m.refs() if status.get(r) in ("error", "skipped")]
        if failed_up:
            status[name] = "skipped"
            report.append((name, m.materialized, rel.dotted, "skipped", 0.0,
                           f"upstream failed: {', '.join(sorted(failed_up))}"))
            continue
        started = time.time()
        try:
            sql = PLACEHOLDER.sub(lambda mt: names[mt.group(1)], m.sql)
            if m.materialized == "view":
                refresh_view(spark, rel, sql)
            else:
                replace_table(spark, rel, sql)
            if m.description or m.columns:
                document_relation(spark, rel, m.description, None, m.columns)
            status[name] = "success"
            report.append((name, m.materialized, rel.dotted, "success",
                           round(time.time() - started, 3), None))
        except Exception as exc:
            status[name] = "error"
            report.append((name, m.materialized, rel.dotted, "error",
                           round(time.time() - started, 3), str(exc)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


# ------------------------------------------------------- steps of every kind

@dataclass
class Step:
    """One node of a project: a relation to build, or a data test on one.

    ``build`` is SQL text with ``{name}`` placeholders (for a ``table`` or
    ``view``), or a function of the session, the target and the names of all
    relations: it fills the target, or, for a ``test``, returns its one-row
    ``failures``. ``header`` statements run before it.
    """
    name: str
    kind: str
    build: str | Callable[[SparkSession, RelationName, dict[str, str]], DataFrame | RelationName]
    reads: Sequence[str] = ()
    header: Sequence[str] = ()
    description: str | None = None
    columns: dict[str, str] = field(default_factory=dict)

    def inputs(self) -> set[str]:
        return set(self.reads) | (set(PLACEHOLDER.findall(self.build)) if isinstance(self.build, str) else set())


STEP_REPORT = "node_name string, kind string, status string, n_rows long, message string"


def step_order(steps: Sequence[Step]) -> list[str]:
    """Every step after those it reads and after the tests on them."""
    names = {s.name for s in steps}
    tests = {name: {s.name for s in steps if s.kind == "test" and name in s.inputs()} for name in names}
    graph = {}
    for s in steps:
        inputs = s.inputs() & names
        graph[s.name] = inputs if s.kind == "test" else inputs.union(*(tests[i] for i in inputs))
    return list(TopologicalSorter(graph).static_order())


def build_project(spark: SparkSession, steps: Sequence[Step], sources: dict[str, str], schema: str) -> DataFrame:
    """Build and test all relations of a project into ``schema``; one report row per step.

    ``status`` is ``success`` for a built relation, ``pass`` or ``fail`` for a
    test, ``error`` for a step that could not run, and ``skipped`` for one that reads,
    directly or not, a relation that has none of the first two. ``n_rows`` counts a
    relation's rows or a test's failures. Whatever doesn't depend on a failure is
    built. A relation whose build fails keeps its earlier contents. ``sources`` maps
    placeholder names to stored relations.
    """
    create_schema(spark, schema)
    by_name = {s.name: s for s in steps}
    names = {**sources, **{s.name: RelationName(schema, s.name).quoted for s in steps if s.kind != "test"}}
    for s in steps:
        if unknown := s.inputs() - set(names):
            raise KeyError(f"{s.name} reads undeclared {sorted(unknown)}")
    blocked: dict[str, str] = {}
    report = []
    for name in step_order(steps):
        step, target = by_name[name], RelationName(schema, name)
        causes = sorted(blocked[i] for i in step.inputs() if i in blocked)
        if causes:
            blocked[name] = causes[0]
            report.append((name, step.kind, "skipped", None, causes[0]))
            continue
        try:
            run_header(spark, step.header)
            if step.kind == "test":
                failures = step.build(spark, target, names).first()[0]
                report.append((name, "test", "fail" if failures else "pass", failures, None))
                if failures:
                    blocked.update({i: f"{name} failed" for i in step.inputs()})
                continue
            _build_relation(spark, step, target, names)
            report.append((name, step.kind, "success", spark.table(target.quoted).count(), None))
        except Exception as error:
            blocked[name] = f"{name} could not be built"
            report.append((name, step.kind, "error", None, str(error)))
    return spark.createDataFrame(report, STEP_REPORT)


def _build_relation(spark: SparkSession, step: Step, target: RelationName, names: dict[str, str]) -> None:
    def document(relation: RelationName) -> None:
        if step.description or step.columns:
            document_relation(spark, relation, step.description, None, step.columns)

    if not isinstance(step.build, str):
        step.build(spark, target, names)
        document(target)
        return
    sql = PLACEHOLDER.sub(lambda match: names[match.group(1)], step.build)
    if step.kind == "view":
        refresh_view(spark, target, sql)
        document(target)
    else:
        replace_table(spark, target, sql, prepare=document)
