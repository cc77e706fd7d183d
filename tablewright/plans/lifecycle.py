"""Building, changing and publishing relations over the posting feed.

Each job works in a build schema of its own and returns a DataFrame that
reads the relation it built, so the relation stays in place for readers.
Sources are declared as persistent views over the stored Parquet data, so
persistent views built on top of them keep working in later sessions.

The day split ``batch_id <= 90`` stands for "the loads so far": the first
half of the feed is stored first and the rest arrives later.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import ntz_lit
from ..functions.versions import POSTING_COLUMNS, latest_postings
from ..operators import materialize as mat
from ..operators.evolve import retype_column
from ..operators.relations import (
    RelationError,
    RelationName,
    create_schema,
    list_relations,
    relation_type,
    rename_relation,
    set_properties,
)
from ..session import unique_name
from ..sources.declared import Sources, declare_tables
from ..sources.tables import Tables

EARLY_LOADS_THROUGH = 90


def early(df: DataFrame) -> DataFrame:
    """The loads so far: batch_id up to the split."""
    return df.where(F.col("batch_id") <= EARLY_LOADS_THROUGH)


def later(df: DataFrame) -> DataFrame:
    """The loads that arrive after the split."""
    return df.where(F.col("batch_id") > EARLY_LOADS_THROUGH)


def build_schema(spark: SparkSession, prefix: str = "tw_build") -> str:
    schema = unique_name(prefix)
    create_schema(spark, schema)
    return schema


def ledger_sources(spark: SparkSession, root: str) -> Sources:
    """Declare the raw ledger tables of a data folder as source ``raw``."""
    return declare_tables(spark, root, "raw", ["postings", "account_extracts", "branches"],
                          suffix="_" + uuid.uuid4().hex[:8])


def account_counts(postings: DataFrame) -> DataFrame:
    """Rows per account_id (NULL is its own group)."""
    return postings.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_postings"))


ACCOUNT_COUNTS_SQL = "SELECT account_id, count(*) AS n_postings FROM postings GROUP BY account_id"
EARLY_ACCOUNT_COUNTS_SQL = """
SELECT account_id, count(*) AS n_postings FROM postings WHERE batch_id <= 90 GROUP BY account_id
"""
ALL_POSTINGS_SQL = "SELECT * FROM postings"
FEE_POSTINGS_SQL = "SELECT * FROM postings WHERE entry_type = 'FEE'"
INTEREST_POSTINGS_SQL = "SELECT * FROM postings WHERE entry_type = 'INTEREST'"


# ------------------------------------------------------------ source_read

def source_read(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the declared source raw.postings to its stored data and scan it."""
    sources = ledger_sources(spark, root)
    sources.check([("raw", "postings")])
    return sources.read("raw", "postings")


# ---------------------------------------------------------- view_create_as

def view_create_as(spark: SparkSession, root: str) -> DataFrame:
    """A view of the FEE postings over a table that later receives the remaining loads."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    t = mat.create_table_as(spark, RelationName(schema, "t"), early(postings))
    v = mat.create_view_as(spark, RelationName(schema, "v"),
                           f"SELECT * FROM {t.quoted} WHERE entry_type = 'FEE'",
                           sql_header=["SET spark.sql.ansi.enabled = true"])
    mat.append(spark, t, later(postings))
    return spark.table(v.quoted)


# ------------------------------------------------------------ table_append

def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the later loads, stored under other column names, to a table by position."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    t = mat.create_table_as(spark, RelationName(schema, "t"), early(postings))
    renamed = later(postings).select(
        *[F.col(c).alias(f"src_{i}") for i, c in enumerate(postings.columns)])
    src = mat.create_table_as(spark, RelationName(schema, "later_loads"), renamed)
    mat.append(spark, t, src)
    return spark.table(t.quoted)


# ------------------------------------------------------------- table_stage

def table_stage(spark: SparkSession, root: str) -> DataFrame:
    """Stage per-account counts for account_counts; later input does not change the stage."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    feed = mat.create_table_as(spark, RelationName(schema, "postings_feed"), early(postings))
    target = RelationName(schema, "account_counts")
    staged = mat.stage(spark, target, account_counts(spark.table(feed.quoted)), suffix="a")
    mat.append(spark, feed, later(postings))
    return spark.table(staged.quoted)


# ----------------------------------------------------------- column_retype

RETYPED_POSTINGS_SQL = """
SELECT entry_id, account_id, branch_code, entry_type, currency, booked_at, loaded_at, batch_id,
       memo, CAST(amount AS DECIMAL(18,2)) AS amount
FROM postings
"""


def column_retype(spark: SparkSession, root: str) -> DataFrame:
    """Widen postings.amount to decimal(18,2) in a stored, documented table with a view over it."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    t = mat.create_table_as(spark, RelationName(schema, "postings"), postings,
                            comment="Ledger postings as landed",
                            properties={"owner_team": "ledger"})
    spark.sql(f"ALTER TABLE {t.quoted} ALTER COLUMN memo COMMENT 'Free text of the booking'")
    v = mat.create_view_as(spark, RelationName(schema, "postings_amounts"),
                           f"SELECT entry_id, amount FROM {t.quoted}")
    retype_column(spark, t, "amount", "decimal(18,2)")
    if spark.table(v.quoted).schema["amount"].dataType.simpleString() != "decimal(18,2)":
        raise RelationError(f"{v} did not follow the new type")
    return spark.table(t.quoted)


# ---------------------------------------------------------- load_timestamp

def stamp_load(spark: SparkSession, root: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Store postings stamped with one load time (the start of the load by default)."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    t = mat.create_table_as(spark, RelationName(schema, "postings_loaded"),
                            mat.with_load_time(postings, "load_ts", load_ts))
    return spark.table(t.quoted)


def load_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every postings row with the time its load started, one value for all rows."""
    return stamp_load(spark, root)


# ----------------------------------------------------------- table_refresh

def table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build account_counts from the early loads, then rebuild it from all loads."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    target = RelationName(schema, "account_counts")
    mat.create_table_as(spark, target, account_counts(early(postings)),
                        comment="Postings per account", properties={"owner_team": "ledger"})
    mat.replace_table(spark, target, account_counts(postings))
    return spark.table(target.quoted)


# ------------------------------------------------------------- swap_resume

def swap_resume(spark: SparkSession, root: str) -> DataFrame:
    """A rebuild stops after renaming the target to its backup; the next rebuild recovers."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    target = RelationName(schema, "account_counts")
    mat.create_table_as(spark, target, account_counts(early(postings)))
    try:
        mat.replace_table(spark, target, account_counts(postings), fail_after="backup")
    except RelationError:
        pass
    mat.replace_table(spark, target, account_counts(postings))
    leftovers = [name for name, _ in list_relations(spark, schema) if name != target.identifier]
    if leftovers:
        raise RelationError(f"{', '.join(leftovers)} left behind")
    return spark.table(target.quoted)


# ------------------------------------------------------------ view_refresh

def view_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the table v (per-account counts) by a view of FEE postings, then redefine it
    as the INTEREST postings."""
    sources = ledger_sources(spark, root)
    src = sources.sql_name("raw", "postings")
    schema = build_schema(spark)
    v = RelationName(schema, "v")
    mat.create_table_as(spark, v, account_counts(sources.read("raw", "postings")))
    mat.refresh_view(spark, v, f"SELECT * FROM {src} WHERE entry_type = 'FEE'")
    mat.refresh_view(spark, v, f"SELECT * FROM {src} WHERE entry_type = 'INTEREST'")
    return spark.table(v.quoted)


# --------------------------------------------------------- relation_rename

def relation_rename(spark: SparkSession, root: str) -> DataFrame:
    """Rename a partitioned table and the view over it; a missing name does nothing."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    t, t2 = RelationName(schema, "t"), RelationName(schema, "t2")
    w, w2 = RelationName(schema, "w"), RelationName(schema, "w2")
    mat.create_table_as(spark, t, postings, partition_by=["batch_id"])
    mat.create_view_as(spark, w, f"SELECT * FROM {t.quoted}")
    rename_relation(spark, t, t2)
    rename_relation(spark, w, w2, view_sql=f"SELECT * FROM {t2.quoted}")
    rename_relation(spark, RelationName(schema, "x"), RelationName(schema, "x2"))
    for gone in (t, w, RelationName(schema, "x"), RelationName(schema, "x2")):
        if relation_type(spark, gone) is not None:
            raise RelationError(f"{gone} still exists after the renames")
    return spark.table(w2.quoted).select(*POSTING_COLUMNS)


# ------------------------------------------------- table_create_partitioned

PARTITIONED_POSTINGS_SQL = """
SELECT *, CAST(date_trunc('month', booked_at) AS DATE) AS booked_month FROM postings
"""


def table_create_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Store postings partitioned by booking month."""
    postings = Tables(spark, root).postings
    schema = build_schema(spark)
    t = mat.create_table_as(spark, RelationName(schema, "postings_by_month"),
                            postings.withColumn("booked_month", F.trunc("booked_at", "month")),
                            partition_by=["booked_month"])
    return spark.table(t.quoted)


# ----------------------------------------------------------- query_columns

POSTING_DAY_QUERY = """
SELECT account_id, to_date(booked_at) AS booked_day, count(*) AS n_postings,
       sum(amount) AS total_amount
FROM {postings} GROUP BY 1, 2
"""

QUERY_COLUMNS_SQL = """
SELECT * FROM (VALUES ('account_id', 1), ('booked_day', 2), ('n_postings', 3),
                      ('total_amount', 4)) AS t(name, ordinal)
"""


def columns_of_query(spark: SparkSession, sql: str) -> DataFrame:
    """The ordered output column names of a SELECT; its rows are never read."""
    fields = spark.sql(sql).schema.fields
    rows = [(f.name.lower(), i + 1) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "name string, ordinal int")


def query_columns(spark: SparkSession, root: str) -> DataFrame:
    """Output columns of the per-account daily totals query over raw.postings."""
    sources = ledger_sources(spark, root)
    return columns_of_query(spark, POSTING_DAY_QUERY.format(postings=sources.sql_name("raw", "postings")))


# ------------------------------------------------------- table_model_build

ACCOUNT_DAY_TOTALS_DOCS = {
    "description": "Postings per account and booking day, with their total amount.",
    "label": "Account day totals",
    "columns": {
        "account_id": "Account of the postings; NULL groups postings without an account.",
        "booked_day": "Date of booked_at.",
        "n_postings": "Number of postings rows, repeats included.",
        "total_amount": "Sum of amount, NULLs ignored.",
        "built_at": "Time of the build that produced the row.",
    },
}


def account_day_totals(postings: DataFrame, built_at: dt.datetime) -> DataFrame:
    return (postings.groupBy("account_id", F.to_date("booked_at").alias("booked_day"))
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.sum("amount").cast("decimal(25,2)").alias("total_amount"))
            .withColumn("built_at", ntz_lit(built_at)))


def build_account_day_totals(spark: SparkSession, root: str, schema: str,
                             built_at: dt.datetime) -> RelationName:
    """Build account_day_totals in ``schema`` (created if missing), publish and document it."""
    from ..operators.docs import document_relation
    create_schema(spark, schema)
    target = RelationName(schema, "account_day_totals")
    docs = ACCOUNT_DAY_TOTALS_DOCS
    return mat.replace_table(
        spark, target, account_day_totals(Tables(spark, root).postings, built_at),
        prepare=lambda staged: document_relation(spark, staged, docs["description"], docs["label"],
                                                 docs["columns"]))


def table_model_build(spark: SparkSession, root: str, built_at: dt.datetime | None = None) -> DataFrame:
    """Build, publish and document the account_day_totals table model."""
    if built_at is None:
        built_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    schema = unique_name("tw_models")
    target = build_account_day_totals(spark, root, schema, built_at)
    return spark.table(target.quoted)


ACCOUNT_DAY_TOTALS_SQL = """
SELECT account_id, CAST(booked_at AS DATE) AS booked_day, count(*) AS n_postings,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       TIMESTAMP '2025-07-01 06:00:00' AS built_at
FROM postings GROUP BY 1, 2
"""


# -------------------------------------------------------- view_model_build

POSTINGS_LATEST_VIEW = """
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at DESC,
         amount DESC NULLS LAST, memo DESC NULLS LAST, account_id ASC NULLS FIRST,
         branch_code ASC NULLS FIRST, entry_type ASC NULLS FIRST, currency ASC NULLS FIRST,
         booked_at ASC NULLS FIRST, batch_id ASC NULLS FIRST) AS rn
  FROM {postings}) WHERE rn = 1
"""

POSTINGS_LATEST_DOCS = {
    "description": "Latest version of each posting: resends and corrections replace earlier loads.",
    "columns": {"entry_id": "Journal number; one row per entry.",
                "loaded_at": "Landing time of the version shown."},
}


def view_model_build(spark: SparkSession, root: str) -> DataFrame:
    """Create or replace the view postings_latest over raw.postings.

    The name first holds a table of the same rows, as an earlier build
    stored them; the table is dropped and the view takes its place, so later
    postings show without a rebuild.
    """
    from ..operators.docs import document_relation
    sources = ledger_sources(spark, root)
    schema = unique_name("tw_models")
    create_schema(spark, schema)
    view = RelationName(schema, "postings_latest")
    mat.create_table_as(spark, view, latest_postings(sources.read("raw", "postings")))
    body = POSTINGS_LATEST_VIEW.format(cols=", ".join(POSTING_COLUMNS),
                                       postings=sources.sql_name("raw", "postings"))
    mat.refresh_view(spark, view, body)
    document_relation(spark, view, POSTINGS_LATEST_DOCS["description"], None,
                      POSTINGS_LATEST_DOCS["columns"])
    return spark.table(view.quoted)


def set_owner(spark: SparkSession, rel: RelationName, team: str) -> None:
    set_properties(spark, rel, {"owner_team": team})
