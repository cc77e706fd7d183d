"""The lookup CSV files kept with the models (``upload_lines``), loaded as seeds.

Topics and their declared types: ``fx_rates`` (rate_date date, rate_to_eur
decimal(12,6)), ``posting_codes`` (all text), ``cost_centres`` (budget
decimal(14,2)) and ``holidays`` (day date). A file's topic is its base name
before the last underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.materialize import create_table_as
from ..operators.relations import RelationName, create_schema
from ..operators.seeds import file_outcomes, loaded_records, rejected_lines, write_seed_tables
from ..session import unique_name
from ..sources.tables import Tables

# Declared column types per topic; other columns are text.
SEED_TYPES = {
    "fx_rates": {"rate_date": "date", "rate_to_eur": "decimal(12,6)"},
    "cost_centres": {"budget": "decimal(14,2)"},
    "holidays": {"day": "date"},
}

# Header columns per topic, for the one-table-per-topic loads.
TOPIC_COLUMNS = {
    "fx_rates": ["rate_date", "currency", "rate_to_eur"],
    "posting_codes": ["code", "description", "category", "active"],
    "cost_centres": ["centre_id", "name", "owner", "budget"],
    "holidays": ["day", "country", "name"],
}


def seed_run(spark: SparkSession, root: str) -> DataFrame:
    """Load every upload file into its own typed table and report each file's outcome."""
    schema = unique_name("tw_seeds")
    create_schema(spark, schema)
    return write_seed_tables(spark, Tables(spark, root).upload_lines, SEED_TYPES, schema)


def seed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each file's outcome without writing any table."""
    return file_outcomes(Tables(spark, root).upload_lines, SEED_TYPES).select(
        "file_name", "seed_name", "loaded", "n_rows", "n_columns")


def seed_reject_lines(spark: SparkSession, root: str) -> DataFrame:
    """The malformed data lines of the upload files with their reason, kept as a table."""
    schema = unique_name("tw_seeds")
    create_schema(spark, schema)
    rel = create_table_as(spark, RelationName(schema, "seed_rejects"),
                          rejected_lines(Tables(spark, root).upload_lines, SEED_TYPES))
    return spark.table(rel.quoted)


def topic_load(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All cleanly loading files of one topic as one typed table."""
    schema = unique_name("tw_seeds")
    create_schema(spark, schema)
    recs = loaded_records(Tables(spark, root).upload_lines, SEED_TYPES, topic, TOPIC_COLUMNS[topic])
    rel = create_table_as(spark, RelationName(schema, topic), recs)
    return spark.table(rel.quoted)


def seed_fx_rates_load(spark: SparkSession, root: str) -> DataFrame:
    """All cleanly loading fx_rates files as one rate table (rate_date date, rate_to_eur decimal(12,6))."""
    return topic_load(spark, root, "fx_rates")


def seed_cost_centres_load(spark: SparkSession, root: str) -> DataFrame:
    """All cleanly loading cost_centres files as one table (budget decimal(14,2))."""
    return topic_load(spark, root, "cost_centres")


def seed_posting_codes_load(spark: SparkSession, root: str) -> DataFrame:
    """All cleanly loading posting_codes files as one table of text columns."""
    return topic_load(spark, root, "posting_codes")


def seed_holidays_load(spark: SparkSession, root: str) -> DataFrame:
    """All cleanly loading holidays files as one calendar table (day date)."""
    return topic_load(spark, root, "holidays")


# ------------------------------------------------------- the same in SQL

_QUOTED = '"(?:[^"]|"")*"'
_PLAIN = '(?:[^",][^,]*)?'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"

SEED_LINES_SQL = f"""
WITH c AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM upload_lines),
p AS (
  SELECT file_name, line_no, text,
         regexp_full_match(text, '{_FIELD}(?:,{_FIELD})*') AS well_formed
  FROM c WHERE text <> ''),
f AS (
  SELECT *, CASE WHEN well_formed THEN list_transform(
              regexp_extract_all(',' || text, ',({_FIELD})', 1),
              lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, ''))
            END AS fields,
         regexp_extract(file_name, '([^/]*)$', 1) AS base
  FROM p),
t AS (SELECT *, regexp_replace(base, '\\.csv$', '') AS seed_name FROM f),
h AS (SELECT file_name AS hf, fields AS header FROM t WHERE line_no = 1),
d AS (
  SELECT t.*, h.header,
         CASE WHEN contains(seed_name, '_') THEN regexp_extract(seed_name, '^(.*)_[^_]*$', 1)
              ELSE seed_name END AS topic
  FROM t LEFT JOIN h ON h.hf = t.file_name WHERE t.line_no > 1),
v AS (
  SELECT *,
    fields[list_position(header, 'rate_date')] AS v_rate_date,
    fields[list_position(header, 'rate_to_eur')] AS v_rate_to_eur,
    fields[list_position(header, 'budget')] AS v_budget,
    fields[list_position(header, 'day')] AS v_day
  FROM d),
ok AS (
  SELECT *,
    (coalesce(trim(v_rate_date), '') = '' OR (regexp_full_match(trim(v_rate_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       AND try_strptime(trim(v_rate_date), '%Y-%m-%d') IS NOT NULL)) AS ok_rate_date,
    (coalesce(trim(v_rate_to_eur), '') = '' OR (regexp_full_match(trim(v_rate_to_eur), '[+-]?[0-9]+(\\.[0-9]+)?')
       AND TRY_CAST(trim(v_rate_to_eur) AS DECIMAL(12,6)) IS NOT NULL)) AS ok_rate_to_eur,
    (coalesce(trim(v_budget), '') = '' OR (regexp_full_match(trim(v_budget), '[+-]?[0-9]+(\\.[0-9]+)?')
       AND TRY_CAST(trim(v_budget) AS DECIMAL(14,2)) IS NOT NULL)) AS ok_budget,
    (coalesce(trim(v_day), '') = '' OR (regexp_full_match(trim(v_day), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       AND try_strptime(trim(v_day), '%Y-%m-%d') IS NOT NULL)) AS ok_day
  FROM v)
SELECT *,
  CASE WHEN NOT well_formed THEN 'open_quote'
       WHEN len(fields) <> len(header) THEN 'field_count'
       WHEN topic = 'fx_rates' AND NOT (ok_rate_date AND ok_rate_to_eur) THEN 'bad_value'
       WHEN topic = 'cost_centres' AND NOT ok_budget THEN 'bad_value'
       WHEN topic = 'holidays' AND NOT ok_day THEN 'bad_value'
  END AS reason
FROM ok
"""

SEED_REJECT_LINES_SQL = f"""
SELECT file_name, line_no, reason FROM ({SEED_LINES_SQL}) WHERE reason IS NOT NULL
"""

_FILES_SQL = f"""
WITH l AS ({SEED_LINES_SQL}),
hdr AS (
  SELECT file_name,
         regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\\.csv$', '') AS seed_name,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS htext
  FROM upload_lines WHERE line_no = 1),
hf AS (SELECT *, CASE WHEN regexp_full_match(htext, '{_FIELD}(?:,{_FIELD})*')
                      THEN len(regexp_extract_all(',' || htext, ',({_FIELD})', 1)) END AS n_header FROM hdr),
agg AS (SELECT file_name, count(*) AS n_records, count(reason) AS n_rejects FROM l GROUP BY 1)
SELECT hf.file_name, hf.seed_name,
       hf.n_header IS NOT NULL AND coalesce(agg.n_rejects, 0) = 0 AS loaded,
       CASE WHEN hf.n_header IS NOT NULL AND coalesce(agg.n_rejects, 0) = 0
            THEN coalesce(agg.n_records, 0) ELSE 0 END AS n_rows,
       CAST(coalesce(hf.n_header, 0) AS INTEGER) AS n_columns
FROM hf LEFT JOIN agg ON agg.file_name = hf.file_name
"""

SEED_RUN_SQL = _FILES_SQL


def _topic_sql(topic: str, select: str) -> str:
    return f"""
WITH l AS ({SEED_LINES_SQL}),
files AS ({_FILES_SQL})
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, {select}
FROM l WHERE topic = '{topic}' AND file_name IN (SELECT file_name FROM files WHERE loaded)
"""


def _text(name: str) -> str:
    return f"fields[list_position(header, '{name}')] AS {name}"


def _date(name: str) -> str:
    return f"CAST(try_strptime(trim(fields[list_position(header, '{name}')]), '%Y-%m-%d') AS DATE) AS {name}"


def _dec(name: str, t: str) -> str:
    return f"TRY_CAST(trim(fields[list_position(header, '{name}')]) AS {t}) AS {name}"


SEED_FX_RATES_SQL = _topic_sql("fx_rates", ", ".join(
    [_date("rate_date"), _text("currency"), _dec("rate_to_eur", "DECIMAL(12,6)")]))
SEED_COST_CENTRES_SQL = _topic_sql("cost_centres", ", ".join(
    [_text("centre_id"), _text("name"), _text("owner"), _dec("budget", "DECIMAL(14,2)")]))
SEED_POSTING_CODES_SQL = _topic_sql("posting_codes", ", ".join(
    [_text("code"), _text("description"), _text("category"), _text("active")]))
SEED_HOLIDAYS_SQL = _topic_sql("holidays", ", ".join(
    [_date("day"), _text("country"), _text("name")]))
