import pytest

from tablewright.operators.relations import create_schema
from tablewright.operators.seeds import table_name, write_seed_tables
from tablewright.plans import seeds
from tablewright.plans.seeds import SEED_TYPES
from tablewright.session import unique_name
from tablewright.sources.tables import Tables

from .compare import assert_same

CASES = [
    (seeds.seed_reject_lines, seeds.SEED_REJECT_LINES_SQL),
    (seeds.seed_run, seeds.SEED_RUN_SQL),
    (seeds.seed_fx_rates_load, seeds.SEED_FX_RATES_SQL),
    (seeds.seed_cost_centres_load, seeds.SEED_COST_CENTRES_SQL),
    (seeds.seed_posting_codes_load, seeds.SEED_POSTING_CODES_SQL),
    (seeds.seed_holidays_load, seeds.SEED_HOLIDAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_seed_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), sql, root)


def split_line(text):
    """Brute-force tokenizer: returns (fields, reason) for one cleaned line."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None, "open_quote"
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            value, i = "".join(buf), j + 1
            if i < n and text[i] != ",":
                return None, "open_quote"
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            value, i = text[i:j], j
        fields.append(value or None)
        if i >= n:
            return fields, None
        i += 1


def test_rejects_match_brute_force(spark, root_odd):
    rows = Tables(spark, root_odd).upload_lines.collect()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    expected = set()
    for name, lines in files.items():
        lines.sort()
        header = None
        for no, line in lines:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                text = text.lstrip("﻿")[:] if text.startswith("﻿") else text
            if text == "":
                continue
            fields, reason = split_line(text)
            if no == 1:
                header = fields
                continue
            if reason is None and len(fields) != len(header):
                reason = "field_count"
            if reason is not None:
                expected.add((name, no, reason))
    got = {(r[0], r[1], r[2]) for r in seeds.seed_reject_lines(spark, root_odd).collect()
           if r[2] != "bad_value"}
    assert got == expected


def test_seed_tables_are_written_and_replaced(spark, root_mid):
    from tablewright.operators.relations import RelationName, create_schema, relation_type
    from tablewright.operators.seeds import write_seed_tables
    from tablewright.session import unique_name
    schema = unique_name("tw_seed_tables")
    create_schema(spark, schema)
    lines = Tables(spark, root_mid).upload_lines
    for _ in range(2):
        outcomes = write_seed_tables(spark, lines, seeds.SEED_TYPES, schema).collect()
        for r in outcomes:
            rel = RelationName(schema, r["seed_name"])
            assert (relation_type(spark, rel) is not None) == r["loaded"]
            if r["loaded"]:
                table = spark.table(rel.quoted)
                assert table.count() == r["n_rows"] and len(table.columns) == r["n_columns"]
                if r["seed_name"].startswith("fx_rates"):
                    assert dict(table.dtypes)["rate_date"] == "date"
                    assert dict(table.dtypes)["rate_to_eur"] == "decimal(12,6)"
    assert relation_type(spark, RelationName(schema, "tmp__seed_lines")) is None


def test_a_file_name_that_spark_refuses_stops_no_file(spark):
    # Made-up files: one with a hyphen in its name, one without a declared column, one plain.
    lines = spark.createDataFrame(
        [(f, i + 1, line) for f, text in {"u/fx-rates_1.csv": "a,b\n1,2", "u/holidays_1.csv": "country\nNO",
                                          "u/codes_1.csv": "code\nx"}.items() for i, line in enumerate(text.split("\n"))],
        "file_name string, line_no int, line string")
    schema = unique_name("seed_names")
    create_schema(spark, schema)
    outcomes = write_seed_tables(spark, lines, SEED_TYPES, schema)
    assert {r.seed_name: r.loaded for r in outcomes.collect()} == {
        "fx-rates_1": True, "holidays_1": True, "codes_1": True}
    assert [tuple(r) for r in spark.table(f"{schema}.{table_name('fx-rates_1')}").collect()] == [("1", "2")]
    assert spark.table(f"{schema}.holidays_1").count() == spark.table(f"{schema}.codes_1").count() == 1
