"""Judging URLs by pattern rules, looked up by their rarest literal token.

Each rule is a regular expression with the literal tokens that a matching URL
must hold. The rule is filed under the one that fewest URLs hold. A URL's own
tokens fetch the rules filed under them, and only those run.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

TOKEN = re.compile(r"[a-z0-9]+")


class Rule(NamedTuple):
    """A pattern over ``host + path``, the tokens it needs, and its verdict.

    ``weight`` decides between rules that match the same URL: the largest wins.
    Without tokens the rule runs on every URL.
    """
    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    weight: int


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for ``host/path``: that host and its subdomains, below that path.

    Longer rules win. The last token of the path may continue in the URL, so it
    is none to look up.
    """
    host, slash, path = site.partition("/")
    whole = TOKEN.findall(host.lower()) + TOKEN.findall(re.sub(r"[A-Za-z0-9]+$", "", path).lower())
    pattern = r"\A(?:[^/]*\.)?" + re.escape(host.lower()) + r"(?=/|\Z)" + re.escape(slash + path)
    return Rule(site, pattern, tuple(whole), verdict, len(site))


SITE_RULES = (
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
)

#: Pages that hold no prose, for URLs that no site rule covers. All weigh less than any site rule.
PAGE_RULES = (
    Rule("login pages", r"/login(?:[/.]|\Z)", ("login",), "block", 0),
    Rule("sign-in pages", r"/signin(?:[/.]|\Z)", ("signin",), "block", 0),
    Rule("tag lists", r"/tag/", ("tag",), "block", 0),
)


def url_host(url: str) -> Column:
    """Lower-cased host between the first ``://`` and the path; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many URLs hold each of the rules' tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()):
                found.update(tokens.intersection(TOKEN.findall(host + path.lower())))
        yield pa.RecordBatch.from_pydict({"token": pa.array(found.keys(), pa.string()),
                                          "n": pa.array(found.values(), pa.int64())})

    counted = urls.select("host", "path").mapInArrow(count, "token string, n long")
    return {row["token"]: row["n"] for row in counted.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def judge_urls(pages: DataFrame, url_col: str, keep: list[str],
               rules: tuple[Rule, ...], default: str = "allow") -> DataFrame:
    """``keep``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rule`` names the matching rule of the largest weight (the earlier one of
    equals), or is NULL; then ``verdict`` is ``default``. A URL that is NULL or
    lacks ``://`` has an empty host and path. Rows that repeat are judged each.
    An empty table gives an empty table. The rules and their index are as large
    as the list passed in, whatever the number of pages.
    """
    urls = pages.select(*keep, url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    common = token_counts(urls, {t for rule in rules for t in rule.tokens})
    index: dict[str | None, list[int]] = defaultdict(list)
    for number, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda t: (common.get(t, 0), t), default=None)].append(number)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(rule.pattern) for rule in rules]
        for batch in batches:
            names, verdicts = [], []
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()):
                candidates = set(index.get(None, ()))
                for token in TOKEN.findall(host + path.lower()):
                    candidates.update(index.get(token, ()))
                matching = [n for n in candidates if patterns[n].search(host + path)]
                best = min(matching, key=lambda n: (-rules[n].weight, n), default=None)
                names.append(None if best is None else rules[best].name)
                verdicts.append(default if best is None else rules[best].verdict)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInArrow(judged, f"{schema}, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored pages to keep by their URL; ``rule`` names site rules only."""
    judged = judge_urls(read_table(spark, data_dir, "pages"), "url", ["page_id"],
                        SITE_RULES + PAGE_RULES)
    sites = [rule.name for rule in SITE_RULES]
    return judged.withColumn("rule", F.when(F.col("rule").isin(sites), F.col("rule")))
