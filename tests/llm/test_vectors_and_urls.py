"""Embedding and URL operators against brute force, on small rows made up for the tests."""

import numpy as np

from tablewright.llm.embedding_duplicates import near_duplicate_embeddings
from tablewright.llm.nearest_neighbours import nearest_neighbours
from tablewright.llm.url_rules import SITE_RULES, judge_urls

SCHEMA = "vec_id long, embedding array<float>"
ODD = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]


def vectors():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16)).astype(np.float32)
    x[50:90] = x[50] + 0.05 * rng.normal(size=(40, 16))
    x[100:103] = x[100]
    return x


def test_neighbours_reach_the_wanted_recall(spark):
    x = vectors()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD, SCHEMA)
    found = {}
    for row in nearest_neighbours(table, table.where("vec_id % 10 = 0"), "vec_id", "embedding", k=5).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    assert set(found) == set(range(0, 300, 10))
    scores, hits = x.astype(float) @ x.astype(float).T, 0
    for query, ranks in found.items():
        best = [i for i in np.lexsort((np.arange(300), -scores[query])) if i != query][:5]
        hits += len(set(best) & {v for v, _ in ranks.values()})
        assert all(abs(scores[query, v] - s) < 1e-9 for v, s in ranks.values())
    assert hits >= 0.9 * 5 * len(found)
    empty = table.where("vec_id < 0")
    assert nearest_neighbours(empty, empty, "vec_id", "embedding").count() == 0


def test_equally_near_vectors_rank_by_id(spark):
    # All but the query have the same inner product with it, in several lengths of buckets.
    rng = np.random.default_rng(7)
    signs = rng.choice([-1.0, 1.0], (400, 15))
    table = spark.createDataFrame([(0, [1.0] + [0.0] * 15)] + [
        (i + 1, [1.0, *v]) for i, v in enumerate(signs.tolist())], SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id = 0"), "vec_id", "embedding", chance=0.999).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [
        (i, i, 1.0) for i in range(1, 21)]


def test_isolated_queries_get_all_their_neighbours(spark):
    # Opposite vectors lie in buckets that hardly any query visits.
    x = np.concatenate([np.eye(16), -np.eye(16)])[:21]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], SCHEMA)
    found = nearest_neighbours(table, table, "vec_id", "embedding", chance=0.5).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(i, j) for i in range(21) for j in range(21) if i != j}


def test_queries_of_every_length_are_answered(spark):
    x = vectors()[:40].tolist()
    table = spark.createDataFrame([(i, v if i < 30 else v[:8]) for i, v in enumerate(x)], SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id % 10 = 5"), "vec_id", "embedding").collect()
    pairs = {(r.query_id, r.vec_id) for r in found}
    assert {v for q, v in pairs if q == 35} == set(range(30, 40)) - {35}
    assert all(sum(q == i for q, _ in pairs) == 20 for i in (5, 15, 25))


def test_links_match_all_pairs(spark):
    x = vectors().astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors())] + ODD, SCHEMA)
    for rows_at_once in (2048, 16):
        found = {r.vec_id: r for r in near_duplicate_embeddings(table, "vec_id", "embedding",
                                                                rows_at_once=rows_at_once).collect()}
        assert [found[i].n_links for i in range(300)] == links.tolist()
        assert found[102].component_id == 100 and not found[102].kept
        assert all(found[i].kept and found[i].n_links == 0 for i, _ in ODD)
    assert near_duplicate_embeddings(table.where("vec_id < 0"), "vec_id", "embedding").count() == 0


def test_urls_get_the_longest_fitting_rule(spark):
    expected = {
        "https://A.example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12#z": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.com/fr/": ("notexample.com", "/fr/", "com/fr/", "allow"),
        "http://b.com/De/": ("b.com", "/De/", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "x") for u in expected], "url string, rule_name string")
    found = judge_urls(pages, "url", ["url", "rule_name"], SITE_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == expected
