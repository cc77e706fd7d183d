"""Text operators against brute force, on small texts made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import packing, text_duplicates, token_records
from tablewright.llm.components import connected_components
from tablewright.llm.languages import fit_languages, name_languages
from tablewright.llm.repeated_lines import drop_repeated_lines
from tablewright.llm.source_mix import mix_sources
from tablewright.llm.text_likelihood import text_likelihood
from tablewright.llm.tokens import Encoder, tokenizer_json
from tablewright.session import scratch_dir

SCHEMA = "doc_id long, text string, source string, score string"
ODD = [None, "", " \n\t", "a", "Ünï çødé 中文 🙂", "it's <|endoftext|> 42", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json("word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a missing id and a column named like a result."""
    rows = [(i, t, None if i == 2 else "s", "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [rows[3], (None, "no id", "s", "x")], SCHEMA)


def base_texts(n):
    rng = np.random.default_rng(5)
    return [" ".join(f"w{x}" for x in rng.integers(0, 5000, 120)) for _ in range(n)]


def shingles(text, n=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = list(base_texts(8))
    for text in texts[:4]:
        for changes in (0, 1, 2, 3, 4, 5, 8):
            words = text.split()
            for at in rng.choice(len(words), changes, replace=False):
                words[at] = f"new{at}"
            texts.append(" ".join(words).upper())
    texts += ["", "one two", "One  two", "a b c d e f g h i", "a b c d e f g h i j"]
    sets, first = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((first[i], first[j]))
                first = [a if x == b else x for x in first]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in text_duplicates.near_duplicate_texts(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == first
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_duplicates_made_of_common_sentences(spark):
    rng = np.random.default_rng(8)
    docs, number = [], iter(range(10**6))

    def sentence():
        return " ".join(f"w{next(number)}" for _ in range(20))

    for pair in range(12):
        common = [sentence(), sentence()]
        docs += [(" ".join(common), pair), (" ".join([*common, "more"]), pair)]
        docs += [(" ".join(rng.permutation([common[i % 2], sentence()])), None) for i in range(300)]
    rows = [(i, text, pair) for i, (text, pair) in enumerate(docs)]
    table = spark.createDataFrame(rows, "doc_id long, text string, pair long")
    found = {r.doc_id: r.component_id for r in text_duplicates.near_duplicate_texts(table).collect()}
    first = {}
    assert found == {i: i if pair is None else first.setdefault(pair, i) for i, _, pair in rows}


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    a, b, c = base_texts(3)
    rows = [(None, a), (None, a), (7, a + " more"), (5, b), (5, c), (3, b + " more"), (4, c + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = text_duplicates.near_duplicate_texts(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [
        (0, 7, False), (0, 7, False), (3, 3, True), (4, 4, True), (5, 3, False), (5, 4, False), (7, 7, True)]


def test_lists_of_unlike_texts_are_compared_in_full(spark, monkeypatch):
    # One list for all texts: its leader is unlike nearly all of them.
    monkeypatch.setattr(text_duplicates, "list_codes", lambda values, threshold: np.array([1]))
    texts = [t for text in base_texts(20) for t in (text, text + " more")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in text_duplicates.near_duplicate_texts(docs).collect()}
    assert found == {i: i // 2 * 2 for i in range(len(texts))}


@pytest.mark.parametrize("few_links", [0, 100])
def test_components_of_a_long_chain(spark, few_links):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").repartition(40)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = connected_components(links, few_links).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.node for r in found} == set(range(61)) and {r.component for r in found} == {0}


def test_lines_shared_by_three_documents(spark, odd):
    line = "This line is in several documents"
    rows = [(1, f"own one\n {line}", "s", "x"), (2, line.upper(), "s", "x"), (3, f"{line}\n\nend", "s", "x"),
            (4, "seen by two of the documents", "s", "x"), (5, "seen by two of the documents", "s", "x")]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.text, r.n_lines, r.n_dropped) for i, r in found.items()} == {
        1: ("own one", 2, 1), 2: ("", 1, 1), 3: (f"{line}\n\nend", 3, 0),
        4: (rows[3][1], 1, 0), 5: (rows[4][1], 1, 0)}
    assert drop_repeated_lines(odd).where("n_dropped = 0").count() == odd.count()


def test_encoder_agrees_with_the_library(tokenizer):
    whole, coder = Tokenizer.from_str(tokenizer), Encoder(tokenizer)
    for text in filter(None, [*ODD, "Don't <b>stop</b>, ÉTÉ½ a\x85b c é"]):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids


def test_records_round_trip_and_damage(spark, odd, tokenizer):
    # Without a file system in its name the folder is in the default one, as for Spark's tables.
    folder = scratch_dir(spark, "records").removeprefix("file:")
    token_records.write_records(odd, folder, tokenizer, end_id=2)
    rows = sorted(token_records.read_records(spark, folder).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_str(tokenizer)
    start = 0
    texts = {i: t for i, t in enumerate(ODD)} | {None: "no id"}
    assert len(rows) == odd.count()
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == whole.encode(texts[row.id] or "", add_special_tokens=False).ids + [2]
        assert row.start == start
        start += len(ids)
    record = bytearray(token_records.framed(b"content"))
    assert token_records.unframed(bytes(record), 0) == b"content"
    record[13] ^= 1
    with pytest.raises(token_records.DamagedRecord):
        token_records.unframed(bytes(record), 0)


def test_no_records(spark, odd, tokenizer):
    folder = scratch_dir(spark, "records")
    token_records.write_records(odd.where("false"), folder, tokenizer, end_id=2)
    assert token_records.read_records(spark, folder).collect() == []


def test_pipeline_stages_keep_columns_named_like_their_own(spark):
    names = ["score", "lang_pred", "row_number", "copies", "copy", "n_lines", "n_dropped", "kept", "size", "further_1"]
    docs = spark.createDataFrame(
        [(*[f"{name} {i}" for name in names], i, text, None, "s", len(text)) for i, text in enumerate(base_texts(6))],
        ", ".join(f"{name} string" for name in names) + ", doc_id long, text string, lang string, source string, n_chars long")
    rows = sorted(docs.collect())
    for _, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, "")
        assert found.schema.names == docs.schema.names
        assert sorted(found.collect()) == rows


def test_packing_is_gapless_and_near_its_bound(spark, odd, tokenizer):
    rows = packing.pack_documents(odd, tokenizer, capacity=64).collect()
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) == math.ceil(sum(r.length for r in rows) / 64)
    lengths = np.array([40, 40, 40, 30, 30, 20])
    assert packing.fewest_bins(lengths, 64) == 4 == packing.best_fit(lengths, 64)[2]


def test_likelihood_counts_match_brute_force(spark, odd, tokenizer):
    learn = F.col("doc_id") % 2 == 1
    rows = text_likelihood(odd, learn, tokenizer).collect()
    assert len(rows) == odd.count() and all(math.isfinite(r.score) for r in rows)
    taught = [w for i, t in enumerate(ODD) if i % 2 for w in (t or "").lower().split()] + ["a"]
    tokens, different = len(taught) + 4, len(set(taught)) + 1
    row = next(r for r in rows if r.doc_id == 6)
    known = "word" in taught
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3001, 1 + 3000 * known, tokens)
    expected = 3000 * math.log10((taught.count("word") + 1) / (tokens + different + 1)) \
        + math.log10(5 / (tokens + different + 1))
    assert row.base_score == pytest.approx(expected)


def test_languages_of_texts_not_learnt(spark, odd):
    words = {"xx": "alpha beta gamma delta epsilon".split(), "yy": "uno duo tres quattuor quinque".split()}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang], 20)), lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id >= 20"))
    named = name_languages(docs.where("doc_id < 20"), model).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.8 for r in named)
    found = {r.doc_id: r.lang_pred for r in name_languages(odd, model).collect()}
    assert [found[i] for i in range(3)] == ["und"] * 3 and found[3] in words


def test_mix_reaches_its_targets(spark, odd):
    rows = [(i, "w " * (1 + i * 7 % 50), "abc"[i % 7 % 3], "x") for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes = {r.source_size: r.target for r in mixed}
    total = sum(sizes)
    assert sum(sizes.values()) == pytest.approx(total)
    for size, target in sizes.items():
        taken = sum(r.taken for r in mixed if r.source_size == size)
        assert taken == pytest.approx(target, rel=0.01) and target <= 3 * size
    assert all(r.taken <= 3 * r.size for r in mixed)
    assert mix_sources(odd).count() == odd.count()


@pytest.mark.parametrize("stage, operator", [("without_near_copies", "near_duplicate_texts"),
                                             ("mixed_by_source", "mix_sources")])
def test_stages_keep_their_documents_when_files_are_split_anew(spark, tmp_path, monkeypatch, stage, operator):
    texts = base_texts(40)
    # Copies go in the one stage, texts without words in the other.
    spare = texts if operator == "near_duplicate_texts" else [""] * 40
    rows = [(i, text, "s", "x") for i, text in enumerate(texts + spare)]
    spark.createDataFrame(rows, SCHEMA).repartition(8).write.parquet(f"{tmp_path}/docs")
    setting, decide = "spark.sql.files.maxPartitionBytes", getattr(corpus_pipeline, operator)
    before = spark.conf.get(setting)

    def then_split_anew(*args):
        decided = decide(*args)
        spark.conf.set(setting, "1000")
        return decided

    monkeypatch.setattr(corpus_pipeline, operator, then_split_anew)
    try:
        found = getattr(corpus_pipeline, stage)(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.text for r in found) == sorted(texts)


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA + ", lang string")
    model = fit_languages(none)
    for found in (text_duplicates.near_duplicate_texts(none), drop_repeated_lines(none), mix_sources(none),
                  packing.pack_documents(none, tokenizer), name_languages(none, model),
                  text_likelihood(none, F.lit(True), tokenizer)):
        assert found.count() == 0
