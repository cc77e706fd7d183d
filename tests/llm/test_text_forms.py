"""Units, tokens and spellings of texts against brute force, on texts made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tablewright.llm import byte_tokens
from tablewright.llm.fill_in_middle import fill_in_middle, restored
from tablewright.llm.spelling_variants import runs_of_letters, spelling_variants

SCHEMA = "doc_id long, text string, n string, form string, ids string"
ODD = [None, "", " ", "a", "\n\n\t x", "Ünï çødé 中文 🙂🙂", "it's <|endoftext|> 42", "one <P> two <S", "<<S", "<" * 9,
       "Some words, and more words.\r\n  Then others!", "word " * 30000, "x" * 50000, "ab\x00c￿ d"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts under many ids, a repeated row, a missing id and columns named like results."""
    rows = [(i * 100 + j, text, "x", "y", "z") for i, text in enumerate(ODD)
            for j in range(40 if len(text or "") < 1000 else 2)]
    return spark.createDataFrame([*rows, rows[400], (None, "no id at all", "x", "y", "z")], SCHEMA)


def moved(doc_id, text):
    """The expected row for one text."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_loop(spark, odd):
    found = fill_in_middle(odd).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    given = [(r.doc_id, r.text) for r in odd.select("doc_id", "text").collect()]
    assert sorted(map(repr, ((r.doc_id, *r[1:6]) for r in found))) == sorted(
        repr((i, *moved(i, text))) for i, text in given)
    texts = dict(given)
    assert all(r.restored == (texts[r.doc_id] or "") for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(odd.where("doc_id < 0")).count() == 0


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return byte_tokens.rank_file(request.param)


def test_token_ids_match_the_library_and_decode(spark, odd, ranks):
    library = tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT, special_tokens={},
                                mergeable_ranks=byte_tokens.read_ranks(ranks))
    encoded = byte_tokens.encode_texts(odd, ranks)
    found = byte_tokens.decode_texts(encoded, ranks).collect()
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    assert len(found) == odd.count()
    ids = {text: library.encode_ordinary(text) for text in set(texts.values())}
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == ids[texts[row.doc_id]]
        assert row.text == texts[row.doc_id]
    assert byte_tokens.encode_texts(odd.where("doc_id < 0"), ranks).count() == 0


def test_splits_of_few_letters_and_of_rare_characters(ranks, monkeypatch):
    monkeypatch.setattr(byte_tokens, "REMEMBERED_STATES", 500)
    rng = np.random.default_rng(4)
    library = tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT, special_tokens={},
                                mergeable_ranks=byte_tokens.read_ranks(ranks))
    coder = byte_tokens.ByteEncoder(ranks)
    for alphabet in ("ab", "etaoinsrh", " \n\t\xa0a1'", "=-", "é中🙂a ", byte_tokens.unknown_characters() + "a1 "):
        for size in rng.integers(1, 80, 150):
            text = "".join(rng.choice(list(alphabet), size))
            assert np.frombuffer(coder(text), "<u4").tolist() == library.encode_ordinary(text), text


def test_settled_characters_split_like_all_others():
    every = [chr(i) for first, last in byte_tokens.SETTLED for i in range(first, last + 1)]
    rng = np.random.default_rng(5)
    texts = ["".join(every), " ".join(every), "a".join(every), "\n1".join(every)]
    texts += ["".join(rng.choice(list(" \t\n\x1c\x85\u2028\u3000'stelv1½_é中-"), 40)) for _ in range(2000)]
    for text in texts:
        assert byte_tokens.settled_split().findall(text) == regex.findall(byte_tokens.SPLIT, text)


def test_forgotten_splits_are_found_again(ranks, monkeypatch):
    monkeypatch.setattr(byte_tokens, "REMEMBERED_SPLITS", 3)
    coder = byte_tokens.ByteEncoder(ranks)
    decode = byte_tokens.ByteDecoder(ranks)
    texts = [f"wordly{'abcdefg'[i % 7]} of thingness{'uvxyz'[i % 5]}" for i in range(70)]
    ids = [coder(text) for text in texts]
    assert ids[:35] == ids[35:]
    assert list(map(decode, ids)) == texts
    assert len(coder.known) < 12


def test_a_character_may_spread_over_tokens_that_are_decoded_apart(ranks, monkeypatch):
    monkeypatch.setattr(byte_tokens, "DECODED_IDS", 1)
    encode, decode = byte_tokens.ByteEncoder(ranks), byte_tokens.ByteDecoder(ranks)
    assert decode(encode("𒀀🙂 é")) == "𒀀🙂 é"
    assert decode(encode("𒀀")[:4]).strip("�") == ""


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spellings_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    counts = {}
    for _ in range(60):
        # Few letters, so that many have repeated ones.
        word = "".join(rng.choice(list("abà"), rng.integers(3, 8)))
        counts[word] = int(rng.choice([1, 2, 3, 20, 200, 2000]))
        for _ in range(4):
            at = rng.integers(len(word))
            other = word[:at] + rng.choice(["", "a", "x"]) + word[at + rng.integers(2):]
            counts.setdefault(other, int(rng.choice([2, 20, 30])))
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), (None, "x"), ("a\0b", "x"), ("a\0b", "x")]
    table = spark.createDataFrame(rows, "word string, turn string")
    found = {r.word: r for r in spelling_variants(table, shortest=3).collect()}
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 3}
    assert set(found) == set(words)
    forms = {}
    for word, n in words.items():
        near = [w for w in words if one_apart(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        row = found[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (
            n, len(near), forms[word], words[best] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert spelling_variants(table.where("word = 'none'")).count() == 0


def test_runs_of_letters(spark):
    texts = spark.createDataFrame([("Ab cÀÉd-efG1hi×", ), ("", ), (None, )], "text string")
    assert [r[0] for r in texts.select(runs_of_letters("text", 2)).collect()] == [
        ["ab", "cÀÉd", "efg", "hi×"], [], None]
