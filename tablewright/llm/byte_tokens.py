"""Byte-level BPE token ids of whole texts, and the texts of token ids.

The merges become a transducer: it reads bytes and emits tokens. After each
byte, one way to cut the bytes read so far into tokens is the one that merging
would give; besides it, a state holds the tokens that may still be growing. What
all of these agree on is emitted, so a token leaves as soon as no later byte can
change it. States are made when a text first reaches them and kept for the next.

This works because neighbouring tokens settle everything: a row of tokens is
what merging gives exactly if merging gives each two neighbours from their bytes.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

#: How texts are split before merging, as published with the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: States, pairs of tokens and splits that a task remembers at a time.
REMEMBERED_STATES = 120_000
REMEMBERED_PAIRS = 200_000
REMEMBERED_SPLITS = 100_000
#: Bytes that are read without making states once a step is new.
UNRECORDED = 32
#: Texts or ids that leave a task together have about this many bytes.
SLICE_BYTES = 1 << 22
#: Ids that are decoded at a time.
DECODED_IDS = 1 << 16

BYTES = [bytes([i]) for i in range(256)]
#: Characters whose kind was settled long ago: the first and last of each range.
SETTLED = (0, 0x52F), (0x2000, 0x2064), (0x3000, 0x30FF), (0x4E00, 0x9FFF)
#: Stands before the first token of a split.
NOTHING = -1
Item = tuple[tuple[int, ...], int]


def rank_file(name: str, folder: str | None = None) -> bytes:
    """The content of a file of token ranks; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Transducer:
    """Emits the tokens of one split, given byte by byte.

    A state is a tuple of ``(path, part)``: the number of the bytes of a token that may
    be growing (0 for none yet), and the ids before it, from the last one that was emitted.
    """

    START: tuple[Item, ...] = (((NOTHING,), 0),)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        growing = {token[:i] for token in ranks for i in range(1, len(token))}
        parts = [b"", *growing, *ranks.keys() - growing]
        numbers = {part: number for number, part in enumerate(parts)}
        #: The starts of tokens are numbered; those below this number can grow.
        self.growing = len(growing) + 1
        #: The id of each start that is a token itself.
        self.whole = [ranks.get(part) for part in parts]
        #: The number of a start by that of the one before its last byte, and this byte.
        self.longer = {numbers[part[:-1]] << 8 | part[-1]: number for part, number in numbers.items() if part}
        #: Grows with the vocabulary alone.
        self.edges: dict[tuple[bytes, int], tuple[bytes, ...]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: dict[tuple[Item, ...], dict] = {}
        self.start = self._state(self.START)

    def _state(self, items: tuple[Item, ...]) -> dict:
        """The steps from a state by byte; under None, what is left to emit when the text ends."""
        if items not in self.states:
            self.states[items] = {None: self._left(items), "items": items}
        return self.states[items]

    def _left(self, items: Iterable[Item]) -> tuple[int, ...]:
        """What is left to emit when the text ends here."""
        return next(path[1:] for path, part in items if not part)

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge gives this one."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                        for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, token: bytes, side: int) -> tuple[bytes, ...]:
        """What lies at the start (0) or end (1) of a token while it is merged, from one byte on."""
        key = token, side
        if key not in self.edges:
            inner = self.edge(self._halves(token)[side], side) if len(token) > 1 else ()
            self.edges[key] = (*inner, token)
        return self.edges[key]

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether merging the bytes of both gives these two tokens.

        It does unless two parts at the border merge before one of them
        becomes larger on its own side. Of equal ranks the left one merges first.
        """
        left, right = self.edge(before, 1), self.edge(token, 0)
        i = j = 0
        last = len(self.ranks)
        while True:
            across = self.ranks.get(left[i] + right[j], last)
            grows_left = self.ranks[left[i + 1]] if i + 1 < len(left) else last
            grows_right = self.ranks[right[j + 1]] if j + 1 < len(right) else last
            if across < grows_left and across <= grows_right and across < last:
                return False
            if grows_left == grows_right == last:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def _read(self, items: Iterable[Item], data: bytes) -> Iterable[Item]:
        """The items after some more bytes."""
        longer, whole, growing, neighbours = self.longer, self.whole, self.growing, self.neighbours
        for byte in data:
            after, ended = [], False
            for path, part in items:
                part = longer.get(part << 8 | byte)
                if part is None:
                    continue
                if part < growing:
                    after.append((path, part))
                # The bytes read so far have one right cut only.
                if not ended and (token := whole[part]) is not None:
                    pair = path[-1], token
                    ended = neighbours.get(pair)
                    if ended is None:
                        ended = neighbours[pair] = pair[0] == NOTHING or self.follows(
                            self.tokens[pair[0]], self.tokens[token])
                    if ended:
                        after.append(((*path, token), 0))
            items = after
        return items

    def _reach(self, items: list[Item]) -> tuple[dict, tuple[int, ...]]:
        """The state of some items, and the ids on which all of them agree."""
        first = items[0][0]
        certain, shortest = 0, min([len(path) for path, _ in items]) - 1
        while certain < shortest and all([path[certain + 1] == first[certain + 1] for path, _ in items]):
            certain += 1
        if certain:
            items = [(path[certain:], part) for path, part in items]
        return self._state(tuple(items)), first[1:certain + 1]

    def ids(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        if len(self.states) > REMEMBERED_STATES:
            self._forget()
        if len(self.neighbours) > REMEMBERED_PAIRS:
            self.neighbours.clear()
        state, found, at = self.start, [], 0
        while True:
            for byte in data[at:] if at else data:
                step = state.get(byte)
                if not step:
                    break
                state, emitted = step
                if emitted:
                    found += emitted
                at += 1
            else:
                found += state[None]
                return found
            if step is None:
                # Most new steps never come again: the first time, only the fact is kept.
                state[byte] = ()
                items = self._read(state["items"], data[at:at + UNRECORDED])
                at += UNRECORDED
                if at >= len(data):
                    found += self._left(items)
                    return found
                state, emitted = self._reach(items)
            else:
                state[byte] = state, emitted = self._reach(self._read(state["items"], data[at:at + 1]))
                at += 1
            found += emitted


@cache
def unknown_characters() -> str:
    """Letters and digits that are none yet for tiktoken, which follows an older Unicode version."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = set()
    for kind in (r"\p{L}", r"\p{N}"):
        matches = tiktoken.Encoding(kind, pat_str=kind, special_tokens={},
                                    mergeable_ranks={b: i for i, b in enumerate(BYTES)})
        known = bytes(matches.encode_ordinary(every)).decode()
        found |= set(regex.findall(kind, every)) - set(known)
    return "".join(sorted(found))


@cache
def settled_split() -> re.Pattern:
    """The split of settled characters. Their kinds are written out, which ``re`` matches fast."""
    every = "".join(chr(i) for first, last in SETTLED for i in range(first, last + 1))
    letters, digits, spaces = ("".join(map(re.escape, regex.findall(kind, every)))
                               for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{digits}]")
                      .replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{digits}]")
                      .replace(r"\s", f"[{spaces}]").replace(r"\S", f"[^{spaces}]"))


class SplitIds(dict[str, bytes]):
    """The ids of splits, found when first asked for; those not met for long are forgotten."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        ids = self.earlier.get(part)
        if ids is None:
            found = self.transducer.ids(part.encode())
            ids = struct.pack(f"<{len(found)}I", *found)
        self[part] = ids
        return ids

    def shrink(self) -> None:
        if len(self) > REMEMBERED_SPLITS:
            self.earlier = dict(self)
            self.clear()


class ByteEncoder:
    """Turns texts into the ids of one vocabulary."""

    def __init__(self, content: bytes):
        self.transducer = Transducer(read_ranks(content))
        self.split = settled_split()
        self.settled = regex.compile("[" + "".join(rf"\u{a:04x}-\u{b:04x}" for a, b in SETTLED) + "]*")
        self.known = SplitIds(self.transducer)

    @cache
    def _careful_split(self) -> regex.Pattern:
        other = regex.escape(unknown_characters(), special_only=True)
        letters, digits = rf"[\p{{L}}--[{other}]]", rf"[\p{{N}}--[{other}]]"
        neither = rf"[[^\s\p{{L}}\p{{N}}]||[{other}]]"
        return regex.compile("(?V1)" + SPLIT.replace(r"[^\s\p{L}\p{N}]", neither)
                             .replace(r" ?\p{L}", " ?" + letters).replace(r" ?\p{N}", " ?" + digits))

    def __call__(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers; none for None."""
        if not text:
            return b""
        split = self.split if self.settled.fullmatch(text) else self._careful_split()
        self.known.shrink()
        return b"".join(map(self.known.__getitem__, split.findall(text)))


class ByteDecoder:
    """Turns the ids of one vocabulary into texts."""

    def __init__(self, content: bytes):
        ranks = read_ranks(content)
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        self.tokens[list(ranks.values())] = list(ranks)

    def __call__(self, ids: bytes | None) -> str:
        """The text of little-endian ids. Bytes that are no UTF-8 become U+FFFD.

        A character may spread over several tokens: the decoder keeps its first
        bytes until the others come.
        """
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids or b"", "<u4")
        return "".join([*(reader.decode(b"".join(self.tokens[numbers[i:i + DECODED_IDS]]))
                          for i in range(0, len(numbers), DECODED_IDS)), reader.decode(b"", True)])


@cache
def coder(kind: type[ByteEncoder | ByteDecoder], content: bytes) -> ByteEncoder | ByteDecoder:
    """One for all tasks that a Python worker runs."""
    return kind(content)


def _mapped(rows: DataFrame, ranks: bytes, kind: type[ByteEncoder | ByteDecoder], result: pa.DataType,
            layout: str) -> DataFrame:
    """The rows with what an encoder or decoder makes of their last column."""
    names = [column.split()[0] for column in layout.split(", ")]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = coder(kind, ranks)
        for batch in batches:
            made, size, start = [], 0, 0
            for row, value in enumerate(batch.columns[-1], 1):
                made.append(apply(value.as_py()))
                size += len(made[-1])
                if size > SLICE_BYTES or row == batch.num_rows:
                    done = batch.slice(start, row - start).columns
                    yield pa.RecordBatch.from_arrays([*done[:len(names) - 1], pa.array(made, result)], names)
                    made, size, start = [], 0, row

    return rows.mapInArrow(transform, layout)


def encode_texts(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row: the ids as little-endian unsigned 32-bit numbers.

    ``ranks`` is the content of a rank file. Strings of special tokens in a text
    are ordinary text. A NULL text has no ids, like an empty one; rows with a
    NULL or repeated id are kept. Other columns of ``docs`` are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _mapped(rows, ranks, ByteEncoder, pa.binary(), "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id",
                 ids_col: str = "ids") -> DataFrame:
    """``doc_id, ids, text`` of every row of ids; NULL ids give an empty text."""
    rows = encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids"))
    return _mapped(rows, ranks, ByteDecoder, pa.string(), "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded again, with checksums of the ids and of the texts."""
    ranks = rank_file("byte_bpe_50k.tiktoken")
    decoded = decode_texts(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
