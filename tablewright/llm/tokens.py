"""Token ids of whole columns of text, from a file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words whose ids a task remembers at a time.
REMEMBERED = 200_000

#: The split of a tokenizer file whose words are encoded independently.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Characters on which Python and the library surely agree: ASCII without
# controls, apostrophes and "<" (which starts special tokens), and the letters
# of Latin-1.
_PLAIN = re.compile(r"[ \t-\r!-&(-;=-~À-ÖØ-öø-ÿ]*")
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^ \t-\ra-z0-9ß-öø-ÿ]+")
_CHUNKS = re.compile(r"[^ \t-\r]+")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts as the library does, without special tokens around them.

    If the file splits texts at white space into words that don't affect each
    other, the library encodes each different word once.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(content)
        rules = json.loads(content)
        suffix = rules["model"].get("end_of_word_suffix")
        split = json.dumps(rules["pre_tokenizer"])
        self.by_word = bool(suffix) and json.dumps(WORD_SPLIT)[1:-1] in split
        # Encodes words that are lower-cased and split already, with spaces between them.
        self.words = Tokenizer(self.full.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.full.get_vocab_size(), bool)
        if self.by_word:
            self.ends_word[[i for t, i in rules["model"]["vocab"].items() if t.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        new = set(parts).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(parts)
        # A leading space marks text for the full tokenizer; no word has one.
        whole = [part for part in new if part[0] == " "]
        for part, found in zip(whole, self.full.encode_batch_fast(whole, add_special_tokens=False)):
            self.known[part] = np.array(found.ids, "<u4").tobytes()
        split = list(new.difference(whole))
        found, = self.words.encode_batch_fast([" ".join(split)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        data, start = ids.tobytes(), 0
        for part, stop in zip(split, (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()):
            self.known[part] = data[start:stop]
            start = stop

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers; none for None."""
        if not text:
            return b""
        if not self.by_word:
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _PLAIN.fullmatch(text):
            parts = _PARTS.findall(text.lower())
        else:
            parts = []
            for chunk in _CHUNKS.findall(text):
                plain = _PLAIN.fullmatch(chunk)
                parts.extend(_PARTS.findall(chunk.lower()) if plain else [" " + chunk])
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            self._learn(parts)
            return b"".join(map(self.known.__getitem__, parts))


@cache
def encoder(content: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(content)
