"""Token counts of texts under a byte-level BPE vocabulary, without encoding them.

Every merge turns two symbols into one, so the number of tokens is the number of bytes less
the number of merges; no token is looked up or emitted.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from slotwise.llm.frames import Memo, map_texts
from slotwise.llm.merging import merge_pairs

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file:
    itself where Latin-1 prints it, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens; the counts of words are remembered."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pairs = spec["model"]["merges"]
        self.ranks = {tuple(p if isinstance(p, list) else p.split(" ")): i for i, p in enumerate(pairs)}
        self.letters = byte_letters()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.words = Memo(self.count_word)

    def count_word(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode()]
        return len(symbols) - merge_pairs(symbols, self.ranks.get)

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string inside it is one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.words.__getitem__, SPLIT.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``n_tokens``) of every row; null and empty texts have neither.

    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library, found under the
    same path on every machine.
    """
    def counts(texts: list[bytes]) -> list[pa.Array]:
        count = token_counter(vocabulary).count
        return [pa.array(map(len, texts), pa.int64()), pa.array([count(x.decode()) for x in texts], pa.int64())]

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long", counts)
