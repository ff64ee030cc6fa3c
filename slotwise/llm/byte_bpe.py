"""Byte-level BPE encoding and decoding of whole tables.

Texts of a batch are joined and split into words together.  Every character gets a class from
a table, and a small automaton that reads the classes tells where words begin.  Its steps are
functions from state to state.  Composing functions is associative, so the automaton
need not read the batch from left to right: rows of a matrix advance side by side from every
possible state, and their functions are then combined by doubling.  The words found are looked
up among those already merged.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from slotwise.llm.frames import Memo, map_texts, slices
from slotwise.llm.merging import merge_pairs

#: Character classes.  A word is letters, digits or other signs, each with one space before it
#: if there is one; white space before that space is a word of its own.
LETTER, DIGIT, SIGN, SHORT, LONG, BLANKS, SPACE, BLANK, END = range(9)
#: What the automaton is in the middle of; ONE and TWO are the characters left of a contraction.
FRESH, LETTERS, DIGITS, SIGNS, JOINED, WHITE, ONE, TWO = range(8)
#: Characters in a row of the matrix, and tokens decoded together.
ROW = 256
DECODED = 200_000
#: Encoded words that a worker keeps of late; twice as many fit in its memory.
REMEMBERED = 400_000
#: Bytes up to which looking through all pairs of a word is faster than keeping a heap of them.
FEW = 60
NO_RANK = 1 << 40


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a word begins) by class and state."""
    to, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, own in ((LETTER, LETTERS), (DIGIT, DIGITS), (SIGN, SIGNS), (SHORT, SIGNS), (LONG, SIGNS), (BLANKS, WHITE)):
        to[kind] = own
        begins[kind, own] = False
        if kind != BLANKS:
            begins[kind, JOINED] = False
    # 's and the like are words of their own unless signs or a space come first.
    for kind, left in ((SHORT, ONE), (LONG, TWO)):
        to[kind, [FRESH, LETTERS, DIGITS, WHITE]] = left
    to[SPACE], to[BLANK], to[END] = JOINED, FRESH, FRESH
    to[:END, ONE], to[:END, TWO] = FRESH, ONE
    begins[:END, [ONE, TWO]] = False
    return to, begins


STEP, BEGINS = _automaton()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class by code point; white space counts as BLANKS until its successor is known."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANKS, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, every):
            a, b = (x + 0x800 * (x >= 0xD800) for x in match.span())
            classes[a:b] = kind
    return classes


def word_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Positions where words begin in texts joined by one character each; that character, at
    ``ends``, counts as a word."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = character_classes()[points]
    kinds[ends] = END
    blank = kinds == BLANKS
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & (kinds[1:] != END))
    kinds[last] = np.where(points[last] == 0x20, SPACE, BLANK)
    quotes = np.flatnonzero((points == 0x27) & (kinds == SIGN))
    follow = np.append(points, [0, 0])
    one, two = follow[quotes + 1], follow[quotes + 1] << 8 | follow[quotes + 2]
    kinds[quotes[np.isin(one, [ord(x) for x in "stmd"])]] = SHORT
    kinds[quotes[np.isin(two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return np.flatnonzero(_scan(kinds))


def _scan(kinds: np.ndarray) -> np.ndarray:
    """Whether a word begins at each character."""
    rows = -(-len(kinds) // ROW)
    columns = np.full(rows * ROW, END, np.uint8)
    columns[:len(kinds)] = kinds
    columns = np.ascontiguousarray(columns.reshape(rows, ROW).T)
    step = STEP.ravel()
    # The function of each row: its last state from every first state.
    through = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for kind in columns:
        through = step[(kind * np.uint8(8))[:, None] + through]
    reach = 1
    while reach < rows:
        through[reach:] = np.take_along_axis(through[reach:], through[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.append(np.uint8(FRESH), through[:-1, FRESH])
    begins, flat = np.empty((ROW, rows), bool), BEGINS.ravel()
    for i, kind in enumerate(columns):
        at = kind * np.uint8(8) + state
        begins[i] = flat[at]
        state = step[at]
    return begins.T.ravel()[:len(kinds)]


class Codec:
    """Encodes and decodes; the encoded words (identifiers as little-endian 32-bit integers) are
    remembered."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.words = Memo(self.encode_word, REMEMBERED)

    def encode_word(self, word: str) -> bytes:
        text, ranks = word.encode(), self.ranks
        if text in ranks:
            return ranks[text].to_bytes(4, "little")
        symbols = [text[i:i + 1] for i in range(len(text))]
        if len(text) > FEW:
            merge_pairs(symbols, lambda pair: ranks.get(pair[0] + pair[1]))
        else:
            found = [ranks.get(a + b, NO_RANK) for a, b in pairwise(symbols)]
            while found and (lowest := min(found)) < NO_RANK:
                i = found.index(lowest)
                symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
                del found[i]
                if i:
                    found[i - 1] = ranks.get(symbols[i - 1] + symbols[i], NO_RANK)
                if i < len(found):
                    found[i] = ranks.get(symbols[i] + symbols[i + 1], NO_RANK)
        return b"".join(ranks[x].to_bytes(4, "little") for x in symbols if x)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of all texts in a row, and the number of identifiers of each text."""
        ends = np.cumsum([len(x) + 1 for x in texts]) - 1
        joined = "\0".join(texts) + "\0"
        starts = word_starts(joined, ends)
        words = [joined[a:b] for a, b in pairwise([*starts.tolist(), len(joined)])]
        last = np.searchsorted(starts, ends)
        for i in last.tolist():
            words[i] = ""
        made = list(map(self.words.__getitem__, words))
        counts = np.cumsum(np.fromiter(map(len, made), np.int64, len(made)) // 4)[last]
        return np.frombuffer(b"".join(made), "<u4").astype(np.int32), np.diff(counts, prepend=0)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all identifiers, one after another."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.letters[np.repeat(shift, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``ids`` array<int>, ``offsets`` array<int>) of every row: its tokens and the byte of
    the text at which each begins.  Null and empty texts have none.

    ``ranks`` is a ``.tiktoken`` file, found under the same path on every machine.  Strings of
    special tokens are ordinary text.
    """
    def of(texts: list[bytes]) -> list[pa.Array]:
        book = codec(ranks)
        ids, counts = book.encode([x.decode() for x in texts])
        bounds = np.append(0, np.cumsum(counts))
        lengths = book.lengths[ids]
        begins = np.append(0, np.cumsum(lengths))
        offsets = begins[:-1] - np.repeat(begins[bounds[:-1]], counts)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in (ids, offsets)]

    return map_texts(docs, id_col, text_col, "ids array<int>, offsets array<int>", of)


def decode(encoded: DataFrame, ranks: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the binary column ``name``: the bytes that its tokens stand for."""
    schema = T.StructType([*encoded.schema.fields, T.StructField(name, T.BinaryType())])
    at = encoded.columns.index(ids_col)

    def batches(rows):
        book = codec(ranks)
        for batch in (part for whole in rows for part in slices(whole, whole.column(at).value_lengths(), DECODED)):
            lists = batch.column(at)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            bounds = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            letters = book.decode(ids)
            begins = np.append(0, np.cumsum(book.lengths[ids]))[bounds]
            made = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([*batch.columns, made.cast(pa.binary())], schema.names)

    return encoded.mapInArrow(batches, schema)
