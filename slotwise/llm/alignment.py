"""Alignment of the tokens of two tokenizers over the same texts.

Two tokenizations of a text agree at some bytes, where tokens of both end.  The tokens between two
such bytes form a group that can be exchanged for one another.  Every token points to the token
that reaches farthest to the right among those it overlaps.  Following pointers leads to the last
token of the group; doubling each pointer's reach again and again gets all tokens of a batch there
in a few steps, however long the groups are.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from slotwise.llm.frames import map_texts, written

#: Stands for a space in pieces.
MARK = "▁"
#: Splits texts into words for the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a worker keeps of late.
REMEMBERED = 200_000
#: What may follow a token in the text of a group.
AFTER = (",", "|", ";", "")


class ByteTokens:
    """A byte-level vocabulary and the lengths of its tokens."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of all texts in a row, and the number of identifiers of each text."""
        made = [self.encoding.encode_to_numpy(x) for x in texts]
        return np.concatenate(made).astype(np.int32), np.array(list(map(len, made)))


class Pieces:
    """A SentencePiece model and the bytes that its pieces stand for."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        letters = [bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace(MARK, " ").encode() for i, x in enumerate(names)]
        self.lengths = np.array(list(map(len, letters)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(letters), np.uint8)
        # If spaces only ever begin a piece, words can't influence one another.
        self.word = re.compile("(?s:.+)" if any(MARK in x.lstrip(MARK) for x in names) else " +[^ ]*")
        # The model adds no space to an empty text.
        self.space = [self.model.piece_to_id(MARK)]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As for ``ByteTokens``.  Texts come with the space before them that the model adds itself."""
        split = list(map(self.word.findall, texts))
        words = list(chain.from_iterable(split))
        new = [x for x in set(words) if x not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set(words))
        for word, ids in zip(new, self.model.encode([x[1:] for x in new], num_threads=1), strict=True):
            self.known[word] = array("i", ids or self.space).tobytes()
        made = list(map(self.known.__getitem__, words))
        counts = np.append(0, np.cumsum(np.fromiter(map(len, made), np.int64, len(made)) // 4))
        return np.frombuffer(b"".join(made), np.int32), np.diff(counts[np.append(0, np.cumsum(list(map(len, split))))])

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.letters[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=1)
def tokenizers(ranks: str, model: str) -> tuple[ByteTokens, Pieces]:
    return ByteTokens(ranks), Pieces(model)


@lru_cache(maxsize=1)
def _numerals(count: int) -> np.ndarray:
    """Every identifier in decimal, once for each of ``AFTER`` with that behind it."""
    return np.array([f"{i}{after}" for after in AFTER for i in range(count)], object)


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens ending at the bytes ``a`` and ``b``: the last b token of each one's group."""
    n = len(a)
    over_a, over_b = np.searchsorted(b, a), np.searchsorted(a, b)
    # A b token at whose end an a token ends, too, reaches as far as any: it points to itself.
    to = np.concatenate([over_a + n, np.where(a[over_b] == b, np.arange(n, n + len(b)), over_b)])
    while not np.array_equal(further := to[to], to):
        to = further
    return to[:n] - n, to[n:] - n


def align(docs: DataFrame, ranks: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``links``) of every row.

    a tokens are those of a byte-level vocabulary (``ranks``, a ``.tiktoken`` file) for the text
    with a space before it, b tokens those of a SentencePiece ``model``, which adds that space
    itself.  Strings of special tokens are ordinary text.  ``groups`` lists the groups in order, as
    ``a1,a2|b1;a3|b2,b3``.  A link is a pair of tokens that share a byte; ``links`` has each pair of
    identifiers once, with the number of its ``times``.

    Null and empty texts have no tokens, nor have texts that the b tokens don't give back byte by
    byte, as when the model replaces characters.  (a tokens always do.)
    """
    def of(texts: list[bytes]) -> list[pa.Array]:
        book, other = tokenizers(ranks, model)
        used = np.array([i for i, x in enumerate(texts) if x], np.int64)
        b, counts = other.encode([" " + texts[i].decode() for i in used])
        letters, ends = other.decode(b), np.append(0, np.cumsum(counts))
        bounds = np.append(0, np.cumsum(other.lengths[b]))[ends]
        same = np.array([letters[i + 1:j] == texts[at] and letters[i] == 0x20 for at, i, j in zip(used, bounds, bounds[1:])], bool)
        b, used = b[np.repeat(same, counts)], used[same]
        n_a, n_b, n_groups, n_links = totals = np.zeros((4, len(texts)), np.int64)
        n_b[used] = counts[same]
        if not len(used):
            empty = pa.array([[]] * len(texts), pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32(), "times": pa.int32()})))
            return [*map(pa.array, totals), pa.array([""] * len(texts)), empty]
        a, n_a[used] = book.encode([" " + texts[i].decode() for i in used])
        a_ends, b_ends = np.cumsum(book.lengths[a]), np.cumsum(other.lengths[b])
        last_a, last_b = group_ends(a_ends, b_ends)
        closing = last_b == np.arange(len(b))
        group = np.cumsum(closing) - 1
        of_b = np.repeat(used, n_b[used])
        n_groups += np.bincount(of_b[closing], minlength=len(texts))

        # Tokens in order of their groups, a before b, each with what follows it.
        at = np.concatenate([group[last_a] * 2, group[last_b] * 2 + 1])
        order = np.argsort(at, kind="stable")
        step = np.append(np.diff(at[order]), 1)
        after = np.where(step == 0, 0, np.where(at[order] % 2 == 0, 1, 2))
        ends = np.cumsum(n_a + n_b)
        after[ends[used] - 1] = 3
        count = max(len(book.lengths), len(other.lengths))
        names = _numerals(count)[after * count + np.concatenate([a, b])[order]].tolist()
        groups = ["".join(names[i:j]) for i, j in pairwise([0, *ends.tolist()])]

        # Between two neighbouring ends lies one link.
        cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        cuts = cuts[np.diff(cuts, append=-1) != 0]
        to_a, to_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        n_links += np.bincount(of_b[to_b], minlength=len(texts))
        wide = len(other.lengths)
        pairs = len(book.lengths) * wide
        found, times = np.unique(of_b[to_b] * pairs + a[to_a].astype(np.int64) * wide + b[to_b], return_counts=True)
        bounds = np.searchsorted(found, np.arange(len(texts) + 1) * pairs)
        links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (found % pairs // wide, found % wide, times)],
                                           ["a", "b", "times"])
        return [*map(pa.array, totals), pa.array(groups), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), links)]

    return map_texts(docs, id_col, text_col, "n_a long, n_b long, n_groups long, n_links long, groups string, "
                     "links array<struct<a: int, b: int, times: int>>", of)


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    The count of a pair of identifiers is the number of rows that link it.  ``count_sum`` adds up
    the counts of a row's links, and ``n_best`` is the number of links whose count no other pair
    with the same a token exceeds.  Rows without links have 0 of both.
    """
    stored = written(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    linked = stored.select("row", F.inline("links"))
    pairs = written(linked.groupBy("a", "b").agg(F.count("*").alias("count")), "linked-pairs")
    best = pairs.groupBy("a").agg(F.max("count").alias("most"))
    pairs = written(pairs.join(best, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "pair-counts")
    sums = linked.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return (stored.drop("links").join(sums, "row", "left").drop("row")
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}))
