"""Approximate nearest neighbours by cosine with multi-index hashing of binary codes.

A learnt rotation turns each vector into a code whose bits are the signs of its coordinates, so
that codes differ in more bits the wider the angle.  Codes are cut into substrings and each
substring is indexed.  If two codes differ in at most r bits, then some substring differs in at
most r / substrings of them, so probing all substrings near the query's finds every code within r.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Bits in a substring.
PIECE = 16
#: Vectors from which the rotation is learnt, at most.
SAMPLE = 10_000
#: Bytes of vectors in one index.  The larger it is, the fewer of its rows a query has to look at.
INDEX_BYTES = 25_000_000
#: Queries that one task puts to an index, about.
QUERIES_PER_TASK = 5_000
#: Standard deviations of a code distance that the search radius allows for.
MARGIN = 2.0

VALUES = np.arange(1 << PIECE, dtype=np.uint16)
#: All differences of a substring, fewest bits first, and how many have at most so many bits.
NEAREST_FIRST = VALUES[np.argsort(np.bitwise_count(VALUES), kind="stable")]
WITHIN = np.cumsum(np.bincount(np.bitwise_count(VALUES)))


def learn_rotation(vectors: np.ndarray, rounds: int = 30, seed: int = 7) -> np.ndarray:
    """A rotation that brings unit vectors close to the corners of a cube (iterative
    quantisation): alternately round to the corners and solve for the best rotation.  Columns
    are repeated with other starts until they fill whole substrings."""
    size = vectors.shape[1]
    random, parts = np.random.default_rng(seed), []
    for _ in range(-(-max(64, size) // size)):
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        parts.append(turn)
    bits = np.concatenate(parts, axis=1)
    return bits[:, :bits.shape[1] // PIECE * PIECE]


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes in words of 64 bits, the last one filled up with zeros: one row for each word."""
    whole = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 4)))
    return np.ascontiguousarray(np.ascontiguousarray(whole).view(np.uint64).T)


class CodeIndex:
    """Vectors of one block by the substrings of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # A query needs at most k + 1 of several equal vectors, those of the smallest ids.
        _, group = np.unique(vectors, axis=0, return_inverse=True)
        by_group = np.argsort(group, kind="stable")
        place = np.arange(len(ids)) - np.searchsorted(group[by_group], group[by_group])
        keep = np.sort(by_group[place <= k])
        self.ids, self.vectors, self.rotation, self.k = ids[keep], vectors[keep], rotation, k
        self.lengths = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.codes = self.code(self.vectors)
        self.words = _words(self.codes)
        self.rows = [np.argsort(piece, kind="stable") for piece in self.codes.T]
        self.filled = [np.unique(piece) for piece in self.codes.T]
        self.starts = [np.append(0, np.cumsum(np.bincount(piece, minlength=1 << PIECE))) for piece in self.codes.T]

    def code(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation >= 0, axis=1).view(np.uint16)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        share, more = divmod(radius, len(code))
        found = np.zeros(len(self.ids), bool)
        for i, piece in enumerate(code):
            # Substrings after the first `more` may differ in one bit less and still miss nothing.
            reach = share - (i > more)
            if reach < 0:
                continue
            probes = WITHIN[min(reach, PIECE)]
            if probes < len(self.filled[i]):
                near = piece ^ NEAREST_FIRST[:probes]
            else:  # fewer substrings occur than could be probed
                near = self.filled[i][np.bitwise_count(self.filled[i] ^ piece) <= reach]
            first, last = self.starts[i][near], self.starts[i][near.astype(np.int64) + 1]
            count = last - first
            found[self.rows[i][np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]] = True
        rows = np.flatnonzero(found)
        away = sum(np.bitwise_count(word[rows] ^ own).astype(np.int32) for word, own in zip(self.words, _words(code[None]), strict=True))
        return rows[away <= radius]

    def search(self, own_id: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest found.

        The radius grows until it covers the code distances to expect at the angle of the k-th
        nearest vector found so far, and to the whole code if there are too few vectors.
        """
        code, bits, radius = self.code(vector[None])[0], self.rotation.shape[1], 2
        length, known = np.sqrt((vector * vector).sum()), np.full(len(self.ids), np.nan)
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != own_id]
            new = rows[np.isnan(known[rows])]
            known[new] = np.clip((self.vectors[new] * vector).sum(axis=1) / (self.lengths[new] * length), -1, 1)
            if len(rows) > self.k:
                rows = rows[known[rows] >= np.partition(known[rows], -self.k)[-self.k]]
            scores = known[rows]
            best = np.lexsort((self.ids[rows], -scores))[:self.k]
            if radius >= bits:
                break
            wanted = bits
            if len(best) == self.k:
                share = np.arccos(scores[best[-1]]) / np.pi
                wanted = int(np.ceil(bits * share + MARGIN * np.sqrt(bits * share * (1 - share))))
            if radius >= wanted:
                break
            radius = min(wanted, 2 * radius + 2, bits)
        return self.ids[rows[best]], scores[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): for each row where ``is_query`` holds, the k
    nearest of all other rows found, by cosine; ties go to the smaller id.

    Every row is indexed, in blocks of bounded size.  Each block answers all queries, a bounded number
    of them in a task.  Vectors that are null or zero, hold null or non-finite components, or differ from
    the commonest length take no part, nor do null ids.  Rows that repeat a query's id are the query itself.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks")).filter(
        F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    length, rows, queries = usable.agg(F.mode(F.size("vector"), True), F.count("*"), F.count_if("asks")).first()
    schema = "query_id long, vec_id long, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("vector") == length)
    order = F.xxhash64("id")
    sample = np.array([r.vector for r in usable.select("vector", order.alias("place"), "id").orderBy("place", "id").limit(SAMPLE).collect()])
    rotation = learn_rotation(sample / np.sqrt((sample * sample).sum(axis=1, keepdims=True)))
    blocks, shares = -(-8 * length * rows // INDEX_BYTES), -(-queries // QUERIES_PER_TASK)

    def answer(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        if not len(asked) or not len(indexed):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (own, points), (ids, data) = ((t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1))
                                      for t in (asked, indexed))
        index = CodeIndex(ids, data, rotation, k)
        found = [index.search(*x) for x in zip(own, points, strict=True)]
        return pa.table({"query_id": np.repeat(own, [len(x) for x, _ in found]),
                         "vec_id": np.concatenate([x for x, _ in found]), "score": np.concatenate([x for _, x in found])})

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    def one_of(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(n, 1))).cast("int")

    asked = usable.filter("asks").select("id", "vector", one_of(shares, 1).alias("share"), each(blocks).alias("block"))
    indexed = usable.select("id", "vector", each(shares).alias("share"), one_of(blocks, 2).alias("block"))
    found = asked.groupBy("block", "share").cogroup(indexed.groupBy("block", "share")).applyInArrow(answer, schema)
    nearest = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", F.row_number().over(nearest).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k))
