"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word is a context with a restaurant of its own, whose customers are the words that follow
it.  All context restaurants share one parent, the restaurant of single words, which gets a
customer for every table below it; its parent is the uniform distribution.  Gibbs sampling
seats the customers anew in each sweep, given the tables of the sweep before, and a word's
probability is the mean over the sweeps.

The model is as large as the corpus, so no machine holds it.  Documents are kept in blocks with
their words numbered, and blocks exchange messages with two groups of tasks: one adds up pairs of
words, the other adds up single words and seats the parent restaurant.  Each message holds what
one block asks one of these tasks; the answer comes back in the same order.  All blocks that hold
a pair seat it alike, as its random numbers depend on the pair alone, and one of them reports it.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.frames import written
from slotwise.llm.seating import draw_tables, scramble
from slotwise.session import new_work_dir

#: Bytes of text in a block, and for which there is one task of each group.
BLOCK_BYTES = 16_000_000
#: Sweeps whose probabilities are averaged.
SWEEPS = 2
STRENGTH = 1.0
ZSTD = pa.Codec("zstd", 1)
MESSAGE = "block string, part int, size int, body binary, totals array<double>"
EMPTY = pa.schema([("block", pa.string()), ("part", pa.int32()), ("size", pa.int32()), ("body", pa.binary()),
                   ("totals", pa.list_(pa.float64()))])


@dataclass
class Totals:
    """What all restaurants have in common."""

    words: float = 0  # distinct words
    tokens: float = 0
    customers: float = 0  # of the parent restaurant
    tables: float = 0
    discount: float = 0.5  # of the parent restaurant
    pair_discount: float = 0.5

    def parent(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of each word in the parent restaurant; one unseen word stands for all."""
        new = (STRENGTH + self.discount * self.tables) / (self.words + 1)
        return (customers - self.discount * tables + new) / (STRENGTH + self.customers)


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                sweeps: int = SWEEPS, parties: bool = True) -> DataFrame:
    """(id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``) of every row.

    The model learns from the rows where ``learns`` holds.  Tokens are words, A-Z in lower case,
    and one end for each text; null is an empty text.  ``score`` is the log10 probability of the
    text and ``base_score`` that under single word counts plus one; perplexity is
    10 ** (-score / n_tokens).  ``docs`` should be a stored table, which a repeated task reads in
    the same order.  Without learning rows all probabilities are 1.  With ``parties``, many customers
    of one dish are seated in small parties (see ``seating.draw_tables``); without, each is drawn
    singly, which takes as many steps as the commonest word has occurrences.
    """
    spark = docs.sparkSession
    store = new_work_dir(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = int(size // BLOCK_BYTES) + 1
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    asked = chosen.mapInArrow(lambda rows: _open_blocks(rows, store, parts), MESSAGE)
    pairs = written(asked.groupBy("part").applyInArrow(_count_pairs, MESSAGE), "language-model")
    once, twice = _sums(pairs, 2)
    totals = Totals(pair_discount=_discount(once, twice), discount=_discount(once, twice))
    answers, history = pairs, []
    for sweep in range(sweeps + 1):
        asked = _by_block(answers).applyInArrow(_seat_blocks(store, parts, sweep, totals, parties), MESSAGE)
        answers = written(asked.groupBy("part").applyInArrow(_seat_parent(sweep, totals, parties), MESSAGE), "language-model")
        words, tokens, customers, tables, once, twice = _sums(answers, 6)
        totals = Totals(words, tokens, customers, tables, _discount(once, twice), totals.pair_discount)
        history.append(totals)
    fields = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *T._parse_datatype_string(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double").fields])
    return _by_block(answers).applyInArrow(_score_blocks(store, history, fields.names), fields)


def _by_block(answers: DataFrame):
    return answers.filter("block is not null").groupBy("block")


def _sums(answers: DataFrame, n: int) -> list[float]:
    found = answers.filter("block is null").agg(*(F.sum(F.col("totals")[i]) for i in range(n))).first()
    return [x or 0.0 for x in found]


def _discount(once: float, twice: float) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, byte plane by byte plane, so that the many zeros compress."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return ZSTD.compress(b"".join(planes), asbytes=True)


def _unpack(body: bytes, size: int, dtype: str, columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(ZSTD.decompress(body, size * columns * np.dtype(dtype).itemsize, asbytes=True), np.uint8)
    whole = np.ascontiguousarray(planes.reshape(columns, -1, size).transpose(0, 2, 1))
    return whole.view(dtype)[:, :, 0]


def _save(store: str, name: str, **arrays) -> None:
    """A repeated task writes the same file again; it replaces the old one at once."""
    files, folder = fs.FileSystem.from_uri(store)
    files.create_dir(folder)
    own = f"{folder}/{name}.{TaskContext.get().taskAttemptId()}"
    with files.open_output_stream(own) as file:
        file.write(pickle.dumps({k: (v.dtype.str, len(v), _pack(v)) if isinstance(v, np.ndarray) else v for k, v in arrays.items()}))
    files.move(own, f"{folder}/{name}")


def _load(store: str, name: str) -> dict:
    files, folder = fs.FileSystem.from_uri(store)
    with files.open_input_stream(f"{folder}/{name}") as file:
        found = pickle.loads(file.read())
    return {k: _unpack(v[2], v[1], v[0])[0] if isinstance(v, tuple) else v for k, v in found.items()}


def _messages(block: str, hashes: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[dict]:
    """What a block asks: its sorted hashes and their counts, cut by the tasks that answer."""
    task = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.searchsorted(task, np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        some = slice(cuts[part], cuts[part + 1])
        keys = _pack(hashes[some])
        yield {"block": block, "part": part, "size": len(hashes[some]),
               "body": pickle.dumps((keys, _pack(*(c[some].astype("<u4") for c in columns))))}


def _asked(group: pa.Table, columns: int) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """All messages to one task, in an order that a repeated task finds again."""
    rows = sorted(group.to_pylist(), key=lambda x: x["block"])
    bodies = [(*pickle.loads(x["body"]), x["size"]) for x in rows]
    return (rows, np.concatenate([_unpack(k, n, "<u8")[0] for k, _, n in bodies]),
            np.concatenate([_unpack(c, n, "<u4", columns) for _, c, n in bodies], axis=1))


def _answers(rows: list[dict], columns: list[np.ndarray], totals: list[float]) -> pa.Table:
    ends = np.cumsum([x["size"] for x in rows])
    made = [{"block": x["block"], "part": x["part"], "size": x["size"], "body": _pack(*(c[b - x["size"]:b].astype("<u4") for c in columns))}
            for x, b in zip(rows, ends.tolist(), strict=True)]
    return pa.Table.from_pylist([*made, {"part": rows[0]["part"], "totals": totals}], EMPTY)


def _answered(group: pa.Table, columns: int) -> np.ndarray:
    rows = sorted(group.select(["part", "size", "body"]).to_pylist(), key=lambda x: x["part"])
    return np.concatenate([_unpack(x["body"], x["size"], "<u4", columns) for x in rows], axis=1).astype(np.int64)


def _open_blocks(rows: Iterator[pa.RecordBatch], store: str, parts: int) -> Iterator[pa.RecordBatch]:
    """Store documents in blocks and ask how often their pairs of words occur."""
    group, size, count = [], 0, 0
    task, kind = TaskContext.get().partitionId(), None

    def close() -> pa.RecordBatch:
        name = f"{task:06d}-{count:06d}"
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        end = numbers[b""]
        tokens, ends = [], []
        for _, text, _ in group:
            tokens += map(numbers.__getitem__, text.lower().split())
            tokens.append(end)
            ends.append(len(tokens))
        hashes = scramble(np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers)))
        tokens, ends = np.array(tokens, "<u4"), np.array(ends)
        learns = np.array([x for *_, x in group])
        _save(store, name, tokens=tokens, ends=ends, hashes=hashes, learns=learns, ids=pa.array([x for x, *_ in group], kind))
        keys, _, places = _pairs(tokens, hashes)
        counts = np.bincount(places, np.repeat(learns, np.diff(ends, prepend=0)))
        return pa.RecordBatch.from_pylist(list(_messages(name, keys, parts, counts)), EMPTY)

    for batch in rows:
        kind = batch.column(0).type
        texts = batch.column(1).cast(pa.large_binary()).to_pylist()
        for own, text, learns in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True):
            group.append((own, text or b"", learns))
            size += len(text or b"")
            if size >= BLOCK_BYTES:
                yield close()
                group, size, count = [], 0, count + 1
    if group:
        yield close()


def _pairs(tokens: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbours in order of their keys, where each first stands, and the pair
    that ends at each token.  A text begins after the end of another, the first after the last."""
    keys = scramble(np.roll(scramble(hashes)[tokens], 1) + hashes[tokens])
    return np.unique(keys, return_index=True, return_inverse=True)


def _count_pairs(group: pa.Table) -> pa.Table:
    """Add up pairs; the first block that holds a pair is told to report it."""
    rows, keys, (counts,) = _asked(group, 1)
    _, first, places = np.unique(keys, return_index=True, return_inverse=True)
    totals = np.bincount(places, counts)
    reports = np.zeros(len(keys))
    reports[first] = 1
    return _answers(rows, [totals[places], reports], [float((totals == n).sum()) for n in (1, 2)])


def _seat_blocks(store: str, parts: int, sweep: int, totals: Totals, parties: bool):
    """Seat the customers of all context restaurants and report tables and counts by word."""
    def seat(key: tuple, group: pa.Table) -> pa.Table:
        name = key[0].as_py()
        block = _load(store, name)
        tokens, hashes = block["tokens"], block["hashes"]
        keys, first, _ = _pairs(tokens, hashes)
        context, word = np.roll(tokens, 1)[first], tokens[first]
        if sweep:
            counts, reports = (_load(store, f"{name}-pairs")[x].astype(np.int64) for x in ("counts", "reports"))
            words = _answered(group, 4)[:, np.argsort(np.argsort(hashes))]
            _save(store, f"{name}-words-{sweep - 1}", **{str(i): x.astype("<u4") for i, x in enumerate(words)})
            tables = words[1][context]
            chance = totals.parent(words[2], words[3])[word]
            tables = draw_tables(keys + np.uint64(sweep), counts, (STRENGTH + totals.pair_discount * np.maximum(tables - 1, 0)) * chance,
                                 totals.pair_discount * chance, totals.pair_discount, parties)
            _save(store, f"{name}-seats-{sweep}", tables=tables.astype("<u4"))
        else:
            counts, reports = _answered(group, 2)
            _save(store, f"{name}-pairs", counts=counts.astype("<u4"), reports=reports.astype(np.uint8))
            tables = np.minimum(counts, 1)  # to begin with, each word has one table in a restaurant
        learns = np.repeat(block["learns"], np.diff(block["ends"], prepend=0))
        told = [np.bincount(tokens, learns, len(hashes)), *(np.bincount(x, tables * reports, len(hashes)) for x in (context, word))]
        order = np.argsort(hashes)
        return pa.Table.from_pylist(list(_messages(name, hashes[order], parts, *(x[order] for x in told))), EMPTY)

    return seat


def _seat_parent(sweep: int, totals: Totals, parties: bool):
    """Add up words, their restaurants' tables and their customers in the parent, and seat these."""
    def seat(group: pa.Table) -> pa.Table:
        rows, keys, told = _asked(group, 3)
        words, places = np.unique(keys, return_inverse=True)
        counts, tables, customers = (np.bincount(places, x).astype(np.int64) for x in told)
        chance = np.full(len(words), 1 / (totals.words + 1) if totals.words else 1.0)
        own = draw_tables(words + np.uint64(sweep), customers, (STRENGTH + totals.discount * totals.tables) * chance,
                          totals.discount * chance, totals.discount, parties)
        sums = [(counts > 0).sum(), counts.sum(), customers.sum(), own.sum(), (customers == 1).sum(), (customers == 2).sum()]
        return _answers(rows, [x[places] for x in (counts, tables, customers, own)], [float(x) for x in sums])

    return seat


def _score_blocks(store: str, history: list[Totals], names: list[str]):
    """Mean probability of every pair over the sweeps, added up by document."""
    def score(key: tuple, group: pa.Table) -> pa.Table:
        name = key[0].as_py()
        block, pairs = _load(store, name), _load(store, f"{name}-pairs")
        tokens = block["tokens"]
        _, first, places = _pairs(tokens, block["hashes"])
        context, word = np.roll(tokens, 1)[first], tokens[first]
        back = np.argsort(np.argsort(block["hashes"]))
        last = _answered(group, 4)[:, back]
        mean = np.zeros(len(first))
        for sweep in range(1, len(history)):
            totals = history[sweep]
            words = last if totals is history[-1] else [x.astype(np.int64) for x in _load(store, f"{name}-words-{sweep}").values()]
            tables = _load(store, f"{name}-seats-{sweep}")["tables"]
            discount = totals.pair_discount
            new = (STRENGTH + discount * words[1][context]) * totals.parent(words[2], words[3])[word]
            mean += (pairs["counts"] - discount * tables + new) / (STRENGTH + words[0][context])
        logs = np.log10(mean / max(1, len(history) - 1))[places]
        counts, total = last[0][tokens], history[-1]
        base = np.log10((counts + 1) / (total.tokens + total.words + 1))
        ends = block["ends"]
        starts = ends - np.diff(ends, prepend=0)
        sums = [np.diff(ends, prepend=0), np.add.reduceat((counts > 0).astype(np.int64), starts),
                np.full(len(ends), int(total.tokens)), np.add.reduceat(base, starts), np.add.reduceat(logs, starts)]
        return pa.Table.from_arrays([block["ids"], *map(pa.array, sums)], names)

    return score
