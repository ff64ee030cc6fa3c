"""Removal of lines that many documents share, such as menus, notices and signatures.

Few lines repeat, so shuffling all of them to find those that do would be wasteful.  Two Bloom
filters tell them apart beforehand: one of hashes seen once, and one of hashes that were in the
first already.  Only lines in the second are shuffled, as text, to be counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.frames import TOGETHER, slices, written

#: Bits of a filter for each hash, in segments of so many bits.
BITS_PER_HASH = 8
SEGMENT = 1 << 20
#: Bits of the whole filter of repeated hashes, which every task reads.  More repeated lines than
#: fit in it make it less selective, never wrong.
MOST = 1 << 28


def line_keys(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(document, line number, key) of every line whose key has at least ``least`` characters.  The
    key is the line without ASCII white space around it, A-Z in lower case."""
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    lengths = lines.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), least).to_numpy(zero_copy_only=False))
    document = np.repeat(np.arange(len(lengths)), lengths)[long]
    return document, long - (np.cumsum(lengths) - lengths)[document], keys.take(pa.array(long))


def hashes_of(keys: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys.to_pylist()), np.uint64, len(keys))


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes % np.uint64(segments)).astype(np.int64)


def bits_of(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash in a segment of ``size`` bits, a power of two."""
    return tuple(((hashes >> np.uint64(shift)) % np.uint64(size)).astype(np.int64) for shift in (20, 42))


def add_to_filters(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    """Note hashes in ``once``, and in ``twice`` if they were in ``once`` or are repeated here."""
    distinct, counts = np.unique(hashes, return_counts=True)
    a, b = bits_of(distinct, len(once))
    repeated = distinct[(once[a] & once[b]) | (counts > 1)]
    once[a] = once[b] = True
    for bits in bits_of(repeated, len(twice)):
        twice[bits] = True


def _repeated_hashes(texts: DataFrame, least: int) -> np.ndarray:
    """The filter of repeated hashes as a matrix of segments, eight bits to a number."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, pc.binary_length(whole.column(0)), TOGETHER)):
            document, _, keys = line_keys(batch.column(0), least)
            # Once per document; and twice tells as much as more often, so a common line stays small.
            found = np.unique(np.rec.fromarrays([hashes_of(keys), document]))["f0"]
            found = found[np.append([True, True], found[2:] != found[:-2])[:len(found)]]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    stored = written(texts.mapInArrow(hashes, "hash long"), "line-hashes")
    segments = max(1, -(-stored.count() * BITS_PER_HASH // SEGMENT))
    size = min(SEGMENT, 1 << (MOST // segments).bit_length() - 1)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            own = batch.column(1).to_numpy().view(np.uint64)
            order = np.argsort(at := batch.column(0).to_numpy(), kind="stable")
            numbers, starts = np.unique(at[order], return_index=True)
            for number, part in zip(numbers.tolist(), np.split(own[order], starts[1:]), strict=True):
                if number not in pairs:
                    pairs[number] = np.zeros(SEGMENT, bool), np.zeros(size, bool)
                add_to_filters(*pairs[number], part)
        for number, (_, twice) in pairs.items():
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.packbits(twice).tobytes()])], ["segment", "bits"])

    # The remainder of the hash as an unsigned number.
    half = F.shiftrightunsigned("hash", 1)
    segment = (half % segments * 2 + F.col("hash").bitwiseAND(F.lit(1))) % segments
    found = np.zeros((segments, size // 8), np.uint8)
    for row in (stored.select(segment.alias("segment"), "hash").repartition("segment")
                .mapInArrow(filters, "segment long, bits binary").toLocalIterator()):
        found[row.segment] = np.frombuffer(row.bits, np.uint8)
    return found


def drop_repeated_lines(docs: DataFrame, least: int = 20, documents: int = 3, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """(id, ``text``, ``n_lines``, ``n_dropped``) of every row: its text without the lines that at
    least ``documents`` rows share, except in the row with the largest id among them.

    Lines are equal if they are without the ASCII white space around them and with A-Z in lower
    case; those of fewer than ``least`` characters then always stay.  Lines end at ``\\n`` only, and
    null and empty texts have one empty line.  ``n_lines`` counts the lines before, ``n_dropped``
    those left out.  Rows that repeat the largest id all keep the line.  Null ids are smaller than
    any other.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    # What a row loses depends on its id and text alone, so these can stand for it.
    table = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("of"), F.col(text_col).alias("text"))
    common = _repeated_hashes(table.select("text"), least)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in (part for whole in batches for part in slices(whole, pc.binary_length(whole.column(2)), TOGETHER)):
            document, line, keys = line_keys(batch.column(2), least)
            hashes = hashes_of(keys)
            at = segment_of(hashes, len(known))
            seen = np.ones(len(hashes), bool)
            for bit in bits_of(hashes, known.shape[1] * 8):
                seen &= known[at, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0
            found = pa.table({"document": document[seen], "key": keys.filter(pa.array(seen)), "line": line[seen].astype(np.int32)})
            found = found.group_by(["document", "key"]).aggregate([("line", "list")]).combine_chunks()
            for part in found.to_batches():
                rows = part.column("document")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), part.column("key").cast(pa.string()), part.column("line_list")],
                    ["id", "of", "key", "lines"])

    suspected = written(table.mapInArrow(suspects, f"id {id_type}, of long, key string, lines array<int>"), "suspected-lines")
    repeated = written(suspected.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                       .filter(F.col("n") >= documents).select("key", "keeper"), "repeated-lines")
    dropped = written(suspected.join(repeated, "key").filter(~F.col("id").eqNullSafe(F.col("keeper")))
                      .groupBy("id", "of").agg(F.flatten(F.collect_set("lines")).alias("lines"))
                      .select(F.col("id").alias("loser"), F.col("of").alias("losing"), "lines"), "dropped-lines")

    @F.arrow_udf("string")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        kept = []
        for text, gone in zip(texts.to_pylist(), lines.to_pylist(), strict=True):
            if gone is not None:
                gone = set(gone)
                text = "\n".join([x for i, x in enumerate(text.split("\n")) if i not in gone])
            kept.append(text)
        return pa.array(kept, pa.string())

    text, loses = F.coalesce("text", F.lit("")), F.col("lines").isNotNull()
    return (table.join(dropped, F.col("id").eqNullSafe(F.col("loser")) & (F.col("of") == F.col("losing")), "left")
            .select(F.col("id").alias(id_col),
                    F.when(loses, without(F.when(loses, text), "lines")).otherwise(text).alias("text"),
                    (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                    F.when(loses, F.size("lines")).otherwise(0).cast("long").alias("n_dropped")))
