"""Near-duplicates by SimHash fingerprints, found with covering locality-sensitive hashing.

Each bit position of a fingerprint gets a non-zero vector of ``distance + 1`` bits.  Table v,
for every non-zero vector v, compares the positions whose vector has an odd product with v.
At most ``distance`` differing positions never span the whole space, so some v is orthogonal
to all of them, and the pair agrees on everything that table v compares: no pair within the
distance is missed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.llm.frames import map_texts, written

BITS = 64
#: Seed of the shingle hash, the default of Spark's own xxhash64.
SEED = 42


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, ``fingerprint`` long) of every row.

    A shingle is ``shingle`` successive words joined by one space, A-Z in lower case; a
    shorter text is one shingle of all its words.  A bit is set when more than half of the
    shingle hashes, repeats included, have it.  Texts without words, and null, give 0.
    """
    def of(words: list[bytes]) -> int:
        if not words:
            return 0
        if len(words) > shingle:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
        else:
            shingles = [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones = np.zeros(BITS, np.int64)
        for part in range(0, len(hashes), 4096):
            octets = hashes[part:part + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])

    return map_texts(docs, id_col, text_col, "fingerprint long",
                     lambda texts: [pa.array([of(x.lower().split()) for x in texts], pa.int64())])


def covering_masks(distance: int) -> list[int]:
    """2^(distance+1) - 1 masks; any two fingerprints within the distance agree under one."""
    vectors = [i % (2 ** (distance + 1) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
            for v in range(1, 2 ** (distance + 1))]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) of every row; the component is the smallest id
    reachable over fingerprints that differ in at most ``distance`` bits.

    Rows with the same fingerprint are linked, so texts without words form one group.  A null
    id never names a component unless all ids of the component are null.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min(id_col).alias("low"))
    members = connected_components(_links(groups.select("fingerprint"), distance))
    groups = groups.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    names = groups.groupBy("component").agg(F.min("low").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect distinct fingerprints exactly as all pairs within the
    distance would.

    A pair within the distance shares an entry of some table and differs only in bits that the
    table leaves out.  So every fingerprint whose entry is shared names the values that differ
    from it in up to half the distance of those bits; two fingerprints of an entry name a common
    value exactly when they lie within the distance (an odd distance first reaches one bit
    further from one side).  As few fingerprints can name a value, a common entry forms no large
    group, and linking a value's members to the smallest needs no pairs.
    """
    masks = covering_masks(distance)
    entries = prints.select("fingerprint", F.posexplode(F.array(*(_masked(m) for m in masks))).alias("table", "entry"))
    shared = entries.groupBy("table", "entry").agg(F.count("*").alias("n")).filter("n > 1")
    paired = entries.join(shared, ["table", "entry"], "left_semi")
    near, far = (paired.select("fingerprint", "table", F.explode(_around(masks, r)).alias("value"))
                 for r in (distance // 2, distance - distance // 2))
    if distance % 2 == 0:
        low = near.groupBy("table", "value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).filter("n > 1")
        return near.join(low, ["table", "value"]).select(F.col("fingerprint").alias("a"), "b")
    return near.join(far.withColumnRenamed("fingerprint", "b"), ["table", "value"]).select(F.col("fingerprint").alias("a"), "b")


def _masked(mask: int) -> Column:
    return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _around(masks: list[int], radius: int) -> Column:
    """Every value that differs from the fingerprint in at most ``radius`` of the bits that its table leaves out."""
    changes = []
    for mask in masks:
        values = {0}
        for _ in range(radius):
            values |= {x ^ (1 << i) for x in values for i in range(BITS) if not mask >> i & 1}
        changes.append(F.lit(np.array(sorted(values), np.uint64).astype(np.int64).tolist()))
    return F.transform(F.get(F.array(*changes), F.col("table")), lambda x: F.col("fingerprint").bitwiseXOR(x))
