"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.session import new_work_dir

#: ASCII white space: everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that an operator handles at once.
TOGETHER = 2_000_000


class Memo[K, V](dict[K, V]):
    """Results of ``make`` by argument.  Beyond ``size`` entries, those not asked for since it was
    last full are forgotten, so a worker's memory stays bounded."""

    def __init__(self, make: Callable[[K], V], size: int = 1_000_000):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: K) -> V:
        made = self.older.get(key)
        if made is None:
            made = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = made
        return made


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` as a Parquet table in the shared work folder.

    Later steps read the files, so a lost executor never forces the earlier steps to
    run again and values that depend on task order stay as they were first written."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose sizes add up to about ``most``: a bound on memory that holds for
    long documents, too."""
    group = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // most
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]):
        yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              function: Callable[[list[bytes]], list[pa.Array]]) -> DataFrame:
    """One row per document: its id, then the columns that ``function`` makes of a batch
    of texts (UTF-8 bytes, null as empty)."""
    fields = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           *T._parse_datatype_string(schema).fields])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in rows for part in slices(whole, pc.binary_length(whole.column(1)), TOGETHER)):
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            made = function([x or b"" for x in texts])
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], fields.names)

    return docs.select(id_col, text_col).mapInArrow(batches, fields)


def hash_remainder(id_column: Column, divisor: int) -> Column:
    """CRC-32 of the id's text modulo ``divisor``: a fixed split of documents by id."""
    return F.crc32(id_column.cast("string")) % divisor
