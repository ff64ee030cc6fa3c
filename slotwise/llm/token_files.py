"""Token files: flat unsigned integers with 64-bit document offsets, for memory-mapped reading.

A token folder holds, for each part, ``.tokens`` (the identifiers of its documents one after
another), ``.ends`` (for each document, the identifiers of the part up to its end) and
``.docs`` (document ids), and a table ``parts`` that says where each part begins in the whole.
All numbers are little-endian; parts and documents are in ascending order of document id.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slotwise.llm.frames import Memo

#: Stands for a null document id.
NO_ID = np.iinfo(np.int64).min


class Encoder:
    """Encodes texts with a vocabulary that drops white space: what lies between it is encoded
    once and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = array("H" if self.dtype.itemsize == 2 else "I").typecode
        self.new: dict[bytes, bytes] = {}
        self.known = Memo(lambda chunk: self.new.get(chunk) or self.encode_chunks([chunk])[0])

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        made = self.tokenizer.encode_batch_fast([x.decode() for x in chunks], add_special_tokens=False)
        return [array(self.code, x.ids).tobytes() for x in made]

    def encode(self, text: bytes) -> bytes:
        chunks = text.split()
        unknown = [x for x in set(chunks) if x not in self.known and x not in self.known.older]
        self.new.update(zip(unknown, self.encode_chunks(unknown), strict=True))
        codes = b"".join(map(self.known.__getitem__, chunks))
        self.new.clear()
        return codes


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, followed by ``end_id``, into the new token folder ``path``.

    ``path`` must lie in storage that all machines share, and ids must be integers.  Null texts
    are empty, a null id comes first, and rows that repeat an id all stay, in order of their
    texts.  Identifiers take 16 bits where the vocabulary allows it.  A part's files carry the
    number of the attempt that wrote them and only those of successful attempts are listed, so
    a repeated task does no harm.
    """
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder)

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, codes = TaskContext.get(), encoder(vocabulary)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        out, at = fs.FileSystem.from_uri(path)
        end = np.array([end_id], codes.dtype).tobytes()
        ends, ids, tokens = [], [], 0
        with out.open_output_stream(f"{at}/{name}.tokens") as file:
            for batch in rows:
                for text in batch.column(1).cast(pa.large_binary()).to_pylist():
                    made = codes.encode(text or b"") + end
                    file.write(made)
                    tokens += len(made) // codes.dtype.itemsize
                    ends.append(tokens)
                ids += batch.column(0).fill_null(NO_ID).to_pylist()
        for kind, numbers in (("ends", ends), ("docs", ids)):
            with out.open_output_stream(f"{at}/{name}.{kind}") as file:
                file.write(np.array(numbers, "<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "name": name, "documents": len(ids),
                                           "tokens": tokens, "width": codes.dtype.itemsize}])

    ordered = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    # One row per part comes back; its place in the whole is the sum of all parts before it.
    parts = sorted(ordered.mapInArrow(write, "part long, name string, documents long, tokens long, width long").collect())
    bases = accumulate((p.tokens for p in parts), initial=0)
    table = [(*p, base) for p, base in zip(parts, bases, strict=False)]
    (docs.sparkSession.createDataFrame(table, "part long, name string, documents long, tokens long, width long, base long")
     .write.parquet(_inside(path, "parts")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids``) of every document of a token folder.

    ``start`` counts the identifiers of all documents before it, and ``ids`` holds its own as
    little-endian unsigned 32-bit integers.  Local files are memory-mapped.
    """
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for part in (x for batch in rows for x in batch.to_pylist() if x["documents"]):
            tokens, ends, ids = (_numbers(store, f"{folder}/{part['name']}.{kind}", dtype) for kind, dtype in
                                 (("tokens", f"<u{part['width']}"), ("ends", "<i8"), ("docs", "<i8")))
            starts = np.append(0, ends[:-1])
            for a in range(0, len(ids), 1000):
                some = slice(a, a + 1000)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[some], mask=ids[some] == NO_ID), pa.array(starts[some] + part["base"]),
                    pa.array(ends[some] - starts[some]),
                    pa.array([tokens[i:j].astype("<u4").tobytes() for i, j in zip(starts[some], ends[some], strict=True)],
                             pa.binary())], schema.names)

    schema = T._parse_datatype_string("doc_id long, start long, n_tokens long, ids binary")
    parts = spark.read.parquet(_inside(path, "parts"))
    return parts.repartitionByRange(max(1, parts.count()), "part").mapInArrow(read, schema)


def _inside(path: str, name: str) -> str:
    return path.rstrip('/') + '/' + name


def _numbers(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)
