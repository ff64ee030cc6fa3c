"""Digests that the queries return, against the public tokenizer libraries and hashlib."""

import base64
import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from slotwise.llm import queries
from tests.llm.test_tokenizers import PATTERN


@pytest.fixture
def folder(docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    return scratch


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_round_trip_digests(spark, docs, folder):
    with open(queries.vocabulary("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc in docs.collect():
        ids = library.encode_ordinary(doc.text or "")
        expected.append((doc.doc_id, len(ids), sha256(" ".join(map(str, ids)).encode()), sha256((doc.text or "").encode())))
    assert sorted(map(tuple, queries.bpe_round_trip(spark, folder).collect())) == sorted(expected)


def test_digests_of_equal_texts(spark, docs, folder):
    """Only A-Z are lower-cased, so other letters keep texts apart."""
    expected = sorted((doc.doc_id, sha256((doc.text or "").encode().lower())) for doc in docs.collect())
    rows = queries.equal_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.text_sha256) for r in rows) == expected
    sizes = {digest: sum(x == digest for _, x in expected) for _, digest in expected}
    assert all(r.group_size == sizes[r.text_sha256] for r in rows)


def test_token_file_checksums(spark, docs, folder):
    library = Tokenizer.from_file(queries.vocabulary("word_bpe_49k.json"))
    expected, start = [], 0
    for doc in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, queries.END_ID]
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    rows = queries.token_file_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, rows)) == expected
