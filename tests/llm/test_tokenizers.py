import base64
import json
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from slotwise.llm import byte_bpe, token_counts, token_files
from slotwise.llm.merging import merge_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def reference():
    with open(file("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_library_and_decodes_to_the_text(docs, reference):
    ranks = file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(docs, ranks)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = byte_bpe.decode(encoded, ranks).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row.doc_id]
        assert row.ids == reference.encode_ordinary(text), repr(text[:50])
        assert bytes(row.decoded) == text.encode()
        lengths = [len(reference.decode_single_token_bytes(i)) for i in row.ids]
        assert row.offsets == [0, *np.cumsum(lengths).tolist()][:len(lengths)]


def test_every_character_is_split_as_by_the_library(reference):
    """Each character between letters, digits, signs and spaces, in batches of many texts."""
    codec = byte_bpe.Codec(file("byte_bpe_50k.tiktoken"))
    characters = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000, 7)]]
    texts = ["".join(f"a{c}b 1{c}2 .{c}! {c} " for c in characters[i:i + 500]) for i in range(0, len(characters), 500)]
    ids, counts = codec.encode(texts)
    ends = np.cumsum(counts)
    wrong = [i for i, text in enumerate(texts) if ids[ends[i] - counts[i]:ends[i]].tolist() != reference.encode_ordinary(text)]
    assert not wrong


def test_token_counts_equal_library(docs):
    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = token_counts.count_tokens(docs, file("byte_bpe_50k.json")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row.doc_id]
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text[:50])


def test_merging_takes_the_lowest_rank_first():
    ranks = {("a", "b"): 1, ("b", "c"): 0, ("a", "bc"): 2, ("a", "a"): 3}
    symbols = list("abcaaa")
    assert merge_pairs(symbols, ranks.get) == 3
    assert [s for s in symbols if s] == ["abc", "aa", "a"]


def test_token_files_hold_all_documents_in_order(spark, docs, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs.repartition(3), path, file("word_bpe_49k.json"), 2)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    start = 0
    expected = sorted(docs.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == [r.doc_id for r in expected]
    for row, doc in zip(rows, expected, strict=True):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr((doc.text or "")[:50])
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_tables_and_null_ids(spark, no_docs, scratch):
    assert byte_bpe.decode(byte_bpe.encode(no_docs, file("byte_bpe_50k.tiktoken")), file("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(no_docs, file("byte_bpe_50k.json")).count() == 0
    token_files.write_token_files(no_docs, f"{scratch}/none", file("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    some = spark.createDataFrame([(None, "b"), (1, None)], "doc_id long, text string")
    token_files.write_token_files(some, f"{scratch}/nulls", file("word_bpe_49k.json"), 2)
    rows = token_files.read_token_files(spark, f"{scratch}/nulls").orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (1, 2)]
    assert zlib.crc32(rows[1].ids) == zlib.crc32(np.array([2], "<u4").tobytes())


def test_byte_letters_are_those_of_the_vocabulary():
    with open(file("byte_bpe_50k.json"), encoding="utf-8") as lines:
        vocabulary = json.load(lines)["model"]["vocab"]
    assert set(token_counts.byte_letters().values()) == {x for x in vocabulary if len(x) == 1}
