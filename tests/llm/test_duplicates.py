from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from slotwise.llm import exact_dedup, simhash
from slotwise.llm.components import connected_components


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_equal_texts_form_groups(spark, docs):
    shared = "s" * 70
    more = [(100 + i, text, None, None, 0, "") for i, text in enumerate(
        [shared, shared.upper(), shared + "x", shared * 30, shared * 30, shared * 30 + "y", "É" + shared, "é" + shared])]
    table = docs.union(spark.createDataFrame(more, docs.schema))
    groups = defaultdict(list)
    for row in table.collect():
        groups[lower(row.text)].append(row.doc_id)
    rows = exact_dedup.equal_text_groups(table, carry=["doc_id", "text", "row", "digit"]).collect()
    assert len(rows) == table.count()
    for row in rows:
        group = groups[lower(row.document.text)]
        assert (row.keep_id, row.group_size) == (max(group), len(group))
    assert sorted(r.document.doc_id for r in rows if r.kept) == sorted(max(g) for g in groups.values())


@pytest.mark.parametrize("length", [64, 1024, 16384])
def test_a_text_differs_from_longer_ones_that_begin_with_it(spark, length):
    short = "s" * length
    rows = exact_dedup.equal_text_groups(spark.createDataFrame(
        [(1, short), (2, short + "x"), (3, short + "y"), (4, short.upper() + "X")], "doc_id long, text string")).collect()
    assert {r.document.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        1: (1, 1, True), 2: (4, 2, False), 3: (3, 1, True), 4: (4, 2, True)}


def test_equal_texts_without_rows_or_ids(spark, no_docs):
    assert exact_dedup.equal_text_groups(no_docs).count() == 0
    rows = exact_dedup.equal_text_groups(spark.createDataFrame([(None, "a"), (None, "A"), (3, "a")], "doc_id long, text string")).collect()
    assert [(r.keep_id, r.group_size) for r in rows] == [(3, 3)] * 3
    assert [r.document.doc_id for r in rows if r.kept] == [3]


def fingerprint(text: str | None, n: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_near_duplicates_equal_all_pairs(spark, docs, distance):
    base = [f"w{i}" for i in range(300)]  # invented words, changed one at a time below
    texts = [" ".join(["new" if i == 7 * k else w for i, w in enumerate(base)]) for k in range(40)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(500 + i, x) for i, x in enumerate(texts)], "doc_id long, text string"))
    prints = {r.doc_id: fingerprint(r.text) for r in table.collect()}
    low = {i: i for i in prints}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= distance]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    rows = simhash.near_duplicate_groups(table, distance=distance).collect()
    assert len(rows) == table.count()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == low


def test_every_close_pair_agrees_under_a_mask():
    for distance in (1, 2):
        masks = simhash.covering_masks(distance)
        assert all(any(not mask & sum(1 << b for b in bits) for mask in masks) for bits in combinations(range(64), distance))


def test_no_documents(no_docs):
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    edges = spark.createDataFrame([*chain[::-1], *star, (5, 5), (5, 4)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(201), 0), **dict.fromkeys(range(1000, 1300), 1000)}
