from collections import defaultdict

import numpy as np
import pytest

from slotwise.llm import repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line: str) -> str:
    return line.strip(SPACE).translate(LOWER)


def by_hand(rows, least=20, documents=3):
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(i)
    low = float("-inf")
    keeper = {k: max(ids, key=lambda i: low if i is None else i) for k, ids in holders.items()
              if len(k) >= least and len(ids) >= documents}
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), i) == i]
        result.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


def found(frame):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in frame.collect()), key=repr)


#: Invented lines; the last ones differ from others by case, white space or a letter outside ASCII.
LINES = ["Subscribe to our weekly newsletter today", "short line", "exactly twenty chars", "nineteen characters", "",
         "  Subscribe to our weekly NEWSLETTER today\r", "\tÉlève number one of the whole school", "élève number one of the whole school",
         "日本語の長い行は二十文字以上でなければなりません", " a line with a no-break space ", "a line with a no-break space", "x" * 3000]


@pytest.mark.parametrize("common_bits", [1 << 28, 64])
def test_dropped_lines_equal_those_counted_by_hand(spark, docs, monkeypatch, common_bits):
    monkeypatch.setattr(repeated_lines, "MOST", common_bits)  # too small a filter costs time only
    random = np.random.default_rng(3)
    rows = [(i, "\n".join([*random.choice(LINES, random.integers(0, 6)), f"a line that only document {i} has"])) for i in range(200)]
    rows += [(7, rows[7][1]), (199, rows[3][1]), (None, rows[8][1]), (None, rows[9][1]), (300, None), (301, ""), (302, "\n\n"),
             (303, "\n".join([LINES[0]] * 2000)), (304, LINES[0])]
    rows += [(400 + i, r.text) for i, r in enumerate(docs.select("text").collect())]
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, key string, lines int")
    assert found(repeated_lines.drop_repeated_lines(table.repartition(7))) == by_hand(rows)


def test_limits_are_parameters(spark):
    rows = [(1, "one\ntwo"), (2, "ONE"), (3, "three")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(repeated_lines.drop_repeated_lines(table, least=1, documents=2)) == by_hand(rows, 1, 2)


def test_lines_held_only_by_rows_without_id_stay(spark):
    rows = [(None, "the very same line in all of them")] * 4
    assert found(repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))) == by_hand(rows)


def test_no_documents(no_docs):
    assert repeated_lines.drop_repeated_lines(no_docs).count() == 0


def test_filters_hold_every_repeated_hash():
    random = np.random.default_rng(5)
    hashes = random.integers(0, 1 << 63, 3000).astype(np.uint64)
    once, twice = np.zeros(1 << 16, bool), np.zeros(1 << 14, bool)
    for part in (hashes[:2000], hashes[1500:], np.repeat(hashes[:10], 2)):
        repeated_lines.add_to_filters(once, twice, part)
    seen = [np.logical_and(*(twice[bit] for bit in repeated_lines.bits_of(part, len(twice)))) for part in (hashes[1500:2000], hashes[:10], hashes[2000:])]
    assert seen[0].all() and seen[1].all() and seen[2].mean() < 0.1
