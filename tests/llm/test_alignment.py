import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotwise.llm import alignment, token_counts


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokens():
    """Function from a text to both libraries' tokens, as (id, bytes)."""
    a = Tokenizer.from_file(file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    letters = {letter: byte for byte, letter in token_counts.byte_letters().items()}

    def piece(name: str) -> bytes:
        return bytes([int(name[3:5], 16)]) if name.startswith("<0x") and len(name) == 6 else name.replace("▁", " ").encode()

    def both(text: str | None):
        if not text:
            return [], []
        own = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        other = [(i, piece(b.id_to_piece(i))) for i in b.encode(text)]
        same = b"".join(x for _, x in own) == b"".join(x for _, x in other) == (" " + text).encode()
        return (own, other) if same else ([], [])
    return both


def spans(tokens):
    at = 0
    for i, letters in tokens:
        yield i, at, at + len(letters)
        at += len(letters)


def by_hand(a, b):
    """Groups as text, and links, by comparing the spans of all tokens nearby."""
    a, b = list(spans(a)), list(spans(b))
    cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
    groups, links, i, j = [], Counter(), 0, 0
    for cut in cuts:
        own = [t for t in a[i:i + cut] if t[2] <= cut]
        other = [t for t in b[j:j + cut] if t[2] <= cut]
        i, j = i + len(own), j + len(other)
        groups.append(",".join(str(t[0]) for t in own) + "|" + ",".join(str(t[0]) for t in other))
        links.update((x[0], y[0]) for x in own for y in other if x[1] < y[2] and y[1] < x[2])
    return ";".join(groups), links


def test_alignments_equal_comparison_of_all_spans(spark, docs, tokens):
    more = ["<s> </s> <unk> [INST]", "a▁b", "é  combining  é", "ﬁne ½", " \n \n", "tab\tand\r\nlines\n\n  indented", "x y  ", "🇫🇷" * 9]
    table = docs.union(spark.createDataFrame([(100 + i, x, None, None, 0, "") for i, x in enumerate(more)], docs.schema))
    expected = {r.doc_id: tuple(map(list, tokens(r.text))) for r in table.collect()}
    assert sum(1 for a, _ in expected.values() if a) > 20
    aligned = alignment.align(table, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"))
    rows = aligned.collect()
    assert len(rows) == table.count()
    holders = Counter()
    for row in rows:
        a, b = expected[row.doc_id]
        groups, links = by_hand(a, b)
        assert row.groups == groups, row.doc_id
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), groups.count("|"), sum(links.values()))
        assert {(x.a, x.b): x.times for x in row.links} == links
        holders.update(links.keys())
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    supported = alignment.link_support(aligned).collect()
    assert len(supported) == len(rows)
    for row in supported:
        _, links = by_hand(*expected[row.doc_id])
        assert row.count_sum == sum(holders[x] * n for x, n in links.items())
        assert row.n_best == sum(n for x, n in links.items() if holders[x] == best[x[0]])


def test_long_groups_end_at_their_last_token():
    a, b = np.append(np.arange(2, 2000, 2), 2001), np.append(np.arange(3, 2000, 2), 2001)
    last_a, last_b = alignment.group_ends(a, b)
    assert set(last_a.tolist()) == set(last_b.tolist()) == {len(b) - 1}


def test_no_documents(no_docs):
    aligned = alignment.align(no_docs, file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"))
    assert alignment.link_support(aligned).count() == 0
