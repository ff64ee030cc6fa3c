import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.llm import language, licenses, nearest, pitman_yor
from slotwise.llm.seating import draw_tables


def sentences(words: str, n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(words.split(), k=draw.randint(3, 120))) for _ in range(n)]


def test_language_of_held_out_texts(spark, docs, no_docs):
    made = {"en": "the and of with this that from have which their would", "de": "der die und nicht mit eine für über auch werden können",
            "fr": "le les des une dans est pour que avec être où déjà"}
    rows = [(i, text, lang) for lang, words in made.items() for i, text in enumerate(sentences(words, 120, len(words)))]
    table = spark.createDataFrame([(k, *r[1:], r[0] % 4 == 2) for k, r in enumerate(rows)], "doc_id long, text string, lang string, held boolean")
    network = language.train(table.filter("not held"))
    found = language.identify(table, network).join(table, "doc_id").filter("held").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language.identify(docs, network).collect()}
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0) for i in (2, 3, 4, 20, 21))
    assert odd[15].lang_pred in made
    assert language.train(no_docs) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_lookup_by_pairs_gives_the_same_responses():
    network = language.fit([b"the cat", b"der Hund"] * 8, ["en", "de"] * 8, epochs=1)
    windows = np.random.default_rng(1).integers(0, 256, (40, language.WINDOW)).astype(np.uint8)
    network.offsets += 5  # so that no response is cut off at zero
    assert np.allclose(network.quick_responses(windows), network.responses(windows)[0], atol=1e-5)


def test_licences_are_found_in_place(spark, docs, no_docs):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 100)
    texts = {1: "Some words here.\nReleased under the MIT License.\nMore words follow.", 2: "Nothing to see under the License of kings.",
             3: "Intro. licensed under CC BY-NC 4.0. The end", 4: "first\n\n" + mit.replace(": ", ":\n") + "\n\nlast", 5: mit.upper()}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.matches for r in licenses.scan_licenses(table).collect()}
    assert {i: [m.license for m in x][:1] for i, x in found.items()} == {1: ["MIT"], 2: [], 3: ["CC-BY-NC-4.0"], 4: ["MIT"], 5: ["MIT"]}
    assert (found[1][0].first_word, found[1][0].words, found[1][0].similarity) == (3, 5, 1)
    assert licenses.scan_licenses(docs).filter("size(matches) > 0").count() == 0
    assert licenses.scan_licenses(no_docs).count() == 0


def test_statements_that_run_over_lines():
    text = "Some words come first. This work is licensed under a Creative Commons\nAttribution 4.0 International License. Others\nfollow it here."
    found = licenses.Scanner(licenses.TEMPLATES, [], licenses.SIMILARITY).scan(text.encode())
    assert (found[0]["license"], found[0]["similarity"], found[0]["first_word"]) == ("CC-BY-4.0", 1, 4)


@pytest.mark.parametrize(("text", "expected"), [
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
     "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0"),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published "
     "by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    ("Licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("Licensed under the GNU General Public License, version 4.", None),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("Some words come first. This work is licensed under a Creative Commons\nAttribution 4.0 International License. Others\nfollow it here.", "CC-BY-4.0")])
def test_versions_variants_and_wrapped_statements(text, expected):
    found = licenses.Scanner(licenses.TEMPLATES, licenses.full_texts(), licenses.SIMILARITY).scan(text.encode())
    assert [x["license"] for x in found] == ([expected] if expected else [])


def test_whole_licences_are_told_apart():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.full_texts(), licenses.SIMILARITY)
    for name, text in licenses.full_texts():
        found = scanner.scan(f"Some words come first.\n\n{text}\n\nOthers follow.".encode())
        assert name in {x["license"] for x in found if x["words"] > 0.9 * len(text.split())}, name
        assert found[0]["license"] == name


@pytest.mark.parametrize("share", [nearest.QUERIES_PER_TASK, 7])
def test_nearest_neighbours_recall(spark, monkeypatch, share):
    monkeypatch.setattr(nearest, "QUERIES_PER_TASK", share)
    monkeypatch.setattr(nearest, "INDEX_BYTES", 8 * 32 * 1000)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 32))
    points = np.concatenate([draw.normal(size=(1500, 32)), centres[draw.integers(0, 20, 1500)] + 0.1 * draw.normal(size=(1500, 32))])
    points[100:400] = points[0]  # one vector very often
    odd = [(3000, None), (3001, [0.0] * 32), (3002, [math.nan] + [1.0] * 31), (3003, [None] + [1.0] * 31), (3004, [1.0] * 5), (3050, [math.inf] * 32)]
    table = spark.createDataFrame([*enumerate(points.tolist()), *odd], "vec_id long, embedding array<double>")
    rows = nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    found = {q: [r.vec_id for r in sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])] for q in {r.query_id for r in rows}}
    assert set(found) == set(range(0, 3000, 50))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q, ids in found.items():
        scores = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != q][:5]
        assert len(ids) == 5 and q not in ids
        hits += len({*best} & {*ids})
        if q == 0:
            assert ids == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 5 * len(found)
    few = nearest.nearest_neighbours(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest.nearest_neighbours(table.filter("vec_id = 3000"), F.lit(True)).count() == 0


def test_codes_within_a_radius_are_all_found():
    draw = np.random.default_rng(5)
    points = draw.normal(size=(500, 64))
    index = nearest.CodeIndex(np.arange(500), points, nearest.learn_rotation(points / np.linalg.norm(points, axis=1, keepdims=True)), 5)
    away = np.bitwise_count(index.codes ^ index.codes[0]).sum(axis=1)
    for radius in (0, 3, 20, 27, 30, 64):
        assert index.within(index.codes[0], radius).tolist() == np.flatnonzero(away <= radius).tolist()


@pytest.mark.parametrize(("n", "customers", "weight", "close"), [(20000, 30, 0.7, 0.08), (2000, 1000, 0.7, 0.7), (2000, 1000, 50.0, 1.5)])
def test_tables_follow_the_restaurant_process(n, customers, weight, close):
    """Compare the number of tables with seating customers one at a time."""
    growth, discount = 0.2, 0.5
    keys = np.random.default_rng(1).integers(0, 1 << 63, n).astype(np.uint64)
    drawn = draw_tables(keys, np.full(n, customers), np.full(n, weight), np.full(n, growth), discount)
    draw = random.Random(2)
    tables = []
    for _ in range(n):
        t = 1
        for seated in range(1, customers):
            new, old = weight + growth * t, seated - discount * t
            t += draw.random() < new / (new + old)
        tables.append(t)
    assert drawn.mean() == pytest.approx(np.mean(tables), abs=close)
    assert drawn.std() == pytest.approx(np.std(tables), abs=close)
    singly = draw_tables(keys, np.full(n, customers), np.full(n, weight), np.full(n, growth), discount, parties=False)
    assert singly.mean() == pytest.approx(np.mean(tables), abs=close)
    assert (drawn[::7] == draw_tables(keys[::7], np.full(len(keys[::7]), customers), np.full(n, weight)[::7], np.full(n, growth)[::7], discount)).all()


def test_language_model_beats_word_counts(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 3000)
    draw = random.Random(4)
    follow = {w: draw.sample("a b c d e f g h i j k l".split(), 2) for w in "a b c d e f g h i j k l".split()}
    texts = []
    for _ in range(300):
        words = [draw.choice("abcdef")]
        while len(words) < 40:
            words.append(draw.choice(follow[words[-1]]))
        texts.append(" ".join(words))
    table = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, ""), (1002, "NEW unseen"), (1003, "A B")], "doc_id long, text string")
    learns = F.col("doc_id") % 3 != 0
    rows = {r.doc_id: r for r in pitman_yor.score_texts(table.repartition(3).cache(), learns).collect()}
    known = [t for i, t in [*enumerate(texts), (1000, ""), (1001, ""), (1003, "a b"), (1002, "new unseen")] if i % 3]
    tokens = [w for t in known for w in [*t.split(), None]]
    size = len(tokens) + len(set(tokens)) + 1
    assert len(rows) == 304
    for i, text in [*enumerate(texts), (1001, ""), (1003, "a b")]:
        words = [*text.split(), None]
        assert rows[i].base_score == pytest.approx(sum(math.log10((tokens.count(w) + 1) / size) for w in words))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), len(words), len(tokens))
    held = [r for i, r in rows.items() if i % 3 == 0 and i < 1000]
    per_word = sum(r.score for r in held) / sum(r.n_tokens for r in held)
    assert -0.45 < per_word < -0.3  # two equally likely successors: log10(1/2), and a little for the ends
    assert rows[1000].score == rows[1001].score


@pytest.mark.parametrize("parties", [True, False])
def test_probabilities_add_up(spark, parties):
    """After every word, the probabilities of all words, an unseen one and the end add up to 1.

    Texts only show products over whole ways from end to end.  These fix the matrix of
    probabilities up to a change of scale, which keeps its eigenvalues; rows that add up to 1 have 1 as the largest."""
    words = [f"w{i}" for i in range(8)]
    learn = [(i, " ".join(random.Random(i).choices(words, range(1, 9), k=40))) for i in range(40)]
    names = [*words, "unseen"]
    ask = ["", *names, *(f"{a} {b}" for a in names for b in names)]
    table = spark.createDataFrame([*learn, *((100 + i, text) for i, text in enumerate(ask))], "doc_id long, text string").coalesce(1)
    rows = pitman_yor.score_texts(table, F.col("doc_id") < 100, parties=parties).collect()
    chance = {ask[r.doc_id - 100]: 10 ** r.score for r in rows if r.doc_id >= 100}
    matrix = [[chance[""], *(chance[b] for b in names)], *([1, *(chance[f"{a} {b}"] / chance[a] for b in names)] for a in names)]
    assert max(abs(np.linalg.eigvals(matrix))) == pytest.approx(1, abs=1e-9)


def test_language_model_without_documents(no_docs, docs):
    assert pitman_yor.score_texts(no_docs, F.lit(True)).count() == 0
    assert {r.score for r in pitman_yor.score_texts(docs, F.lit(False)).collect()} == {0.0}
