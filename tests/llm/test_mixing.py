import pytest

from slotwise.llm import mixing


def targets(sizes: dict, most: int = 3) -> dict:
    """The excess over each limit is handed on by weight until no source exceeds its own."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, open_, found = float(sum(sizes.values())), set(names), {}
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s] + 1e-9}
        if not full:
            return found | share
        found |= {s: float(most * sizes[s]) for s in full}
        left -= sum(found[s] for s in full)
        open_ -= full
    return found


def table(spark, sizes: dict):
    rows = [(i, " ".join(["w"] * n), source) for i, (source, n) in enumerate((s, n) for s, all_ in sizes.items() for n in all_)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("sizes", [
    {"a": [5] * 900, "b": [3] * 40, "c": [10] * 10, None: [7] * 20, "Z": [1] * 5, "é": [2] * 300},
    {"only": [4] * 50},
    {"big": [10] * 500, "tiny": [1], "none": [0, 0]},
])
def test_sources_reach_their_targets(spark, monkeypatch, sizes):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 50)
    docs = table(spark, sizes)
    rows = mixing.mix_sources(docs).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    expected = targets({s: sum(x) for s, x in sizes.items()})
    for source, own in sizes.items():
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {sum(own)}
        assert mine[0].target == pytest.approx(expected[source])
        assert abs(sum(r.taken for r in mine) - expected[source]) <= max(own) / 2 + 1e-6
    assert all(r.taken == r.copies * r.size <= 3 * r.size for r in rows)
    # All copies in order of their times serve every source in proportion, up to half a document.
    queue = sorted(((time, r.source, r.size) for r in rows for time in r.times), key=lambda x: x[0])
    sent = dict.fromkeys(sizes, 0)
    for time, source, size in queue:
        assert abs(sent[source] + size / 2 - time * expected[source]) < 1e-6
        sent[source] += size
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_odd_documents(docs, no_docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert {r["size"] for r in rows if r.doc_id in (2, 3, 4)} == {0}
    assert mixing.mix_sources(no_docs).count() == 0


def test_running_total_continues_over_buckets(spark):
    rows = spark.range(1000).selectExpr("id", "id % 2 as key", "id div 100 as bucket")
    found = mixing.running_total(rows, ["key"], ["id"], "id", "total").collect()
    assert all(r.total == sum(range(r.key, r.id + 1, 2)) for r in found)
