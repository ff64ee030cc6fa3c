import os
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from slotwise.llm import queries


def test_stages_filter_and_the_last_encodes(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, before, "")
        assert docs.columns == before.columns or name == "tokens", name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        ids = [r.doc_id for r in docs.collect()]
        if name == "language":
            assert not {2, 3, 4, 20, 21} & {*ids}
        if name in ("exact duplicates", "near-duplicates"):
            assert len({*ids}) == len(ids)
            assert 0 not in ids and 1 in ids
    assert all(r.ids for r in docs.collect())


def test_documents_without_language_labels_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "").collect()
    assert {r.doc_id for r in kept} == {r.doc_id for r in docs.collect()} - {2, 3, 4, 20, 21}


def test_the_predicted_language_decides(spark):
    """Made-up languages of one word each; labels of the documents asked about are missing."""
    words = {"aa": "lorem", "bb": "züöä", "cc": "kikuk"}
    rows = [(i * 3 + k, " ".join([word] * (5 + i)), name) for i in range(60) for k, (name, word) in enumerate(words.items())]
    asked = [(1000, "lorem lorem lorem lorem lorem", None), (1001, "züöä züöä züöä züöä züöä züöä", None), (1002, "123", None), (None, None, "aa")]
    table = spark.createDataFrame([*rows, *asked], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, table, "", languages=["bb"]).collect()}
    assert kept == {i for i, _, name in rows if name == "bb"} | {1001}
    everything = {r.doc_id for r in corpus_pipeline.known_language(spark, table, "").collect()}
    assert everything == {i for i, _, _ in rows} | {1000, 1001}
    assert corpus_pipeline.known_language(spark, table, "", least=1.1).count() == 0


def test_mixing_takes_rows_one_by_one(spark):
    """Rows without ids, of which one source may repeat its documents and the other can't send them all."""
    rows = [(None, f"word{i} " * 3, source) for source, n in (("a", 300), ("b", 20)) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mixed_sources(spark, table, "").collect()
    counts = Counter((r.text, r.source) for r in mixed)
    assert {n for (_, source), n in counts.items() if source == "b"} == {3}
    assert {n for (_, source), n in counts.items() if source == "a"} == {1}
    assert abs(len(mixed) - len(rows)) <= 1


def test_one_of_each_group_of_near_duplicates_stays_whatever_the_ids(spark):
    rows = [(1, "one two three four"), (7, "one  two three four"), (7, "a text that has no copy"), (9, "nine ten eleven"),
            (9, "nine  ten eleven"), (None, "no id here"), (None, "no  id here"), (None, "five six seven"), (3, "five  six seven")]
    kept = corpus_pipeline.distinct_content(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in kept) == [
        (0, "no id here"), (1, "one two three four"), (3, "five six seven"), (7, "a text that has no copy"), (9, "nine ten eleven")]


def test_stages_take_empty_tables(spark, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0


@pytest.mark.parametrize("query", [
    queries.license_statements, queries.language_model_scores, queries.bpe_round_trip, queries.equal_documents, queries.document_languages,
    queries.document_token_counts, queries.token_file_index, queries.source_mix, queries.near_duplicate_documents])
def test_queries_return_each_document_of_irregular_tables_once(spark, odd, query):
    rows = query(spark, odd).select("doc_id").collect()
    expected = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id").collect()
    assert sorted(rows) == sorted(expected)
