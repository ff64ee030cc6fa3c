"""Prepare a corpus for training: each stage reads what the one before it kept.

``STAGES`` lists (name, function); a function takes ``(spark, docs, folder)`` and returns a
DataFrame with the columns of ``docs``, except for the last, which returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import byte_bpe, exact_dedup, language, mixing, simhash
from slotwise.llm.frames import written
from slotwise.llm.queries import vocabulary
from slotwise.sources.tables import read_table


#: Probability that a document's language must have.  Clean texts that mix languages or are very short can
#: stay well below one half; less than this is hardly better than a guess among a few languages.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str, languages: list[str] | None = None,
                   least: float = LEAST_SCORE) -> DataFrame:
    """Keep documents of which the network says with a probability of at least ``least`` that they are in one of
    ``languages`` (default: any that it knows).

    Null texts and texts without a letter go.  The network learns from the labelled documents among
    ``docs``; without any, a letter is enough.  Ids play no part but to choose which documents teach."""
    network = language.train(docs)
    if network is None:
        return docs.filter(language.has_letter(docs["text"]))
    known = docs.withColumn("_known", language.language_of(network, docs["text"]))
    return known.filter((F.col("_known.score") >= least) & F.col("_known.lang_pred").isin(languages or network.languages)).drop("_known")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id, null ids being smallest.

    Rows that are equal in every column count as copies, too; null texts equal empty ones."""
    return exact_dedup.equal_text_groups(docs, carry=docs.columns).filter("kept").select("document.*")


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Ids may repeat or be null, so a document is known by its id and its text, which the stage
    before left only once.  Null ids come last."""
    key = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("id"),
                   F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("digest"))
    groups = simhash.near_duplicate_groups(docs.select(key.alias("key"), "text"), id_col="key")
    dropped = groups.filter("key <> component_id").select("key")
    return docs.join(dropped, key == dropped["key"], "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares.

    Every row is mixed on its own, whether or not its id is null or repeated.  Null is a source like
    any other; a source without words has no share."""
    return mixing.mix_sources(docs, carry=docs.columns).select("document", F.explode("times")).select("document.*")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, row by row: (``doc_id``, ``ids``, ``offsets``); null and empty texts have no tokens."""
    return byte_bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near-duplicates", distinct_content),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
