"""The corpus operators applied to a table folder: each takes ``(spark, folder)``.

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import (
    alignment,
    byte_bpe,
    centroids,
    exact_dedup,
    language,
    licenses,
    mixing,
    nearest,
    pitman_yor,
    repeated_lines,
    simhash,
    token_counts,
    token_files,
)
from slotwise.llm.frames import hash_remainder
from slotwise.session import new_work_dir
from slotwise.sources.tables import read_table

#: Tokens beyond which a document exceeds the training context.
TOKEN_LIMIT = 512
#: Ends each document in token files.
END_ID = 2


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements found in each document; ``license`` is the most similar one."""
    best = F.try_element_at("matches", F.lit(1))
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", best["license"].alias("license"), best["similarity"].alias("similarity"), "matches")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of the corpus."""
    held_out = hash_remainder(F.col("doc_id"), 7) == 2
    docs = read_table(spark, folder, "documents")
    return pitman_yor.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks).drop("offsets")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and which document of the group stays."""
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.sha2(lower, 256).alias("text_sha256"))
    return exact_dedup.equal_text_groups(docs, carry=["doc_id", "text_sha256"]).select(
        "document.doc_id", "keep_id", "group_size", "kept", "document.text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, predicted by a network that saw three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = hash_remainder(F.col("doc_id"), 4) == 2
    return language.identify(docs, language.train(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and whether they exceed the training context."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files; where each one lies in them, and a checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 40 clusters, and how tight these are."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others share them, and a digest of what stays."""
    return repeated_lines.drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document, and how common the links are."""
    aligned = alignment.align(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.link_support(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
