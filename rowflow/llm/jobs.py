"""The operators applied to the tables of a folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowflow.llm import (
    compression_quality,
    jaccard_join,
    language_id,
    mixing,
    neighbour_graph,
    packing,
    quality_rules,
    source_divergence,
    substring_dedup,
    suffix_array_dedup,
    token_files,
    whitening,
)
from rowflow.llm.sampling import held_out
from rowflow.llm.storage import in_small_batches
from rowflow.session import fresh_dir
from rowflow.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_small_batches(read_table(spark, tables_dir, "documents"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = _documents(spark, tables_dir)
    model = language_id.train_language_model(docs.filter(~held_out()))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus."""
    return mixing.mix_sources(_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def compression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from the quality labels of documents that are not held out."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).filter(~held_out())
    model = compression_quality.train_compression_model(docs, labels)
    return compression_quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return quality_rules.clean_lines(_documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 ids."""
    return packing.pack_documents(_documents(spark, tables_dir))


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from bit-packed files."""
    docs = _documents(spark, tables_dir)
    return token_files.read_token_files(token_files.write_token_files(docs, fresh_dir(spark, "token-files")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, similarity of three quarters or more."""
    return jaccard_join.jaccard_components(_documents(spark, tables_dir))


def without_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document holds."""
    kept = substring_dedup.remove_earlier_passages(_documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    kept = suffix_array_dedup.remove_repeated_strings(_documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbour_graph.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 main axes of all of them."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.audit_sources(_documents(spark, tables_dir))
