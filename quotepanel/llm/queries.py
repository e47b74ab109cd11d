"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.decontamination import benchmark_overlaps
from quotepanel.llm.exact_dedup import exact_duplicates
from quotepanel.llm.html_paths import extract_main_text
from quotepanel.llm.language_id import fit_dictionaries, identify_languages
from quotepanel.llm.licences import fit_licence_model, licence_notices
from quotepanel.llm.packing import pack_documents
from quotepanel.llm.piece_tokens import decoded, encoded
from quotepanel.llm.quality_cnn import fit_quality, quality_column
from quotepanel.llm.rows import fold
from quotepanel.llm.simhash_dedup import near_duplicates
from quotepanel.llm.toxicity import fit_toxicity, toxicity_column
from quotepanel.sources.tables import read_table

#: Folds by document id; one of them is held out from learning.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
#: Scores from which a document is predicted to have the label.
TOXIC_FROM, GOOD_FROM = 0.3, 0.5


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    dictionaries = fit_dictionaries(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "language.*")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and how much agrees."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(fold(F.col("doc_id"), TOXICITY_FOLDS) != TOXICITY_HELD_OUT))
    scored = docs.select("doc_id", toxicity_column(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), TOXICITY_FOLDS) == TOXICITY_HELD_OUT).alias("held_out"), "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    net = fit_quality(docs, labels.where(fold(F.col("doc_id"), QUALITY_FOLDS) != QUALITY_HELD_OUT))
    scored = docs.select("doc_id", quality_column(F.col("text"), net).alias("score"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with the family each names."""
    docs = read_table(spark, data_dir, "documents")
    return licence_notices(docs, fit_licence_model(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def piece_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document in SentencePiece ids, with digests of the ids and of the text decoded from them."""
    tokens = read_table(spark, data_dir, "documents").select("doc_id", encoded(F.col("text")).alias("ids"))
    return tokens.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded(F.col("ids")), 256).alias("decoded_sha256"))
