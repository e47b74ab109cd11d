"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is all that the
stage before kept, and returns what it keeps with the same columns; the last
returns the packed pieces.  :func:`run` writes every stage's result to the
shared work folder and reads it back as the next one's input, so a restart or
a lost executor never reaches further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.decontamination import drop_contaminated
from quotepanel.llm.exact_dedup import drop_exact_duplicates
from quotepanel.llm.language_id import fit_dictionaries, language_column
from quotepanel.llm.packing import pack_documents
from quotepanel.llm.simhash_dedup import drop_near_duplicates
from quotepanel.session import stored
from quotepanel.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no learned language fits better than the others.

    Where no document has a language to learn from, all stay.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs
    found = language_column(F.col("text"), dictionaries)
    return docs.where(found["accepted"])


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text, keep the one with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all remaining documents with their place in fixed-length sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_one_exact_copy),
    ("near_copies", keep_one_near_copy),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_pipeline/{name}")
    return docs
