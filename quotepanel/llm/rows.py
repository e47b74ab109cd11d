"""Choosing rows of a document table: bounded samples, folds and removals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Key sets up to this many rows (some tens of MB) are broadcast; larger ones join by shuffle.
BROADCAST_ROWS = 1_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text (null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def first_of_class(rows: DataFrame, per_class: int) -> DataFrame:
    """The first ``per_class`` rows of each ``_label`` by ``_order``, with their ``_rank`` from 1.

    Rows are ranked in many parts of a class first, so no task sorts a whole class.
    """
    part = Window.partitionBy("_label", F.pmod(F.xxhash64("_order"), F.lit(64))).orderBy("_order")
    whole = Window.partitionBy("_label").orderBy("_order")
    first = rows.withColumn("_rank", F.row_number().over(part)).where(F.col("_rank") <= per_class)
    return first.withColumn("_rank", F.row_number().over(whole)).where(F.col("_rank") <= per_class)


def sample_by_class(rows: DataFrame, label: str, text: str, per_class: int) -> list[tuple]:
    """At most ``per_class`` distinct texts of each ``label`` value, as (label, text) pairs.

    The choice is by a hash of the text, so it is the same for any layout of
    the table and independent of ids.  Only labels and hashes are ranked;
    texts are then read for the chosen hashes alone.  Rows with a null label
    or text are passed over.
    """
    keyed = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(label).alias("_label"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    chosen = first_of_class(keyed.select("_label", "_hash", F.col("_hash").alias("_order")).distinct(),
                            per_class).select("_label", "_hash")
    picked = (keyed.join(F.broadcast(chosen), ["_label", "_hash"])
              .groupBy("_label", "_hash").agg(F.min("_text").alias("_text"))
              .orderBy("_label", "_hash").collect())
    return [(r["_label"], r["_text"]) for r in picked]


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    doc_id: str = "doc_id", text: str = "text") -> tuple[list[tuple], dict]:
    """At most ``per_class`` documents of each 0/1 ``label``, as (label, text), and the size of each class.

    ``labels`` has ids and labels; other labels are passed over, and of several
    for one id the largest counts.  The choice by a hash of the id needs the
    labels alone, and only the chosen documents' texts leave the scan of
    ``docs``; of rows that share an id the smallest text is taken.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("_label"))
    sizes = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    ordered = known.withColumn("_order", F.struct(F.xxhash64("_id").alias("hash"), "_id"))
    chosen = first_of_class(ordered, per_class).select("_id", "_label", "_rank")
    picked = (docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
              .join(F.broadcast(chosen), "_id").groupBy("_label", "_rank").agg(F.min("_text").alias("_text"))
              .orderBy("_label", "_rank").collect())
    return [(r["_label"], r["_text"]) for r in picked], sizes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, a stored table, marked for broadcast if it has at most ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def text_digest(text: Column) -> Column:
    """SHA-256 of ``text``, null counting as empty; with the id it tells rows apart that share an id."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def remove_matching(rows: DataFrame, dropped: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """``rows`` without those whose ``keys`` equal a row of ``dropped`` (null equals null).

    ``keys`` are expressions over ``rows``, in the order of the columns of
    ``dropped``, which must be a stored table since it is counted first.
    """
    names = [f"_drop{i}" for i in range(len(keys))]
    dropped = broadcast_if_small(dropped.toDF(*names))
    match = None
    for key, name in zip(keys, names, strict=True):
        same = key.eqNullSafe(dropped[name])
        match = same if match is None else match & same
    return rows.join(dropped, match, "left_anti")
