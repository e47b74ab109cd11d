"""Exact deduplication with an extendible-hash index on shared files.

Texts are indexed by a 64-bit hash.  A directory over hash prefixes doubles
until no bucket holds more than its capacity, unless one prefix alone does.
Index entries, one for each distinct text of a batch of rows, go to shared
Parquet files.  Every bucket, a range of hash keys, has one owner task, which
reads its entries in key order, chains different texts of equal hash and
compares bytes.  A text repeated without end costs its owner one entry for
each batch that holds it, never one for each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quotepanel.llm.rows import ascii_lower, broadcast_if_small, remove_matching
from quotepanel.session import stored

#: Hash bits of the finest prefix; the directory never has more than 2**PREFIX_BITS entries.
PREFIX_BITS = 16
#: Bytes of text that a bucket holds before it is split.
BUCKET_BYTES = 8 << 20


def grow_directory(loads: np.ndarray, capacity: float) -> np.ndarray:
    """The directory of an extendible-hash index: a bucket number for each hash prefix.

    ``loads`` has the load of every finest prefix, a power of two of them.
    The directory starts with one entry and doubles whenever a bucket over
    ``capacity`` is told apart by all its bits already; a bucket of one
    finest prefix stays as it is.  Buckets are numbered in key order.
    """
    upto = np.concatenate([[0.0], np.cumsum(loads, dtype=float)])
    finest = int(loads.size).bit_length() - 1
    depth, settled, open_buckets = 0, [], [(0, 0)]  # a bucket: its first finest prefix, its own depth
    while open_buckets:
        split = []
        for first, own in open_buckets:
            width = 1 << (finest - own)
            if own == finest or upto[first + width] - upto[first] <= capacity:
                settled.append((first, own))
            else:
                depth = max(depth, own + 1)
                split += [(first, own + 1), (first + width // 2, own + 1)]
        open_buckets = split
    directory = np.empty(1 << depth, dtype=np.int32)
    for number, (first, own) in enumerate(sorted(settled)):
        start = first >> (finest - depth)
        directory[start:start + (1 << (depth - own))] = number
    return directory


def _entries(directory: np.ndarray):
    """Map rows (id, text, hash) to index entries, one for each distinct text of a batch."""
    shift = np.uint64(64 - (int(directory.size).bit_length() - 1))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            coded = batch.column("text").dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            by_text = np.argsort(codes, kind="stable")
            starts = np.flatnonzero(np.diff(codes[by_text], prepend=-1))
            ids = pa.ListArray.from_arrays(pa.array(np.append(starts, codes.size), pa.int32()),
                                           batch.column("id").take(pa.array(by_text)))
            hashes = batch.column("hash").to_numpy(zero_copy_only=False)[by_text[starts]]
            prefix = hashes.view(np.uint64) >> shift if directory.size > 1 else np.zeros(starts.size, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(directory[prefix.astype(np.int64)]), pa.array(hashes),
                 pa.array(number + np.arange(starts.size)), coded.dictionary, ids],
                names=["bucket", "hash", "entry", "text", "ids"])
            number += starts.size

    return entries


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the different texts of each hash in entries that arrive in hash order."""
    key, chain = None, []
    for batch in batches:
        hashes, texts = batch.column("hash").to_numpy(zero_copy_only=False), batch.column("text")
        links = np.zeros(hashes.size, dtype=np.int32)
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if hashes.size else []
        for start, end in zip(starts, np.append(starts[1:], hashes.size), strict=True):
            if end - start == 1 and end < hashes.size and hashes[start] != key:
                continue  # alone with its hash
            if hashes[start] != key:
                key, chain = hashes[start], []
            for at in range(start, end):
                text = texts[at].as_py()
                if text not in chain:
                    chain.append(text)
                links[at] = chain.index(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("hash"), pa.array(links), batch.column("entry"), batch.column("text_sha256"),
             batch.column("ids")], names=["hash", "link", "entry", "text_sha256", "ids"])


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the row with the largest id stays (a null id is
    smallest; of rows that repeat the id too, exactly one).  Columns: the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the compared
    text.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(doc_id).alias("id"), ascii_lower(F.col(text)).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    prefix = F.shiftrightunsigned("hash", 64 - PREFIX_BITS)
    loads = np.zeros(1 << PREFIX_BITS)
    for found in rows.groupBy(prefix.alias("prefix")).agg(F.sum(F.octet_length("text") + 64).alias("load")).collect():
        loads[found["prefix"]] = found["load"]
    directory = grow_directory(loads, bucket_bytes)

    id_type = rows.schema["id"].dataType
    entry_type = (StructType().add("bucket", "integer").add("hash", "long").add("entry", "long")
                  .add("text", "string").add("ids", ArrayType(id_type)))
    index = stored(rows.mapInArrow(_entries(directory), entry_type)
                   .withColumn("text_sha256", F.sha2("text", 256)), "exact_dedup/index")
    linked_type = (StructType().add("hash", "long").add("link", "integer").add("entry", "long")
                   .add("text_sha256", "string").add("ids", ArrayType(id_type)))
    linked = stored(index.repartition("bucket").sortWithinPartitions("hash").mapInArrow(_chain, linked_type),
                    "exact_dedup/linked")

    top = F.struct(F.array_max("ids").alias("id"), F.col("entry"))
    groups = linked.groupBy("hash", "link").agg(F.max(top).alias("top"), F.sum(F.size("ids")).alias("group_size"))
    first_top = F.coalesce(F.array_position("ids", F.col("top.id")) - 1, F.lit(0))
    return (linked.join(groups, ["hash", "link"])
            .select("text_sha256", "group_size", F.col("top.id").alias("keep_id"),
                    (F.col("entry") == F.col("top.entry")).alias("holds_top"), first_top.alias("first_top"),
                    F.posexplode("ids").alias("at", "id"))
            .select(F.col("id").alias(doc_id), "keep_id", "group_size",
                    (F.col("holds_top") & (F.col("at") == F.col("first_top"))).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one :func:`exact_duplicates` keeps."""
    found = exact_duplicates(docs, doc_id, text)
    verdicts = stored(found.groupBy(doc_id, "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
                      .where(~F.col("kept") | (F.col("n") > 1)), "exact_dedup/verdicts")
    keys = [docs[doc_id], F.sha2(ascii_lower(docs[text]), 256)]
    unique = remove_matching(docs, verdicts.select(doc_id, "text_sha256"), keys)
    # Of a kept row that is repeated with its id, one copy comes back.
    again = broadcast_if_small(
        verdicts.where("kept").select(F.col(doc_id).alias("_id"), F.col("text_sha256").alias("_sha")))
    repeated = docs.join(again, keys[0].eqNullSafe(again["_id"]) & (keys[1] == again["_sha"]))
    return unique.unionByName(repeated.dropDuplicates(["_id", "_sha"]).select(*docs.columns))
