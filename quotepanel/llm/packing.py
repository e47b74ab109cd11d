"""Packing tokenised documents into training sequences by multiway differencing.

Full-length pieces of a document fill sequences alone.  What is left of many
documents is gathered into blocks, and each block is split over its windows by
the Karmarkar-Karp method: the two most uneven partial partitions are merged so
that their imbalances cancel, until one partition with near-equal windows is
left.  If a window exceeds the capacity, the block gets one more window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotepanel.llm.tokens import vocabulary_path, word_tokens

CAPACITY = 1024
END_OF_DOCUMENT = 0
#: Windows that a block of document remainders is dealt over.
WINDOWS = 64
#: Remainders are cut into pieces of at most this many tokens, so that windows even out.
PIECE = 256
#: The last sequence's worth of tokens in a block is cut this small, to fill what the rest leaves uneven.
GRIT = 8


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal the items with these ``sizes`` over ``windows`` groups of near-equal sum.

    Every item starts as a partition with all but one group empty.  Merging
    pairs the fullest groups of one partition with the emptiest of the other.
    """
    # A group is a number: 0 empty, up to len(sizes) one item, beyond that a merger of two.
    merged: list[tuple[int, int]] = []
    empty = np.zeros(windows, dtype=np.int64)
    heap = []
    for item, size in enumerate(sizes):
        sums, groups = empty.copy(), empty.copy()
        sums[-1], groups[-1] = size, item + 1
        heap.append((-size, item, sums, groups))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, groups = heapq.heappop(heap)
        _, _, other_sums, other_groups = heap[0]
        sums = sums + other_sums[::-1]
        other_groups = other_groups[::-1]
        both = np.flatnonzero((groups > 0) & (other_groups > 0))
        joined = groups + other_groups
        if both.size:
            joined[both] = len(sizes) + len(merged) + 1 + np.arange(both.size)
            merged += zip(groups[both].tolist(), other_groups[both].tolist(), strict=True)
        by_sum = sums.argsort(kind="stable")
        sums = sums[by_sum]
        heapq.heapreplace(heap, (int(sums[0] - sums[-1]), order, sums, joined[by_sum]))
    result = []
    for group in heap[0][3].tolist() if heap else []:
        items, left = [], [group] if group else []
        while left:
            part = left.pop()
            if part > len(sizes):
                left += merged[part - len(sizes) - 1]
            else:
                items.append(part - 1)
        result.append(items)
    return result


def pack_block(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Near-equal groups of items, as few as keep every group within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = difference(sizes, windows)
        if all(sum(sizes[item] for item in group) <= capacity for group in groups):
            return [group for group in groups if group]
        windows += 1


class _Packer:
    """Turns a stream of documents into rows of pieces, holding one block at most."""

    def __init__(self, sequence: int, capacity: int):
        self.sequence, self.capacity = sequence, capacity
        # A little slack lets differencing end within the capacity at the first try.
        self.block_tokens = WINDOWS * (capacity - capacity // 200)
        self.held: list[tuple] = []
        self.held_tokens = 0
        self.rows: list[tuple] = []

    def add(self, row: tuple, ids: bytes) -> None:
        """``row``: what the output repeats for each piece; ``ids``: 4 bytes a token."""
        tokens, start = len(ids) // 4, 0
        while tokens - start >= self.capacity:
            self._sequence([(row, start, ids[4 * start:4 * (start + self.capacity)])])
            start += self.capacity
        while start < tokens:
            room = self.block_tokens - self.held_tokens
            size = min(PIECE if room > self.capacity else GRIT, self.capacity, tokens - start, room)
            self.held.append((row, start, ids[4 * start:4 * (start + size)]))
            self.held_tokens += size
            start += size
            if self.held_tokens == self.block_tokens:
                self.close()

    def close(self) -> None:
        """Pack what is held."""
        if self.held:
            for group in pack_block([len(ids) // 4 for _, _, ids in self.held], self.capacity):
                self._sequence([self.held[item] for item in group])
        self.held, self.held_tokens = [], 0

    def _sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for row, start, ids in pieces:
            self.rows.append((*row, start, len(ids) // 4, ids, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                   vocabulary: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``END_OF_DOCUMENT``; a null or
    empty text is that id alone.  Each id lies in one piece.  Columns: the
    document's id (null and repeated ids are carried along), ``start`` in the
    document, ``length``, ``token_ids`` (4 bytes an id, little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every
    task packs the documents it reads, so nothing is shuffled; sequences of a
    task's last block share its last tokens evenly.  ``vocabulary`` is the
    path of a rank file on every machine.
    """
    path = vocabulary or vocabulary_path()
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    packed = (StructType().add("id", rows.schema["id"].dataType).add("doc_tokens", "long").add("start", "long")
              .add("length", "long").add("token_ids", "binary").add("sequence_id", "long").add("offset", "long"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(path)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        packer = _Packer(TaskContext.get().partitionId() << 40, capacity)
        types = None

        def out() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True))
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=packed.names)

        for batch in batches:
            types = [batch.schema.field("id").type] + [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2
            for key, body in zip(batch.column("id"), batch.column("text"), strict=True):
                ids = words.of(body.as_py()) + end
                packer.add((key.as_py(), len(ids) // 4), ids)
                if len(packer.rows) >= 4096:
                    yield out()
        packer.close()
        if packer.rows:
            yield out()

    return rows.mapInArrow(pack, packed).select(
        F.col("id").alias(doc_id), "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")
