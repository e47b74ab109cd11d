"""Near-duplicate detection by SimHash with bit-sliced comparison.

Every document gets a 64-bit fingerprint in which each bit is the majority
over the hashes of its word shingles.  Two fingerprints that differ in at most
``radius`` bits must agree on enough groups of bits whole, so fingerprints are
compared only where they share such a key.  There, their bits are stored as
vertical planes: one machine word holds the same bit of 64 fingerprints, and
carry-save counters add up 64 distances at once.  A block is abandoned as soon
as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.components import connected_components
from quotepanel.llm.rows import broadcast_if_small, remove_matching, text_digest
from quotepanel.session import stored

SHINGLE_WORDS = 4
RADIUS = 4
BITS = 64
HASH_SEED = 42
#: Fingerprints compared with each other in one go; a larger key is dealt out in tiles of this size.
TILE = 4096
#: Small keys are compared together until a block has this many fingerprints.
BLOCK = 512
#: Planes added between two looks at which blocks are still within the radius.
PLANES_PER_LOOK = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: bits set in over half the XXH64 values of its word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    last = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts[:-last].tolist(), (starts[last:] - 1).tolist(), strict=True)],
                      dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    whole = len(bits) // 255 * 255  # sums of up to 255 bits fit a byte
    counts = bits[whole:].sum(0, dtype=np.int64)
    if whole:
        counts += bits[:whole].reshape(-1, 255, BITS).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(bits), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit, in which every word holds that bit of 64 fingerprints.

    Unused lanes of the last word repeat the last fingerprint.
    """
    lanes = np.concatenate([prints, np.repeat(prints[-1:], -prints.size % 64)])
    bits = np.unpackbits(lanes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def pairs_within(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) for which ``left[i]`` and ``right[j]`` differ in at most ``radius`` bits.

    ``radius`` is at most 6: distances are counted in three bits, and a
    sticky fourth notes any count beyond them.
    """
    if not 0 <= radius <= 6:
        raise ValueError("radius must be 0 to 6")
    planes = bit_planes(right)
    rows = np.repeat(np.arange(left.size), planes.shape[1])  # of live blocks: the left fingerprint
    words = np.tile(np.arange(planes.shape[1]), left.size)  # and 64 of the right ones
    ones, twos, fours, more = np.zeros((4, rows.size), dtype=np.uint64)
    near = None
    for start in range(0, BITS, PLANES_PER_LOOK):
        for bit in range(start, start + PLANES_PER_LOOK, 2):
            a, b = ((-((left >> np.uint64(k)) & np.uint64(1)))[rows] ^ planes[k][words] for k in (bit, bit + 1))
            half = ones ^ a  # carry-save: two planes and the ones give new ones and a carry
            carry = (ones & a) | (half & b)
            ones = half ^ b
            carry_twos = twos & carry
            twos ^= carry
            more |= fours & carry_twos
            fours ^= carry_twos
        near = ~more & ~_exceeds(ones, twos, fours, radius)
        live = np.flatnonzero(near)
        if live.size < rows.size:
            rows, words, near, ones, twos, fours, more = (
                x[live] for x in (rows, words, near, ones, twos, fours, more))
        if not live.size:
            break
    lanes = np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64)
    block, lane = np.nonzero(lanes)
    i, j = rows[block], words[block] * 64 + lane
    return i[j < right.size], j[j < right.size]


def _exceeds(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose three-bit count is greater than ``radius``."""
    greater, equal = np.zeros_like(ones), np.full_like(ones, ~np.uint64(0))
    for plane, place in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & place:
            equal = equal & plane
        else:
            greater = greater | (equal & plane)
            equal = equal & ~plane
    return greater


def key_masks(count: int, radius: int = RADIUS) -> list[int]:
    """Bit masks of which at least one hides no difference between fingerprints within ``radius``.

    The bits are cut into groups; ``radius`` differences leave all but that
    many groups whole, so every choice of the rest is a mask.  More
    fingerprints need longer keys, hence more groups, to keep keys small.
    """
    groups = radius + 1
    while groups < radius + 4 and count / 2 ** (BITS * (groups - radius) // groups) > TILE / 4:
        groups += 1
    edges = [BITS * g // groups for g in range(groups + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(parts, groups - radius)]


def _links(radius: int):
    """Compare each block of fingerprints and link every near pair's groups once."""

    def spanning(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        """Links from each position to the lowest one that near pairs connect it with."""
        root = np.arange(ids.size)
        while True:
            low = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, root[a], low)
            np.minimum.at(new, root[b], low)
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            new = new[new]
            if (new == root).all():
                break
            root = new
        linked = np.flatnonzero(root != np.arange(ids.size))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        prints = block["print"].to_numpy().view(np.uint64)
        found = []
        for start in range(0, prints.size, BLOCK):  # bounds the counters' memory
            i, j = pairs_within(prints[start:start + BLOCK], prints[start:], radius)
            found.append(np.stack([i, j])[:, i < j] + start)
        a, b = np.concatenate(found, axis=1)
        return spanning(block["id"].to_numpy(), a, b)

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[["mask", "key", "tile"]].to_numpy()
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1  # the last key may go on
            start = 0
            for end in ends:
                if end - start >= BLOCK:
                    yield compare(held[start:end])
                    start = end
            held = held[start:]
        if held is not None and len(held):
            yield compare(held)

    return links


def near_links(prints: DataFrame, count: int, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all of ``prints`` (``print``, ``id``) within ``radius``.

    ``prints`` has distinct fingerprints, ``count`` of them, each with an id.
    """
    masks = F.array(*[F.struct(F.lit(n).alias("mask"), F.lit(m - (1 << 64) if m >> 63 else m).alias("bits"))
                      for n, m in enumerate(key_masks(count, radius))])
    keyed = (prints.select("print", "id", F.explode(masks).alias("by"))
             .select("print", "id", "by.mask", F.col("print").bitwiseAND(F.col("by.bits")).alias("key")))
    sizes = keyed.groupBy("mask", "key").count().where("count > 1")
    keyed = keyed.join(sizes, ["mask", "key"])
    # A key of many fingerprints is dealt out as pairs of tiles, each pair to a task of its own.
    tiles = F.ceil(F.col("count") / TILE).cast("long")
    own = F.pmod(F.xxhash64("print"), tiles)
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1),
                        lambda other: F.least(own, other) * tiles + F.greatest(own, other))
    dealt = keyed.select("print", "id", "mask", "key", F.explode(pairs).alias("tile"))
    return (dealt.repartition("mask", "key", "tile").sortWithinPartitions("mask", "key", "tile")
            .mapInPandas(_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns the id, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id that can be reached over fingerprints
    ``radius`` or fewer bits apart, its own included.  Null, empty and
    wordless texts have fingerprint zero and are linked like any others.
    Rows with a null id take part; their component is null only where no id
    is reached.  Other columns of ``docs`` are not read.
    """
    rows = stored(docs.select(F.col(doc_id).alias("id"), fingerprint_column(F.col(text), shingle_words).alias("print")),
                  "simhash/fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("id")), "simhash/distinct")
    known = prints.where(F.col("id").isNotNull())
    # Fingerprints stand for themselves in the graph, so that a null id doesn't break a path.
    nodes = prints.select("print", F.col("print").alias("id"))
    reached = connected_components(near_links(nodes, prints.count(), radius))
    lowest = (reached.join(known.withColumnRenamed("print", "node"), "node")
              .groupBy("component").agg(F.min("id").alias("component_id")))
    linked = reached.join(lowest, "component", "left").select(F.col("node").alias("print"), "component_id")
    by_print = (prints.join(linked, "print", "left")
                .select("print", F.least("id", "component_id").alias("component_id")))
    return rows.join(by_print, "print").select(
        F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    A null id is largest, and the text's digest decides between equal ids, so
    each row is judged by its own text.  Only rows that repeat both id and
    text count as one document.
    """
    keys = [docs[doc_id], text_digest(docs[text])]
    rows = stored(docs.select(fingerprint_column(docs[text], shingle_words).alias("print"), F.struct(
        keys[0].isNull().alias("unnamed"), keys[0].alias("id"), keys[1].alias("digest")).alias("row")), "simhash/rows")
    nodes = stored(rows.select("print", F.col("print").alias("id")).distinct(), "simhash/nodes")
    reached = connected_components(near_links(nodes, nodes.count(), radius)).withColumnRenamed("node", "print")
    grouped = stored(rows.join(reached, "print", "left").select(
        F.coalesce("component", "print").alias("component"), "row"), "simhash/grouped")
    first = stored(grouped.groupBy("component").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "simhash/first")
    dropped = (grouped.join(broadcast_if_small(first), "component").where(F.col("row") != F.col("first"))
               .select("row.id", "row.digest").distinct())
    return remove_matching(docs, stored(dropped, "simhash/dropped"), keys)
