"""Finding benchmark passages in documents with spaced seeds.

A seed is a mask over consecutive words that ignores some positions, so a
passage with replaced words still shares seeds with its source.  The seeds of
all benchmark items are joined with those of all documents; around every hit
the two texts are aligned and compared word by word.  Everything is a
DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.rows import remove_matching, text_digest
from quotepanel.session import stored

#: Word positions that each seed looks at; the others are free to differ.
SEEDS = ((0, 1, 3, 6, 8), (0, 2, 3, 7, 8))
SPAN = 9
#: Seeds of items under ``LONG_ITEM`` words.  With a fifth of the words replaced, one of them always hits.
SHORT_SEEDS = ((0, 1, 2), (0, 1, 3))
LONG_ITEM = 12
#: Items with fewer words are too short to tell a leak from chance.
LEAST_WORDS = 5
#: Words compared around a hit, or the whole item where it is shorter.
WINDOW = 25
MIN_EQUAL = 0.8
#: Benchmark seeds broadcast at a time, about 100 bytes each; more are taken in blocks.
SEEDS_PER_BLOCK = 500_000
#: Odd multipliers that keep a seed's word positions apart.
_FACTORS = (1, 3, 5, 7, 11)


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seed(codes: Column, at: Column, positions: tuple[int, ...]) -> Column:
    """One number for the words at ``positions`` after ``at``; null where the text ends before.

    Word codes stay below 2**48, so that the weighted sum can't overflow.
    """
    parts = [F.get(codes, at + p) * factor for p, factor in zip(positions, _FACTORS)]
    return reduce(lambda x, y: x + y, parts)


def _with_seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """Add ``words``, and a row for each position ``at`` and ``kind`` of seed, a number in ``masks``, with its ``seed``."""
    coded = (rows.withColumn("words", words_of(F.col("text"))).drop("text")
             .withColumn("codes", F.transform("words", lambda w: F.shiftrightunsigned(F.xxhash64(w), 16))))
    # The outer form keeps the optimiser from testing the codes for emptiness below, which would compute them twice.
    each = coded.select("*", F.posexplode_outer("codes").alias("at", "code"))
    seeds = F.array(*[seed(F.col("codes"), F.col("at"), positions) for positions in masks])
    return (each.select("*", F.posexplode(seeds).alias("kind", "seed")).drop("codes", "code")
            .where(F.col("seed").isNotNull()))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", min_equal: float = MIN_EQUAL) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per pair.

    Around every seed hit, up to ``WINDOW`` words of the item are compared
    with the document; at least ``min_equal`` of them must be equal in place.
    Columns: the ids, ``equal_words`` and ``compared_words`` of the best
    alignment and ``doc_word``, where it starts in the document.  Null and
    empty texts match nothing, nor do items under ``LEAST_WORDS`` words, too
    short to tell a leak from chance.  Items of equal words are each reported, and
    repeated rows give one pair.  Other columns are not read.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    own = _with_seeds(items, SEEDS + SHORT_SEEDS).where(F.size("words") >= LEAST_WORDS).where(
        (F.size("words") >= LONG_ITEM) == (F.col("kind") < len(SEEDS)))
    # The words compared with a document: they have the seed in their middle and stay within the item.
    length = F.least(F.size("words"), F.lit(WINDOW))
    first = F.greatest(F.lit(0), F.least(F.col("at") + SPAN // 2 - WINDOW // 2, F.size("words") - length))
    own = own.select("item_id", "kind", "seed", (F.col("at") - first).alias("seed_at"),
                     F.slice("words", first + 1, length).alias("passage"))
    seeds = stored(own.groupBy("kind", "seed", "seed_at", "passage").agg(
        F.collect_set("item_id").alias("item_ids")).withColumn(
            "block", F.pmod(F.xxhash64("seed"), F.lit(1 << 16))), "decontamination/seeds")
    blocks = max(1, -(-seeds.count() // SEEDS_PER_BLOCK))
    masks = SEEDS if seeds.where(F.col("kind") >= len(SEEDS)).isEmpty() else SEEDS + SHORT_SEEDS
    rows = _with_seeds(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), masks)
    found = [_verified(rows, seeds.where(F.col("block") % blocks == number), min_equal) for number in range(blocks)]
    best = reduce(DataFrame.unionByName, found).groupBy("id", "item_id").agg(
        F.max(F.struct("equal_words", "compared_words", "doc_word")).alias("best"))
    return best.select(F.col("id").alias(doc_id), "item_id", "best.*")


def _verified(rows: DataFrame, seeds: DataFrame, min_equal: float) -> DataFrame:
    """Hits of one block of benchmark seeds in the seeds of documents, where the surroundings agree."""
    hits = rows.join(F.broadcast(seeds.drop("block")), ["kind", "seed"])
    # A hit takes along only the words it is compared with: a document may have as many hits as words.
    doc_word = F.col("at") - F.col("seed_at")
    hits = hits.select("id", "item_ids", "passage", doc_word.alias("doc_word"), F.slice(
        "words", F.greatest(doc_word, F.lit(0)) + 1, F.size("passage")).alias("near"))
    before = F.least(F.col("doc_word"), F.lit(0))  # below 0 where the passage would begin before the document
    equal = F.size(F.filter(F.sequence(F.lit(0), F.size("passage") - 1), lambda k: (
        F.get("near", before + k).eqNullSafe(F.get("passage", k)))))
    # As the output of a generator the count is computed after the join.  Inside the join's condition
    # it would stop the join from being compiled together with the explosion into positions, which
    # then had to copy a document's words for each of them.
    return (hits.select("id", "item_ids", F.size("passage").alias("compared_words"), "doc_word",
                        F.explode(F.array(equal)).alias("equal_words"))
            .where(F.col("equal_words") >= F.col("compared_words") * min_equal)
            .select("id", F.explode("item_ids").alias("item_id"), "equal_words", "compared_words", "doc_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Each row is judged by its own text, also where rows share an id or have none.
    """
    keys = [docs[doc_id], text_digest(docs[text])]
    rows = docs.select(F.struct(keys[0].alias("id"), keys[1].alias("digest")).alias("row"), keys[0], docs[text])
    found = benchmark_overlaps(rows, benchmark, "row", text).select("row.id", "row.digest").distinct()
    return remove_matching(docs, stored(found, "decontamination/dropped"), keys)
