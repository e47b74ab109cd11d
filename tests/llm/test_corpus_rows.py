"""Deduplication, decontamination and packing against brute force, and the pipeline as a whole."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quotepanel.llm import components, decontamination, exact_dedup, packing, simhash_dedup, tokens

WORDS = [a + b + c for a in "bcdfg" for b in "aeiou" for c in ("n", "rt", "st", "lo")]


def prose(words: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


def table(spark, rows):
    """Documents with columns whose names clash with those the operators make."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({c: F.lit("clash") for c in ("id", "hash", "words", "print", "entry")})


def test_directory_splits_only_overfull_buckets():
    loads = np.zeros(16)
    loads[3], loads[8:] = 100, 1
    directory = exact_dedup.grow_directory(loads, 10)
    assert directory.size == 16 and len(set(directory[8:])) == 1  # the light half stays whole
    assert (directory == directory[3]).sum() == 1 and (np.diff(directory) >= 0).all()
    assert exact_dedup.grow_directory(np.zeros(16), 10).tolist() == [0]


def test_exact_copies(spark):
    long = " ".join(prose(5000, 1))
    rows = [(1, "Same Text"), (9, "same text"), (4, "SAME TEXT"), (2, "Éa"), (3, "éa"), (5, None), (6, ""), (7, long),
            (8, long), (8, long), (None, "alone"), (None, "Same text"), (10, "zz"), (10, "zz"), (10, "yy")]
    docs = table(spark, rows)
    found = exact_dedup.exact_duplicates(docs, bucket_bytes=200).collect()
    lower = lambda t: (t or "").translate({c: c + 32 for c in range(65, 91)})
    groups = defaultdict(list)
    for i, t in rows:
        groups[hashlib.sha256(lower(t).encode()).hexdigest()].append(i)
    assert len(found) == len(rows)
    for sha, ids in groups.items():
        own = [r for r in found if r.text_sha256 == sha]
        best = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in own)
        assert {(r.keep_id, r.group_size) for r in own} == {(best, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [best]
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_equal_hashes_are_told_apart_by_their_bytes():
    import pyarrow as pa

    texts = ["a", "b", "a", "c", "c"]
    batch = pa.RecordBatch.from_arrays([pa.array([5, 5, 5, 5, 7]), pa.array(range(5)), pa.array(texts), pa.array(texts),
                                        pa.array([[1]] * 5)], names=["hash", "entry", "text", "text_sha256", "ids"])
    halves = [batch.slice(0, 2), batch.slice(2)]
    assert [x for b in exact_dedup._chain(iter(halves)) for x in b.column("link").to_pylist()] == [0, 1, 0, 2, 0]


@pytest.mark.parametrize("radius", [0, 1, 4, 6])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    left = rng.integers(0, 2**63, 130, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, k % 9, replace=False)) for k in range(130)], dtype=np.uint64)
    got = set(zip(*simhash_dedup.pairs_within(left, left ^ flips, radius), strict=True))
    assert got == {tuple(p) for p in np.argwhere(np.bitwise_count(left[:, None] ^ (left ^ flips)[None]) <= radius)}


@pytest.mark.parametrize("count", [10, 10**7, 10**9])
def test_some_key_hides_every_small_difference(count):
    rng, masks = random.Random(1), simhash_dedup.key_masks(count)
    for _ in range(300):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(change & m == 0 for m in masks)


def test_near_copies_equal_brute_force(spark, monkeypatch):
    rng, rows = random.Random(2), []
    for family in range(25):
        words = prose(300, family)
        for copy in range(4):
            changed = words[:]
            changed[rng.randrange(300)] = f"new{copy}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one two"), (204, "One  two"), (None, rows[0][1])]
    monkeypatch.setattr(simhash_dedup, "TILE", 32)  # several tiles for one key
    found = simhash_dedup.near_duplicates(table(spark, rows)).collect()
    prints = [(i, simhash_dedup.fingerprint(t)) for i, t in rows]
    low = {p: p for _, p in prints}
    for _ in range(len(low)):
        new = {p: min(low[q] for q in low if (p ^ q).bit_count() <= 4) for p in low}
        if new == low:
            break
        low = new
    ids = defaultdict(list)
    for i, p in prints:
        ids[low[p]].append(i)
    want = sorted((str(i), f"{p:016x}", min(x for x in ids[low[p]] if x is not None)) for i, p in prints)
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == want


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == [(i, 0) for i in range(41)] + [(99, 99), (100, 99)]


def test_benchmark_passages_with_replaced_words(spark):
    items = [(i, " ".join(prose(30, 500 + i))) for i in range(4)] + [(8, "too short"), (9, None)]
    changed = items[1][1].split()
    changed[4] = changed[13] = changed[22] = "other"
    rows = [(1, " ".join(prose(200, 1) + items[0][1].upper().split() + prose(50, 2))), (2, " ".join(changed)),
            (3, " ".join(prose(3000, 3))), (4, None), (5, ""), (6, "too short"), (2, " ".join(changed))]
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 1)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [3, 4, 5, 6]


def test_altered_items_of_every_length_are_found(spark):
    rng, items, rows = random.Random(6), [], []
    for n in [*range(5, 31)] * 4:
        words, at = prose(n, 1000 + len(items)), len(items)
        items.append((at, " ".join(words)))
        for place in rng.sample(range(n), n // 5):
            words[place] = "other"
        rows.append((at, " ".join(prose(60, 5000 + at) + words + prose(60, 9000 + at))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(table(spark, rows), benchmark).collect()}
    hits = [(i, i) in found for i in range(len(rows))]
    assert all(doc == item for doc, item in found)
    assert all(hit for hit, (_, text) in zip(hits, items, strict=True) if len(text.split()) < 12)
    assert np.mean(hits) >= 0.95


def test_document_with_as_many_hits_as_words(spark):
    item = " ".join(prose(14, 700))
    docs = table(spark, [(1, f"{item} " * 3000), (2, " ".join(item.split()[2:]))])
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.equal_words, r.compared_words, r.doc_word) for r in found) == [(1, 14, 14, 2999 * 14), (2, 12, 14, -2)]


def test_rows_are_removed_by_their_own_text(spark):
    item = " ".join(prose(30, 900))
    copied, other, third, unnamed = (" ".join(prose(200, 910 + i)) for i in range(4))
    rows = [(1, copied), (None, copied + " more"), (None, other), (2, third), (2, copied + " end"),
            (None, unnamed), (None, unnamed + " more"), (None, other + " " + item), (3, item)]
    docs = table(spark, rows)
    left = [(r.doc_id, r.text) for r in simhash_dedup.drop_near_duplicates(docs).collect()]
    assert {(1, copied), (None, other), (2, third), (3, item)} <= set(left)
    assert not {(None, copied + " more"), (2, copied + " end")} & set(left)
    assert len({(None, unnamed), (None, unnamed + " more")} & set(left)) == 1
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = [(r.doc_id, r.text) for r in decontamination.drop_contaminated(docs, benchmark).collect()]
    assert sorted(clean, key=str) == sorted(rows[:-2], key=str)


def test_word_cache_gives_the_tokenizers_ids():
    path = tokens.vocabulary_path()
    tokenizer, words = Tokenizer.from_file(path.replace(".tiktoken", ".json")), tokens.word_tokens(path)
    rng = random.Random(4)
    parts = ["a", "Word", "é", "5", " ", " ", ".", ",", "\n", "\t", "'s", "_", "-", "\u00a0", "<|endoftext|>"]
    texts = ["a . b", "is .5", "Bonjour , monde", "one<|endoftext|> two", "end \n", "a\n "]
    texts += ["".join(rng.choices(parts[:rng.randint(6, len(parts))], k=rng.randint(1, 12))) for _ in range(20_000)]
    for text in texts:
        assert np.frombuffer(words.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing_keeps_every_token_once(spark):
    rows = [(i, " ".join(prose(n, i))) for i, n in enumerate([0, 1, 5, 300, 2500, 40, 700] * 12)]
    rows += [(900, None), (901, "a  b\n\n c.,"), (None, "no id")]
    pieces = packing.pack_documents(table(spark, rows)).toPandas()
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path().replace(".tiktoken", ".json"))
    for doc, own in pieces.sort_values("start").groupby("doc_id", dropna=False):
        text = next(t for i, t in rows if i == doc or (i is None and doc != doc))
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 1024 and own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]


def test_pipeline_stages(spark, scratch_dir):
    item = " ".join(prose(30, 77))
    text = " ".join(prose(120, 5))
    rows = [(1, text, "x"), (2, text, "x"), (3, "12 34", "x"), (4, " ".join(prose(90, 6)) + " " + item, "x"),
            (5, " ".join(prose(150, 8)), "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == [2, 5]
