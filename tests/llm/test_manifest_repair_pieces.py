"""The Merkle manifest, conversation repair and SentencePiece ids against plain versions."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quotepanel.llm import merkle_manifest, piece_tokens, turn_repair


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a run of digests, and each one's siblings up to it."""
    proofs, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, merged = [], []
        for at in range(0, len(digests), 8):
            run = digests[at:at + 8]
            for slot, members in enumerate(groups[at:at + 8]):
                for i in members:
                    proofs[i] += run[:slot] + run[slot + 1:]
            above.append(sha("".join(run)))
            merged.append([i for members in groups[at:at + 8] for i in members])
        digests, groups = above, merged
    return digests[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["Text", "ünï", "", None, "x" * 5000]), rng.choice(["b", "b", "b", "b", "a"]), i * 3)
            for i in rng.sample(range(10_000), 700)]
    rows += [(20_000, "Lone", "é", None), (20_001, "No group", None, 1), (None, "No id", "a", 2), (None, "No id", "a", 2),
             (5, "same id", "a", 1), (5, "same id", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long").repartition(5)
    docs = docs.withColumns({c: F.lit("clash") for c in ("tree", "at", "digest", "path", "root", "key", "row")})
    docs = docs.withColumn("copy", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    fields = ["doc_id", "lang", "n", "text"]
    manifest = merkle_manifest.dataset_manifest(docs, fields, "lang", "doc_id", received={"text": "copy"})
    found = merkle_manifest.verified_rows(manifest, "doc_id").collect()

    def leaf(i, text, lang, n):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, n, text)))

    order = sorted(rows, key=lambda r: ((r[2] or "").encode(), -1 if r[0] is None else r[0], leaf(*r)))
    trees = [(lang, list(own)) for lang, own in groupby(order, key=lambda r: r[2])]
    roots = [plain_tree([leaf(*r) for r in own]) for _, own in trees]
    root, upper = plain_tree([subroot for subroot, _ in roots])
    want = []
    for (_, own), (subroot, proofs), top in zip(trees, roots, upper, strict=True):
        for row, proof in zip(own, proofs, strict=True):
            changed = row[0] is not None and row[0] % 3 == 0 and row[1] is not None and row[1] != row[1].lower()
            want.append((str(row[0]), leaf(*row), subroot, root, sha("".join(proof + top)), not changed))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(want)
    assert all((r.folded_root == root) == r.verified for r in found)


@pytest.mark.parametrize("rows", [[], [(1, "only")]])
def test_manifest_of_hardly_any_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    manifest = merkle_manifest.dataset_manifest(docs, ["doc_id", "text"], "lang", "doc_id")
    found = merkle_manifest.verified_rows(manifest, "doc_id").collect()
    assert [(r.leaf, r.root, r.proof_sha256, r.verified) for r in found] == [(sha("1:14:only"),) * 2 + (sha(""), True)] * len(rows)


def exhaustive(turns: str) -> tuple[int, str]:
    """Cost and letters of the best edits, trying paths in order of cost and letters."""
    heap, seen = [(0, "", (0, ""))], set()
    while heap:
        cost, letters, node = heapq.heappop(heap)
        if node == turn_repair.END:
            return cost, letters
        if node not in seen:
            seen.add(node)
            for more, letter, target in turn_repair.arcs(turns, node, ("", "a")):
                heapq.heappush(heap, (cost + more, letters + letter, target))
    raise AssertionError("no way to the end")


def test_auction_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(2)
    for length in [*range(12)] * 150 + [60] * 10:
        turns = "".join(rng.choices("suaSUAx.:", k=length))
        assert turn_repair.cheapest_edits(turns) == exhaustive(turns), turns


def test_long_conversations_are_repaired_in_parts():
    rng, parts = random.Random(3), 0
    roles = {"s": "system", "u": "user", "a": "assistant", ".": "tool"}
    for _ in range(100):
        turns = ""
        while len(turns) < 150:
            turns += "".join(rng.choices("sua.x", k=rng.randint(0, 6))) + ("ua" * 20)[rng.randint(0, 1):rng.randint(2, 30)]
        conversation, edits = turn_repair.Conversation(), []
        for at, own in enumerate(turns):
            conversation.add(at, roles.get(own, "user"), " " if own == "x" else f"Turn {at}.", False)
            settled = list(conversation.settled())
            parts += bool(settled)
            edits += settled
        edits += conversation.rest()
        assert (conversation.counts["cost"], "".join(edit[0] for edit in edits)) == exhaustive(turns)
    assert parts > 100


#: Made-up conversations with faults.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", "Three"),
    (3, None, "user", "Same."), (3, 5, "user", "Same."), (3, 7, "assistant", "Yes."), (3, 7, "assistant", "Yes."),
    (4, None, None, None), (5, 1, "assistant", ""), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
]


def test_conversations_by_hand(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("said", F.lit(1))
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair_reports(turns, ids).collect()}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 1, 1, 6, "KIKK"),
        3: (1, 0, 2, 0, 2, 8, "KDKD"), 4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert found[9].repaired_sha256 == found[4].repaired_sha256 == sha("")
    assert found[1].repaired_sha256 == sha("system:Be brief.\nuser:Hello.\nassistant:Hi!")
    left = turn_repair.repaired_turns(turns).orderBy("conv_id", "place").collect()
    for conv_id, own in groupby(left, key=lambda r: r.conv_id):
        own = list(own)
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in own))
        assert sha("\n".join(f"{r.role}:{r.text}" for r in own)) == found[conv_id].repaired_sha256
    assert turn_repair.repair_reports(turns.limit(0)).count() == turn_repair.repaired_turns(turns.limit(0)).count() == 0


def test_piece_ids_and_texts_are_the_librarys():
    path = piece_tokens.model_path()
    codec, library = piece_tokens.piece_codec(path), SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    parts = ["a", "an", "ing", " ", "  ", " " * 17, "\n", "é", "½", "²", "漢字", "\t", "▁", "zz", "<s>", "<0x41>", "12", ".", ",",
             "😀", "\x00", "believ", "HE", "_x", "क़"]
    texts = ["", " ", "a" * 5000, "ab " * 3000, " " * 3000, "漢" * 3000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(10_000)]
    texts += ["".join(rng.choices("abcdeghinorstuw", k=rng.randint(1, 30))) for _ in range(10_000)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text
        assert codec.decode(ids) == library.decode(library.encode(text)), text
    for _ in range(5000):  # ids that no text encodes to
        ids = [rng.randrange(rng.choice([300, 32_000])) for _ in range(rng.randint(0, 6))]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids), ids


def test_piece_columns(spark):
    rows = [(1, "Hello  world"), (2, None), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", piece_tokens.encoded(F.col("text")))
    found = docs.withColumn("back", piece_tokens.decoded(F.col("ids"))).collect()
    assert [(r.doc_id, r.back, len(r.ids) > 8) for r in found] == [(1, "Hello  world", True), (2, "", False), (3, "", False), (3, "", False)]
    assert docs.limit(0).count() == 0
