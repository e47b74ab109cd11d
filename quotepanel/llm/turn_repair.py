"""Cheapest repair of conversations so that user and assistant take turns.

A repaired conversation is empty, or pairs of a user and an assistant turn
after at most one system turn.  Choosing edits for its turns is a shortest path
through a lattice: a node is the number of turns used and the kind of the last
turn written.  The auction method finds the path by growing it from the start
along the cheapest arc; where going on costs more than the last node's price,
the price rises and the path steps back.  When the path arrives, every
cheapest path consists of arcs that cost just the difference of their nodes'
prices, and of these paths the one with the first letters is traced.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.rows import broadcast_if_small
from quotepanel.session import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a truncated turn costs on top if it stays.
TRUNCATED_COST = 3
#: Kinds of turns that may follow the start (""), a system, a user and an assistant turn.
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
ADJACENT = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\v\f\r"
#: How a turn is written in the lattice: to be deleted, or its kind, in capitals if truncated ("." for other roles).
MUST_GO, OTHER, OTHER_TRUNCATED = "x", ".", ":"
#: After this many faultless turns in good order every cheapest path keeps the middle ones, so the lattice can end there.
CALM = 12
#: Turns between the places from which paths are grown in a long conversation.
STRIDE = 16

Node = tuple[int, str]
END: Node = (-1, "")


def arcs(turns: str, node: Node, last: str) -> Iterator[tuple[int, str, Node]]:
    """Cost, letter and target of every edit from ``node``; ``last`` holds the kinds that may end the conversation."""
    at, kind = node
    if at == len(turns) and kind in last:
        yield 0, "", END
    for role in ROLES:
        if role in MAY_FOLLOW[kind]:
            yield COST[INSERT], INSERT, (at, role)
    if at == len(turns):
        return
    yield COST[DELETE], DELETE, (at + 1, kind)
    own = turns[at]
    if own == MUST_GO:
        return
    extra = TRUNCATED_COST if own.isupper() or own == OTHER_TRUNCATED else 0
    for role in MAY_FOLLOW[kind]:
        if role == own.lower():
            yield COST[KEEP] + extra, KEEP, (at + 1, role)
        if role in ROLES:
            yield COST[REROLE] + extra, REROLE, (at + 1, role)


class Prices(dict):
    """Prices of nodes; one not seen yet starts at the least price ``STRIDE`` turns or less further on."""

    def __init__(self, turns: int):
        super().__init__({END: 0})
        self.turns, self.least = turns, [0]

    def __missing__(self, node: Node) -> int:
        return self.least[max(0, (self.turns - node[0] - 1) // STRIDE)]


def auction(turns: str, start: Node, last: str) -> dict[Node, int]:
    """Prices of the nodes once a cheapest path from ``start`` to the end is found; the start's is its cost.

    In a long lattice the path first starts near the end, then ever further
    from it.  Prices carry over, and a path is complete at a node that it
    started from before, so the steps grow with the turns and not their square.
    """
    price, done = Prices(len(turns)), {END}
    stops = [[(at, kind) for kind in MAY_FOLLOW] for at in range(len(turns) - STRIDE, 0, -STRIDE)]
    for origins in [*stops, [start]]:
        for origin in origins:
            path = [origin]
            while path[-1] not in done:
                node = path[-1]
                cost, _, target = min(
                    (cost + price[target], letter, target) for cost, letter, target in arcs(turns, node, last))
                if cost == price[node]:
                    path.append(target)
                    continue
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            done.add(origin)
        price.least.append(min(price[origin] for origin in origins))
    return price


@lru_cache(100_000)
def cheapest_edits(turns: str, first: str = "", last: tuple[str, ...] = ("", "a")) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``turns`` after a turn of kind ``first``, of equals the first by letter."""
    start = (0, first)
    price = auction(turns, start, last)
    tight, sources, found = {}, defaultdict(list), [start]
    for node in found:  # grows while it is read
        if node not in tight and node != END:
            tight[node] = [(letter, target) for cost, letter, target in arcs(turns, node, last)
                           if cost + price[target] == price[node]]
            for _, target in tight[node]:
                sources[target].append(node)
                found.append(target)
    arriving, left = {END}, [END]
    while left:
        new = set(sources[left.pop()]) - arriving
        arriving |= new
        left += new
    letters, front = [], {start}
    while END not in front:
        steps = [step for node in front for step in tight[node] if step[1] in arriving]
        letter = min(letter for letter, _ in steps)
        front = {target for own, target in steps if own == letter}
        letters.append(letter)
    return price[start], "".join(letters)


class Conversation:
    """Turns of one conversation as they come in order, and what was found so far."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turns, self.texts, self.kind, self.calm = [], [], "", 0
        self.previous, self.low, self.high, self.distinct = None, None, None, 0

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        said = text.rstrip(WHITE_SPACE)
        fault = ("blank" if not said else "duplicate" if again or self.previous == (turn, role, text)
                 else "truncated" if said[-1] not in ".!?" else "")
        own = role[:1] if role[:1] in MAY_FOLLOW and role else OTHER
        before = self.previous[1][:1] if self.previous else None
        legal = before is None or before + role[:1] in ADJACENT
        self.counts["illegal"] += not legal
        if fault:
            self.counts[fault] += 1
            own = MUST_GO if fault != "truncated" else OTHER_TRUNCATED if own == OTHER else own.upper()
        self.calm = self.calm + 1 if legal and own in ROLES else 0
        if turn is not None:
            self.distinct += turn != self.high
            self.low, self.high = turn if self.low is None else self.low, turn
        self.previous = (turn, role, text)
        self.turns.append(own)
        self.texts.append(None if own == MUST_GO else (role, text))

    def edits(self, upto: int, last: tuple[str, ...]) -> Iterator[tuple[str, str | None, str | None]]:
        """The edits of the first ``upto`` turns held, as letter, role and text; deleted turns have neither."""
        cost, letters = cheapest_edits("".join(self.turns[:upto]), self.kind, last)
        self.counts["cost"] += cost
        left = len(letters) - letters.count(DELETE)
        texts = iter(self.texts[:upto])
        for letter in letters:
            turn = (None, "") if letter == INSERT else next(texts)
            if letter == DELETE:
                yield letter, None, None
                continue
            role, text = turn
            left -= 1
            if letter != KEEP:  # users and assistants alternate back from the last turn
                role = ROLES["ua"[(left + (last[-1] == "a")) % 2]]
            yield letter, role, text
        self.turns, self.texts, self.kind = self.turns[upto:], self.texts[upto:], last[-1]

    def settled(self) -> Iterator[tuple[str, str | None, str | None]]:
        """Edits that no later turn can change."""
        if self.calm >= CALM:
            self.calm = 0
            upto = len(self.turns) - CALM // 2
            yield from self.edits(upto, (self.turns[upto - 1],))

    def rest(self) -> Iterator[tuple[str, str | None, str | None]]:
        yield from self.edits(len(self.turns), ("", "a") if not self.kind else ("a",))

    def gaps(self) -> int:
        return self.high - self.low + 1 - self.distinct if self.distinct else 0


def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Conversation, tuple | None]]:
    """Every edit of sorted conversations, as id, conversation and edit; no edit means the conversation is over."""
    conv_id, held = None, None
    for batch in batches:
        for own, present, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held is None or own != conv_id:
                if held:
                    yield from ((conv_id, held, edit) for edit in held.rest())
                    yield conv_id, held, None
                conv_id, held = own, Conversation()
            if present:
                held.add(turn, role, text, again)
                yield from ((conv_id, held, edit) for edit in held.settled())
    if held:
        yield from ((conv_id, held, edit) for edit in held.rest())
        yield conv_id, held, None


def in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns together and in order, marked where role and text stood in an earlier turn.

    Equal texts are counted before turns meet them, and only repeated ones are joined back.
    """
    blank = F.lit(" ")
    turns = turns.select("conv_id", F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    said = turns.select("conv_id", F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("said"),
                        F.struct(F.col("turn").isNotNull().alias("known"), "turn").alias("place"))
    said = said.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    repeated = broadcast_if_small(stored(said.where("first < last").drop("last"), "repeated_turns"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    same = turns["conv_id"].eqNullSafe(repeated["conv_id"]) & (F.sha2(F.concat_ws("\n", "role", "text"), 256) == F.col("said"))
    marked = turns.join(repeated, same, "left").select(
        turns["conv_id"], "present", "turn", "role", "text", F.coalesce(place > F.col("first"), F.lit(False)).alias("again"))
    if conversations is not None:
        marked = marked.unionByName(
            conversations.select("conv_id", F.lit(False).alias("present")).distinct(), allowMissingColumns=True)
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as one space, a null turn comes first, and turns that share a
    number are ordered by role and text.  Returns ``conv_id``, ``place`` from
    0, ``role``, ``text`` and the ``edit`` that made the turn; conversations
    that end up empty have no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, place = ["conv_id", "place", "role", "text", "edit"], [], 0
        for conv_id, _, edit in replay(batches):
            if edit is None:
                place = 0
            elif edit[0] != DELETE:
                rows.append((conv_id, place, edit[1], edit[2], edit[0]))
                place += 1
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema)
                rows = []
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("edit", pa.string())])
    return in_order(turns, None).mapInArrow(repair, "conv_id long, place long, role string, text string, edit string")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, the edits that repair it and a digest of the result.

    Takes the same rows as :func:`repaired_turns`.  Conversations whose
    ``conv_id`` is only in ``conversations`` have no faults and no edits.  A
    conversation is read as a stream and leaves memory wherever it is in good
    order; since one digest covers all of it, one task reads it.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours out of order),
    ``cost``, ``audit`` (the edits' letters) and ``repaired_sha256``.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, audit, digest, written = [], [], hashlib.sha256(), False
        for conv_id, conversation, edit in replay(batches):
            if edit is None:
                rows.append({"conv_id": conv_id, "gaps": conversation.gaps(), **conversation.counts,
                             "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
                audit, digest, written = [], hashlib.sha256(), False
            else:
                audit.append(edit[0])
                if edit[0] != DELETE:
                    digest.update(f"{chr(10) if written else ''}{edit[1]}:{edit[2]}".encode())
                    written = True
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    numbers = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([(name, pa.int64()) for name in numbers] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
    return in_order(turns, conversations).mapInArrow(
        report, ", ".join(f"{name} long" for name in numbers) + ", audit string, repaired_sha256 string")
