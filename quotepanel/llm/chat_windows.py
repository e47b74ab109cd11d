"""Chat conversations as training windows of a bounded number of tokens.

Running sums of turn lengths choose where a window ends, always between turns
unless one turn alone is too long.  Later windows repeat the system turn and a
little history for context; only text that appears for the first time is
trained on, so no target counts twice.

A window is a row of turns, each ``<|turn|>role`` and a line end, the text and
``<|end|>``; a turn that goes on from the window before starts with
``<|more|>`` instead.  Control strings inside texts get a backslash after their
first character, and one more if they have some, which can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.tokens import vocabulary_path, word_tokens

TURN, MORE, END = "<|turn|>", "<|more|>", "<|end|>"
#: Strings that mark turns or texts in this or other chat formats.
CONTROL = (TURN, MORE, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
WINDOW_TOKENS = 1024
HISTORY_TOKENS = 192
SYSTEM_TOKENS = 768
TRAINED_ROLE = "assistant"

#: Control strings with any number of backslashes after their first character.
_ANY = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROL))
_PARSED = re.compile(r"<\|(turn|more)\|>([^\n]*)\n(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _ANY.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ANY.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


@dataclass
class _Window:
    """A window in the making: its text, where targets lie, and its length in tokens."""

    text: str = ""
    targets: list[tuple[int, int]] = field(default_factory=list)
    new_from: int = 0
    tokens: int = 0

    def add(self, opening: str, role: str, body: str, tokens: int, target: bool) -> None:
        start = len(self.text) + len(opening) + len(role) + 1
        self.text += f"{opening}{role}\n{body}{END}"
        if target:
            self.targets.append((start, start + len(body)))
        self.tokens += tokens


class ConversationWriter:
    """Cuts one conversation's turns into windows, holding one window and its history."""

    def __init__(self, count_tokens, window: int, history: int, system: int):
        self.count, self.limit, self.history_limit, self.system_limit = count_tokens, window, history, system
        self.current, self.system, self.recent = _Window(), None, []

    def _fresh(self) -> _Window:
        """A window with the context that is repeated: the system turn, then the last turns that fit.

        A quarter of the window is left to new text, so a long system turn leaves less room for history.
        """
        taken = self.system[2] if self.system else 0
        window, history, room = _Window(), [], min(self.history_limit, self.limit * 3 // 4 - taken)
        for turn in reversed(self.recent):
            if turn[2] > room:
                break
            history.append(turn)
            room -= turn[2]
        for role, body, tokens in ([self.system] if self.system else []) + history[::-1]:
            window.add(TURN, role, body, tokens, target=False)
        window.new_from = len(window.text)
        return window

    def add(self, role: str, text: str) -> Iterator[_Window]:
        """Take the next turn; gives back each window that it completes."""
        # A role is written in one line without control strings.
        role = escape(role.encode("unicode_escape").decode("ascii"))
        body, target = escape(text), role == TRAINED_ROLE
        frame = self.count(f"{TURN}{role}\n{END}")
        tokens, opening = frame + self._length(body), TURN
        whole = (role, body, tokens)
        if self.current.tokens + tokens > self.limit and len(self.current.text) > self.current.new_from:
            yield self.current
            self.current = self._fresh()
        while body and self.current.tokens + tokens > self.limit:
            room = self.limit - self.current.tokens - frame
            cut = self._fitting(body, room)
            self.current.add(opening, role, body[:cut], frame + self.count(body[:cut]), target)
            yield self.current
            self.recent = []
            self.current, body, opening = self._fresh(), body[cut:], MORE
            tokens = frame + self._length(body)
        self.current.add(opening, role, body, tokens, target)
        if role == "system":
            cut = len(whole[1])
            if whole[2] > self.system_limit:
                cut = self._fitting(whole[1], max(1, self.system_limit - frame))
            self.system = (role, whole[1][:cut], frame + self.count(whole[1][:cut]))
        else:
            # Older turns than the history holds are never repeated.
            self.recent = [*self.recent, whole][-self.history_limit:] if opening == TURN else []

    def _length(self, body: str) -> int:
        """Tokens of ``body``; of a very long one, only enough of them to show that it exceeds a window."""
        start = self.count(body[:16 * self.limit])
        return start if start > self.limit or len(body) <= 16 * self.limit else self.count(body)

    def _fitting(self, body: str, room: int) -> int:
        """Characters from the start of ``body`` that take up to ``room`` tokens, at least one."""
        low, high = 1, min(len(body), 16 * room + 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.count(body[:middle]) <= room else (low, middle - 1)
        return low

    def close(self) -> Iterator[_Window]:
        if len(self.current.text) > self.current.new_from:
            yield self.current


def format_conversations(turns: DataFrame, window: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS,
                         system: int = SYSTEM_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Training windows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, ``window`` from 0, ``text``, ``targets`` (start and
    end of every trained stretch, in code points), ``new_from`` (what stands
    before is repeated context) and ``tokens``, at most ``window`` with each
    turn encoded by itself.  Every later window repeats the system turn, of one
    over ``system`` tokens the beginning.  Null roles and texts count as empty; rows without a
    conversation id form one conversation; a repeated turn number is a turn of
    its own, ordered by role and text.  Turns are sorted by Spark and read as
    a stream, so a conversation's length doesn't matter to memory.
    """
    if window < 4 * max(history, 32) or window * 3 < system * 4:
        raise ValueError("a quarter of the window must be left beside the system turn, and three beside the history")
    path = vocabulary or vocabulary_path()
    # As text, ids pass through pandas unchanged even where some are null.
    id_type = turns.schema["conv_id"].dataType
    rows = turns.select(F.col("conv_id").cast("string"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), "turn")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    result = ("conv_id string, window long, text string, targets array<struct<start: int, end: int>>, "
              "new_from int, tokens int")
    names = ["conv_id", "window", "text", "targets", "new_from", "tokens"]

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokens(path)
        key, writer, number, done = None, None, 0, []

        def note(made: Iterator[_Window]) -> None:
            nonlocal number
            for w in made:
                done.append((key, number, w.text, [{"start": a, "end": b} for a, b in w.targets], w.new_from, w.tokens))
                number += 1

        def out() -> pd.DataFrame:
            frame = pd.DataFrame(done, columns=names)
            done.clear()
            return frame

        for batch in batches:
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if writer is None or conv != key:
                    if writer:
                        note(writer.close())
                    key, number = conv, 0
                    writer = ConversationWriter(lambda t: len(words.of(t)) // 4, window, history, system)
                note(writer.add(role, text))
                if len(done) >= 2000:
                    yield out()
        if writer:
            note(writer.close())
        if done:
            yield out()

    return ordered.mapInPandas(windows, result).withColumn("conv_id", F.col("conv_id").cast(id_type))


def read_window(text: str, targets: list, new_from: int) -> Iterator[tuple[bool, str, str, bool]]:
    """The new turns of a window: whether each goes on from the last window, role, escaped text, trained on."""
    trained = {t["start"]: t["end"] for t in targets}
    for turn in _PARSED.finditer(text, new_from):
        role = unescape(turn[2]).encode("ascii").decode("unicode_escape")
        yield turn[1] == "more", role, turn[3], trained.get(turn.start(3)) == turn.end(3)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read the windows of :func:`format_conversations` back and sum up every conversation.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line end,
    text and line end of every turn), ``loss_chars`` and ``loss_sha256`` (over
    all trained text) and ``formatted_chars`` of all windows together.
    """
    id_type = windows.schema["conv_id"].dataType
    ordered = (windows.withColumn("conv_id", F.col("conv_id").cast("string"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "window"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, at = None, None
        for batch in batches:
            done = []
            for conv, text, targets, new_from in zip(
                    batch["conv_id"], batch["text"], batch["targets"], batch["new_from"], strict=True):
                if at is None or conv != key:
                    if at:
                        done.append((key, *at.result()))
                    key, at = conv, _Digest()
                at.read(text, targets, new_from)
            yield pd.DataFrame(done, columns=names)
        if at:
            yield pd.DataFrame([(key, *at.result())], columns=names)

    result = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    names = [column.split()[0] for column in result.split(", ")]
    return ordered.mapInPandas(digests, result).withColumn("conv_id", F.col("conv_id").cast(id_type))


class _Digest:
    """Running digests of one conversation, holding one turn."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.open: tuple[str, list[str], bool] | None = None

    def read(self, text: str, targets: list, new_from: int) -> None:
        self.formatted_chars += len(text)
        for goes_on, role, body, trained in read_window(text, targets, new_from):
            if not goes_on:
                self._end_turn()
                self.open = (role, [], trained)
            self.open[1].append(body)

    def _end_turn(self) -> None:
        if self.open:
            role, parts, trained = self.open
            text = unescape("".join(parts))
            self.turns.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
            self.n_turns += 1
            if trained:
                self.loss.update(text.encode("utf-8", "replace"))
                self.loss_chars += len(text)

    def result(self) -> tuple:
        self._end_turn()
        self.open = None
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars
