"""Text quality from a small convolutional network over bytes.

A document is cut into overlapping chunks that cover all its bytes.  Learned
filters slide over each chunk and keep their strongest response; a document's
probability comes from the mean responses of its chunks.  Besides its value, a
byte tells whether it continues a repetition of the bytes shortly before, so
filters can respond to loops as well as to characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.rows import sample_labelled

#: Labelled texts read per class for training, and chunks drawn from a text whenever it is in a batch.
TEXTS_PER_CLASS = 1000
CHUNKS_PER_TEXT = 4
CHUNK = 512
WIDTH = 5
FILTERS = 8
CODE = 6
SYMBOLS = 512
#: A byte continues a repetition if it and the bytes before it, this many in all, equal those up to MAX_LAG back.
ECHO_RUN = 8
MAX_LAG = 24
STEPS = 250
BATCH = 48


def symbols(text: str | None) -> np.ndarray:
    """Byte values of ``text``, plus 256 where the byte continues a repetition."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    echo = np.zeros(data.size, dtype=bool)
    for lag in range(1, MAX_LAG + 1):
        run = data[lag:] == data[:-lag]
        for step in (1, 2, 4):  # runs of 2, 4 and then 8 equal bytes
            run = run[step:] & run[:-step]
        if run.size:
            echo[data.size - run.size:] |= run
    return data.astype(np.int16) + echo.astype(np.int16) * 256


def chunks(codes: np.ndarray) -> np.ndarray:
    """Rows of ``CHUNK`` symbols that overlap by a filter's width; the last one ends with the text.

    A text shorter than a chunk is repeated from its start to fill one.
    """
    if codes.size < CHUNK:
        codes = np.resize(codes if codes.size else np.zeros(1, np.int16), CHUNK)
    starts = np.arange(0, codes.size - CHUNK + 1, CHUNK - WIDTH + 1)
    if starts[-1] + CHUNK < codes.size:
        starts = np.append(starts, codes.size - CHUNK)
    return codes[starts[:, None] + np.arange(CHUNK)]


@dataclass
class ByteNetwork:
    """Weights: a code for each symbol, filters over codes, and the last layer."""

    codes: np.ndarray  # SYMBOLS x CODE
    filters: np.ndarray  # WIDTH x CODE x FILTERS
    bias: np.ndarray
    last: np.ndarray
    offset: np.ndarray

    @staticmethod
    def fresh(seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        return ByteNetwork(rng.normal(0, 0.5, (SYMBOLS, CODE)), rng.normal(0, 0.4, (WIDTH, CODE, FILTERS)),
                           np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1))

    def tables(self) -> np.ndarray:
        """What each symbol adds to each filter at each place: filtering becomes looking up."""
        return np.einsum("sc,wcf->wsf", self.codes, self.filters).astype(np.float32)

    def responses(self, rows: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Filter outputs at each place of each row."""
        places = rows.shape[1] - WIDTH + 1
        total = tables[0][rows[:, :places]]
        for at in range(1, WIDTH):
            total += tables[at][rows[:, at:at + places]]
        return total

    def probability(self, text: str | None, tables: np.ndarray) -> float:
        rows = chunks(symbols(text))
        pooled = np.zeros(FILTERS)
        for start in range(0, len(rows), 64):  # bounds memory for very long texts
            strongest = self.responses(rows[start:start + 64], tables).max(axis=1)
            pooled += np.maximum(strongest + self.bias, 0).sum(axis=0)
        return float(1 / (1 + np.exp(-np.clip(pooled / len(rows) @ self.last + self.offset[0], -30, 30))))


def train(examples: list[tuple[int, str]], seed: int = 7) -> ByteNetwork:
    """Fit the network to (label, text) pairs by Adam steps on class-balanced batches.

    Every time a text is drawn, its chunks come from new places anywhere in it.
    """
    rng = np.random.default_rng(seed)
    by_label: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for label, text in examples:
        codes = symbols(text)
        by_label[label].append(codes if codes.size > CHUNK else chunks(codes)[0])
    net = ByteNetwork.fresh(seed)
    names = ("codes", "filters", "bias", "last", "offset")
    mean, square = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    for step in range(1, STEPS + 1):
        labels = np.arange(BATCH) % 2
        texts = [by_label[y][rng.integers(len(by_label[y]))] for y in labels]
        rows = np.concatenate([codes[rng.integers(codes.size - CHUNK + 1, size=(CHUNKS_PER_TEXT, 1)) + np.arange(CHUNK)]
                               for codes in texts])
        responses = net.responses(rows, net.tables())
        top = responses.argmax(axis=1)  # chunk x filter
        strongest = np.take_along_axis(responses, top[:, None], axis=1)[:, 0] + net.bias
        pooled = np.maximum(strongest, 0).reshape(BATCH, CHUNKS_PER_TEXT, FILTERS).mean(axis=1)
        error = (1 / (1 + np.exp(-(pooled @ net.last + net.offset))) - labels) / BATCH
        back = np.repeat(error[:, None] * net.last / CHUNKS_PER_TEXT, CHUNKS_PER_TEXT, axis=0) * (strongest > 0)
        grad = {"last": pooled.T @ error, "offset": error.sum(keepdims=True), "bias": back.sum(axis=0),
                "codes": np.zeros_like(net.codes), "filters": np.zeros_like(net.filters)}
        which = np.arange(FILTERS)
        for at in range(WIDTH):
            by_symbol = np.zeros((SYMBOLS, FILTERS))
            np.add.at(by_symbol, (np.take_along_axis(rows, top + at, axis=1), which[None]), back)
            grad["codes"] += by_symbol @ net.filters[at].T
            grad["filters"][at] = net.codes.T @ by_symbol
        for n in names:
            pull = grad[n] + 1e-4 * getattr(net, n)
            mean[n] = 0.9 * mean[n] + 0.1 * pull
            square[n] = 0.99 * square[n] + 0.01 * pull ** 2
            getattr(net, n)[...] -= 0.03 * (mean[n] / (1 - 0.9 ** step)) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", per_class: int = TEXTS_PER_CLASS) -> ByteNetwork:
    """Train on at most ``per_class`` of ``docs`` for each 0/1 label in ``labels``.

    Batches are balanced; the last layer is then set to the classes' true
    odds.  With one class only, every text gets that class's smoothed share.
    """
    examples, size = sample_labelled(docs, labels, label, per_class, doc_id, text)
    size = {0: 0, 1: 0} | size
    if {y for y, _ in examples} == {0, 1}:
        net = train(examples)
    else:
        net = ByteNetwork.fresh()
        net.last[:] = 0
    net.offset += np.log((size[1] + 1) / (size[0] + 1))
    return net


def quality_column(text: Column, net: ByteNetwork) -> Column:
    """Probability of label 1 for each text; null and empty texts are scored as one null byte."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = net.tables()
        for batch in batches:
            yield pd.Series([net.probability(t, tables) for t in batch], dtype=float)

    return score(text)
