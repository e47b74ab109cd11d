"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over words and word beginnings that
tell the labels apart.  An inverted index over the examples keeps, for every
term and block of examples, the largest weight; blocks whose bound cannot reach
the nearest examples found so far are passed over, so the search is exact.
Neighbours vote by similarity, and the votes are calibrated on the examples
themselves, each scored without itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.rows import sample_labelled

#: Labelled texts read per class; they are the examples.
EXAMPLES_PER_CLASS = 1500
#: Terms are kept if the classes differ in them by this many standard deviations, the strongest first.
MIN_DEVIATIONS = 5.0
MAX_TERMS = 2000
BEGINNINGS = (4, 5, 6)
NEIGHBOURS = 15
BLOCK = 32
CACHED_WORDS = 200_000

_WORD = re.compile(r"\w+")
_RESULT = "score double, evidence array<string>"


def terms_of(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word] + [word[:n] + "*" for n in BEGINNINGS if len(word) >= n]


class TermCounter:
    """Counts the known terms of a text."""

    def __init__(self, terms: list[str]):
        self.numbers = {t: n for n, t in enumerate(terms)}
        self._seen: dict[str, tuple[int, ...]] = {}

    def _of(self, word: str) -> tuple[int, ...]:
        found = self._seen.get(word)
        if found is None:
            found = tuple(self.numbers[t] for t in terms_of(word) if t in self.numbers)
            if len(self._seen) < CACHED_WORDS:
                self._seen[word] = found
        return found

    def count(self, text: str | None) -> dict[int, int]:
        hits = filter(None, map(self._of, _WORD.findall((text or "").lower())))
        return Counter(number for hit in hits for number in hit)


def telling_terms(examples: list[tuple[int, str]]) -> list[str]:
    """Terms whose share of documents differs between labels 1 and 0."""
    seen = {0: Counter(), 1: Counter()}
    size = Counter(label for label, _ in examples)
    for label, text in examples:
        seen[label].update({t for w in set(_WORD.findall(text.lower())) for t in terms_of(w)})
    strength = {}
    for term in seen[0].keys() | seen[1].keys():
        total = seen[0][term] + seen[1][term]
        share = size[1] / len(examples)
        spread = np.sqrt(total * share * (1 - share))
        if total >= 8 and spread and abs(seen[1][term] - total * share) >= MIN_DEVIATIONS * spread:
            strength[term] = abs(seen[1][term] - total * share) / spread
    return sorted(strength, key=lambda t: (-strength[t], t))[:MAX_TERMS]


class ExampleIndex:
    """Block-max inverted index over unit vectors, each a dict of term and weight."""

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.blocks = -(-len(vectors) // BLOCK)
        rows = sorted((t, e, w) for e, v in enumerate(vectors) for t, w in v.items())
        self.example = np.array([e for _, e, _ in rows], dtype=np.int64)
        self.weight = np.array([w for _, _, w in rows])
        cell = np.array([t * self.blocks + e // BLOCK for t, e, _ in rows], dtype=np.int64)
        self.starts = np.searchsorted(cell, np.arange(terms * self.blocks + 1)).tolist()
        self.highest = np.zeros(terms * self.blocks)
        np.maximum.at(self.highest, cell, self.weight)
        self.highest = self.highest.reshape(terms, self.blocks)

    def nearest(self, query: dict[int, float], count: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` examples of highest cosine above 0, earlier ones first where equal."""
        terms = list(query)
        bounds = np.array(list(query.values())) @ self.highest[terms]
        best, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or (scores.size == count and bounds[block] < scores[-1] - 1e-12):
                break
            found = np.zeros(BLOCK)
            for term in terms:
                start, end = self.starts[term * self.blocks + block], self.starts[term * self.blocks + block + 1]
                found[self.example[start:end] - block * BLOCK] += query[term] * self.weight[start:end]
            if without // BLOCK == block:
                found[without % BLOCK] = 0
            hits = np.flatnonzero(found)
            best, scores = np.concatenate([best, hits + block * BLOCK]), np.concatenate([scores, found[hits]])
            order = np.lexsort((best, -scores.round(12)))[:count]
            best, scores = best[order], scores[order]
        return best, scores


@dataclass
class ToxicityModel:
    """Examples with their labels and class weights, term weights and calibration."""

    terms: list[str]
    rarity: np.ndarray
    index: ExampleIndex
    vectors: list[dict[int, float]]
    labels: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        raw = {t: (1 + np.log(n)) * self.rarity[t] for t, n in sorted(counts.items())}
        length = np.sqrt(sum(w * w for w in raw.values()))
        return {t: float(w / length) for t, w in raw.items()} if length else {}

    def vote(self, vector: dict[int, float], without: int = -1) -> tuple[float, np.ndarray]:
        """Log-odds of the neighbours' votes, and the neighbours.

        A text without known terms is equally near all examples without any.
        """
        if vector:
            near, nearness = self.index.nearest(vector, NEIGHBOURS, without)
        else:
            near = np.array([e for e, v in enumerate(self.vectors) if not v and e != without], dtype=np.int64)
            nearness = np.ones(near.size)
        votes = nearness * self.weights[near]
        toxic = votes[self.labels[near] == 1].sum()
        prior = self.weights[self.labels == 1].sum() / self.weights.sum()
        share = (toxic + prior * self.weights.mean()) / (votes.sum() + self.weights.mean())
        share = min(max(share, 1e-6), 1 - 1e-6)
        return float(np.log(share / (1 - share))), near

    def score(self, odds: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * odds + self.shift))))

    def calibrate(self) -> None:
        """Fit a logistic curve from the examples' votes to their labels, by Newton steps."""
        x = np.array([self.vote(v, without=e)[0] for e, v in enumerate(self.vectors)])
        design, w = np.stack([x, np.ones_like(x)], axis=1), self.weights / self.weights.mean()
        at = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-design @ at))
            pull = design.T @ (w * (self.labels - p)) - 0.1 * (at - [1.0, 0.0])
            at = at + np.linalg.solve(design.T @ (design * (w * p * (1 - p))[:, None]) + 0.1 * np.eye(2), pull)
        self.slope, self.shift = max(at[0], 0.01), at[1]


def document_frequencies(docs: DataFrame, text: str, terms: list[str]) -> np.ndarray:
    """In how many of ``docs`` each term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, total = TermCounter(terms), np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for body in batch[text]:
                total[list(counter.count(body))] += 1
        yield pd.DataFrame({"term": np.arange(len(terms)), "n": total})

    found = docs.select(text).mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(len(terms))
    for row in found.collect():
        total[row["term"]] = row["n"]
    return total


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """Learn from the documents in ``labels`` (ids and a 0/1 label); term rarity comes from all of ``docs``.

    At most ``per_class`` documents of each label become examples; they are
    weighted so that the classes keep their shares of ``labels``.
    """
    examples, shares = sample_labelled(docs, labels, label, per_class, doc_id, text)
    taken = Counter(y for y, _ in examples)
    terms = telling_terms(examples) if len(taken) == 2 else []
    rarity = np.log((docs.count() + 1) / (document_frequencies(docs, text, terms) + 1)) + 1 if terms else np.ones(0)
    counter = TermCounter(terms)
    counted = [(counter.count(t), y) for y, t in examples]
    counted.sort(key=lambda x: (sorted(x[0]), x[1]))  # alike examples share a block, which keeps bounds tight
    labels = np.array([y for _, y in counted], dtype=np.int64)
    weights = np.array([shares[y] / taken[y] for y in labels.tolist()], dtype=float)
    model = ToxicityModel(terms, rarity, None, [], labels, weights)
    model.vectors = [model.vector(c) for c, _ in counted]
    model.index = ExampleIndex(model.vectors, len(terms))
    if len(taken) == 2:
        model.calibrate()
    return model


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """A struct for each text: ``score``, and as ``evidence`` the terms it shares with toxic neighbours.

    Null and empty texts get the score of texts without telling terms.
    Without examples every score is 0.
    """

    @F.pandas_udf(_RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TermCounter(model.terms)

        @lru_cache(maxsize=50_000)
        def judge(counts: tuple[tuple[int, int], ...]) -> tuple[float, list[str]]:
            vector = model.vector(dict(counts))
            odds, near = model.vote(vector)
            shared = {t for e in near if model.labels[e] == 1 for t in model.vectors[e]} & vector.keys()
            return model.score(odds), [model.terms[t] for t in sorted(shared)]

        for batch in batches:
            yield pd.DataFrame([judge(tuple(sorted(counter.count(t).items()))) if model.labels.size else (0.0, [])
                                for t in batch], columns=["score", "evidence"])

    return score(text)
