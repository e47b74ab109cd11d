"""Language identification by compression with per-language dictionaries.

A text compresses best against text of its own language.  For every language
seen in labelled rows, a raw-content zstandard dictionary is built from
sampled text.  A document is cut into blocks, every block is encoded once per
language, and the language with the smallest total wins.  Where the best two
totals are closer, for the text's length, than in nearly all labelled texts
kept out of the dictionaries, the decision is not accepted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.rows import sample_by_class

UNDETERMINED = "und"
#: Labelled texts read per language to fill its dictionary.
TEXTS_PER_LANGUAGE = 400
#: One labelled text in so many is kept out of the dictionaries, to learn how far apart encodings are.
KEPT_OUT = 5
#: Share of the kept-out texts that may fall short of the least gap.
SHORT_OF_GAP = 0.01
DICTIONARY_BYTES = 64 * 1024
#: The end of a dictionary, which is cheapest to refer to, holds the commonest words.
WORD_BYTES = 16 * 1024
PIECE_BYTES = 256
BLOCK_BYTES = 4096
LEVEL = 6
MIN_MATCH = 4
#: Follows every block.  It costs next to nothing, but without it the encoder
#: would store very short texts uncompressed, at one size for all languages.
FILLER = bytes(128)
#: Decisions with a lower score are not accepted; the least gap scores this much.
MIN_SCORE = 0.5

_RESULT = "lang_pred string, score double, accepted boolean"


class Dictionaries(dict[str, bytes]):
    """Raw dictionary content by language, and the least gap that sets a language apart, in bytes per byte of text."""

    least_gap = 0.0


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                     per_language: int = TEXTS_PER_LANGUAGE) -> Dictionaries:
    """Raw dictionary content for each language of ``labelled``.

    At most ``per_language`` distinct texts a language fill the dictionaries.
    Their pieces are taken in turn from all texts until the dictionary is
    full, so a few long texts don't fill it alone.  A quarter as many more are
    kept out and set the least gap.
    """
    texts: dict[str, list[bytes]] = {}
    for code, body in sample_by_class(labelled.where(F.col(text).rlike(r"\p{L}")), lang, text,
                                      per_language * KEPT_OUT // (KEPT_OUT - 1)):
        texts.setdefault(code, []).append(body)
    found = Dictionaries()
    for code, bodies in texts.items():
        found[code] = dictionary_content([b.lower().encode() for n, b in enumerate(bodies, 1) if n % KEPT_OUT])
    encoder = LanguageEncoder(found)
    decided = []
    for code, bodies in texts.items():
        kept_out = bodies[KEPT_OUT - 1::KEPT_OUT]
        joined = " ".join(kept_out)  # in blocks of full length, encodings are closer than in short texts
        kept_out += [joined[i:i + BLOCK_BYTES] for i in range(0, len(joined), BLOCK_BYTES)]
        decided += [(code, *encoder.nearest(body)) for body in kept_out]
    found.least_gap = least_gap([gap for code, nearest, gap in decided if nearest == code])
    return found


def least_gap(gaps: list[float]) -> float:
    """The gap that all but ``SHORT_OF_GAP`` of ``gaps`` reach; half the smallest if they are too few to tell."""
    gaps, short = sorted(gaps), int(SHORT_OF_GAP * (len(gaps) + 1))
    return gaps[short - 1] if short else gaps[0] / 2 if gaps else 0.0


def dictionary_content(bodies: list[bytes], size: int = DICTIONARY_BYTES, word_bytes: int = WORD_BYTES) -> bytes:
    """Pieces of all ``bodies`` in turn, then their words from rare to common."""
    words, taken = [], 0
    for word, _ in Counter(w for b in bodies for w in b.split()).most_common():
        if taken + len(word) >= word_bytes:
            break
        words.append(word)
        taken += len(word) + 1
    pieces, turn = [], 0
    while taken < size and (row := [b[turn:turn + PIECE_BYTES] for b in bodies if len(b) > turn]):
        pieces += row
        taken += sum(len(p) + 1 for p in row)
        turn += PIECE_BYTES
    return b" ".join(pieces + words[::-1])[-size:] + b" "


class LanguageEncoder:
    """Total compressed sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.least_gap = getattr(dictionaries, "least_gap", 0.0)
        self._compressors = []
        for code in self.languages:
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(dictionaries[code]), min_match=MIN_MATCH,
                write_content_size=False, write_dict_id=False)
            content = zstandard.ZstdCompressionDict(dictionaries[code], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings))
        if len(self.languages) == 1:  # a single language is compared with none
            self._compressors.append(zstandard.ZstdCompressor(compression_params=settings))

    def sizes(self, text: str) -> np.ndarray:
        body = text.lower().encode("utf-8", "replace")
        blocks = [body[i:i + BLOCK_BYTES] + FILLER for i in range(0, len(body), BLOCK_BYTES)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self._compressors], dtype=float)

    def nearest(self, text: str) -> tuple[str, float]:
        """The language of the smallest encoding, and how much smaller it is than the next, per byte of ``text``."""
        sizes = self.sizes(text)
        best = int(sizes[:len(self.languages)].argmin())
        gap = np.delete(sizes, best).min() - sizes[best]
        return self.languages[best], max(float(gap), 0.0) / len(text.encode("utf-8", "replace"))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0, for a tie, towards 1; the least gap scores 0.5."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        language, gap = self.nearest(text)
        return language, gap / (gap + self.least_gap) if gap else 0.0


def language_column(text: Column, dictionaries: dict[str, bytes], min_score: float = MIN_SCORE) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``accepted`` for each text."""

    @F.pandas_udf(_RESULT)
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = LanguageEncoder(dictionaries)
        for batch in batches:
            found = pd.DataFrame([encoder.classify(t) for t in batch], columns=["lang_pred", "score"])
            found["accepted"] = (found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score)
            yield found

    return classify(text)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                       min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with the column ``language``, a struct as of :func:`language_column`.

    A null text, or one without a letter, is ``und`` with score 0 and not
    accepted, as is every text when no language was learned.  Equal sizes go
    to the first language in alphabetical order.  An existing column called
    ``language`` is replaced.
    """
    return docs.withColumn("language", language_column(F.col(text), dictionaries, min_score))
