"""SentencePiece encoding and decoding of merge-type (BPE) models.

An encoding by merges is the one sequence of pieces in which every two
neighbours stay apart when their joined text is merged anew.  So a text is
covered with the longest pieces from left to right; where a piece does not go
with the one before it, shorter ones are tried, and positions from which no
piece leads on are remembered and not tried again.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections import defaultdict
from functools import lru_cache
from itertools import groupby

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
#: Stands for a space in pieces.
SPACE = "▁"
#: Words that no piece spans: a letter or digit ends one if a space, a line end or a sign ("_" and "²" included) follows.
WORD = re.compile(rf"{SPACE}*[^\W_²]+|{SPACE}*(?:[^\w{SPACE}\n]|[_²])+[^\W_²]*|{SPACE}+|\n")
#: Words and pairs of pieces that a worker remembers, some 200 and 50 MB.
CACHED_WORDS, CACHED_PAIRS = 1_000_000, 500_000

codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceCodec(dict):
    """Little-endian 32-bit ids of words for the model at ``path``."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        self.begin, self.end = (array("I", [i]).tobytes() for i in (model.bos_id(), model.eos_id()))
        self.bytes_ids, self.ids, self.scores, self.surface = {}, {}, {}, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes_ids[value] = i
                self.surface.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.surface.append(b"" if model.is_control(i) else " ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.control = {i for i in range(model.vocab_size()) if model.is_control(i)}
        self.opens_with_space = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        self.letters = {letter for piece in self.ids for letter in piece}
        if len(self.bytes_ids) < 256 or not self.letters <= self.ids.keys() or any(
                len(WORD.findall(piece)) > 1 for piece in self.ids):
            raise ValueError(f"{path} needs pieces for all bytes and letters, and none that spans two words")
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.reach = max(map(len, self.ids))
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), "")
                        for piece in self.ids}
        self.fitting, self.pairs = defaultdict(dict), 0

    def merged(self, text: str) -> list[str]:
        """The pieces of a short ``text`` by merging: the best pair first, of equals the leftmost."""
        score, none = self.scores.get, -float("inf")
        pieces = list(text)
        scores = [score(a + b, none) for a, b in zip(pieces, pieces[1:])]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(pieces[at - 1] + pieces[at], none)
            if at < len(scores):
                scores[at] = score(pieces[at] + pieces[at + 1], none)
        return pieces

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` whole and apart from ``before`` (empty at the start of a word)."""
        if self.pairs == CACHED_PAIRS:
            self.fitting.clear()
            self.pairs = 0
        self.pairs += 1
        fits = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.fitting[before][piece] = fits
        return fits

    def longest(self, text: str, at: int) -> str:
        """The longest piece that ``text`` has at ``at``."""
        return next(self.matcher.iter_long(text[at:at + self.reach]))[1]

    def pieces(self, text: str) -> list[str]:
        """The encoding of ``text``, which has only letters of the model."""
        failed = bytearray(len(text) // 8 + 1)  # a bit for each position
        found, at, before, piece = [], 0, "", self.longest(text, 0)
        while True:
            fitting = self.fitting[before]
            while piece:
                fits = fitting.get(piece)
                if self.fits(before, piece) if fits is None else fits:
                    end = at + len(piece)
                    if not failed[end >> 3] >> (end & 7) & 1:
                        break
                piece = self.shorter[piece]
            if not piece:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at, before = at - len(piece), found[-1] if found else ""
                continue
            found.append(piece)
            if end == len(text):
                return found
            at, before, piece = end, piece, self.longest(text, end)

    def __missing__(self, word: str) -> bytes:
        ids = array("I")
        for known, letters in groupby(word, self.letters.__contains__):
            run = "".join(letters)
            ids.extend(map(self.ids.__getitem__, self.pieces(run)) if known else map(self.bytes_ids.__getitem__, run.encode()))
        ids = ids.tobytes()
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([self.begin, *map(self.__getitem__, WORD.findall(self.normalize(text))), self.end])

    def decode(self, token_ids: bytes) -> str:
        ids = array("I", token_ids)
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "each_byte")
        first = next((i for i in ids if i not in self.control), None)
        return text[1:] if first in self.opens_with_space else text


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The worker's codec for the model at ``path``, loaded once."""
    return PieceCodec(path)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encoded(text: Column, folder: str | None = None) -> Column:
    """Token ids of whole texts with begin and end marks, as little-endian 32-bit integers; null counts as empty."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(piece_codec(model_path(folder)).encode)

    return encode(F.coalesce(text, F.lit("")))


def decoded(token_ids: Column, folder: str | None = None) -> Column:
    """The text that ``token_ids`` stand for; null stays null."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(piece_codec(model_path(folder)).decode, na_action="ignore")

    return decode(token_ids)
