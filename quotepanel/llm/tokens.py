"""Token ids of a byte-level BPE vocabulary, with a cache over words."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache, partial

import tiktoken

#: How the vocabulary's training split text into words before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: A token of its own wherever a text has it; its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"
#: Where a stop, comma or line end may share a token with what precedes it.
_MARKS_TOGETHER = re.compile(r"[.,\n](?:(?<=[^\w\s][.,])|(?<=_[.,])|(?<=\s\s[.,])|(?<=\s\n))")
#: A space that may share a token with white space before it.
_SPACES_TOGETHER = re.compile(r" (?<=\s )(?!\S)")
#: Words remembered by a worker, about 60 MB.
CACHED_WORDS = 250_000


class WordTokens(dict):
    """Little-endian 32-bit token ids of words; each starts with its preceding space.

    Splitting at single spaces never cuts a token, because the vocabulary's
    split pattern joins a space only to what follows it.  Runs of white space
    can form tokens of their own, so texts that have them are encoded whole.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens={END_OF_TEXT: len(ranks)})
        self._encode, self._encode_whole = encoding.encode_ordinary, partial(encoding.encode, allowed_special="all")

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._encode(word)).tobytes()
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if "  " in text or "\0" in text or END_OF_TEXT in text or _SPACES_TOGETHER.search(text):
            return array("I", self._encode_whole(text)).tobytes()
        words = text.replace(" ", "\0 ")
        if not _MARKS_TOGETHER.search(text):  # then stops and commas are tokens apart from their words
            words = words.replace(",", "\0,").replace(".", "\0.").replace("\n", "\0\n")
            words = words.replace(" \0,", " ,").replace(" \0.", " .")  # unless a space joins them
        return b"".join(map(self.__getitem__, words.split("\0")))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The worker's tokeniser for the rank file at ``path``, loaded once."""
    return WordTokens(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
