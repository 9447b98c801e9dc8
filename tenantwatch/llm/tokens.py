"""Token ids of whole texts with a given public tokenizer file, encoding each distinct piece of text once.

The tokenizers handled here (byte-level and word-end BPE) never join
characters across the start of a run of white space. A text can therefore be
cut there, and its ids are the ids of the cuts one after the other. Natural
text repeats its words, so most cuts come from a bounded cache and the slow
merge loop runs only for new ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

from pyspark.sql import SparkSession

from tenantwatch.llm.words import WordCache

END_ID = 2  # appended to every document
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUTS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+$")
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
LATIN_WORD = re.compile(f" ?[{LATIN}]+")
MARKS = ".,!?;:%$#&*|"  # at the end of a word, these are encoded apart from its letters


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder`` (default: the folder in TOKENIZER_DIR) as text.

    Tasks get this text (a few megabytes, fixed by the file), so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def shared_spec(spark: SparkSession, name: str, folder: str | None = None):
    return spark.sparkContext.broadcast(tokenizer_spec(name, folder))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Its two caches hold ``cached`` strings at most."""

    def __init__(self, spec: str, cached: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        model = self.tokenizer.model
        model._resize_cache(0)  # the caches here replace the library's small one
        self.tokenizer.model = model
        self.merge = model.tokenize
        self.alphabet = {ord(c): self._shown(c) for c in map(chr, range(256)) if c == " " or re.match(f"[{LATIN}]", c)}
        self.plain = WordCache(self._whole, cached // 4)  # ids of the key
        self.spaced = WordCache(self._after_space, cached - cached // 4)  # ids of one space and the key; None if no cut is allowed there

    def _shown(self, text: str) -> str:
        """``text`` in the letters of the tokenizer's vocabulary."""
        normalizer = self.tokenizer.normalizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _whole(self, text: str) -> bytes:
        """A word of Latin letters is a single piece, each letter written the same way everywhere, so it goes straight to the merges."""
        if LATIN_WORD.fullmatch(text):
            return array("I", [t.id for t in self.merge(text.translate(self.alphabet))]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _after_space(self, piece: str) -> bytes | None:
        """The letters of a word and the marks after it, and lines, are looked up apart: far fewer strings are new."""
        if piece.isalpha():  # most new pieces; kept here alone, so that both caches have room for more
            return self._whole(" " + piece)
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        known = self.plain
        letters = piece.rstrip(MARKS)
        if letters.isalpha():
            return self.spaced[letters] + known[piece[len(letters) :]]
        head, feed, rest = piece.partition("\n")
        if feed and not head[-1].isspace() and rest.rstrip(MARKS).isalpha():
            letters = rest.rstrip(MARKS)
            return self.spaced[head] + known[feed] + known[letters] + known[rest[len(letters) :]]
        return known[" " + piece]

    def _text(self, text: str) -> bytes:
        start, *pieces = text.split(" ")
        if not start[-1:].isspace():
            try:
                return self.plain[start] + b"".join(map(self.spaced.__getitem__, pieces))
            except TypeError:  # a piece that may not be cut at its space
                pass
        return b"".join(map(self.plain.__getitem__, CUTS.findall(text)))

    def encode(self, texts: list[str]):
        """Yields the ids of each text, in order."""
        return map(self._text, texts)


_encoders: dict[str, TextEncoder] = {}


def encoder(spec: str) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file; its caches serve all tasks of the worker."""
    key = hashlib.sha1(spec.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = TextEncoder(spec)
    return _encoders[key]
