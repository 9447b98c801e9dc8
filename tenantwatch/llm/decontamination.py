"""Documents that contain benchmark questions, also with other numbers, names or units."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwatch.llm.words import WINDOW_MULTIPLIERS, WordCache, mixed

WINDOW = 8  # words of a template window
TEMPLATE_WORDS = 4  # shorter questions are found by their exact words, as a template of them says too little
LEAST_WINDOWS = 3  # windows of a question that a document must hold, or all if it has fewer
BLOCK_BYTES = 32_000_000  # benchmark text that tasks hold at once

NUMBER = re.compile(r"[+-]?\d[\d.,]*")
QUANTITY = re.compile(r"([+-]?\d[\d.,]*)(\D+)")
# Units and currencies that may stand after or around a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yards mile miles mg g kg t lb lbs oz ml l s sec seconds min minutes h hour hours "
    "day days week weeks month months year years % percent $ € £ usd eur dollars euros cents degrees °c °f kb mb gb w kw v a hz".split()
)
EDGES = ".,;:!?()[]{}\"'«»“”"
PLAIN, SLOT, NAME = 0, 1, 2


def _template(word: str) -> tuple[int, int, int]:
    """(kind, hash as itself, hash in a template) of a word: numbers, quantities and units are slots, capitals may be names."""
    bare = word.strip(EDGES)
    low = bare.lower()
    own = xxhash.xxh3_64_intdigest(low.encode("utf-8", "surrogatepass"))
    kind, shown = PLAIN, None
    if not bare.isalpha():  # letters alone are no number
        quantity = QUANTITY.fullmatch(bare)
        if NUMBER.fullmatch(bare):
            kind, shown = SLOT, "<number>"
        elif quantity and quantity[2].lower() in UNITS:
            kind, shown = SLOT, "<quantity>"
    if not shown and len(bare) > 1 and low in UNITS:
        kind, shown = SLOT, "<unit>"
    elif not shown and bare[:1].isupper():
        kind = NAME
    return kind, own, xxhash.xxh3_64_intdigest(shown) if shown else own


NOTES = np.uint64(7)  # the lowest bits of a packed word: its kind, and whether a sentence ends with it
ENDS = np.uint64(4)
MULTIPLIER = np.uint64(WINDOW_MULTIPLIERS[0])
NAME_HASH = np.uint64(xxhash.xxh3_64_intdigest("<name>")) & ~NOTES


def _packed(word: str) -> int:
    kind, _, shown = _template(word)
    return shown & ~7 | (4 if word[-1] in ".!?:" else 0) | kind


class Templates:
    """Canonical words of texts.

    A capital inside a sentence marks a name. At the start of a sentence it may
    or may not, and a question quoted inside a sentence starts with a capital
    too, so each text is read both ways.
    """

    def __init__(self):
        self.packed = WordCache(_packed)
        self.own = WordCache(lambda w: _template(w)[1])

    def read(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(template hashes, is surely a slot) of each word. In the second row of hashes, capitals at sentence starts are names too."""
        packed = self.packed.array(words, np.uint64)
        notes = packed & NOTES
        kind = notes & ~ENDS
        capital = kind == NAME
        name = capital.copy()
        name[:1] = False
        name[1:] &= notes[:-1] < ENDS
        return np.where(np.stack([name, capital]), NAME_HASH, packed & ~NOTES), name | (kind == SLOT)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words of each row, made from the hashes of its halves."""
    if size == 1:
        return hashes
    left, n = size // 2, hashes.shape[-1] - size + 1
    if n <= 0:
        return hashes[..., :0]
    first = _runs(hashes, left)
    second = first if size == 2 * left else _runs(hashes, size - left)
    return mixed(first[..., :n] * MULTIPLIER + second[..., left : left + n])


def _speaks(values: np.ndarray, found: np.ndarray, slots: np.ndarray, found_slots: np.ndarray) -> bool:
    """Whether a window of a text with the template of a question's window is a sign of that question.

    It is if half of its words are unchanged. Otherwise only sure slots may
    differ, and two plain words must stand between them or the slots must be
    consistent: one value of the question stands for one value of the text, and
    the other way round.
    """
    same = values == found
    if 2 * same.sum() >= len(same):
        return True
    both = slots & found_slots
    if not (same | both).all():
        return False
    pairs = set(zip(values[both].tolist(), found[both].tolist()))
    return (same & ~slots).sum() >= 2 or len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)


class Questions:
    """Windows of a block of benchmark questions, sorted by hash: of templates, or of the words themselves for very short questions."""

    def __init__(self, items: list[tuple[int, str]]):
        read, rows = Templates(), defaultdict(set)
        self.items: dict[int, list[tuple[np.ndarray, np.ndarray, int]]] = defaultdict(list)
        for item, text in items:
            words = (text or "").split()
            if not any(w.strip(EDGES) for w in words):
                continue
            shown, slot = read.read(words)
            own = read.own.array(words, np.uint64)
            size = min(WINDOW, len(words))
            windows = _runs(own[None] if size < TEMPLATE_WORDS else shown, size)
            variant = len(self.items[item])  # texts that share an item_id stay apart
            self.items[item].append((own, slot, windows.shape[1]))
            rows[size] |= {(h, item, variant, i) for row in windows.tolist() for i, h in enumerate(row)}
        self.hashes, self.places = {}, {}
        for size, found in rows.items():
            ordered = sorted(found)
            self.hashes[size] = np.array([r[0] for r in ordered], np.uint64)
            self.places[size] = [r[1:] for r in ordered]
        self.marks = {n: self._marks(hashes) for n, hashes in self.hashes.items()}

    @staticmethod
    def _marks(hashes: np.ndarray) -> tuple[np.uint64, np.ndarray]:
        """Which leading bits occur: most windows of a text are ruled out by one look at this table."""
        bits = 8 + len(hashes).bit_length()
        shift = np.uint64(64 - bits)
        seen = np.zeros(1 << bits, bool)
        seen[hashes >> shift] = True
        return shift, seen

    def find(self, text: str, read: Templates) -> list[tuple[int, int, int]]:
        """(item_id, windows, changed) of each question in ``text``: changed counts slots that hold another value.

        Windows count together if they lie at one distance from the question's
        own. Each speaks for itself, so one odd slot doesn't hide the question.
        """
        words = text.split()
        shown, slot = read.read(words)
        own = read.own.array(words, np.uint64) if min(self.hashes, default=WINDOW) < TEMPLATE_WORDS else None
        lines = defaultdict(set)
        for size, hashes in self.hashes.items():
            shift, seen = self.marks[size]
            windows = _runs(own[None] if size < TEMPLATE_WORDS else shown, size)
            row, at = np.nonzero(seen[windows >> shift])
            if not len(at):
                continue
            wanted = windows[row, at]
            first, last = np.searchsorted(hashes, wanted, "left"), np.searchsorted(hashes, wanted, "right")
            for k in np.flatnonzero(first < last):
                for item, variant, place in self.places[size][first[k] : last[k]]:
                    lines[item, variant, int(at[k]) - place].add(place)
        if not lines:
            return []
        own = read.own.array(words, np.uint64) if own is None else own
        best: dict[int, tuple[int, int]] = {}
        for (item, variant, shift), places in lines.items():
            values, slots, total = self.items[item][variant]
            least, size = min(LEAST_WINDOWS, total), min(WINDOW, len(values))
            if len(places) < least:
                continue
            spans = [(slice(p, p + size), slice(p + shift, p + shift + size)) for p in places]
            spans = [(a, b) for a, b in spans if _speaks(values[a], own[b], slots[a], slot[b])]
            if len(spans) >= least:
                changed = len({a.start + int(i) for a, b in spans for i in np.flatnonzero(values[a] != own[b])})
                best[item] = max(best.get(item, (0, -len(values))), (len(spans), -changed))
        return [(item, windows, -changed) for item, (windows, changed) in sorted(best.items())]


def question_blocks(benchmark: DataFrame) -> Iterator[Questions]:
    """The questions of ``benchmark`` (item_id, text) in blocks of about ``BLOCK_BYTES``, whatever their number."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Questions([(r["item_id"], r["text"]) for r in part.select("item_id", "text").distinct().orderBy("item_id", "text").collect()])


def with_questions(docs: DataFrame, questions: Questions, column: str) -> DataFrame:
    """``docs`` (text) with the questions found in each text. Null and empty texts hold none."""
    shared = docs.sparkSession.sparkContext.broadcast(questions)  # one block

    @F.pandas_udf("array<struct<item_id: long, windows: int, changed_slots: int>>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = Templates()
        for part in parts:
            yield pd.Series([shared.value.find(t or "", read) for t in part])

    return docs.withColumn(column, find("text"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and benchmark question it holds."""
    found = None
    for questions in question_blocks(benchmark):
        part = with_questions(docs.select("doc_id", "text"), questions, "_found").select("doc_id", F.inline("_found"))
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question."""
    for questions in question_blocks(benchmark):
        docs = with_questions(docs, questions, "_found").where(F.size("_found") == 0).drop("_found")
    return docs
