"""Secrets in texts: known forms by pattern, and passwords by how many guesses they would take.

Known forms are assignments to names like ``password``, access key ids and long
hexadecimal strings. A password has no form, but the words before it tell where
one may stand. What stands there may still be plain language, so it is cut into
words, dates, repeats, keyboard walks and other characters in the way that a
guesser would find it soonest. Only what takes very many guesses even so is a
secret.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import date
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwatch.llm.tokens import tokenizer_spec

GUESSES = 10.0  # decimal digits of the number of guesses from which a value counts as a secret

ASCII_CASELESS = re.ASCII | re.IGNORECASE
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ASCII_CASELESS)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|(?:api|access|secret)[ _-]?key|credentials?|login)["']?"""
    r"""(?:\x20*(?:[:=]>?|->)\x20*|\x20+(?:is|was|set\x20to)\x20+)["'`]?([^\s"'`]{6,})""",
    ASCII_CASELESS,
)
STEMS = ("pass", "pwd", "pin", "secret", "token", "key", "credential", "login")  # each context has one of them
ORDER = ("assign", "access", "hex", "guess")

KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SWAPS = str.maketrans("4@310$57", "aaeiosst")  # characters that stand for similar letters
YEARS = 130  # that a guesser tries
SHORTEST, LONGEST_WORD = 3, 24
CUT = log10(2)  # for where a part ends


def _neighbours() -> dict[str, str]:
    """The keys around each key."""
    at = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
    return {a: "".join(b for b, (s, d) in at.items() if abs(r - s) <= 1 and abs(c - d) <= 1 and a != b) for a, (r, c) in at.items()}


NEAR = _neighbours()
DATES = (  # with marks between the numbers, and without
    re.compile(r"(\d{1,4})([-/._])(\d{1,2})\2(\d{1,4})"), re.compile(r"(\d{4})()(\d\d)(\d\d)"), re.compile(r"(\d\d)()(\d\d)(\d{4}|\d\d)"),
)
YEAR = re.compile(r"(?:19|20)\d\d")


def common_words(tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> dict[str, int]:
    """Whole words of a tokenizer's vocabulary with their rank; the more frequent come first."""
    vocabulary = json.loads(tokenizer_spec(tokenizer, folder))["model"]["vocab"]
    words = sorted((number, token[:-4]) for token, number in vocabulary.items() if token.endswith("</w>"))
    words = [word for _, word in words if len(word) >= SHORTEST and word.isascii() and word.isalpha()]
    return {word: rank for rank, word in enumerate(words, 1)}


def _character(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000)


def _is_date(parts: tuple[str, ...]) -> bool:
    """Whether three numbers are a day of the calendar: year first or last, day and month either way round."""
    for year, month, day in (parts, parts[::-1], (parts[2], parts[0], parts[1])):
        if len(year) in (2, 4) and len(month) <= 2 and len(day) <= 2:
            full = int(year) if len(year) == 4 else 2000 + int(year)
            try:
                date(full, int(month), int(day))
            except ValueError:
                continue
            if len(year) == 2 or 1900 <= full < 1900 + YEARS + 1:
                return True
    return False


def guessable_parts(value: str, words: dict[str, int]) -> list[tuple[int, int, float]]:
    """(start, end, decimal digits of guesses) of the words, dates, repeats and keyboard walks in ``value``."""
    low, n, parts = value.lower(), len(value), []
    if len(low) != n:  # a letter whose small form is longer
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    plain = low.translate(SWAPS)
    for start in range(n - SHORTEST + 1):
        for end in range(start + SHORTEST, min(n, start + LONGEST_WORD) + 1):
            rank = words.get(low[start:end]) or words.get(plain[start:end])
            if rank:
                changes = sum(c.isupper() for c in value[start + 1 : end]) + sum(a != b for a, b in zip(low[start:end], plain[start:end]) if low[start:end] not in words)
                parts.append((start, end, log10(rank + 1) + CUT * (changes + value[start].isupper())))
        year = YEAR.match(value, start)
        if year:
            parts.append((start, year.end(), log10(YEARS)))
        for form in DATES if value[start].isdigit() else ():
            found = form.match(value, start)
            if found and _is_date((found[1], found[3], found[4])):
                parts.append((start, found.end(), log10(365 * YEARS) + (log10(4) if found[2] else 0)))
    start = 0
    for i in range(1, n + 1):
        if i == n or low[i] not in NEAR.get(low[i - 1], ""):
            if i - start > SHORTEST:
                steps = [KEYBOARD_STEP.get(low[k : k + 2]) for k in range(start, i - 1)]
                turns = 1 + sum(a != b for a, b in zip(steps, steps[1:]))
                parts.append((start, i, log10(len(NEAR) * (i - start)) + turns * log10(8)))
            start = i
    for period in range(1, 5):
        start = 0
        for i in range(period, n + 1):
            if i == n or value[i] != value[i - period]:
                times = (i - start) // period
                if times >= 2 and times * period > SHORTEST:
                    parts.append((start, start + times * period, sum(map(_character, value[start : start + period])) + log10(times)))
                start = i - period + 1
    return parts


def _steps() -> dict[str, tuple[int, int]]:
    """The direction from each key to its neighbours."""
    at = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
    return {a + b: (at[b][0] - at[a][0], at[b][1] - at[a][1]) for a, near in NEAR.items() for b in near}


KEYBOARD_STEP = _steps()


def guess_digits(value: str, words: dict[str, int]) -> float:
    """Decimal digits of the number of guesses that find ``value``, by the cheapest way to cut it into parts and single characters."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, digits in guessable_parts(value, words):
        ending.setdefault(end, []).append((start, digits + CUT))
    least = [0.0]
    for end, c in enumerate(value, 1):
        ways = (least[start] + digits for start, digits in ending.get(end, ()))
        least.append(min(least[-1] + _character(c), *ways, float("inf")))
    return least[-1]


def find_secrets(text: str, words: dict[str, int], least: float = GUESSES) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, guess digits) of each secret in ``text``, by start; see ``with_secrets``."""
    low = text.lower()
    context = any(stem in low for stem in STEMS)
    found = []
    if context:
        found += [("assign", m.start(), m.end(), guess_digits(m[2], words)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), None) for m in HEX.finditer(text)]
    if context:
        known = [(start, end) for _, start, end, _ in found]
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)]}>")
            start, end = m.start(1), m.start(1) + len(value)
            if len(value) >= 6 and not any(a < end and start < b for a, b in known):
                digits = guess_digits(value, words)
                if digits >= least:
                    found.append(("guess", start, end, digits))
    return sorted(found, key=lambda s: (s[1], ORDER.index(s[0])))


def with_secrets(docs: DataFrame, words: dict[str, int], column: str = "secrets") -> DataFrame:
    """``docs`` (text) with an array ``column`` of the secrets in each text: kind, start, end (code points), guess_digits.

    - assign: a value of 6 or more characters given to a password, secret, token or API key;
    - access: an access key id of 20 or more characters;
    - hex: 24 or more hexadecimal digits;
    - guess: another value after words that announce a password, if it takes 10**GUESSES guesses or more.

    The first three may overlap each other, the last overlaps none of them. ``words``
    ranks common words; see ``common_words``. Null and empty texts hold no secret.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)  # bounded by the vocabulary file

    @F.pandas_udf("array<struct<kind: string, start: long, end: long, guess_digits: double>>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([find_secrets(t or "", shared.value) for t in part])

    return docs.withColumn(column, find("text"))


def spans_text(secrets: Column) -> Column:
    """The secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
