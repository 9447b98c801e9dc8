"""Toxic spans and document scores from a conditional random field over words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwatch.llm.crf import Chain
from tenantwatch.llm.words import WordCache, shingle_set

SAMPLE = 1500  # documents of each label that a model is fitted on, at most
SAMPLE_WINDOW = 20_000  # characters; of a longer text, a window at a random place stands for it in the sample
PART_WORDS = 200_000  # that training works on at once
DOUBT = 4.0  # a word counts as toxic once clearly more than this many documents speak for it,
DOUBT_SHARE = 0.01  # and clearly more than this share of the toxic ones
CLEAN_WEIGHT = 3.0  # a clean document against a toxic one, as samples hold fewer clean ones than the corpus
ROUNDS = 20
EDGES = ".,;:!?()[]{}\"'*#$%&|"
REJECT = 0.7


def word_features(word: str) -> list[str]:
    """The word without case and marks, and its beginnings, which new forms share."""
    word = word.strip(EDGES).lower()
    return [word, *(f"{word[:n]}-" for n in (5, 6, 7) if len(word) > n)] if word else []


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE) -> pd.DataFrame:
    """text and ``label`` of up to ``rows`` documents per label value, chosen by a hash of doc_id."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("_y"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    parts = [known.where(F.col("_y") == y).orderBy(order, "doc_id").limit(rows) for y in (0, 1)]
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    found = texts.join(F.broadcast(parts[0].union(parts[1])), "doc_id").orderBy("doc_id")  # 2 * rows ids at most
    start = F.pmod(order, F.greatest(F.length("text") - SAMPLE_WINDOW, F.lit(0)) + 1) + 1
    return found.select(F.substring("text", start.cast("int"), F.lit(SAMPLE_WINDOW)).alias("text"), F.col("_y").alias(label)).toPandas()


def without_copies(texts: list[str], percent: int = 80) -> list[int]:
    """Places of the texts that share less than ``percent`` of their five-word windows with each earlier one kept."""
    kept, sets, holders = [], {}, defaultdict(list)
    for i, text in enumerate(texts):
        own = shingle_set(text, 5)
        least = own[:4].tolist()  # near copies have some of their smallest hashes in common
        others = {k for h in least for k in holders[h]}
        if any(100 * (both := len(np.intersect1d(own, sets[k], assume_unique=True))) >= percent * (len(own) + len(sets[k]) - both) for k in others):
            continue
        kept.append(i)
        sets[i] = own
        for h in least:
            holders[h].append(i)
    return kept


class ToxicityModel:
    """``weights`` of word features, a ``chain`` over the words, and a line from span evidence to document log odds."""

    def __init__(self, weights: dict[str, float], bias: float, chain: Chain, line: np.ndarray):
        self.weights, self.bias, self.chain, self.line = weights, bias, chain, line

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))

    def tag(self, texts: list[str], scores: WordCache) -> list[np.ndarray]:
        """The probability of being toxic for each word of each text."""
        words = [scores.array(t.split(), np.float64) for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        first = np.zeros(lengths.sum(), bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        found, _ = self.chain.marginals(np.concatenate([*words, np.empty(0)]), first)
        return np.split(found, np.cumsum(lengths)[:-1])

    def score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-self.line @ evidence(marginals))))


def evidence(marginals: np.ndarray) -> np.ndarray:
    """What a document's marginals say as a whole: the surest word, and the expected number of toxic words."""
    return np.array([1.0, marginals.max(initial=0.0), np.log1p(marginals.sum())])


class _Vocabulary:
    """Texts as arrays of word numbers, and the features of each word in one flat array."""

    def __init__(self, texts: list[str]):
        words: dict[str, int] = {}
        self.texts = [np.array([words.setdefault(w, len(words)) for w in t.split()], np.int32) for t in texts]
        self.names: dict[str, int] = {}
        owned = [[self.names.setdefault(f, len(self.names)) for f in word_features(w)] for w in words]
        self.sizes = np.array([len(o) for o in owned], np.int64)
        self.features = np.fromiter((f for o in owned for f in o), np.int32)

    def keep(self, kept: np.ndarray) -> None:
        """Forgets the features that ``kept`` (by feature) doesn't mark."""
        held = kept[self.features]
        self.sizes = np.bincount(self.owners()[held], minlength=len(self.sizes))
        self.features = self.features[held]

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``words``, feature) of each feature of each word."""
        sizes, first = self.sizes[words], (np.cumsum(self.sizes) - self.sizes)[words]
        at = np.repeat(np.arange(len(words)), sizes)
        return at, self.features[np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)]


def fit(sample: pd.DataFrame) -> ToxicityModel:
    """Labels the words of the sample, then trains the random field on them and the line on the document labels.

    A word of a toxic document is labelled toxic if its features occur in
    toxic documents far more often than in others; all other words are not.
    Without any toxic document every score is low. Copies speak once.
    """
    sample = sample.iloc[without_copies(sample["text"].tolist())]
    known, toxic = _Vocabulary(sample["text"].tolist()), sample["toxic"].to_numpy(bool)
    seen = np.zeros((2, len(known.names)))
    for words, y in zip(known.texts, toxic):
        seen[int(y), np.unique(known.of(np.unique(words))[1])] += 1
    share = toxic.mean() if len(toxic) else 0.0
    doubt = max(DOUBT, DOUBT_SHARE * toxic.sum())
    clean = max(1.0, CLEAN_WEIGHT * share / max(1 - share, 0.01))
    rate = np.where(seen[1] > 1, seen[1] / (seen[1] + clean * seen[0] + doubt), 0)
    kept = rate > 0.35
    if not kept.any():
        return ToxicityModel({}, -10.0, Chain(), np.array([-4.0, 0.0, 0.0]))
    known.keep(kept)
    column = np.cumsum(kept) - 1
    strongest = np.zeros(len(known.sizes))
    np.maximum.at(strongest, known.owners(), rate[known.features])
    parts = []  # of whole documents
    lengths = np.array([len(words) for words in known.texts])
    part = np.cumsum(lengths) // PART_WORDS
    for k in np.unique(part[lengths > 0]):
        own = np.flatnonzero((part == k) & (lengths > 0))
        words = np.concatenate([known.texts[i] for i in own])
        first = np.zeros(len(words), bool)
        first[np.cumsum(lengths[own]) - lengths[own]] = True
        at, features = known.of(words)
        parts.append((own, (strongest[words] > 0.55) & np.repeat(toxic[own], lengths[own]), first, at, column[features]))
    weights, chain = _train([p[1:] for p in parts], int(kept.sum()))
    rows = np.tile(evidence(np.empty(0)), (len(toxic), 1))
    for own, _, first, at, columns in parts:
        found, _ = chain.marginals(_scores(weights, at, columns, len(first)), first)
        rows[own] = [evidence(m) for m in np.split(found, np.flatnonzero(first)[1:])]
    used = {f: float(weights[column[i]]) for f, i in known.names.items() if kept[i]}
    return ToxicityModel(used, float(weights[-1]), chain, logistic(rows, toxic))


def _scores(weights: np.ndarray, at: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    return weights[-1] + np.bincount(at, weights=weights[columns], minlength=n)


def _train(parts: list[tuple], count: int) -> tuple[np.ndarray, Chain]:
    """Maximizes the likelihood of the word labels by gradient steps with a rate per weight.

    A part has the labels of its words, which of them begin a document, and the (word, column) of their features.
    """
    chain, weights = Chain(), np.zeros(count + 1)
    weights[-1] = -3.0
    steps = np.zeros((2, 2))
    for y, first, _, _ in parts:
        go = ~first[1:]
        np.add.at(steps, (y[:-1][go].astype(int), y[1:][go].astype(int)), 1)
    power, move_power = np.full(count + 1, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(ROUNDS):
        slope, move = -0.05 * weights, steps - 0.05 * chain.moves
        for y, first, at, columns in parts:
            found, expected = chain.marginals(_scores(weights, at, columns, len(y)), first)
            miss = y - found
            slope += np.append(np.bincount(columns, weights=miss[at], minlength=count), miss.sum())
            move -= expected
        power, move_power = power + slope**2, move_power + move**2
        weights = weights + slope / np.sqrt(power)
        chain.moves = chain.moves + 0.3 * move / np.sqrt(move_power)
    return weights, chain


def logistic(rows: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the first column, the constant, is not penalized."""
    weights, ridge = np.zeros(rows.shape[1]), penalty * np.eye(rows.shape[1])
    ridge[0, 0] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = rows.T @ (rows * (p * (1 - p))[:, None]) + ridge
        weights = weights + np.clip(np.linalg.solve(curve, rows.T @ (y - p) - ridge @ weights), -4, 4)
    return weights


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` (text) with a struct ``column``: score from 0 to 1 and spans, the offending character ranges.

    Null and empty texts get the score of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand features of the bounded sample

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        scores = WordCache(model.word_score, 100_000)
        for part in parts:
            rows = []
            for at in range(0, len(part), 250):
                texts = [t or "" for t in part.iloc[at : at + 250]]
                for text, found in zip(texts, model.tag(texts, scores)):
                    rows.append((model.score(found), _spans(text, found > 0.5)))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return docs.withColumn(column, score("text"))


def _spans(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Character ranges of neighbouring toxic words."""
    if not toxic.any():
        return []
    out, open_ = [], False
    for word, hit in zip(re.finditer(r"\S+", text), toxic):
        if hit and open_:
            out[-1] = (out[-1][0], word.end())
        elif hit:
            out.append((word.start(), word.end()))
        open_ = bool(hit)
    return out
