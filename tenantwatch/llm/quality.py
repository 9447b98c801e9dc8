"""Document quality from text evidence and the record of the site and path a document comes from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwatch.llm.toxicity import logistic, without_copies
from tenantwatch.llm.words import ascii_words, window_hashes, word_hashes
from tenantwatch.operators.joins import broadcast_if_small
from tenantwatch.session import materialize

REJECT = 0.5
WORD_SLOTS = 1 << 17  # into which words and pairs of words are hashed
LEAST_PRIOR, MOST_PRIOR = 2.0, 200.0  # bounds of the number of documents that a parent's rate weighs


def text_traits(text: str) -> list[float]:
    """Traits of clean prose and of junk: symbols, capitals, digits, repeated words, length."""
    data = text.encode("utf-8", "surrogatepass")
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    words = data.split()
    n = max(1, len(words))
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    return [
        1.0,
        10 * float(byte[33:48].sum() + byte[58:65].sum() - byte[44] - byte[46]),  # marks other than , and .
        10 * float(byte[123:127].sum()),
        5 * float(byte[65:91].sum()),
        10 * float(byte[48:58].sum()),
        5 * repeats,
        len(set(words)) / n,
        float(np.log1p(n)) / 5,
        min(len(data) / n, 50.0) / 10,
    ]


def word_slots(text: str) -> np.ndarray:
    """The distinct slots of the words and word pairs of a text."""
    words = word_hashes(ascii_words(text))
    return np.unique(np.concatenate([words, window_hashes(words, 2)]) % np.uint64(WORD_SLOTS)).astype(np.int64)


def word_table(slots: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each slot, how much more often good documents have it than others, as log odds. Unseen slots say nothing."""
    seen = np.zeros((2, WORD_SLOTS))
    for own, y in zip(slots, good):
        seen[int(y), own] += 1
    n = np.array([(~good).sum(), good.sum()])
    rate = (seen + 1) / (n + 2)[:, None]
    return np.where(seen.sum(0) > 0, np.log(rate[1] / rate[0]), 0.0).astype(np.float32)


class QualityModel:
    """The log odds of words, and a line over their mean and the traits of a text."""

    def __init__(self, words: np.ndarray, line: np.ndarray):
        self.words, self.line = words, line

    def evidence(self, text: str) -> float:
        """The probability that a text is of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.line @ _row(text, word_slots(text), self.words), -30, 30))))


def _row(text: str, slots: np.ndarray, words: np.ndarray) -> list[float]:
    return [*text_traits(text), float(words[slots].mean()) if len(slots) else 0.0]


def fit(sample: pd.DataFrame) -> QualityModel:
    """The text classifier of a sample with text and quality; near copies speak once.

    The line learns what words are worth on documents that their log odds were
    not taken from: each half of the sample is judged by the other half. One
    label only gives its constant rate.
    """
    sample = sample.iloc[without_copies(sample["text"].tolist())]
    texts, good = sample["text"].tolist(), sample["quality"].to_numpy(bool)
    slots = [word_slots(t) for t in texts]
    half = np.arange(len(texts)) % 2
    others = [word_table([s for s, h in zip(slots, half) if h != side], good[half != side]) for side in (0, 1)]
    rows = np.array([_row(t, s, others[h]) for t, s, h in zip(texts, slots, half)]).reshape(-1, 10)
    return QualityModel(word_table(slots, good), logistic(rows, good.astype(float), penalty=0.1))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _bounded(p: Column) -> Column:
    return F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))


def hierarchical_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column) -> DataFrame:
    """doc_id, evidence, host_rate, path_rate and score of every row of ``docs`` (doc_id, text).

    ``evidence`` is the text classifier's probability of good quality. The
    rate of a host is the mean evidence of its other documents, drawn toward
    the rate of all documents; that of a path is drawn toward its host's. So a
    document's own text never counts twice. How strongly rates are drawn is
    estimated from how much the groups differ: a group with few documents keeps
    nearly its parent's rate. The score is the evidence with the path's rate in
    place of the overall rate.

    Null and empty texts have the evidence of a text without words. Null hosts
    and paths are groups of their own. Group sums are added up before they are
    shuffled; the sums of all sites are broadcast if they are small.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([shared.value.evidence(t or "") for t in part], dtype=float)

    keys = {"_host": F.coalesce(host.cast("string"), F.lit("")), "_path": F.coalesce(path.cast("string"), F.lit(""))}
    rows = docs.select("doc_id", evidence("text").alias("evidence"), *(v.alias(k) for k, v in keys.items()))
    rows = materialize(rows.withColumn("evidence", _bounded(F.col("evidence"))), "quality-evidence")
    paths = materialize(rows.groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("sum")), "quality-paths")
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("sum").alias("host_sum"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_sum").alias("sum")).first()
    overall = total["sum"] / total["n"] if total["n"] else 0.5
    host_prior = _prior_weight(hosts.select(F.col("host_n").alias("n"), F.col("host_sum").alias("sum"), F.lit(overall).alias("parent")))
    sites = paths.join(hosts, "_host")
    rate = (F.col("host_sum") + host_prior * overall) / (F.col("host_n") + host_prior)
    path_prior = _prior_weight(sites.withColumn("parent", rate))

    def of_others(n: str, total: str, prior: float, parent: Column) -> Column:
        return (F.col(total) - F.col("evidence") + prior * parent) / (F.col(n) - 1 + prior)

    scored = rows.join(broadcast_if_small(sites), ["_host", "_path"])
    scored = scored.withColumn("host_rate", of_others("host_n", "host_sum", host_prior, F.lit(overall)))
    scored = scored.withColumn("path_rate", of_others("n", "sum", path_prior, F.col("host_rate")))
    odds = _log_odds(F.col("evidence")) + _log_odds(_bounded(F.col("path_rate"))) - float(np.log(overall / (1 - overall)))
    return scored.select("doc_id", "evidence", "host_rate", "path_rate", (1 / (1 + F.exp(-odds))).alias("score"))


def _prior_weight(groups: DataFrame) -> float:
    """How many documents the parent's rate counts for, by the method of moments.

    The groups' rates vary by chance and by real differences. The less they
    really differ, the more the parent's rate weighs.
    """
    rate, parent, n = F.col("sum") / F.col("n"), F.col("parent"), F.col("n")
    chance = parent * (1 - parent)
    r = groups.agg(F.sum(n * (rate - parent) ** 2 - chance).alias("real"), F.sum(n).alias("n"), F.avg(chance).alias("chance")).first()
    real = (r["real"] or 0.0) / (r["n"] or 1)
    return float(min(MOST_PRIOR, max(LEAST_PRIOR, r["chance"] / real))) if real > 0 else MOST_PRIOR
