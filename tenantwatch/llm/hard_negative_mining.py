"""Hard negatives: the nearest rows of other classes that are still clearly less near than a positive.

Each anchor is a query against all rows, so most pairs must be ruled out cheaply.
A vector is stored as one-bit codes: the signs of its components after a random
rotation, and how far the vector extends along them. What a code leaves over is
turned and coded again, a few times. Counting the bits that a code shares with
the bit planes of an anchor estimates their inner product. What the codes leave
over has a known length, so by the Cauchy-Schwarz inequality the true product lies
in a known interval around the estimate, which shrinks from code to code. Rows
leave as soon as their interval gives them no chance. The others are scored in
whole numbers, so no result is lost or approximate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantwatch.llm.tables import shuffle_width
from tenantwatch.session import materialize

LEVELS = 6  # codes per vector; each leaves about 60 % of the length that it was given
PLANES = 8  # bits per component of an anchor
FIRST_CUT = 2  # intervals after fewer codes are too wide to rule rows out
LEAST_BLOCK, MOST_BLOCK, MOST_ANCHORS = 8_000, 100_000, 20_000  # rows, and anchors, that one task compares
CODED = "vec_id long, label long, vector binary, codes binary, scales binary, rests binary"


@lru_cache(16)
def rotation(size: int, level: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(level).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view("<u8")


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, levels, words) of ``vectors``, the scale of each code, and the length that is left after it."""
    rest, codes, scales, rests = vectors, [], [], []
    for level in range(LEVELS):
        turned = rest @ rotation(vectors.shape[1], level)
        signs, scale = turned >= 0, np.abs(turned).mean(axis=1)  # the best multiple of the signs
        rest = (turned - np.where(signs, scale[:, None], -scale[:, None])) @ rotation(vectors.shape[1], level).T
        codes.append(_packed(signs))
        scales.append(scale)
        rests.append(np.linalg.norm(rest, axis=1))
    return np.stack(codes, axis=1), np.stack(scales, axis=1), np.stack(rests, axis=1)


class Block:
    """The rows that one task compares anchors with."""

    def __init__(self, rows: pd.DataFrame):
        def table(column: str, dtype: str) -> np.ndarray:
            return np.frombuffer(b"".join(rows[column]), dtype).reshape(len(rows), -1)

        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.scales, self.rests = table("vector", "<i8"), table("scales", "<f8"), table("rests", "<f8")
        self.codes = np.ascontiguousarray(table("codes", "<u8").reshape(len(rows), LEVELS, -1).transpose(1, 2, 0))

    def intervals(self, anchor: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bounds of the inner products of ``rows`` and ``anchor`` after each code. Send the places of those to go on with, or None for all."""
        found, spread = np.zeros(len(rows)), np.zeros(len(rows))
        length, size = np.linalg.norm(anchor), len(anchor)
        for level in range(LEVELS):
            turned = anchor @ rotation(size, level)
            low = turned.min()
            step = (turned.max() - low) / ((1 << PLANES) - 1) or 1.0
            steps = np.rint((turned - low) / step).astype(np.int64)
            lost = np.linalg.norm(turned - low - step * steps)
            planes = _packed((steps >> np.arange(PLANES)[:, None]) & 1 == 1)
            ones, total = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for word, code in enumerate(self.codes[level]):
                own = code[rows]
                ones += np.bitwise_count(own)
                for plane in range(PLANES):
                    total += np.bitwise_count(own & planes[plane, word]).astype(np.int64) << plane
            scale = self.scales[rows, level]
            found = found + scale * (2 * (step * total + low * ones) - (step * steps.sum() + low * size))
            spread = spread + scale * (size**0.5 * lost)
            error = spread + self.rests[rows, level] * length + 1e-9 * length * length + 1e-3  # the last two for rounding
            kept = yield found - error, found + error
            if kept is not None:
                rows, found, spread = rows[kept], found[kept], spread[kept]

    def candidates(self, anchor: np.ndarray, allowed: np.ndarray, k: int, ranges: list[tuple[int, int]]) -> np.ndarray:
        """The allowed rows that may be among the first ``k`` with a score in one of ``ranges``."""
        rows, kept = np.flatnonzero(allowed), None
        bounds = self.intervals(anchor, rows)
        for level in range(LEVELS):
            low, high = bounds.send(kept)
            kept = None
            if level >= FIRST_CUT:
                chance = np.zeros(len(rows), bool)
                for least, most in ranges:
                    sure = low[(low >= least) & (high <= most)]
                    bar = np.partition(sure, -k)[-k] if len(sure) > k else least
                    chance |= (high >= bar) & (low <= most)
                kept = np.flatnonzero(chance)
                rows = rows[kept]
        return rows

    def best(self, anchor: np.ndarray, allowed: np.ndarray, k: int, ranges: list[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per range of scores, (ids, scores) of the first ``k`` allowed rows in it."""
        rows = self.candidates(anchor, allowed, k, ranges)
        scores, found = self.vectors[rows] @ anchor, []
        for least, most in ranges:
            fits = (scores >= least) & (scores <= most)
            ids, own = self.ids[rows[fits]], scores[fits]
            first = np.lexsort((ids, -own))[:k]
            found.append((ids[first], own[first]))
        return found


def _coded(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with components in whole numbers, and their codes."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                whole = np.floor(scale * np.stack(batch["embedding"]).astype(np.float64))
                codes, scales, rests = one_bit_codes(whole)
                parts = {"vector": whole.astype("<i8"), "codes": codes, "scales": scales, "rests": rests}
                yield batch[["vec_id", "label"]].assign(**{name: [row.tobytes() for row in part] for name, part in parts.items()})

    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(x) > 0) & F.col("label").isNotNull())
    return rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").mapInPandas(code, CODED)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for each anchor of ``vectors``.

    ``vectors`` has vec_id (unique), embedding and label; ``is_anchor`` is a SQL
    condition on vec_id. Components are multiplied by ``scale`` and rounded down,
    and scores are inner products of these whole numbers, which must fit 64
    bits. An anchor's positives are its nearest other rows with its label. For
    each of them, its negatives are the nearest rows with another label whose
    score is ``least`` to ``most`` percent of the positive's. Ties go to the
    smaller vec_id; where there are fewer rows, all are returned.

    Rows with a null label, a null or empty vector, or a null or non-finite
    component take no part. All vectors have one length.
    """
    spark = vectors.sparkSession
    rows = materialize(_coded(vectors, scale), "one-bit-codes")
    anchors = rows.where(is_anchor)
    grid = _Grid(rows.count(), anchors.count(), shuffle_width(spark))

    def near(asked: Block, block: Block) -> Iterator[tuple]:
        for own, label, anchor in zip(asked.ids, asked.labels, asked.vectors):
            ((ids, scores),) = block.best(anchor, (block.labels == label) & (block.ids != own), positives, [_ANY])
            for other, score in zip(ids, scores):
                yield own, other, score

    def opposed(asked: Block, block: Block, known: pd.Series) -> Iterator[tuple]:
        for own, label, anchor, pairs in zip(asked.ids, asked.labels, asked.vectors, known):
            ranges = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in pairs]
            for pair, (ids, scores) in zip(pairs, block.best(anchor, block.labels != label, negatives, ranges)):
                for other, score in zip(ids, scores):
                    yield own, pair["id"], other, pair["score"], score

    found = grid.search(anchors, rows, near, "anchor_id long, positive_id long, positive_score long")
    found = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("known"))
    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    asked = materialize(anchors.join(pairs, "vec_id"), "anchors-with-positives")
    found = grid.search(asked, rows, opposed, columns)
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


_ANY = (-(1 << 63), (1 << 63) - 1)


def _first(found: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


class _Grid:
    """Deals rows and anchors into blocks and lets every block of anchors meet every block of rows."""

    def __init__(self, rows: int, anchors: int, tasks: int):
        size = max(LEAST_BLOCK, min(MOST_BLOCK, -(-rows // tasks)))
        self.blocks, self.asks = -(-rows // size) or 1, -(-anchors // MOST_ANCHORS) or 1

    def search(self, anchors: DataFrame, rows: DataFrame, compare, columns: str) -> DataFrame:
        place = F.xxhash64("vec_id")
        every_block, every_ask = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (self.blocks, self.asks))
        dealt = rows.withColumns({"block": F.pmod(place, F.lit(self.blocks)).cast("int"), "ask": every_ask})
        asked = anchors.withColumns({"ask": F.pmod(place, F.lit(self.asks)).cast("int"), "block": every_block})
        names = [c.split()[0] for c in columns.split(", ")]

        def meet(asked: pd.DataFrame, dealt: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(asked) and len(dealt):
                found = compare(Block(asked), Block(dealt), *([asked["known"]] if "known" in asked else []))
            return pd.DataFrame(found, columns=names)

        return asked.groupBy("ask", "block").cogroup(dealt.groupBy("ask", "block")).applyInPandas(meet, columns)
