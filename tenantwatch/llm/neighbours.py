"""Approximate nearest neighbours by inner product with a hash-prefix forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 10
BITS = 48  # length of a hash string
BLOCK_ROWS = 20_000  # vectors per sorted array, and queries searched against it at once
SHARE = 0.8  # ascent goes on until this share of the array are candidates


class PrefixForest:
    """Per tree a sorted array of long hash strings, one bit per random direction.

    One more coordinate makes all vectors equally long, so that a small angle
    to the query means a large inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * BITS))
        length = np.linalg.norm(vectors, axis=1)
        codes = self._codes(np.column_stack([vectors, np.sqrt(np.maximum(length.max() ** 2 - length**2, 0))]))
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int):
        """Yields the candidate rows of each query.

        Every tree is entered at the longest prefix it shares with the query.
        From there all trees ascend together, one bit at a time, taking in
        the rows under the shorter prefix until ``wanted`` rows are found.
        """
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        trees = range(codes.shape[1])
        low, high = np.zeros((2, BITS + 1, *codes.shape), np.int64)
        for cut in range(BITS + 1):  # rows that share all but the last ``cut`` bits
            prefix = codes >> cut
            for t in trees:
                low[cut, :, t] = np.searchsorted(self.sorted[:, t], prefix[:, t] << cut)
                high[cut, :, t] = np.searchsorted(self.sorted[:, t], (prefix[:, t] + 1) << cut)
        reach = (high - low).sum(axis=2)
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            cut = int(np.argmax(reach[:, q] >= min(wanted, reach[-1, q])))  # below it, too few even without repeats
            while True:
                for t in trees:
                    found[self.order[low[cut, q, t] : high[cut, q, t], t]] = True
                if cut == BITS or np.count_nonzero(found) >= wanted:
                    break
                cut += 1
            yield np.flatnonzero(found)


def nearest(vectors: DataFrame, is_query: str, k: int = 20, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest rows found for each query row of ``vectors`` (vec_id unique, embedding).

    ``is_query`` is a SQL condition. Nearness is the inner product in double
    precision, ties go to the smaller vec_id, and a row is not its own
    neighbour. Rows whose vector is null, empty, zero, or holds a null or
    non-finite component take no part; all others must have one length.
    The rows are dealt into blocks of about ``BLOCK_ROWS``, each with a forest
    of its own; every block of queries meets every block of rows.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    usable = finite & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", x.cast("array<double>").alias("embedding"), F.expr(is_query).alias("_query"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("_query")).first()
    blocks, asks = -(-n // BLOCK_ROWS) or 1, -(-asked // BLOCK_ROWS) or 1
    place = F.xxhash64("vec_id")
    every_block, every_ask = (F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in (blocks, asks))
    base = rows.select("vec_id", "embedding", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every_ask.alias("ask"))
    queries = rows.where("_query").select("vec_id", "embedding", F.pmod(place, F.lit(asks)).cast("int").alias("ask"), every_block.alias("block"))

    def search(queries: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(base):
            base = base.sort_values("vec_id")  # so that the first of equal scores has the smaller id
            ids, forest = base["vec_id"].to_numpy(), PrefixForest(np.stack(base["embedding"]))
            points = np.stack(queries["embedding"])
            wanted = max(4 * k, int(share * len(ids)))
            for own, point, rows in zip(queries["vec_id"], points, forest.candidates(points, wanted)):
                rows = rows[ids[rows] != own]
                scores = np.einsum("ij,j->i", forest.vectors[rows], point)  # equal rows get equal scores
                best = np.argsort(-scores, kind="stable")[:k]
                found.append((own, ids[rows[best]], scores[best]))
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"])

    near = queries.groupBy("ask", "block").cogroup(base.groupBy("ask", "block")).applyInPandas(search, "query_id long, ids array<long>, scores array<double>")
    pairs = near.select("query_id", F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
