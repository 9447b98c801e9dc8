"""Packing tokenized documents into fixed-length training sequences.

Best fit is planned over the histogram of piece lengths, not over the pieces:
the plan has a few rows per length, whatever the number of documents. Pieces
then take the planned slots by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantwatch.llm.tables import shuffle_width
from tenantwatch.llm.tokens import END_ID, encoder, shared_spec
from tenantwatch.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, offset long"


def document_pieces(docs: DataFrame, capacity: int, tokenizer: str, folder: str | None = None) -> DataFrame:
    """One row per piece of each document of ``docs`` (doc_id, text): its ids with the end id, cut at ``capacity``.

    Only documents longer than ``capacity`` are cut. All their pieces are full
    but the first, which takes the remainder. A null or empty text is the end
    id alone.
    """
    spec = shared_spec(docs.sparkSession, tokenizer, folder)
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(spec.value).encode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode([t or "" for t in batch["text"]])):
                ids = memoryview(ids + end)
                total = len(ids) // 4
                start, stop = 0, total % capacity or min(total, capacity)
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing slots for ``counts`` pieces of each length, as rows of ``SLOTS``.

    Sequences with the same free room are handled as one group, so the work
    and the plan depend on ``capacity`` only. Ranks count from 0 within a length;
    pieces of ranks first_rank to last_rank fill consecutive sequences,
    ``per_sequence`` in each, from ``offset`` on.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free ids -> groups (first sequence, number of sequences)
    slots, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            gap = min((g for g, groups in room.items() if g >= length and groups), default=None)
            if gap is None:
                each, gap = capacity // length, capacity
                first, number = opened, -(-left // each)
                opened += number
            else:
                each = gap // length
                first, number = room[gap].pop()
            full = min(number, left // each)
            parts = [(first, full, each)]
            if full < number and left > full * each:
                parts.append((first + full, 1, left - full * each))
            used = 0
            for begin, n, k in parts:
                if n:
                    slots.append((length, rank, rank + n * k - 1, begin, k, capacity - gap))
                    room.setdefault(gap - k * length, []).append((begin, n))
                    rank, left, used = rank + n * k, left - n * k, used + n
            if used < number:
                room.setdefault(gap, []).append((first + used, number - used))
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (unique by doc_id and piece, with length) with their sequence_id and offset.

    Sequences hold ``capacity`` ids at most, without gaps from offset 0.
    The plan is broadcast: its size is bounded by ``capacity``. Ranks are
    counted in buckets of each length, so a length that most pieces share is
    spread over all tasks.
    """
    spark = pieces.sparkSession
    keys = ["length", "_bucket"]
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_width(spark))))
    sizes = materialize(pieces.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(counts, capacity), SLOTS)
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*keys).orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(bases, keys)
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_base")).drop("_bucket", "_base")
    fits = (ranked["length"] == slots["length"]) & ranked["_rank"].between(slots["first_rank"], slots["last_rank"])
    nth = F.col("_rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), fits).select(
        *(ranked[c] for c in pieces.columns if c != "_bucket"),
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("offset") + nth % F.col("per_sequence") * ranked["length"]).alias("offset"),
    )


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Every document's pieces with their place in a training sequence. See ``document_pieces`` and ``pack``."""
    pieces = materialize(document_pieces(docs, capacity, tokenizer), "pieces")
    return pack(pieces, capacity)
