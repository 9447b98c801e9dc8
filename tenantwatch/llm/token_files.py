"""Token files: the ids of every document, compressed in blocks that decode in parallel.

A token folder holds two Parquet datasets. ``frequencies`` is the frequency
table all blocks share. ``documents`` has one row per document, in ascending
doc_id order across its files: the number of ids, a CRC-32 of the ids, and the
checkpoint (coder states, number of words) and words of each block. Parquet
carries the bytes, so Spark commits the files and any store it reads will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch.llm.range_coder import BLOCK, LANES, RangeCoder, scaled_frequencies
from tenantwatch.llm.tables import shuffle_width
from tenantwatch.llm.tokens import END_ID, encoder, shared_spec
from tenantwatch.session import scratch_path

MAX_IDS = 1 << 16
ROWS = 1000  # documents coded side by side
FILE_ROW = "doc_id long, n_tokens long, ids_crc32 long, checkpoints binary, words binary"
CHECKPOINT = np.dtype([("states", "<u8", (LANES,)), ("words", "<u4")])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, folder: str | None = None) -> None:
    """Writes the ids of each document of ``docs`` (doc_id, text), with the end id, to the new folder ``path``.

    Null and empty texts are the end id alone. The ids are kept once between
    counting and coding, so each text is encoded once.
    """
    spark = docs.sparkSession
    spec = shared_spec(spark, tokenizer, folder)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = encoder(spec.value)
        if texts.tokenizer.get_vocab_size() > MAX_IDS:
            raise ValueError("token files hold 16-bit ids")
        end = np.array([END_ID], "<u2").tobytes()
        for batch in batches:
            ids = (np.frombuffer(x, "<u4").astype("<u2").tobytes() + end for x in texts.encode([t or "" for t in batch["text"]]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": list(ids)})

    held = scratch_path(spark, "ids")
    docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary").write.option("compression", "zstd").parquet(held)
    ids = spark.read.parquet(held)
    table = ids.select("ids").mapInPandas(_count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(MAX_IDS, np.int64)
    for row in table.collect():  # one row per id of the vocabulary at most
        counts[row["id"]] = row["n"]
    frequencies = scaled_frequencies(counts)
    used = [(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)]
    spark.createDataFrame(used, "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield _coded(coder, batch.iloc[at : at + ROWS])

    # Ordered before they are coded: to find the ranges, Spark computes a part of its input twice.
    ordered = ids.repartitionByRange(shuffle_width(spark), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(code, FILE_ROW).write.parquet(f"{path}/documents")


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(MAX_IDS, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            total += np.bincount(np.frombuffer(ids, "<u2"), minlength=MAX_IDS) if len(ids) > MAX_IDS else 0
        short = b"".join(x for x in batch["ids"] if len(x) <= MAX_IDS)
        total += np.bincount(np.frombuffer(short, "<u2"), minlength=MAX_IDS)
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"id": seen, "n": total[seen]})


def _coded(coder: RangeCoder, rows: pd.DataFrame) -> pd.DataFrame:
    ids = [np.frombuffer(x, "<u2") for x in rows["ids"]]
    cut = [[x[i : i + BLOCK] for i in range(0, len(x), BLOCK)] for x in ids]
    coded = iter(coder.encode([b for blocks in cut for b in blocks]))
    checkpoints, words = [], []
    for blocks in cut:
        own = [next(coded) for _ in blocks]
        table = np.zeros(len(own), CHECKPOINT)
        table["states"] = [np.frombuffer(s, "<u8") for s, _ in own]
        table["words"] = [len(w) // 4 for _, w in own]
        checkpoints.append(table.tobytes())
        words.append(b"".join(w for _, w in own))
    return pd.DataFrame(
        {
            "doc_id": rows["doc_id"].to_numpy(),
            "n_tokens": [len(x) for x in ids],
            "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids],
            "checkpoints": checkpoints,
            "words": words,
        }
    )


def _decoded(coder: RangeCoder, rows: pd.DataFrame) -> list[np.ndarray]:
    """The ids of each row, checked against the stored sums."""
    blocks, owners = [], []
    for k, (n, checkpoints, words) in enumerate(zip(rows["n_tokens"], rows["checkpoints"], rows["words"])):
        at = 0
        for i, point in enumerate(np.frombuffer(checkpoints, CHECKPOINT)):
            size = 4 * int(point["words"])
            blocks.append((min(BLOCK, n - i * BLOCK), point["states"].tobytes(), words[at : at + size]))
            owners.append(k)
            at += size
    parts: list[list[np.ndarray]] = [[] for _ in range(len(rows))]
    for k, ids in zip(owners, coder.decode(blocks)):
        parts[k].append(ids)
    out = [np.concatenate(p).astype("<u4") for p in parts]
    for doc_id, ids, crc in zip(rows["doc_id"], out, rows["ids_crc32"]):
        if zlib.crc32(ids.tobytes()) != crc:
            raise ValueError(f"damaged ids of document {doc_id}")
    return out


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """doc_id and ids of each document in a token folder; with ``digest``, n_tokens and ids_crc32 of the decoded ids instead."""
    frequencies = np.zeros(MAX_IDS, np.int64)
    for row in spark.read.parquet(f"{path}/frequencies").collect():  # one row per id of the vocabulary at most
        frequencies[row["id"]] = row["frequency"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.iloc[at : at + ROWS]
                ids = _decoded(coder, rows)
                if digest:
                    sums = {"n_tokens": [len(x) for x in ids], "ids_crc32": [zlib.crc32(x.tobytes()) for x in ids]}
                    yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), **sums})
                else:
                    yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "ids": [x.tolist() for x in ids]})

    files = spark.read.schema(FILE_ROW).parquet(f"{path}/documents")
    return files.mapInPandas(decode, "doc_id long, n_tokens long, ids_crc32 long" if digest else "doc_id long, ids array<int>")
