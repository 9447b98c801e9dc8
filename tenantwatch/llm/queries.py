"""Corpus jobs over a folder of tables, each returning ids and digests of what its operator made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch.llm import (
    chat, credentials, decontamination, dialogue_repair, hard_negative_mining, neighbours, ngram_join, packing, quality, sharding,
    token_files, toxicity, warc,
)
from tenantwatch.llm.tables import read, with_prefix_sums
from tenantwatch.session import materialize, scratch_path


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 ids."""
    return packing.pack_documents(read(spark, root, "documents"), capacity=1024)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of each document, in 16 shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(read(spark, root, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for each vector whose id is divisible by 20."""
    return neighbours.nearest(read(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as compressed token files and reports what reads back from them."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read(spark, root, "documents"), path, "word_bpe_49k.json")
    found = materialize(token_files.read_token_files(spark, path, digest=True), "token-digests")
    return with_prefix_sums(found, ["doc_id"], {"start": F.col("n_tokens")}).select("doc_id", "start", "n_tokens", "ids_crc32")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as deduplicated web archives and reports the records that read back from them."""
    path = scratch_path(spark, "warc")
    warc.write_warc(read(spark, root, "pages"), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document under links of 85 % equal four-word windows."""
    return ngram_join.ngram_components(read(spark, root, "documents"), words=4, percent=85)


def _learned_from(labels: DataFrame) -> DataFrame:
    """The labels that models may learn from; the others, about a third, are held out."""
    return labels.where(~_held_out())


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(toxicity.labelled_sample(docs, _learned_from(labels), "toxic"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score of each document, with the number of offending spans."""
    docs = read(spark, root, "documents")
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, read(spark, root, "labels")))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        score.alias("score"),
        (score >= toxicity.REJECT).cast("int").alias("predicted"),
        F.size("toxicity.spans").alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score of each document from its text and the record of its source and language."""
    docs = read(spark, root, "documents")
    scored = scored_quality(docs, read(spark, root, "labels"))
    return scored.withColumns({"held_out": _held_out(), "predicted": (F.col("score") >= quality.REJECT).cast("int")})


def scored_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    model = quality.fit(toxicity.labelled_sample(docs, _learned_from(labels), "quality"))
    return quality.hierarchical_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def leaked_questions(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark question that a document holds, with the number of changed slots."""
    return decontamination.leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def rotated_dialogues(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return chat.rotate_perspectives(read(spark, root, "conversations"))


EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def repaired_dialogues(turns: DataFrame, dialogues: DataFrame) -> DataFrame:
    """Faults and repairs of each conv_id of ``dialogues``, with a digest of the repaired text; ``turns`` may lack some of them."""
    repaired = dialogue_repair.repair_dialogues(turns)
    found = repaired.audits.join(dialogue_repair.dialogue_digests(repaired.turns), "conv_id", "left")
    rows = dialogues.distinct().join(found, "conv_id", "left")
    counts = (F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    text = {"audit": "", "sha256": EMPTY_SHA256}
    audit, digest = (F.coalesce(F.col(c), F.lit(default)) for c, default in text.items())
    return rows.select("conv_id", *counts, audit.alias("audit"), digest.alias("repaired_sha256"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Ten hard negatives for each positive of each vector whose id is divisible by 100."""
    return hard_negative_mining.mine_hard_negatives(vectors, "vec_id % 100 = 0")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts of the known forms, a digest of their places, and the places of all."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    rows = credentials.with_secrets(docs, credentials.common_words())
    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    others = {kind: F.size(F.array_remove("secrets.kind", kind)) for kind in ("assign", "access", "hex")}
    counts = ((F.size("secrets") - n).cast("long").alias(f"n_{kind}") for kind, n in others.items())
    digest = F.sha2(credentials.spans_text(known), 256)
    return rows.select("doc_id", *counts, digest.alias("base_sha256"), credentials.spans_text(F.col("secrets")).alias("spans"))
