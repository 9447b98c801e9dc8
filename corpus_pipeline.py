"""From raw documents to packed training sequences: a chain of corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch.llm import decontamination, ngram_join, packing, queries, quality, toxicity
from tenantwatch.llm.tables import read
from tenantwatch.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    model = queries.toxicity_model(docs, read(spark, sf_dir, "labels"))
    kept = toxicity.with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity.score") < toxicity.REJECT)
    return kept.drop("_toxicity")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text and origin speak for good quality."""
    scored = queries.scored_quality(docs, read(spark, sf_dir, "labels"))
    return docs.join(scored.where(F.col("score") >= quality.REJECT).select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with 80 % equal five-word windows: that with the smallest doc_id."""
    groups = ngram_join.ngram_components(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in training sequences of 1024 ids."""
    return packing.pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on ``documents``; each stage's result is written and read again before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
