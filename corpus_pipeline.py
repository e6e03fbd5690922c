"""From raw documents to mixed and sharded training text, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm import contamination, mixing, sharding, shingle_join, toxicity
from kedai.llm.frames import Scratch

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, scored by what the labels outside the held-out fold teach."""
    learnt = docs.select("doc_id", "text").where(toxicity.fold() != 2)
    labels = table(spark, sf_dir, "labels").where(toxicity.fold() != 2)
    scored = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.with_score(scored, toxicity.learn(learnt, labels)).where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8."""
    return shingle_join.one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words, or a whole shorter item, of the benchmark."""
    return contamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed documents with ``copies``; tokens times copies have the raked shares of source, language and topic."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    return mixing.mix(rows).where("kept").select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "copies"), "copies")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and slot."""
    return sharding.place(docs, sharding.even_shards(SHARDS))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", sample_mix),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's rows are written before the next one reads them."""
    docs = table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus") as scratch:
        for k, (_, stage) in enumerate(STAGES, 1):
            docs = scratch.keep(stage(spark, docs, sf_dir), result=k == len(STAGES))
    return docs
