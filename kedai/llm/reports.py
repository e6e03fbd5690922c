"""Named jobs over a folder of landed text tables; each is ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm import mixing, sharding, shingle_join


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles reach a similarity of 0.85."""
    return shingle_join.link_similar(table(spark, root, "documents"), width=4, percent=85)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's cell, its expected and drawn copies, and whether the mix keeps it."""
    return mixing.mix(table(spark, root, "documents").select("doc_id", "text", "lang", "source")).drop("text")


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place among 40 shards, and among 41."""
    docs = table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.concat(F.col("doc_id").cast("string"), F.lit(" "), F.crc32(text)).alias("text"))
    grown = sharding.shard_of(F.col("doc_id"), sharding.even_shards(41))
    return sharding.place(sized, sharding.even_shards(40)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), grown.alias("grown_shard"))
