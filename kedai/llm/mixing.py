"""Mixing documents to wanted shares of source, language and topic.

Token counts per (source, language, topic) cell are raked: scaled to the wanted
total of each source, then language, then topic, again and again until all
three fit.  A cell's scaled count over its true count is its weight: how many
copies of each of its documents the mix expects, below or above one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.llm.frames import Scratch
from kedai.llm.words import PLAIN, distinct, slices, word_hashes

MARGINS = ("source", "lang", "topic")
TOPIC_BITS = 3
ROUNDS = 8
#: Wanted totals are the present ones to this power: below 1, large parts shrink against small ones.
TEMPER = 0.8


def profile(texts: pa.Array) -> pa.Array:
    """Words of each text, and its topic: on which side of random planes its distinct words lie."""
    tokens, topics = [], []
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        words, bounds = word_hashes(part.column(0), PLAIN)
        tokens.append(np.diff(bounds))
        own, bounds = distinct(words, bounds)
        topic = np.zeros(len(part), np.int32)
        for b in range(TOPIC_BITS):
            above = np.append(0, np.cumsum((own >> np.uint64(40 + b)) & np.uint64(1), dtype=np.int64))[bounds]
            topic += (2 * np.diff(above) > np.diff(bounds)).astype(np.int32) << b
        topics.append(topic)
    tokens, topics = np.concatenate([np.empty(0, np.int64), *tokens]), np.concatenate([np.empty(0, np.int32), *topics])
    return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(topics, pa.int32())], ["tokens", "topic"])


def rake(cells: DataFrame, rounds: int = ROUNDS, temper: float = TEMPER, shares: dict[str, dict] | None = None) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``weight``: raked over true tokens.

    Wanted totals of each margin follow from ``temper``, except for values with a
    wanted share in ``shares``, such as ``{"source": {"books": 0.2}}``; the
    margin's other values divide the rest by ``temper``.  Null is a value like
    any other; cells without tokens weigh nothing.
    """
    out = cells.withColumn("raked", F.col("tokens").cast("double"))
    for m in MARGINS:
        out = out.withColumn(f"want_{m}", F.pow(F.sum("tokens").over(Window.partitionBy(m)).cast("double"), F.lit(temper)))
    for m, wanted in (shares or {}).items():
        if m not in MARGINS or min(wanted.values(), default=0) < 0 or sum(wanted.values()) > 1 + 1e-9:
            raise ValueError(f"shares of {m} must belong to one of {MARGINS} and add up to 1 at most")
        share = F.coalesce(*(F.when(F.col(m).eqNullSafe(F.lit(v)), F.lit(float(x))) for v, x in wanted.items()), F.lit(None).cast("double"))
        others = out.where(share.isNull()).groupBy(m).agg(F.first(f"want_{m}").alias("want")).agg(F.sum("want")).first()[0] or 1.0
        out = out.withColumn(f"want_{m}", F.coalesce(share, F.col(f"want_{m}") * max(0.0, 1 - sum(wanted.values())) / others))
    for _ in range(rounds):
        for m in MARGINS:
            total = F.sum("raked").over(Window.partitionBy(m))
            out = out.withColumn("raked", F.when(total > 0, F.col("raked") * F.col(f"want_{m}") / total).otherwise(0.0))
    return out.select(*MARGINS, "tokens", F.when(F.col("tokens") > 0, F.col("raked") / F.col("tokens")).otherwise(0.0).alias("weight"))


def mix(docs: DataFrame, rounds: int = ROUNDS, temper: float = TEMPER, seed: int = 7, tokens: int | None = None,
        shares: dict[str, dict] | None = None) -> DataFrame:
    """``docs`` with ``tokens, topic, weight, chance, copies`` and ``kept``.

    ``shares`` are wanted shares as in ``rake``.
    ``weight`` is the expected number of copies: the cell's raked weight, scaled
    so that the mix expects ``tokens`` tokens, by default as many as there are.
    ``copies`` is its whole part, and one more as often as the rest says, so
    expected tokens have the raked shares exactly and a small cell is repeated
    instead of thinning out the others.  ``chance`` is that of one copy or more,
    and ``kept`` says whether there is one.  Copies depend on a document's id,
    text and ``seed`` alone.  Documents without words are never kept.  Columns that
    are named like the new ones are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("tokens", "topic", "weight", "chance", "copies", "kept")]
    docs = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), F.col("lang").alias("lang"), F.arrow_udf(profile, "struct<tokens:long,topic:int>")("text").alias("p"))
    docs = docs.select("row", "source", "lang", "p.tokens", "p.topic")
    with Scratch(docs.sparkSession, "mixing") as scratch:
        cells = scratch.keep(docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
        cells = scratch.keep(rake(cells, rounds, temper, shares), result=True)
    present, raked = cells.agg(F.sum("tokens"), F.sum(F.col("weight") * F.col("tokens"))).first()
    scale = (present if tokens is None else tokens) / raked if raked else 0.0
    cells = cells.select(*(F.col(m).alias(f"of_{m}") for m in MARGINS), (F.col("weight") * scale).alias("weight"))
    same = [docs[m].eqNullSafe(cells[f"of_{m}"]) for m in MARGINS]
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    whole = F.floor("weight")
    copies = (whole + (draw < F.col("weight") - whole).cast("long")).alias("copies")
    own_weight = F.when(docs["tokens"] > 0, F.col("weight")).otherwise(0.0).alias("weight")
    made = docs.join(cells, same).select("row", docs["tokens"], docs["topic"], own_weight)
    made = made.select("row", "tokens", "topic", "weight", F.least("weight", F.lit(1.0)).alias("chance"), copies)
    return made.select(*(F.col("row")[c].alias(c) for c in own), "tokens", "topic", "weight", "chance", "copies", (F.col("copies") > 0).alias("kept"))
