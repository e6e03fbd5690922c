"""Ranked lexical search of many items over all documents, term owner by term owner.

Documents are inverted in blocks: for each block, the documents that hold a term
and how often.  The terms of the items are divided among owners by weight.
Items travel in bundles: for each block of documents a bundle carries the scores
gathered so far, meets the postings of one owner after another, and takes on what
they add.  Heavy terms come first.  A document whose score can no longer reach
the best ones of its block is then dropped, whatever the later owners hold.
Scores are whole numbers, so their order of addition doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm.frames import Scratch
from kedai.llm.words import PLAIN, slices, word_hashes

OWNERS = 3
#: Items of a bundle, about, and documents of a block at most.
BUNDLE, BLOCK = 128, 4096
#: Hashed flags for the terms that any item has; others need no postings.
FLAGS = 1 << 20
#: What one occurrence-weighted term adds is always below its weight times this.
MOST = 1_000_000


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """``values`` as bytes, cut at ``edges``."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct hashed terms of each item; rows with one item_id are one item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, bounds = word_hashes(part.column("text"), PLAIN)
                yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(np.repeat(np.arange(part.num_rows), np.diff(bounds)))), pa.array(words.view(np.int64))], ["item_id", "term"])
    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"item_id {kind}, term long").distinct()


def invert(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """Postings of flagged terms by block of documents: ``block, term, docs, total, places, counts, doc_ids``.

    A row with a null ``term`` describes the block: its doc_ids, and in ``counts``
    the length of each document in terms.  ``docs`` is how many of them have the
    term, or any term, and ``total`` how often.
    """
    sent = docs.sparkSession.sparkContext.broadcast(flags)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in (p for i in range(0, batch.num_rows, BLOCK) for p in slices(batch.slice(i, BLOCK))):
                words, bounds = word_hashes(part.column("text"), PLAIN)
                lengths = np.diff(bounds)
                asked = sent.value[words % np.uint64(FLAGS)]
                place = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[asked]
                words = words[asked]
                order = np.lexsort((place, words))
                words, place = words[order], place[order]
                first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (place[1:] != place[:-1]))[:len(words)])
                counts = np.diff(np.append(first, len(words))).astype(np.int32)
                words, place = words[first], place[first]
                edges = np.append(np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)]), len(words))
                terms = len(edges) - 1
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(1, block), "term": pa.nulls(1, pa.int64()), "docs": np.array([np.count_nonzero(lengths)]), "total": np.array([len(bounds) and bounds[-1] - bounds[0]]),
                    "places": pa.nulls(1, pa.binary()), "counts": pa.array([lengths.astype(np.int64).tobytes()]), "doc_ids": pa.ListArray.from_arrays([0, part.num_rows], part.column("doc_id"))})
                if terms:
                    yield pa.RecordBatch.from_pydict({
                        "block": np.full(terms, block), "term": words[edges[:-1]].view(np.int64), "docs": np.diff(edges), "total": np.add.reduceat(counts, edges[:-1]).astype(np.int64),
                        "places": _binary(place, edges), "counts": _binary(counts, edges), "doc_ids": pa.nulls(terms, pa.list_(pa.int64()))})
                block += 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "block long, term long, docs long, total long, places binary, counts binary, doc_ids array<long>")


def search(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A term weighs the more, the fewer documents have it; repeats count less and
    less, and long documents need more of them.  Equal scores rank by ascending
    doc_id.  Null and empty texts have no terms and are never found; repeated
    rows are documents of their own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with Scratch(spark, "search") as scratch:
        terms = scratch.keep(item_terms(items))
        flags = np.zeros(FLAGS, bool)
        flags[terms.select(F.pmod("term", F.lit(FLAGS)).cast("int").alias("flag")).distinct().toArrow()["flag"].to_numpy()] = True
        postings = scratch.keep(invert(docs, flags))
        blocks, postings = postings.where("term is null"), postings.where("term is not null")
        count, length = blocks.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
        bundles = -(-terms.select("item_id").distinct().count() // BUNDLE)
        # Terms by weight: the first owner has those of the upper part of the scale.
        held = postings.groupBy("term").agg(F.sum("docs").alias("held"))
        weight = F.floor(1000 * F.log((2.0 * count + 2) / (2.0 * F.col("held") + 1))).cast("long")
        owner = F.least(F.lit(OWNERS - 1), F.floor(OWNERS * (1 - F.col("weight") / float(1000 * np.log(2 * count + 2))))).cast("int")
        named = terms.select("item_id").distinct().withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(max(1, bundles))))
        named = scratch.keep(named.withColumn("item", F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1))
        wanted = terms.join(held, "term").withColumn("weight", weight).withColumn("owner", owner)
        wanted = scratch.keep(wanted.join(named.withColumnRenamed("item_id", "of"), F.expr("item_id <=> of")).select("bundle", "item", "term", "weight", "owner"))

        none = F.lit(b"")
        carried = blocks.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, bundles) - 1).cast("long"))).alias("bundle"), F.col("block").alias("block"), "doc_ids", F.col("counts").alias("lengths"), none.alias("cells"), none.alias("scores"))
        for k in range(OWNERS):
            asked = wanted.where(F.col("owner") == k).groupBy("bundle", "term").agg(F.collect_list(F.struct("item", "weight")).alias("w"))
            owned = postings.join(asked, "term").select("bundle", "block", "places", "counts", F.col("w.item").alias("items"), F.col("w.weight").alias("weights"))
            later = wanted.groupBy("bundle", "item").agg(F.sum(F.when(F.col("owner") > k, F.col("weight")).otherwise(0)).alias("later"))
            later = later.groupBy("bundle").agg(F.transform(F.array_sort(F.collect_list(F.struct("item", "later"))), lambda x: x["later"] * MOST).alias("later"))
            met = carried.join(later, "bundle").groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block"))
            carried = met.applyInArrow(_adder(count, length, best), "bundle long, block long, doc_ids array<long>, lengths binary, cells binary, scores binary")
        found = carried.mapInArrow(_found, "bundle long, item int, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("bundle", "item").orderBy(F.desc("score"), "doc_id"))
        ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
        return scratch.keep(ranked.join(named, ["bundle", "item"]).select("item_id", "rank", "doc_id", "score"), result=True)


def _adder(count: int, length: int, best: int):
    """Adds one owner's postings to the scores that a bundle carries for one block.

    ``cells`` says for each score above 0 which item and document it belongs to.
    """
    def add(carried: pa.Table, owned: pa.Table) -> pa.Table:
        carried, owned = carried.combine_chunks(), owned.combine_chunks()
        if not carried.num_rows:
            return carried.select(["bundle", "block", "doc_ids", "lengths", "cells", "scores"])
        later = np.array(carried["later"][0].as_py(), np.int64)
        lengths = np.frombuffer(carried["lengths"][0].as_py(), np.int64)
        scores = np.zeros((len(later), len(lengths)), np.int64)
        scores.ravel()[np.frombuffer(carried["cells"][0].as_py(), np.int32)] = np.frombuffer(carried["scores"][0].as_py(), np.int64)
        slow = 20 * (50 + 50 * lengths * count // max(1, length))
        for places, counts, items, weights in zip(*(owned[c] for c in ("places", "counts", "items", "weights")), strict=True):
            places, counts = np.frombuffer(places.as_buffer(), np.int32), np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
            added = 1_000_000_000 * counts // (1000 * counts + slow[places])
            scores[np.ix_(items.values.to_numpy(), places)] += weights.values.to_numpy()[:, None] * added
        if len(lengths) > best:
            least = np.partition(scores, len(lengths) - best, axis=1)[:, len(lengths) - best]
            scores[scores + later[:, None] < least[:, None]] = 0
        cells = np.flatnonzero(scores).astype(np.int32)
        kept = carried.select(["bundle", "block", "doc_ids", "lengths"])
        return kept.append_column("cells", pa.array([cells.tobytes()])).append_column("scores", pa.array([scores.ravel()[cells].tobytes()]))
    return add


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each score that bundles still carry."""
    for batch in batches:
        for bundle, doc_ids, cells, scores in zip(*(batch.column(c) for c in ("bundle", "doc_ids", "cells", "scores")), strict=True):
            cells = np.frombuffer(cells.as_buffer(), np.int32)
            item, place = np.divmod(cells, max(1, len(doc_ids)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), bundle.as_py())), pa.array(item), doc_ids.values.take(pa.array(place)), pa.array(np.frombuffer(scores.as_buffer(), np.int64))], ["bundle", "item", "doc_id", "score"])


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(table(spark, root, "documents"), table(spark, root, "benchmark"))
