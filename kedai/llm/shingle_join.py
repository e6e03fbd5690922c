"""Linking documents whose sets of word shingles overlap, and grouping them.

Texts become sets of hashed shingles; equal sets are one node from then on.
Two sets that reach the wanted Jaccard similarity must share a shingle among
the first few of each in any common order, so nodes meet in tiles: one shingle
and one band of set sizes.  In a tile a pair first has to pass two cheap upper
bounds, its sizes and the bits in which two hashed bitmaps differ, before the
sorted sets are intersected.

Copies of one page can fill a tile by the thousand.  They are joined first to
one member of the tile each, over a few passes with other members; only nodes
that are still apart are then compared with one another.  So no link between
groups is lost, and a group costs about as many comparisons as it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.llm.frames import Scratch, few_rows
from kedai.llm.graph import components
from kedai.llm.words import SPACED, distinct, mixed, slices, window_hashes, word_hashes

#: Hashed counters that tell common shingles from rare ones; rows carry so many of them each.
COUNTERS, PART = 1 << 22, 1 << 13
#: Flags for nodes that have company.
FLAGS = 1 << 20
#: 64-bit words of a bitmap, and of a further one for sets of at least LONG values, which would fill the first.
BITMAP, WIDE, LONG = 32, 512, 1500
#: Bytes of text that a task hashes at a time.
SLICE = 1 << 20
#: Listed values that a task compares with one another before it hands them on.
LISTED = 1 << 19
#: One in so many values of a set is listed beyond those that similar sets need to meet.
SPARE = 20
#: Passes that compare the nodes of a family with its head and then with so many other members.
STAR_PASSES = 2
STARS = 4
#: Pairs that are broadcast at most, 16 bytes each.
MOST_SENT = 500_000


def shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts in a row, and where each text's set begins and ends.

    A text of fewer words than ``width`` is one shingle.
    """
    words, bounds = word_hashes(batch.column("text"), SPACED)
    counts = np.diff(bounds)
    hashes, whole = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    windows = window_hashes(words, width)
    hashes[:len(windows)] = windows
    for k in range(1, width):
        whole[bounds[1:][counts >= k] - k] = False
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        whole[bounds[i]] = True
        hashes[bounds[i]] = window_hashes(words[bounds[i]:bounds[i + 1]], int(counts[i]))[0]
    values, bounds = hashes[whole], np.append(0, np.cumsum(whole))[bounds]
    return distinct(values, bounds)


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each whole set; 0 for empty sets."""
    sizes = np.diff(bounds)
    keys = np.zeros(len(sizes), np.uint64)
    if len(values):
        spread = mixed(values + np.repeat(sizes, sizes).astype(np.uint64))
        keys[sizes > 0] = mixed(np.add.reduceat(spread, bounds[:-1][sizes > 0]))
    return keys.view(np.int64)


def bitmaps(values: np.ndarray, sizes: np.ndarray, words: int = BITMAP) -> np.ndarray:
    """Each set hashed to ``words`` numbers: a bit tells whether an odd number of its values fell there.

    Values in both of two sets cancel out, so two bitmaps never differ in more bits
    than their sets in values, and those of long texts don't fill up.
    """
    place = np.repeat(np.arange(len(sizes)), sizes) * words * 64 + ((values >> np.uint64(20)) % np.uint64(words * 64)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=len(sizes) * words * 64) & 1).astype(np.uint8)).view(np.int64)


def _least_shared(size: int, percent: int) -> int:
    """The fewest values that a set of ``size`` shares with one that is similar enough."""
    return -(-percent * size // 100)


def _levels(counts: DataFrame) -> np.ndarray:
    """How common the shingles of each hashed counter are, in quarters of a binary logarithm.

    ``counts`` has rows ``part, counts`` with one byte per counter.  They are added up in
    tasks, one byte per counter reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
        levels = [np.rint(4 * np.log2(np.maximum(t, 1))).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(totals, pa.int32()), "levels": pa.array(levels, pa.binary())})
    out = np.zeros((COUNTERS // PART, PART), np.uint8)
    for row in counts.repartition("part").mapInArrow(add, "part int, levels binary").toLocalIterator():
        out[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return out.ravel()


def _keys(docs: DataFrame, width: int, scratch: Scratch) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, tie, n_shingles, node`` of each row, and how common the shingles of each hashed counter are.

    Both come from one pass over the texts: each task adds rows with its counts, which stop at 255.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            for part in slices(batch, most=SLICE):
                values, bounds = shingle_sets(part, width)
                found, times = np.unique((values % np.uint64(COUNTERS)).astype(np.uint32), return_counts=True)
                counts[found] = np.minimum(counts[found] + times, 255)
                sizes = np.diff(bounds)
                none = pa.nulls(len(sizes))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "tie": part.column("tie"), "n_shingles": pa.array(sizes.astype(np.int64)),
                    "node": pa.array(set_keys(values, bounds), mask=sizes == 0), "part": none.cast(pa.int32()), "counts": none.cast(pa.binary())})
        parts = counts.reshape(-1, PART)
        used = np.flatnonzero(parts.any(axis=1))
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_pydict({"doc_id": none, "tie": none, "n_shingles": none, "node": none, "part": pa.array(used.astype(np.int32)),
                                          "counts": pa.array([parts[k].tobytes() for k in used], pa.binary())})
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    made = scratch.keep(texts.mapInArrow(run, "doc_id long, tie long, n_shingles long, node long, part int, counts binary"), result=True)
    return made.where("part is null").drop("part", "counts"), _levels(made.where("part is not null").select("part", "counts"))


def _prefixes(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``token, node, size, asks``: the first values of each set, rare counters first.

    ``asks`` marks at most two nodes of a token in each task.  They must look for
    company in other tasks; the token's other nodes have found it in their own.

    Tokens keep 32 bits of a hash: a chance match costs a comparison, no more.
    Beyond what similarity needs, one in SPARE values of the set is listed; so a
    node with a partner has that share of listed values in common with others, and
    few nodes reach it by chance.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def compared(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        token, node, size = (np.concatenate(x) for x in zip(*blocks, strict=True))
        order = np.lexsort((node, token))
        order = order[np.append(True, (np.diff(token[order]) != 0) | (np.diff(node[order]) != 0))]
        first = np.append(True, np.diff(token[order]) != 0)
        # Rows stay in the order of nodes, which packs them well.
        fresh, asks = np.zeros(len(token), bool), np.zeros(len(token), bool)
        fresh[order], asks[order] = True, first | np.append(False, first[:-1])
        return pa.RecordBatch.from_pydict({"token": token[fresh], "node": node[fresh], "size": size[fresh], "asks": asks[fresh]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = shared.value
        blocks, held = [], 0
        for batch in batches:
            for part in slices(batch, most=SLICE):
                values, bounds = shingle_sets(part, width)
                keys, levels = set_keys(values, bounds), level[values % np.uint64(COUNTERS)]
                taken, nodes, sizes = [], [], []
                for k in np.unique(keys, return_index=True)[1]:
                    i, j = bounds[k], bounds[k + 1]
                    if i < j:
                        most = j - i - _least_shared(j - i, percent) + 1 + (j - i) // SPARE
                        taken.append(i + np.argsort(levels[i:j], kind="stable")[:most])
                        nodes.append(keys[k])
                        sizes.append(j - i)
                if taken:
                    listed = [len(t) for t in taken]
                    blocks.append(((values[np.concatenate(taken)] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                   np.repeat(np.array(nodes, np.int64), listed), np.repeat(np.array(sizes, np.int32), listed)))
                    held += sum(listed)
                if held >= LISTED:
                    yield compared(blocks)
                    blocks, held = [], 0
        if blocks:
            yield compared(blocks)
    return docs.mapInArrow(run, "token int, node long, size int, asks boolean")


def _sets(docs: DataFrame, width: int, nodes: DataFrame) -> DataFrame:
    """``node, size, bits, wide, members`` of the given nodes, from the texts; ``wide`` is empty for short sets."""
    packed = np.zeros(FLAGS // 8, np.uint8)
    found = nodes.groupBy(F.shiftright(F.col("node").bitwiseAND(FLAGS - 1), 3).alias("at")).agg(F.expr("bit_or(shiftright(128, int(node & 7)))").alias("bits")).toArrow()
    packed[found["at"].to_numpy()] = found["bits"].to_numpy()
    flags = docs.sparkSession.sparkContext.broadcast(np.unpackbits(packed).astype(bool))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE):
                values, bounds = shingle_sets(part, width)
                keys, sizes = set_keys(values, bounds), np.diff(bounds)
                first = np.zeros(len(keys), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                chosen = first & (sizes > 0) & flags.value[keys.view(np.uint64) % np.uint64(FLAGS)]
                if chosen.any():
                    values, sizes = values[np.repeat(chosen, sizes)], sizes[chosen]
                    ends, long = np.append(0, np.cumsum(sizes)).astype(np.int32), sizes >= LONG
                    wide = np.array([bitmaps(values[i:j], np.array([j - i]), WIDE).tobytes() for i, j in zip(ends[:-1][long], ends[1:][long], strict=True)], object)
                    yield pa.RecordBatch.from_pydict({
                        "node": keys[chosen], "size": sizes.astype(np.int32),
                        "bits": pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BITMAP, bitmaps(values, sizes)),
                        "wide": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(long)).astype(np.int32) * WIDE), np.frombuffer(b"".join(wide), np.int64)),
                        "members": pa.ListArray.from_arrays(ends, values.view(np.int64))})
    made = docs.mapInArrow(run, "node long, size int, bits array<long>, wide array<long>, members array<long>")
    return made.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _may_link(percent: int) -> str:
    """SQL over ``x`` and ``y``: what sizes and bitmaps leave possible."""
    apart = " + ".join(f"bit_count(x.bits[{k}] ^ y.bits[{k}])" for k in range(BITMAP))
    return (f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size) "
            f"and {100 + percent} * ({apart}) <= {100 - percent} * (x.size + y.size)")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are similar enough.

    While the pairs are few, they go to the sets, which are much larger.  Pairs of
    long sets first compare their wide bitmaps, a small part of the sets' own size.
    """
    pairs = scratch.keep(pairs)
    sent = F.broadcast if pairs.count() <= MOST_SENT else lambda df: df
    x = sets.select(F.col("node").alias("a"), F.col("size").alias("m"), F.col("wide").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("size").alias("n"), F.col("wide").alias("y")).join(sent(pairs.select("b").distinct()), "b", "left_semi")
    apart = F.aggregate(F.zip_with("x", "y", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, bits: total + bits)
    both_long = (F.size("x") > 0) & (F.size("y") > 0)
    near = ~both_long | F.when(both_long, (100 + percent) * apart <= (100 - percent) * (F.col("m") + F.col("n")))
    pairs = scratch.keep(x.join(sent(pairs), "a").join(y, "b").where(near).select("a", "b"))
    x = sets.select(F.col("node").alias("a"), F.col("members").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("members").alias("y")).join(sent(pairs.select("b").distinct()), "b", "left_semi")
    both = F.size(F.array_intersect("x", "y"))
    return x.join(sent(pairs), "a").join(y, "b").where((100 + percent) * both >= percent * (F.size("x") + F.size("y"))).select("a", "b")


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents joined by links of at least ``percent`` Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set of
    ``width``-word shingles, A-Z folded) and ``component_id``, the smallest
    doc_id in its group.  Texts that are null or have no words form no links.
    Repeated rows are documents of their own that are equal.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with Scratch(docs.sparkSession, "shingle_join") as scratch, few_rows(docs.sparkSession):
        keys, levels = _keys(docs, width, scratch)
        roots = scratch.keep(node_groups(docs, width, percent, levels, scratch), result=True)
    named = keys.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group that ``link_similar`` finds.

    The row with the smallest doc_id stays, of equal ids the one whose text has
    the smallest hash.  All rows without words stay.
    """
    own = docs.columns
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with Scratch(docs.sparkSession, "one_of_each") as scratch, few_rows(docs.sparkSession):
        keys, levels = _keys(texts, width, scratch)
        roots = node_groups(texts, width, percent, levels, scratch)
        rank = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), "tie")
        first = keys.where("node is not null").join(roots, "node", "left").groupBy(F.coalesce("root", "node")).agg(F.min(rank).alias("first"))
        first = scratch.keep(first.select("first.*"), result=True)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                       F.xxhash64(F.col("text").cast("string")).alias("tie"), F.coalesce(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False)).alias("worded"))
    place = ["no_id", "id", "tie"]
    kept = rows.where("worded").join(first, place, "left_semi").dropDuplicates(place)
    return kept.unionByName(rows.where("not worded")).select(*(F.col("row")[c].alias(c) for c in own))


def node_groups(docs: DataFrame, width: int, percent: int, levels: np.ndarray, scratch: Scratch) -> DataFrame:
    """``node, root`` for the set keys that have a similar set besides their own."""
    peers = Window.partitionBy("token")
    with Scratch(docs.sparkSession, "shingles") as brief:
        listed = brief.keep(_prefixes(docs, width, percent, levels))
        asking = listed.where("asks").withColumn("low", F.min("node").over(peers)).withColumn("high", F.max("node").over(peers)).where("low <> high")
        met = asking.select("token", "node", "size").union(listed.where("not asks").select("token", "node", "size"))
        # A partner may be smaller by the similarity, and so list fewer values.
        shared = scratch.keep(met.groupBy("node", "size").agg(F.collect_set("token").alias("tokens"))
                        .where(F.size("tokens") > F.floor(F.col("size") * percent / (100 * SPARE))))
    sets = scratch.keep(_sets(docs, width, shared.select("node")))
    band = F.floor(F.log(F.col("size").cast("double")) / -math.log(percent / 100) + 1e-9)
    # The node of a tile with the most listed values in common is its head, the likely original of the others.
    rank = F.shiftleft(((1 - F.size("tokens") / F.col("size")) * (1 << 20)).cast("long"), 42).bitwiseOR(F.col("node").bitwiseAND((1 << 42) - 1))
    tiles = scratch.keep(shared.withColumn("rank", rank).withColumn("band", F.explode(F.array(band, band + 1))).withColumn("token", F.explode("tokens"))
                         .select("node", "rank", F.xxhash64("token", "band").alias("tile")))
    crowd = tiles.groupBy("tile").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.min_by("node", "rank").alias("head")).where("low <> high")
    tiles = scratch.keep(tiles.select("node", "tile").join(crowd.select("tile", "head"), "tile"))
    roots = tiles.select("node").distinct().withColumn("root", F.col("node"))
    small = sets.select("node", "size", "bits")

    def merge(pairs: DataFrame) -> DataFrame:
        links = _linked(pairs, sets, percent, scratch)
        own, other = (roots.select(F.col("node").alias(n), F.col("root").alias(r)) for n, r in (("a", "p"), ("b", "q")))
        new = components(links.join(own, "a").join(other, "b").select(F.col("p").alias("a"), F.col("q").alias("b")), scratch)
        new = new.select(F.col("node").alias("old"), F.col("root").alias("new"))
        return scratch.keep(roots.join(new, roots.root == new.old, "left").select("node", F.coalesce("new", "root").alias("root")))

    x, y = small.alias("x"), small.alias("y")
    often = tiles.groupBy("node", "head").count().groupBy("node")
    families = scratch.keep(often.agg(F.max(F.struct("count", "head")).alias("h")).select("node", F.col("h.head").alias("family")))
    for turn in range(STAR_PASSES):
        lane = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(STARS))
        stars = families.groupBy("family", lane.alias("lane")).agg(F.min("node").alias("b")) if turn else families.select("family", F.col("family").alias("b")).distinct()
        own, other = (roots.select(F.col("node").alias(n), F.col("root").alias(r)) for n, r in (("a", "p"), ("b", "q")))
        pairs = families.select("family", F.col("node").alias("a")).join(stars, "family").join(own, "a").join(other, "b").where("p <> q")
        pairs = pairs.join(x, F.expr("a = x.node")).join(y, F.expr(f"b = y.node and {_may_link(percent)}"))
        roots = merge(pairs.select("a", "b").distinct())
    # What is still apart is compared in full, once within its family and then, tile by
    # tile, with other families.  Of two nodes that differ in root or family, at least
    # one is outside the largest such set, so only those stand on the left.
    placed = families.join(roots, "node").join(small, "node")
    most = placed.groupBy("family").agg(F.mode("root", True).alias("most"))
    x, y = placed.join(most, "family").where("root <> most").alias("x"), placed.alias("y")
    within = x.join(y, F.expr(f"x.family = y.family and x.root <> y.root and {_may_link(percent)}"))
    # Few tiles have more than one family, and only those need the costly count of each.
    mixed_tiles = scratch.keep(tiles.join(families, "node").groupBy("tile").agg(F.min("family").alias("low"), F.max("family").alias("high"))
                               .where("low <> high").select("tile"))
    most = scratch.keep(tiles.join(mixed_tiles, "tile").join(families, "node").groupBy("tile").agg(F.mode("family", True).alias("most")))
    crossed = tiles.join(most, "tile").join(placed, "node")
    x, y = crossed.where("family <> most").alias("x"), crossed.alias("y")
    across = x.join(y, F.expr(f"x.tile = y.tile and x.family <> y.family and x.root <> y.root and {_may_link(percent)}"))
    roots = merge(within.select("x.node", "y.node").union(across.select("x.node", "y.node")).toDF("a", "b").distinct())
    return roots
