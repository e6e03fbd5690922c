"""Finding benchmark text inside documents with suffix arrays.

Documents are taken in shards.  A shard's words become one long sequence whose
suffixes are sorted; every suffix of every benchmark item is then placed in
that order by binary search, which gives the places where it occurs word for
word.  Only stretches in which each two neighbours are also neighbours in an item
are sorted; no match lies elsewhere.  The benchmark goes to the tasks in blocks of
bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm.words import PLAIN, mixed, slices, word_hashes

#: Words in a match; shorter items match as a whole.
WINDOW = 10
#: Benchmark words that are sent to the tasks at once.
BLOCK_WORDS = 1_000_000
SPANS = "array<struct<item_id:long,start:int,length:int>>"


def suffix_order(words: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``words`` (small non-negative ids) sorted by their first ``depth`` words or more."""
    order, rank, done = np.argsort(words, kind="stable"), words.astype(np.int64), 1
    while done < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-done] = rank[done:] + 1
        keys = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        done *= 2
    return order


def occurrences(text: np.ndarray, order: np.ndarray, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query the range in ``order`` of suffixes that begin with its first ``lengths`` words.

    ``text`` ends with as many -1 as ``queries`` has columns; all queries are searched at once.
    """
    used = np.arange(queries.shape[1]) < lengths[:, None]
    found = []
    for past in (False, True):
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, len(order) - 1)]
            apart = text[at[:, None] + np.arange(queries.shape[1])] - queries
            apart[~used] = 0
            first = (apart != 0).argmax(axis=1)
            sign = apart[np.arange(len(queries)), first]
            right = (sign <= 0 if past else sign < 0) & open_
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        found.append(low)
    return found[0], found[1]


def _windows(items: list[tuple[int | None, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, lengths and item positions of all windows, a row each."""
    rows, lengths, owner = [np.empty((0, WINDOW), np.uint64)], [], []
    for k, (_, words) in enumerate(items):
        if len(words):
            size = min(WINDOW, len(words))
            view = np.lib.stride_tricks.sliding_window_view(words, size)
            rows.append(np.pad(view, ((0, 0), (0, WINDOW - size))))
            lengths += [size] * len(view)
            owner += [k] * len(view)
    return np.concatenate(rows), np.array(lengths, np.int64), np.array(owner, np.int64)


def _neighbours(words: np.ndarray, size: int) -> np.ndarray:
    """For each word but the last, a number below ``size``, a power of two, that it and the next word give."""
    return (mixed(words[:-1] * np.uint64(3) + words[1:]) & np.uint64(size - 1)).astype(np.int64)


def prepared(items: list[tuple[int | None, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """The distinct words of all windows, sorted, then each window as positions among them, its length and its item.

    Last come flags for the neighbours in items, at most one in eight set.
    """
    windows, lengths, owner = _windows(items)
    vocabulary = np.unique(windows)
    flags = np.zeros(1 << (8 * sum(len(words) for _, words in items)).bit_length(), bool)
    for _, words in items:
        flags[_neighbours(words, len(flags))] = True
    return vocabulary, np.searchsorted(vocabulary, windows).astype(np.int64), lengths, owner, flags


def _stretches(words: np.ndarray, bounds: np.ndarray, flags: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of at least ``least`` words begin in which all neighbours have a flag, and their sizes.

    None crosses the ``bounds`` of texts.
    """
    joined = np.append(False, flags[_neighbours(words, len(flags))])
    joined[bounds[bounds < len(words)]] = False
    heads = np.flatnonzero(~joined)
    sizes = np.diff(np.append(heads, len(words)))
    return heads[sizes >= least], sizes[sizes >= least]


def matches_in(texts: pa.Array, items: list[tuple[int | None, np.ndarray]], searched: tuple[np.ndarray, ...]) -> tuple[np.ndarray, list[list[dict]]]:
    """Word counts, and for each text its longest matches with each item as item_id, start and length in words.

    ``searched`` is what ``prepared`` makes of the items, so that many slices of text share it.
    """
    words, bounds = word_hashes(texts, PLAIN)
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    vocabulary, windows, lengths, owner, flags = searched
    if not len(words) or not len(windows):
        return np.diff(bounds), out
    heads, sizes = _stretches(words, bounds, flags, int(lengths.min()))
    if not len(heads):
        return np.diff(bounds), out
    # A separator ends each stretch, so no match crosses stretches or texts.
    slot = np.arange(sizes.sum()) + np.repeat(np.arange(len(heads)), sizes)
    chosen = np.arange(sizes.sum()) + np.repeat(heads - np.cumsum(sizes) + sizes, sizes)
    ids = np.searchsorted(vocabulary, words[chosen])
    ids[vocabulary[np.minimum(ids, len(vocabulary) - 1)] != words[chosen]] = len(vocabulary)
    text = np.full(len(slot) + len(heads), len(vocabulary) + 1, np.int64)
    text[slot] = ids
    # Places count all words, and one more between texts.
    place = np.zeros(len(text), np.int64)
    place[slot] = chosen + np.repeat(np.arange(len(texts)), np.diff(bounds))[chosen]
    order = suffix_order(text, WINDOW)
    low, high = occurrences(np.append(text, np.full(WINDOW, -1)), order, windows, lengths)
    count = high - low
    at = place[order[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]]
    item, length = np.repeat(owner, count), np.repeat(lengths, count)
    by_item = np.lexsort((at, item))
    at, item, length = at[by_item], item[by_item], length[by_item]
    if len(at):
        # Overlapping windows of an item are one match.
        fresh = np.append(True, (item[1:] != item[:-1]) | (at[1:] > at[:-1] + length[:-1]))
        head = np.flatnonzero(fresh)
        tail = np.append(head[1:], len(at)) - 1
        begins = bounds[:-1] + np.arange(len(texts))
        doc = np.searchsorted(begins, at[head], "right") - 1
        for d, k, start, stop in zip(doc, item[head], at[head], at[tail] + length[tail], strict=True):
            out[d].append({"item_id": items[k][0], "start": int(start - begins[d]), "length": int(stop - start)})
    return np.diff(bounds), out


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """The items with their word hashes, up to BLOCK_WORDS at a time."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words = word_hashes(pa.array([row[1]], pa.string()), PLAIN)[0]
        if size and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def _search(block: Broadcast) -> Callable:
    searched: list[tuple[np.ndarray, ...]] = []

    def run(texts: pa.Array) -> pa.Array:
        if not searched:
            searched.append(prepared(block.value))
        counts, found = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            n, spans = matches_in(part.column(0), block.value, searched[0])
            counts += n.tolist()
            found += spans
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, kind)], ["n_words", "matches"])
    return F.arrow_udf(run, f"struct<n_words:long,matches:{SPANS}>")


def find_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the places of item text in each document.

    A match is a run of words covered by occurrences of ``WINDOW`` consecutive
    words of one item, or by a whole shorter item.  Words are runs of letters
    and digits, A-Z folded.  Null or wordless texts and items match nothing;
    repeated items match once each.
    """
    out = docs.withColumn("matches", F.lit(None).cast(SPANS)).withColumn("n_words", F.lit(0).cast("long"))
    for block in _blocks(items):
        search = _search(docs.sparkSession.sparkContext.broadcast(block))
        out = (out.withColumn("found", search("text")).withColumn("n_words", F.col("found.n_words"))
               .withColumn("matches", F.concat(F.coalesce("matches", F.array().cast(SPANS)), "found.matches")).drop("found"))
    return out


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text, with their own columns."""
    kept = docs.select(F.struct("*").alias("row"), "text")
    return find_matches(kept, items).where(F.size("matches") == 0).select("row.*")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text each document holds.

    Returns ``doc_id, n_words, n_hit`` (words inside a match), ``n_items``,
    ``items_sha256`` (of the matched item_ids) and ``contaminated``.
    """
    @F.arrow_udf("struct<n_hit:long,n_items:long,items_sha256:string>")
    def digest(matches: pa.Array) -> pa.Array:
        rows = []
        for spans in matches.to_pylist():
            hit, end = 0, 0
            for start, stop in sorted((m["start"], m["start"] + m["length"]) for m in spans):
                hit, end = hit + max(0, stop - max(start, end)), max(end, stop)
            ids = sorted({str(m["item_id"]) for m in spans if m["item_id"] is not None})
            rows.append({"n_hit": hit, "n_items": len(ids), "items_sha256": hashlib.sha256(",".join(ids).encode()).hexdigest()})
        return pa.array(rows, pa.struct([("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string())]))
    found = find_matches(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", digest("matches").alias("d")).select("doc_id", "n_words", "d.*", (F.col("d.n_hit") > 0).alias("contaminated"))
