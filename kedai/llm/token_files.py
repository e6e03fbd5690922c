"""Token ids of whole documents in compressed binary files, and back.

Ids are written in blocks.  A block keeps its least id, then every id's distance
from it in as many bits as most distances need.  The few larger distances keep
their low bits in place and are listed as exceptions with the rest.  A file begins
with its documents and the place of each block, so a reader can go straight to
the blocks of one document.

Layout, all numbers little-endian:

- seven 64-bit numbers: ``MAGIC``, the part and the file's number within it,
  documents, ids, blocks and ids per block;
- 64-bit doc_ids, then a byte each that is 1 where the doc_id is null, then the
  64-bit number of ids of each document;
- the 64-bit place of each block from the first one's start, and the end of the last;
- blocks: least id (32 bits), bits per distance (8), exceptions (32), packed
  distances, places of the exceptions (32 each), what is above their packed bits (32 each);
- one line feed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kedai.catalog import table
from kedai.llm.frames import Scratch
from kedai.llm.words import slices
from kedai.session import run_dir

MAGIC = 0x31524F464E454B54
HEADER = 7
#: Ids of a block, and about how many a file holds; no document is divided between files.
BLOCK = 2048
FILE_IDS = 1 << 23
#: Share of a block's distances, in percent, that the packed width has room for.
FITTING = 95
#: Pieces of text whose ids a worker remembers, about.
KNOWN = 1 << 20


def pack_block(ids: np.ndarray, fitting: float = FITTING) -> bytes:
    """One block of ids below 2**32."""
    least = int(ids.min())
    apart = (ids - least).astype("<u4")
    width = int(np.percentile(apart, fitting, method="higher")).bit_length()
    bits = np.unpackbits(apart.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    above = apart.astype(np.uint64) >> np.uint64(width)
    places = np.flatnonzero(above)
    head = np.uint32(least).tobytes() + bytes([width]) + np.uint32(len(places)).tobytes()
    return head + np.packbits(bits, bitorder="little").tobytes() + places.astype("<u4").tobytes() + above[places].astype("<u4").tobytes()


def unpack_block(data: bytes | memoryview, count: int) -> np.ndarray:
    """The ``count`` ids of a block."""
    least, width, large = int.from_bytes(data[:4], "little"), data[4], int.from_bytes(data[5:9], "little")
    end = 9 + (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data[9:end], np.uint8), count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel().astype(np.int64)
    places, above = np.frombuffer(data, "<u4", 2 * large, end).reshape(2, large)
    ids[places] += above.astype(np.int64) << width
    return ids + least


def pack_file(part: int, number: int, doc_ids: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    """A whole file, without the last line feed."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    head = np.array([MAGIC, part, number, len(doc_ids), len(ids), len(blocks), BLOCK], "<i8")
    named = np.array([d or 0 for d in doc_ids], "<i8").tobytes() + bytes(d is None for d in doc_ids)
    starts = np.cumsum([0, *map(len, blocks)]).astype("<i8")
    return b"".join([head.tobytes(), named, np.array(sizes, "<i8").tobytes(), starts.tobytes(), *blocks])


class TokenFile:
    """Reads one file's content; ``ids(i, j)`` decodes only the blocks that hold ids i to j."""

    def __init__(self, content: bytes):
        magic, self.part, self.number, docs, self.count, blocks, self.block = np.frombuffer(content, "<i8", HEADER).tolist()
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        at = 8 * HEADER
        null = np.frombuffer(content, np.uint8, docs, at + 8 * docs) > 0
        self.doc_ids = pa.array(np.frombuffer(content, "<i8", docs, at), mask=null)
        self.sizes = np.frombuffer(content, "<i8", docs, at + 9 * docs)
        self.starts = np.frombuffer(content, "<i8", blocks + 1, at + 17 * docs)
        self.body = memoryview(content)[at + 17 * docs + 8 * (blocks + 1):]

    def ids(self, first: int, end: int) -> np.ndarray:
        if first >= end:
            return np.empty(0, np.int64)
        begin = first // self.block
        found = [unpack_block(self.body[self.starts[b]:self.starts[b + 1]], min(self.block, self.count - b * self.block))
                 for b in range(begin, (end - 1) // self.block + 1)]
        return np.concatenate(found)[first - begin * self.block:end - begin * self.block]

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document in turn, a run of blocks at a time."""
        ends = np.cumsum(self.sizes)
        i = 0
        while i < len(ends):
            before = int(ends[i] - self.sizes[i])
            j = max(i + 1, int(np.searchsorted(ends, before + 64 * self.block, "right")))
            run = self.ids(before, int(ends[j - 1]))
            for k in range(i, j):
                yield run[ends[k] - self.sizes[k] - before:ends[k] - before]
            i = j


class Encoder:
    """Turns texts into ids and remembers the ids of words, since most of them recur.

    The tokenizer must drop white space and treat what stands between it on its
    own.  Each distinct such piece is then encoded once, until ``KNOWN`` pieces
    are remembered and the memory starts anew.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.forget()

    def forget(self) -> None:
        self.pieces, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, pieces: pa.Array) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.pieces = pa.concat_arrays([self.pieces, pieces])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin and end; null is empty."""
        if len(self.pieces) > KNOWN:
            self.forget()
        pieces = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        coded = pieces.flatten().dictionary_encode()
        place, known = pc.index_in(coded.dictionary, value_set=self.pieces), len(self.pieces)
        new = place.is_null().to_numpy(zero_copy_only=False)
        if new.any():
            self.learn(coded.dictionary.filter(pa.array(new)))
        place = place.fill_null(0).to_numpy().astype(np.int64)
        place[new] = known + np.arange(new.sum())
        piece = place[coded.indices.to_numpy()]
        starts, sizes = self.ends[piece], self.ends[piece + 1] - self.ends[piece]
        ends = np.cumsum(sizes)
        jump = np.repeat(starts - (ends - sizes), sizes)
        edges = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        return self.ids[jump + np.arange(len(jump))].astype(np.int64), np.append(0, ends)[edges]


@lru_cache(maxsize=1)
def encoder(model: str) -> Encoder:
    """The encoder of a Python worker, which its tasks share."""
    return Encoder(model)


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (doc_id, text) to new files in ``folder``, in ascending doc_id order.

    ``tokenizer`` is the path of a tokenizers file, which the driver reads and
    sends to the tasks.  ``end_id`` follows each document, so null and empty texts
    have one id.  Rows with a null doc_id come first, rows with equal ids are
    ordered by a hash of their text.  Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer).to_str())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = encoder(model.value)
        number, part, doc_ids, sizes, ids = 0, 0, [], [], []

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"file": pa.array([pack_file(part, number, doc_ids, sizes, np.concatenate(ids))], pa.binary())})
        for batch in batches:
            for piece in slices(batch):
                part = piece.column("part")[0].as_py()
                found, bounds = own.encode(piece.column("text"))
                ids.append(np.insert(found, bounds[1:], end_id))
                doc_ids += piece.column("doc_id").to_pylist()
                sizes += (np.diff(bounds) + 1).tolist()
                if sum(map(len, ids)) >= FILE_IDS:
                    yield file()
                    number, doc_ids, sizes, ids = number + 1, [], [], []
        if ids:
            yield file()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")).withColumn("part", F.spark_partition_id())
    files = rows.mapInArrow(run, "file binary")
    # Spark's text writer puts out the bytes as they are, on any storage it knows, and commits whole files only.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("content")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, ids`` of every document in the files of ``folder``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file, row, ids = TokenFile(content.as_py()), 0, []
                for row, found in enumerate(file.documents(), 1):
                    ids.append(found.astype(np.int32))
                    if row == len(file.doc_ids) or sum(map(len, ids)) >= 1 << 20:
                        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                        yield pa.RecordBatch.from_arrays([file.doc_ids[row - len(ids):row], pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])
                        ids = []
    return _contents(spark, folder).mapInArrow(run, "doc_id long, ids array<int>")


def digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files of ``folder``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py())
                docs = len(file.sizes)
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(docs, file.part), "file": np.full(docs, file.number), "doc_id": file.doc_ids, "n_tokens": file.sizes,
                    "ids_before": np.cumsum(file.sizes) - file.sizes, "ids_crc32": pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for ids in file.documents()], pa.int64())})
    with Scratch(spark, "token_files") as scratch:
        found = scratch.keep(_contents(spark, folder).mapInArrow(run, "part long, file long, doc_id long, n_tokens long, ids_before long, ids_crc32 long"), result=True)
    # Each part's files are counted side by side; only one row a part meets the others.
    files = found.groupBy("part", "file").agg(F.sum("n_tokens").alias("ids"))
    parts = files.groupBy("part").agg(F.sum("ids").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("of_part"))
    files = files.select("part", "file", (F.sum("ids").over(Window.partitionBy("part").orderBy("file")) - F.col("ids")).alias("of_file")).join(parts, "part")
    return found.join(files, ["part", "file"]).select("doc_id", (F.col("of_part") + F.col("of_file") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32")


def token_places(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to files of a new shared folder and tell what those files hold.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = run_dir(spark, "token_ids")
    write(table(spark, root, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return digests(spark, folder)
