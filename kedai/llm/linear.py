"""A sparse linear scorer over hashed words, trained on a bounded sample and applied to whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.words import PLAIN, slices, stem_hashes

#: Hashed features of a scorer; the last weight is the intercept.
BUCKETS = 1 << 18
#: Hashed words that a fit takes at a time.
BLOCK = 1 << 19


def word_buckets(texts: pa.Array, codes: np.ndarray = PLAIN, stems: tuple[int, ...] = ()) -> list[np.ndarray]:
    """The distinct hashed words of each text, and their beginnings of as many bytes as ``stems`` says."""
    out = []
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        words, bounds, begun = stem_hashes(part.column(0), codes, stems)
        # One sort serves all texts: each value has its text's number above the bucket.
        text = np.repeat(np.arange(len(part)) * BUCKETS, np.diff(bounds))
        hashed = [text + (words % np.uint64(BUCKETS)).astype(np.int64)]
        hashed += [text[which] + (stem % np.uint64(BUCKETS)).astype(np.int64) for which, stem in begun]
        values = np.sort(np.concatenate(hashed))
        values = values[np.append(True, values[1:] != values[:-1])[:len(values)]]
        ends = np.searchsorted(values, np.arange(len(part) + 1) * BUCKETS).tolist()
        buckets = (values % BUCKETS).astype(np.int32)
        out += [buckets[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]
    return out


def drawn(share: float, *by: Column | str) -> Column:
    """True for about ``share`` of all rows, however small, by a 64-bit hash of the given columns."""
    return F.xxhash64(*by).cast("double") / float(1 << 64) + 0.5 < share


class Sample:
    """Rows of hashed words as one flat array, worked through in blocks of bounded size."""

    def __init__(self, rows: list[np.ndarray]):
        self.size = len(rows)
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
        self.bucket = np.concatenate([np.empty(0, np.int32), *rows])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(0, len(self.row), BLOCK):
            yield self.row[i:i + BLOCK], self.bucket[i:i + BLOCK]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        out = np.full(self.size, weights[-1])
        for row, bucket in self.blocks():
            out += np.bincount(row, weights[bucket], self.size)
        return out

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        out = np.zeros(BUCKETS + 1)
        for row, bucket in self.blocks():
            out += np.bincount(bucket, slopes[row], BUCKETS + 1)
        out[-1] = slopes.sum()
        return out


def hashed_rows(df: DataFrame, *extra: Column | str, codes: np.ndarray = PLAIN, stems: tuple[int, ...] = ()) -> tuple[Sample, list]:
    """All rows of ``df`` on the driver, as hashed words of ``text`` and other columns; only for samples of bounded size."""
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([b.tobytes() for b in word_buckets(texts, codes, stems)], pa.binary())
    rows = df.select(F.arrow_udf(words, "binary")("text").alias("words"), *extra).collect()
    return Sample([np.frombuffer(r[0], np.int32) for r in rows]), rows


def sample_rows(df: DataFrame, most: int, *extra: Column, codes: np.ndarray = PLAIN) -> tuple[Sample, list]:
    """About ``most`` rows of ``df`` at most, chosen by a hash of the text, as hashed words and other columns."""
    count = df.count()
    sample, rows = hashed_rows(df.where(drawn(most / max(1, count), "text", "doc_id")), *extra, codes=codes)
    if count and not rows:
        raise ValueError(f"none of {count} rows was drawn for a sample of {most}")
    return sample, rows


def fit(slopes: Callable[[np.ndarray], np.ndarray], data: Sample, start: float, steps: int = 100,
        rate: float = 0.03, sparsity: float = 1e-4) -> np.ndarray:
    """Weights after ``steps`` of Adam, each shrunk toward zero by ``sparsity``.

    ``slopes`` gives the derivative of the risk by each row's score.
    """
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = start
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        g = data.gradient(slopes(data.scores(weights)))
        # Words whose pull is no larger than chance gives stay at zero.
        g[:-1] = np.where(weights[:-1] == 0, np.sign(g[:-1]) * np.maximum(np.abs(g[:-1]) - sparsity, 0), g[:-1] + sparsity * np.sign(weights[:-1]))
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        step = rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-5)
        new = weights - step
        new[:-1][new[:-1] * weights[:-1] < 0] = 0
        weights = new
    return weights


def score(text: Column, weights: np.ndarray, codes: np.ndarray = PLAIN, stems: tuple[int, ...] = ()) -> Column:
    """Probability of the positive class for whole texts; null texts count as empty."""
    def run(texts: pa.Array) -> pa.Array:
        rows = Sample(word_buckets(texts, codes, stems))
        return pa.array(1 / (1 + np.exp(-np.clip(rows.scores(weights), -30, 30))))
    return F.arrow_udf(run, "double")(text)
