"""Hashing the words of whole text columns, many texts at a time.

A column arrives as one run of UTF-8 bytes.  Word borders and word hashes are
found with array operations over that run, so no Python code runs per word.
All separators are ASCII, which never occurs inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, and the stretch over which hashes are summed.
SLICE_BYTES = 4 << 20
STRETCH = 1 << 20
BASE = 0x9E3779B97F4A7C15


def byte_codes(separators: str, lower: bool) -> np.ndarray:
    """For each byte 0 where it separates words, else its code; ``lower`` folds A-Z only."""
    codes = np.arange(256, dtype=np.uint8)
    if lower:
        codes[65:91] += 32
    codes[[ord(c) for c in separators]] = 0
    codes[0] = 0 if "\0" in separators else 255
    return codes


#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SPACED = byte_codes(BLANKS, lower=True)
#: Letters, digits and everything beyond ASCII, after folding A-Z.
PLAIN = byte_codes("".join(map(chr, [*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])), lower=True)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each; a longer text comes alone."""
    sizes = _bytes_of(batch.column(column))[0][1:]
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; nulls are empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and where each text's words begin and end.

    Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """
    return stem_hashes(texts, codes, ())[:2]


def stem_hashes(texts: pa.Array, codes: np.ndarray, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """As ``word_hashes``, and for each of ``stems`` which words have more bytes, with the hashes of their first so many.

    A beginning has the hash of the word that consists of it.
    """
    offsets, data = _bytes_of(texts)
    code = codes[data]
    inside = code > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    longer = [np.flatnonzero(ends - starts >= size) for size in stems]
    out, begun = np.empty(len(starts), np.uint64), [np.empty(len(x), np.uint64) for x in longer]
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), STRETCH)), len(starts)))
    for i, j in zip(cuts[:-1], cuts[1:], strict=True):
        a, b = starts[i], ends[j - 1] + 1
        up, down = _powers(1 << int(max(b - a, STRETCH) - 1).bit_length())
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(code[a:b] * up[:b - a], out=total[1:])
        at = starts[i:j] - a
        out[i:j] = (total[ends[i:j] + 1 - a] - total[at]) * down[at]
        for size, which, hashes in zip(stems, longer, begun, strict=True):
            p, q = np.searchsorted(which, (i, j))
            at = starts[which[p:q]] - a
            hashes[p:q] = (total[at + size] - total[at]) * down[at]
    return mixed(out), np.searchsorted(starts, offsets), [(which, mixed(hashes)) for which, hashes in zip(longer, begun, strict=True)]


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and where each text's begin and end; sorts ``values`` in place."""
    for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[i:j].sort()
    fresh = np.append(True, values[1:] != values[:-1])[:len(values)]
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[fresh], np.append(0, np.cumsum(fresh))[bounds]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; empty if there are fewer."""
    count = max(0, len(words) - size + 1)
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out += words[k:k + count] * np.uint64(pow(BASE, k + 1, 1 << 64))
    return mixed(out)
