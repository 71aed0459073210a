"""Whole texts as byte arrays inside Spark tasks.

Arrow hands a column of texts over as one UTF-8 buffer with offsets. The functions here cut
such columns into blocks of bounded size and find and hash the words of a whole block with
a few numpy passes, so that no Python string is made per word. A text is never cut: one
longer than the block size forms a block of its own, and memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = 0xC2B2AE3D27D4EB4F


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits (the finaliser of splitmix64)."""
    h = h + np.uint64((seed * _BASE + _GRAM) % (1 << 64))
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mix(np.arange(256, dtype=np.uint64), 1)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, kept for the next block."""
    if len(_powers[inverse]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), _INVERSE if inverse else _BASE, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:n]


def byte_table(lower: bool = True) -> np.ndarray:
    """Maps each byte to itself, A-Z to a-z if ``lower``."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    return table


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets of its texts; NULL has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most ``most`` bytes, or one longer text."""
    for batch in batches:
        _, at = text_buffer(batch.column(text))
        first = 0
        while first < batch.num_rows:
            end = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
            yield batch.slice(first, end - first)
            first = end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans data[start:end], each byte mapped by ``fold`` first.

    The spans are in ascending order and don't overlap. Long data is worked off in parts.
    """
    if len(data) > 2 * BLOCK_BYTES and len(start) > 1:
        cuts = np.unique(np.searchsorted(start, np.arange(0, len(data), BLOCK_BYTES)))
        cuts = [0, *cuts[(cuts > 0) & (cuts < len(start))].tolist(), len(start)]
        if len(cuts) > 2:
            parts = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                low, high = start[a], end[b - 1]
                parts.append(span_hashes(data[low:high], start[a:b] - low, end[a:b] - low, fold))
            return np.concatenate(parts)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[fold][data] * _power(len(data)), out=sums[1:])
    spans = (sums[end] - sums[start]) * _power(len(data) + 1, inverse=True)[start]
    return mix(spans + (end - start).astype(np.uint64))


class Words:
    """The words of a block of texts: maximal runs of the bytes that ``is_word`` marks.

    ``start`` and ``end`` are byte positions, ``doc`` the text each word is in, ``first``
    the n+1 word numbers at which the texts begin, ``hash`` a 64-bit hash of each word
    after its bytes went through ``fold``.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, is_word: np.ndarray, fold: np.ndarray):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = is_word[data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]  # a word never spans two texts
        begins[edge] = inside[edge + 1]
        ends[edge - 1] = inside[edge]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, at)
        self.first[-1] = len(self.start)
        self.doc = np.repeat(np.arange(len(at) - 1), np.diff(self.first))
        self.hash = span_hashes(data, self.start, self.end, fold)

    def __len__(self) -> int:
        return len(self.start)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words inside one text, and the number of each one's first word."""
        if len(self) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        count = len(self) - n + 1
        h = np.zeros(count, np.uint64)
        for i in range(n):
            h = h * np.uint64(_GRAM) + self.hash[i : i + count]
        whole = np.flatnonzero(self.doc[:count] == self.doc[n - 1 :])
        return mix(h[whole]), whole


class ShingleSets:
    """The set of distinct n-word shingles of each text of a block, as 64-bit hashes.

    A text of fewer words has its whole word sequence as one shingle; one without words has
    none. ``hash`` holds the sets one after the other, each sorted; ``first`` the n+1 places
    at which they begin.
    """

    def __init__(self, words: Words, n: int):
        texts = len(words.first) - 1
        count = np.diff(words.first)
        h, at = words.grams(n)
        doc = words.doc[at]
        for k in range(1, n):
            short = np.flatnonzero(count == k)
            if len(short):
                one = np.zeros(len(short), np.uint64)
                for i in range(k):
                    one = one * np.uint64(_GRAM) + words.hash[words.first[short] + i]
                h, doc = np.concatenate([h, mix(one, k)]), np.concatenate([doc, short])
        if len(at) != len(h):
            order = np.argsort(doc, kind="stable")
            h, doc = h[order], doc[order]
        first = np.searchsorted(doc, np.arange(texts + 1))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            h[a:b].sort()
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
        self.hash, self.doc = h[new], doc[new]
        self.first = np.searchsorted(self.doc, np.arange(texts + 1))
        self.size = np.diff(self.first)

    def of(self, i: int) -> np.ndarray:
        return self.hash[self.first[i] : self.first[i + 1]]
