"""Benchmark passages inside documents, found by multi-pattern search over words.

Every run of ten words of a benchmark item is a test string; an item of fewer words is one
test string as a whole. The search slides a window over each document. A table tells for
the last two words under the window how far it can move before a test string could end
there, so most positions are never looked at. Where the table says zero, the two words
select a bucket of test strings, and these are compared with the text itself.

All windows of a block of documents move at once, in lanes of a few hundred words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.textblocks import Words, blocks, byte_table, mix, text_buffer

WORDS_PER_WINDOW = 10
ITEM_BYTES = 8 << 20  # benchmark text searched for in one pass over the documents
_SHIFT_BITS = 18
_LANE = 256

_FOLD = byte_table(lower=True)
_codes = np.arange(256)
_IS_WORD = ((_codes >= 48) & (_codes <= 57)) | ((_codes | 32) >= 97) & ((_codes | 32) <= 122) & (_codes < 128) | (_codes >= 128)
_PLAIN = bytes(int(_FOLD[b]) if _IS_WORD[b] else 32 for b in range(256))


def _tail(hashes: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that end with word number ``end``."""
    h = hashes[end]
    return mix(h ^ (hashes[end - 1] >> np.uint64(1))) if size == 2 else h


class StringTable:
    """Test strings of one length, with their shift table and suffix buckets."""

    def __init__(self, strings: dict[tuple[bytes, ...], set[str]]):
        self.words = list(strings)
        self.items = [strings[w] for w in self.words]
        self.length = len(self.words[0])
        self.block = min(2, self.length)
        data = np.frombuffer(b" ".join(w for s in self.words for w in s), np.uint8)
        hashes = Words(data, np.array([0, len(data)]), _IS_WORD, _FOLD).hash.reshape(-1, self.length)
        flat, rows = hashes.reshape(-1), np.arange(len(hashes)) * self.length
        self.shift = np.full(1 << _SHIFT_BITS, self.length - self.block + 1, np.uint8)
        for last in range(self.block - 1, self.length):
            at = _tail(flat, rows + last, self.block) >> np.uint64(64 - _SHIFT_BITS)
            np.minimum.at(self.shift, at.astype(np.int64), self.length - 1 - last)
        suffix = _tail(flat, rows + self.length - 1, self.block)
        self.order = np.argsort(suffix, kind="stable")
        self.suffix = suffix[self.order]
        self.hashes = hashes

    def search(self, words: Words, data: np.ndarray) -> list[tuple[int, int]]:
        """(number of the first word, number of the test string) of all occurrences."""
        m, count = self.length, np.diff(words.first)
        lanes = np.maximum(count - m + 1 + _LANE - 1, 0) // _LANE
        doc = np.repeat(np.arange(len(count)), lanes)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = words.first[doc] + number * _LANE + m - 1  # last word under the window
        stop = np.minimum(at + _LANE, words.first[doc + 1])
        found = []
        while len(at):
            tail = _tail(words.hash, at, self.block)
            shift = self.shift[(tail >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)]
            hit = shift == 0
            if hit.any():
                found.append((at[hit], tail[hit]))
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        if not found:
            return []
        last, tail = (np.concatenate(x) for x in zip(*found, strict=True))
        low, high = np.searchsorted(self.suffix, tail, "left"), np.searchsorted(self.suffix, tail, "right")
        size = high - low
        first = np.repeat(last - m + 1, size)
        string = self.order[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)]
        for i in range(m):
            same = words.hash[first + i] == self.hashes[string, i]
            first, string = first[same], string[same]
        return [
            (w, s)
            for w, s in zip(first.tolist(), string.tolist(), strict=True)
            if tuple(data[words.start[w] : words.end[w + m - 1]].tobytes().translate(_PLAIN).split()) == self.words[s]
        ]


def string_tables(items: list[tuple[str | None, str | None]]) -> list[StringTable]:
    """The test strings of benchmark items (item_id, text), by length."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = (text or "").encode().translate(_PLAIN).split()
        size = min(len(words), WORDS_PER_WINDOW)
        for i in range(len(words) - size + 1 if size else 0):
            owners = by_length.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set())
            if item is not None:
                owners.add(item)
    return [StringTable(x) for x in by_length.values()]


_STATE = "hits array<long>, items array<string>, n_words long, n_hit long"


def _pass(docs: DataFrame, items: list[tuple[str | None, str | None]]) -> DataFrame:
    """Add what ``items`` hit to the state columns of ``docs``."""
    searched = docs.sparkSession.sparkContext.broadcast(string_tables(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, at = text_buffer(block.column("text"))
            words = Words(data, at, _IS_WORD, _FOLD)
            hits, items = block.column("hits").to_pylist(), block.column("items").to_pylist()
            edges = np.zeros(len(words) + 1, np.int64)  # +1 where a hit begins, -1 where one ends
            touched = set()
            for strings in searched.value:
                for w, s in strings.search(words, data):
                    edges[w] += 1
                    edges[w + strings.length] -= 1
                    doc = int(words.doc[w])
                    touched.add(doc)
                    items[doc] = strings.items[s].union(items[doc])
            for doc in touched:
                first, end = words.first[doc], words.first[doc + 1]
                if hits[doc]:
                    np.add.at(edges, first + np.array(hits[doc][::2]), 1)
                    np.add.at(edges, first + np.array(hits[doc][1::2]), -1)
            inside = np.cumsum(edges[:-1]) > 0
            for doc in touched:
                first, end = words.first[doc], words.first[doc + 1]
                hits[doc] = np.flatnonzero(np.diff(inside[first:end].astype(np.int8), prepend=0, append=0)).tolist()
            n_hit = [sum(x[1::2]) - sum(x[::2]) for x in hits]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("text"),
                    pa.array(hits, pa.list_(pa.int64())),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(n_hit, pa.int64()),
                ],
                names=["doc_id", "text", "hits", "items", "n_words", "n_hit"],
            )

    return docs.mapInArrow(search, f"doc_id long, text string, {_STATE}")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what it shares with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside an occurrence of a test string), hits (the
    runs of such words: first, end, first, end, ...) and items (ids of the items concerned,
    sorted). Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    A NULL or empty text has no words. An item without id counts in n_hit but is not listed;
    rows that repeat an item_id are one item. Rows that repeat a doc_id each get a result.

    A benchmark of more than ITEM_BYTES is searched for in several passes over the
    documents, so that the strings each task holds stay bounded.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    state = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.array().cast("array<long>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        state = _pass(state, [tuple(x) for x in part.collect()])
        if i < passes - 1:
            state = state.checkpoint()
    return state.select("doc_id", "n_words", "n_hit", "hits", "items")


def digest(found: DataFrame) -> DataFrame:
    """The result of ``contamination`` with its items as a count and a SHA-256 of their list."""
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test string; rows without doc_id stay."""
    hit = contamination(docs, benchmark).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)
