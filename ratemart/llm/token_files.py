"""Token ids of documents in compressed files that decode any document on its own.

The documents are tokenized in ascending doc_id order and cut into shards. Each shard is
compressed by a grammar: the most frequent pairs of neighbouring ids are replaced by new
symbols, again and again, and the file keeps the rules with the length each one expands to.
Pairs never span two documents, so a document's symbols can be found and expanded alone.

A file is a Parquet table with one row per shard. Numbers in its binary columns are
little-endian.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratemart.llm.textblocks import blocks, byte_table, span_hashes, text_buffer

END = 0  # id appended to every document
SHARD_BYTES = 2 << 20
ENCODED_BYTES = 1 << 19  # text of a shard tokenized at a time
ROUNDS, RULES_PER_ROUND, LEAST_COUNT = 4, 1500, 12
CACHED_PIECES = 400_000
PIECES_AT_ONCE = 8192  # given to the tokenizer together

# Text of these bytes is split into pieces here; anything else goes to the tokenizer whole.
# Letters are a-z, A-Z and the two-byte characters from U+00C0 to U+027F but for two signs.
_GAP, _BREAK, _LETTER, _DIGIT, _OTHER, _WHOLE = range(6)
_codes = np.arange(256)
_CLASS = np.select(
    [
        _codes == 32,
        (_codes >= 9) & (_codes <= 13),
        ((_codes | 32) >= 97) & ((_codes | 32) <= 122) & (_codes < 128) | (_codes >= 0x80) & (_codes < 0xC0),
        (_codes >= 48) & (_codes <= 57),
        (_codes == 39) | (_codes >= 28) & (_codes <= 31) | (_codes < 0xC3) & (_codes >= 0xC0) | (_codes > 0xC9),
        _codes >= 0xC3,
    ],
    [_GAP, _BREAK, _LETTER, _DIGIT, _WHOLE, _LETTER],
    _OTHER,
).astype(np.uint8)
_SIGNS = re.compile(b"\xc3[\x97\xb7]|<\\|")
_SAME = byte_table(lower=False)


class Encoder:
    """Ids of whole texts. Pieces that recur are tokenized once and kept."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        """The pieces kept: their sorted hashes, and where in ``ids`` the ids of each one are."""
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with END after it, and the n+1 places they begin at."""
        data, at = text_buffer(column)
        kind = _CLASS[data]
        raw = data.tobytes()
        odd = np.concatenate([np.flatnonzero(kind == _WHOLE), [m.start() for m in _SIGNS.finditer(raw)]]).astype(np.int64)
        whole = np.unique(np.searchsorted(at, odd, "right") - 1)
        starts, ends = self._pieces(kind, at)
        doc = np.searchsorted(at, starts, "right") - 1
        plain = ~np.isin(doc, whole)
        starts, ends, doc = starts[plain], ends[plain], doc[plain]
        _, where, which = np.unique(h := span_hashes(data, starts, ends, _SAME), return_index=True, return_inverse=True)
        first, size = self._find(h[where], starts[where], ends[where], raw)
        n = size[which]
        ids = self.ids[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[which], n)]
        counts = np.bincount(doc, n, len(at) - 1).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(counts)])
        texts = [raw[at[i] : at[i + 1]].decode("utf-8", "replace") for i in whole.tolist()]
        slow = dict(zip(whole.tolist(), self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True))
        parts = []
        for i in range(len(at) - 1):
            parts.append(np.array(slow[i].ids, np.uint32) if i in slow else ids[before[i] : before[i + 1]])
            parts.append(np.array([END], np.uint32))
        size = np.fromiter(map(len, parts), np.int64, len(parts)).reshape(-1, 2).sum(1)
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32), np.concatenate([[0], np.cumsum(size)])

    @staticmethod
    def _pieces(kind: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where byte-level BPE splits a text: words, numbers and signs, each with one space before it."""
        if not len(kind):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = at[:-1][np.diff(at) > 0]
        space = kind <= _BREAK
        start = np.ones(len(kind), bool)
        start[1:] = np.where(space[1:], ~space[:-1], (kind[1:] != kind[:-1]) & (kind[:-1] != _GAP))
        last = np.zeros(len(kind), bool)  # the last white space before other characters
        last[:-1] = space[:-1] & ~space[1:]
        last[edge[1:] - 1] = False
        start |= last
        start[edge] = True
        starts = np.flatnonzero(start)
        return starts, np.append(starts[1:], len(kind))

    def _find(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of the pieces with these sorted hashes are, after tokenizing new ones."""
        if len(self.hashes) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes
        spans = list(zip(starts[new].tolist(), ends[new].tolist(), strict=True))
        sizes, ids = [np.zeros(0, np.int64)], [self.ids]
        for i in range(0, len(spans), PIECES_AT_ONCE):
            texts = [raw[a:b].decode() for a, b in spans[i : i + PIECES_AT_ONCE]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        size = np.concatenate(sizes)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate(ids)
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.first, self.size = np.insert(self.first, at[new], first), np.insert(self.size, at[new], size)
        at = np.searchsorted(self.hashes, hashes)
        return self.first[at], self.size[at]


@lru_cache(1)
def _encoder(definition: str) -> Encoder:
    """The encoder of this Python process, with the pieces it knows from earlier tasks.

    Spark keeps all cores busy with tasks, so the tokenizer needs no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several parts one after the other, and the n+1 places at which their texts begin."""
    before = accumulate((len(ids) for ids, _ in parts), initial=0)
    places = [at[:-1] + n for (_, at), n in zip(parts, before, strict=False)]
    ids = np.concatenate([ids for ids, _ in parts])
    return ids, np.append(np.concatenate(places), len(ids))


def _short(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def compress(ids: np.ndarray, at: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, the n+1 places the documents begin at among them, and the rules (left, right).

    ``base`` is the first number free for a rule. Each round replaces many pairs at once.
    """
    symbols, rules = ids.astype(np.uint64), []
    last = np.zeros(len(ids), bool)
    last[at[1:] - 1] = True
    for _ in range(ROUNDS):
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        inner = ~last[:-1]
        found, count = np.unique(pairs[inner], return_counts=True)
        often = np.flatnonzero(count >= LEAST_COUNT)
        chosen = np.sort(found[often[np.argsort(-count[often], kind="stable")[:RULES_PER_ROUND]]])
        if not len(chosen):
            break
        maybe = np.zeros(1 << 16, bool)  # most pairs are ruled out by one look at this table
        maybe[_short(chosen)] = True
        hit = np.flatnonzero(maybe[_short(pairs)] & inner)
        rule = np.minimum(np.searchsorted(chosen, pairs[hit]), len(chosen) - 1)
        same = chosen[rule] == pairs[hit]
        hit, rule = hit[same], rule[same]
        # Where pairs overlap, every second one of the run is replaced.
        run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, np.arange(len(hit)), 0))
        turn = (np.arange(len(hit)) - run) % 2 == 0
        hit, rule = hit[turn], rule[turn]
        symbols[hit] = base + sum(map(len, rules)) + rule
        last[hit] = last[hit + 1]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1))
    table = np.concatenate(rules) if rules else np.zeros((0, 2))
    return symbols.astype("<u4"), np.concatenate([[0], np.flatnonzero(last) + 1]), table.astype("<u4")


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule expands to; a rule names only ids and earlier rounds' rules."""
    sizes: list[int] = []
    for left, right in rules.tolist():
        sizes.append(sum(1 if x < base else sizes[x - base] for x in (left, right)))
    return np.array(sizes, "<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for. Each pass puts rules' two sides in their place."""
    sizes = np.where(symbols < base, 1, lengths[np.maximum(symbols.astype(np.int64) - base, 0)]) if len(lengths) else np.ones(len(symbols), int)
    out = np.zeros(int(sizes.sum()), "<u4")
    place = np.cumsum(sizes) - sizes
    while len(symbols):
        plain = symbols < base
        out[place[plain]] = symbols[plain]
        rule, place = symbols[~plain].astype(np.int64) - base, place[~plain]
        left, right = rules[rule, 0], rules[rule, 1]
        width = np.where(left < base, 1, lengths[np.maximum(left.astype(np.int64) - base, 0)]) if len(rule) else place
        symbols, place = np.concatenate([left, right]), np.concatenate([place, place + width])
    return out


_SHARD = (
    "part int, tokens_before long, n_tokens long, base int, doc_ids array<long>, "
    "token_at binary, symbol_at binary, symbols binary, rules binary, lengths binary"
)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path``. A NULL text is an empty one."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = _encoder(definition.value), 0, TaskContext.get().partitionId()
        base = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        for block in blocks(batches, most=SHARD_BYTES):
            ids, at = _joined([encoder.encode(part.column("text")) for part in blocks([block], most=ENCODED_BYTES)])
            symbols, symbol_at, rules = compress(ids, at, base)
            binary = [at.astype("<i8"), symbol_at.astype("<i8"), symbols, rules, rule_lengths(rules, base)]
            row = [part, before, len(ids), base, block.column("doc_id").to_pylist(), *(x.tobytes() for x in binary)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, _TYPES, strict=True)], names=re.findall(r"(\w+) [\w<>]+(?:,|$)", _SHARD)
            )
            before += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, _SHARD).write.parquet(path)


_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 5]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files in ``path``: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it, n_tokens its own with the end id;
    ids_crc32 is the CRC-32 of its ids as little-endian unsigned 32-bit numbers.
    """
    stored = spark.read.parquet(path)
    sizes = dict(stored.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = dict(zip(sorted(sizes), accumulate((sizes[p] for p in sorted(sizes)), initial=0), strict=False))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                token_at = np.frombuffer(row["token_at"], "<i8")
                symbols, rules, lengths = (np.frombuffer(row[c], "<u4") for c in ("symbols", "rules", "lengths"))
                ids = expand(symbols, rules.reshape(-1, 2), lengths, row["base"])
                start = before[row["part"]] + row["tokens_before"] + token_at[:-1]
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(token_at[:-1].tolist(), token_at[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(np.diff(token_at)), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_ids(row: dict, number: int) -> np.ndarray:
    """The ids of one document of a stored shard, expanded without the others."""
    at = np.frombuffer(row["symbol_at"], "<i8")
    symbols, rules, lengths = (np.frombuffer(row[c], "<u4") for c in ("symbols", "rules", "lengths"))
    return expand(symbols[at[number] : at[number + 1]], rules.reshape(-1, 2), lengths, row["base"])
