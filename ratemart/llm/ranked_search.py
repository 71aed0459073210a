"""The best documents for each of many text queries, ranked by the terms they share.

The query terms of every document are written once as a compact index. Tasks then search the
index in segments: documents' postings ordered by term, with the impact, the share in a score,
of each. MaxScore leaves out documents that cannot reach the score of the best ones found so
far. Bounds from single terms are loose, as few documents hold two rare terms at once. So a
segment also has, for pairs of terms that queries use together, the list of documents with
both and their highest joint impact; two terms of a pair together add no more than that, or
than one of them alone. These bounds sum up to less, and more documents are left out early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.llm.textblocks import Words, blocks, byte_table, text_buffer
from ratemart.session import scratch_dir

QUERY_BYTES = 2 << 20  # text of the queries searched for at once; longer tables take several passes
SEGMENT = 1 << 21  # postings searched at a time

_FOLD = byte_table(lower=True)
_codes = np.arange(256)
_IS_TERM = (_codes >= 48) & (_codes <= 57) | ((_codes | 32) >= 97) & ((_codes | 32) <= 122) | (_codes >= 128)


def _terms(column: pa.Array) -> Words:
    return Words(*text_buffer(column), _IS_TERM, _FOLD)


@dataclass
class Queries:
    """Text queries as numbers into ``hashes``, the sorted hashes of all their terms."""

    ids: pa.Array
    hashes: np.ndarray
    terms: list[np.ndarray]

    @staticmethod
    def of(items: pa.Table) -> Queries:
        """From rows (item_id, text); rows with the same item_id are one query."""
        words = _terms(items.column("text").combine_chunks())
        hashes, number = np.unique(words.hash, return_inverse=True)
        own: dict[object, list[np.ndarray]] = {}
        for i, item in enumerate(items.column("item_id").to_pylist()):
            own.setdefault(item, []).append(number[words.first[i] : words.first[i + 1]])
        ids = pa.array(list(own), items.schema.field("item_id").type)
        return Queries(ids, hashes, [np.unique(np.concatenate(x)) for x in own.values()])


@dataclass
class Scoring:
    """Term weights, and what a document's length does to its scores."""

    weight: np.ndarray
    documents: int
    all_terms: int

    def impacts(self, term: np.ndarray, tf: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What each posting adds to a score; all in whole numbers."""
        length = 50 + 50 * n_terms * self.documents // self.all_terms
        return self.weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length))


class Segment:
    """Postings by term with their impacts, and the joint impacts of term pairs."""

    def __init__(self, postings: pa.Table, scoring: Scoring, pairs: np.ndarray, most: int):
        self.ids = postings.column("doc_id").to_numpy()
        terms, tf = (postings.column(c).combine_chunks() for c in ("terms", "tf"))
        size = np.diff(terms.offsets.to_numpy())
        doc, term = np.repeat(np.arange(len(size)), size), terms.flatten().to_numpy()
        impact = scoring.impacts(term, tf.flatten().to_numpy().astype(np.int64), postings.column("n_terms").to_numpy()[doc])
        order = np.argsort(term, kind="stable")
        self.doc, self.impact = doc[order], impact[order]
        self.first = np.searchsorted(term[order], np.arange(len(scoring.weight) + 1))
        self.highest = np.zeros(len(scoring.weight), np.int64)
        np.maximum.at(self.highest, term, impact)
        self.joint, self.reached = self._join(pairs, most)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.first[term], self.first[term + 1])
        return self.doc[own], self.impact[own]

    def _join(self, pairs: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Per pair, the highest joint impact, and the one that ``most`` documents reach."""
        joint, reached = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        other = np.full(len(self.ids), -1)
        for i, (a, b) in enumerate(pairs.tolist()):
            doc_a, impact_a = self.of(a)
            doc_b, impact_b = self.of(b)
            other[doc_a] = impact_a
            both = other[doc_b]
            other[doc_a] = -1
            both = (both + impact_b)[both >= 0]
            if len(both):
                joint[i] = both.max()
                reached[i] = np.partition(both, -most)[-most] if len(both) >= most else 0
        return joint, reached

    def best(self, groups: list[tuple[int, ...]], pair: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` best documents, of those with at least the score ``least``.

        ``groups`` are the terms of a query, in pairs with the numbers ``pair`` and perhaps a
        single one at the end.
        """
        bound = np.array([self.highest[list(g)].max() for g in groups])
        bound[: len(pair)] = np.maximum(bound[: len(pair)], self.joint[pair])
        order = np.argsort(-bound, kind="stable")
        beyond = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what groups from here on can add
        least = max(least, 1, *self.reached[pair].tolist())
        score, found = np.zeros(len(self.ids), np.int64), None
        for place, group in enumerate(order.tolist()):
            if beyond[place] < least:  # no document without any of the terms so far gets there
                found = np.flatnonzero(score) if found is None else found
                found = found[score[found] + beyond[place] >= least]
            for term in groups[group]:
                doc, impact = self.of(term)
                if found is not None and 8 * len(found) < len(doc):
                    at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                    score[found] += np.where(doc[at] == found, impact[at], 0)
                else:
                    score[doc] += impact
            now = score if found is None else score[found]
            if len(now) >= most:
                least = max(least, int(np.partition(now, -most)[-most]))
        found = np.flatnonzero(score >= least) if found is None else found[score[found] >= least]
        return _best(self.ids[found], score[found], most)


def _best(ids: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -score))[:most]
    return ids[first], score[first]


def _index(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which query terms it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in blocks(batches):
            words = _terms(block.column("text"))
            term = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
            hit = known[term] == words.hash
            own, tf = np.unique(words.doc[hit] * len(known) + term[hit], return_counts=True)
            first = pa.array(np.searchsorted(own, np.arange(block.num_rows + 1) * len(known)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(first, pa.array(x.astype(np.int32))) for x in (own % len(known), tf)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(words.first).astype(np.int64)), *columns],
                names=["doc_id", "n_terms", "terms", "tf"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(index, "doc_id long, n_terms long, terms array<int>, tf array<int>").where("n_terms > 0")


def _scoring(index: DataFrame, terms: int) -> Scoring:
    documents, all_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    holding = np.zeros(terms, np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    return Scoring(np.array(weight, np.int64), documents, all_terms or 1)


def _search(index: DataFrame, queries: Queries, most: int) -> DataFrame:
    """The best documents of each task's part of the index."""
    scoring = _scoring(index, len(queries.hashes))
    number: dict[tuple[int, ...], int] = {}
    plans = []
    for terms in queries.terms:
        own = terms[np.argsort(-scoring.weight[terms], kind="stable")].tolist()  # neighbours weigh about the same
        groups = [tuple(own[i : i + 2]) for i in range(0, len(own), 2)]
        plans.append((groups, np.array([number.setdefault(g, len(number)) for g in groups if len(g) == 2], np.int64)))
    pairs = np.array(list(number), np.int64).reshape(-1, 2)
    shared = index.sparkSession.sparkContext.broadcast((queries.ids, scoring, plans, pairs))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scoring, plans, pairs = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(plans)
        for postings in _segments(batches):
            segment = Segment(postings, scoring, pairs, most)
            for i, (groups, pair) in enumerate(plans):
                doc, score = best[i]
                least = int(score[-1]) if len(score) == most else 1
                if groups:
                    more = segment.best(groups, pair, most, least)
                    best[i] = _best(np.append(doc, more[0]), np.append(score, more[1]), most)
        size = [len(doc) for doc, _ in best]
        if sum(size):
            item = ids.take(pa.array(np.repeat(np.arange(len(best)), size)))
            columns = [item, *(pa.array(np.concatenate(x)) for x in zip(*best, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    return index.mapInArrow(search, f"item_id {_sql_type(queries.ids)}, doc_id long, score long")


def _sql_type(ids: pa.Array) -> str:
    return "long" if pa.types.is_integer(ids.type) else "string"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    part, size = [], 0
    for batch in batches:
        part.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= SEGMENT:
            yield pa.Table.from_batches(part)
            part, size = [], 0
    if part:
        yield pa.Table.from_batches(part)


def ranked(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` documents of ``docs`` (doc_id, text) with the highest scores above 0 for each
    query of ``items`` (item_id, text): item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as a-z. A document's
    score grows with the rarity of the query terms it has and with how often it has them for
    its length; each term of a query counts once. Of equal scores the smaller doc_id comes
    first. A NULL or empty text has no terms. Rows without doc_id or item_id are left out, rows
    that repeat an item_id are one query, and rows that repeat a doc_id are each ranked.
    """
    whole = F.col("item_id") if dict(items.dtypes)["item_id"] in ("string", "bigint") else F.col("item_id").cast("string")
    asked = items.select(whole.alias("item_id"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    passes = 1 + (asked.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for i in range(passes):
        queries = Queries.of(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow())
        if not len(queries.hashes):
            continue
        path = scratch_dir(docs.sparkSession, "search-index")
        _index(docs, queries.hashes).write.parquet(path)
        part = _search(docs.sparkSession.read.parquet(path), queries, most)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = asked.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
