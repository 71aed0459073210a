"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if the sets of their five-word shingles overlap enough. A banding
scheme with T tables of k minhashes each normally computes T * k minhashes. Here every
document gets only a few small collections of minhashes, and the key of each table is a
pair of collections, so that m collections serve m * (m - 1) / 2 tables.

The tables say which documents may be linked; links count only once they hold on the full
shingle sets:

1. Documents with equal sets form a class, and one document stands for it from then on.
2. Rows with a table key in common form a bucket. In each bucket all rows are compared with
   its most central row only, not with each other, so a bucket of n rows costs n pairs.
3. Buckets that still hold rows of several components are settled by a prefix join: two
   sets that are similar enough share one of their rarest shingles, at a place early enough
   in both. Rows already linked, however indirectly, are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.components import components
from ratemart.llm.textblocks import ShingleSets, Words, blocks, byte_table, mix, text_buffer

WORDS_PER_SHINGLE = 5
MIN_SIMILARITY_PERCENT = 85  # unless the caller sets another limit
HASHES_PER_COLLECTION = 2
MOST_MISSED = 1e-4  # probability that a pair at the limit has no table key in common
SKETCH_BITS = 20  # counters for how common shingles are: 4 MB, whatever the input

_FOLD = byte_table(lower=True)
_IS_WORD = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def collections(percent: int) -> int:
    """How many collections a document needs for pairs at the limit to share two or more of them."""
    if not 0 < percent <= 100:
        raise ValueError(f"a similarity of {percent} % is not above 0 and up to 100")
    same, n = (percent / 100) ** HASHES_PER_COLLECTION, 2
    while (1 - same) ** n + n * same * (1 - same) ** (n - 1) > MOST_MISSED:
        n += 1
    return n


def _columns(count: int) -> list[str]:
    return [f"u{i}" for i in range(count)]


def shingle_sets(column: pa.Array) -> ShingleSets:
    """The shingle sets of a column of texts; A-Z count as a-z."""
    return ShingleSets(Words(*text_buffer(column), _IS_WORD, _FOLD), WORDS_PER_SHINGLE)


def signatures(docs: DataFrame, count: int) -> DataFrame:
    """Per document: the size and a 128-bit identity of its shingle set, and its ``count`` collections."""
    seeds = mix(np.arange(2 * count * HASHES_PER_COLLECTION, dtype=np.uint64), 7)
    names = ["doc_id", "n_shingles", "set_a", "set_b", *_columns(count)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(block.column("text"))
            full = np.flatnonzero(sets.size)
            at = sets.first[:-1][full]
            found = np.zeros((2 + count, block.num_rows), np.uint64)
            if len(full):
                for i in range(2):
                    found[i, full] = np.add.reduceat(mix(sets.hash, 11 + i), at)
                for i in range(count):
                    for j in range(HASHES_PER_COLLECTION):
                        k = 2 * (i * HASHES_PER_COLLECTION + j)
                        low = np.minimum.reduceat((sets.hash ^ seeds[k]) * (seeds[k + 1] | np.uint64(1)), at)
                        found[2 + i, full] = mix(found[2 + i, full] ^ low, j)
            columns = [block.column("doc_id"), pa.array(sets.size.astype(np.int64)), *(pa.array(x.view(np.int64)) for x in found)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = ", ".join(f"{name} long" for name in names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text_a"):
            a, b = shingle_sets(block.column("text_a")), shingle_sets(block.column("text_b"))
            linked = np.zeros(block.num_rows, bool)
            for i in range(block.num_rows):
                x, y = a.of(i), b.of(i)
                if len(x) and len(y):
                    common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                    linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield block.select(["a", "b"]).filter(pa.array(linked))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null and text is not null")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def buckets(classes: DataFrame, count: int) -> DataFrame:
    """(key, id, n_shingles): the rows of every table key that two or more rows share."""
    names = _columns(count)
    keys = F.array(*[F.xxhash64(F.lit(count * i + j), names[i], names[j]) for i, j in combinations(range(count), 2)])
    rows = classes.select(F.explode(keys).alias("key"), "id", "n_shingles")
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(shared, "key")


def central_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each row of a bucket with the bucket's most central row: that whose own buckets hold the most rows.

    Only pairs whose set sizes allow enough similarity are returned, each once.
    """
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    centre = (
        members.join(weight, "id")
        .groupBy("key")
        .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"), "n_shingles")).alias("top"))
        .select("key", (-F.col("top.minus_id")).alias("b"), F.col("top.n_shingles").alias("n_b"))
    )
    return (
        members.join(centre, "key")
        .where((F.col("id") != F.col("b")) & _sizes_allow(F.col("n_shingles"), F.col("n_b"), percent))
        .select(F.col("id").alias("a"), "b")
        .distinct()
    )


def _sizes_allow(n: F.Column, m: F.Column, percent: int) -> F.Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SKETCH_BITS, np.uint32)
    for block in blocks(batches):
        places = (shingle_sets(block.column("text")).hash >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
        np.add.at(counts, places, 1)
    if counts.any():
        parts = counts.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([x.tobytes() for x in parts])], names=["part", "counts"])


def _add_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, np.uint32).astype(np.uint64) for x in table.column("counts").to_pylist())
    clipped = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
    return pa.table({"part": table.column("part").slice(0, 1), "counts": pa.array([clipped.tobytes()])})


def prefix_pairs(rows: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``rows`` (id, component) in different components that may be similar enough.

    Shingles are ordered from rare to common by a sketch of fixed size; any order finds all
    pairs, a good one finds few others.
    """
    spark = docs.sparkSession
    texts = (
        docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(rows, "id").select("id", "component", "text").checkpoint()
    )
    schema = "part int, counts binary"
    parts = texts.mapInArrow(_sketch, schema).groupBy("part").applyInArrow(_add_counts, schema).collect()
    counts = np.zeros((64, (1 << SKETCH_BITS) // 64), np.uint32)
    for row in parts:
        counts[row.part] = np.frombuffer(row.counts, np.uint32)
    common = spark.sparkContext.broadcast(counts.reshape(-1))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(block.column("text"))
            often = common.value[(sets.hash >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
            order = np.lexsort((sets.hash, often, sets.doc))
            place = np.arange(len(order)) - np.repeat(sets.first[:-1], sets.size)
            size = np.repeat(sets.size, sets.size)
            early = place <= size - -(-percent * size // 100)
            doc = sets.doc[early]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(sets.hash[order][early].view(np.int64)),
                    block.column("id").take(pa.array(doc)),
                    block.column("component").take(pa.array(doc)),
                    pa.array(place[early]),
                    pa.array(size[early]),
                ],
                names=["shingle", "id", "component", "place", "size"],
            )

    early = texts.mapInArrow(prefixes, "shingle long, id long, component long, place long, size long")
    mixed = early.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    early = early.join(mixed.where("low != high").select("shingle"), "shingle").checkpoint()
    a, b = early.alias("a"), early.alias("b")
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    total = F.col("a.size") + F.col("b.size")
    return (
        a.join(
            b,
            (F.col("a.shingle") == F.col("b.shingle"))
            & (F.col("a.component") < F.col("b.component"))
            & ((100 + percent) * most >= percent * total),
        )
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
    )


def _label(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` (id, ...) with the component that ``links`` put them in, their own id if none."""
    return rows.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))


def near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Documents are linked if their shingle sets have at least ``percent`` % of their union in common.
    component_id is the smallest doc_id that can be reached over links; kept marks that one
    document. Documents without words or text have no shingles and stay alone. A row without
    doc_id is returned with a NULL component_id and kept true. Rows that repeat a doc_id are
    versions of one document. Other columns of ``docs`` are ignored.
    """
    count = collections(percent)
    signed = signatures(docs, count).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("id"), *(F.max(c).alias(c) for c in _columns(count)))
        .checkpoint()
    )
    members = buckets(classes, count).checkpoint()
    links = confirmed(central_pairs(members, percent), docs, percent).checkpoint()
    labelled = _label(members, links)
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_rows = labelled.join(mixed.select("key"), "key").select("id", "component").distinct()
    more = confirmed(prefix_pairs(open_rows, docs, percent), docs, percent)
    final = _label(classes.select("id", *same), links.union(more)).select(*same, "component")
    return signed.select("doc_id", *same).join(final, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNull(), True).otherwise(F.col("doc_id") == F.coalesce("component", "doc_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the documents that near_duplicates does not keep."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
