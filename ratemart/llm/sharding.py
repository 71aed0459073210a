"""Shards of equal row counts that keep equal texts together, by balanced label propagation.

Documents with equal texts are linked. In each round every document takes the shard that
most of its linked documents are in. Shards then hold a quota of rows each: in the order of
the wanted shards, a shard that is full passes what is left to the next one. A group is
therefore cut only where a quota ends, and one too large for a shard fills several in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.numbering import numbered

ROUNDS = 4


def _cut(rows: DataFrame) -> int:
    """How many rows lie outside the shard that holds most of their group."""
    tally = rows.groupBy("link", "shard").count().groupBy("link").agg((F.sum("count") - F.max("count")).alias("n"))
    return tally.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def shards(docs: DataFrame, count: int = 8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its shard (0 to ``count`` - 1) and slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ("rows": the
    shards' row counts differ by one at most), shard, slot (from 0, without gaps) and
    grown_shard (NULL: under this law a further shard would move rows between all of them).
    A NULL text counts as an empty one. Rows that repeat a doc_id are rows of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("link"),
    )
    # The first shards scatter the documents by a hash of their ids, as they would arrive.
    rows, total = numbered(rows, [F.xxhash64("doc_id"), "doc_id", "link"])
    shard = F.expr(f"int(number * {count} div {max(total, 1)})")
    rows = rows.withColumn("shard", shard).drop("number")
    cut = _cut(rows)
    for _ in range(ROUNDS):
        tally = rows.groupBy("link", "shard").count()
        wanted = tally.groupBy("link").agg(
            F.sum("count").alias("linked"), F.max_by("shard", F.struct("count", -F.col("shard"))).alias("wanted")
        )
        rows = rows.drop("shard", "number").join(wanted, "link")
        rows, _ = numbered(rows, ["wanted", F.desc("linked"), "link", "doc_id"])
        rows = rows.drop("wanted", "linked").withColumn("shard", shard)
        before, cut = cut, _cut(rows)
        if cut >= before:
            break
    # The first number of shard s is the least n with floor(n * count / total) = s.
    first = F.expr(f"(shard * {total}L + {count - 1}) div {count}")
    return rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        (F.col("number") - first).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
