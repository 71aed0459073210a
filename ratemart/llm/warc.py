"""Web archives: writing pages as WARC records and reading the records back.

Archives are written by Spark's text writer and read by its text reader, split at the line
that opens a record, so they can lie in any store Spark reads and large files are read in
parts. That line can also occur inside a page. Each piece between two such lines is
therefore only a candidate: its header says where its successor must begin, and pointer
jumping along these links from the start of the file keeps the candidates that are really
records. All other pieces belong to the payload of the record before them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.session import scratch_dir

MAGIC = "WARC/1.1\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGES_PER_FILE = 100_000


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a value in upper-case base32."""

    def spelled(sha1: Column) -> Column:
        digits = F.concat(*[F.lpad(F.conv(F.substring(sha1, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)])
        return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    return F.transform(F.array(F.sha1(data)), spelled)[0]  # hashes the value once, not once per digit


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to scratch and read back, so that joins are planned by their real size."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new files in ``path``.

    Of equal payloads of at least ``least_bytes`` the one with the largest page_id becomes a
    response and the others revisits of it, without payload. A NULL html is an empty payload.
    Rows without page_id are always responses; rows that repeat one are records of their own.
    White space in a url is percent-encoded; a NULL url leaves the record without target.
    Other columns are ignored.

    Equal payloads are found by digest alone. The pages themselves are shuffled only where the
    list of revisits is too large to broadcast.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns(
        {"digest": base32_sha1(F.col("payload")), "size": F.octet_length("payload")}
    )
    large = rows.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest", "size")
    large = _saved(large, "warc-digests")
    kept = large.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = (
        large.join(kept.where("refers_to != least").drop("least"), ["digest", "size"])
        .where("page_id != refers_to")
        .distinct()
    )
    rows = rows.join(_saved(revisits, "warc-revisits"), ["page_id", "digest", "size"], "left")
    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP), F.when(again, "").otherwise(F.col("payload")))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    named = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.uuid()), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))),
        F.when(again, F.lit(f"WARC-Profile: {PROFILE}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("size")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *named), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))
    # The writer ends each row with the line feed that ends the record.
    rows.select(record.alias("value")).write.option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def _places(batches):
    """Give each piece its offset from the first piece of its part of the file."""
    part, offset = None, 0
    for batch in batches:
        offsets = []
        size = pc.binary_length(batch.column("piece")).to_pylist()
        for own, n in zip(zip(batch.column("file").to_pylist(), batch.column("part").to_pylist(), strict=True), size, strict=True):
            if own != part:
                part, offset = own, 0
            offsets.append(offset)
            offset += n + len(MAGIC)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(offsets, pa.int64())], names=[*batch.schema.names, "place"])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What follows each opening line, with its place in its part of the file, its size, and
    ``reach``: how far behind its own opening line its header puts the next record."""
    read = spark.read.option("lineSep", MAGIC).text(path)
    rows = read.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("value").cast("binary").alias("piece"),
    ).mapInArrow(_places, "file string, part long, piece binary, place long")
    head = F.substring_index(F.col("piece").cast("string"), "\r\n\r\n", 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:\s*(\d+)\s*$", 1).try_cast("long")
    reach = F.coalesce(len(MAGIC) + F.octet_length(head) + 4 + length + 4, F.lit(-1))
    return rows.withColumns({"size": F.length("piece").cast("long"), "reach": reach})


def _chain(table: pa.Table) -> pa.Table:
    """Where the parts of one file begin, and which record each piece of a split record belongs to.

    A candidate is a record if the chain from the start of the file reaches it. Records of a
    single piece are left out, unless they open a part.
    """
    table = table.sort_by([("part", "ascending"), ("place", "ascending")])
    size, reach = (table.column(c).to_numpy() for c in ("size", "reach"))
    end = np.cumsum(size + len(MAGIC)) - len(MAGIC)
    # The first piece is what precedes the first opening line: nothing, in an archive.
    start = (end - size - len(MAGIC))[1:]
    following = start + reach[1:]
    count = len(start)
    link = np.searchsorted(start, following)
    link[(link < count) & (start[np.minimum(link, count - 1)] != following)] = count  # no record begins there
    link = np.append(link, count)
    reached = np.zeros(count + 1, bool)
    reached[0] = count > 0 and start[0] == 0
    last_link = link.copy()
    while True:  # every step doubles how far the links reach
        more = reached.copy()
        more[link[reached]] = True
        if (more == reached).all():
            break
        reached, link = more, link[link]
    reached = reached[:count]
    final = np.flatnonzero(reached)
    if not len(final) or (last_link[final] == count).sum() != 1 or following[final[-1]] != end[-1]:
        raise ValueError(f"{table.column('file')[0]}: the chain of records breaks before the end of the file")
    owner = np.cumsum(reached) - 1
    split = np.append(False, np.bincount(owner)[owner] > 1)
    record = pa.array(np.append(-1, start[final[owner]]), mask=~split)
    table = table.select(["file", "part", "place"])
    table = table.append_column("start", pa.array(np.append(-len(MAGIC), start))).append_column("record", record)
    return table.filter(pa.array(split | (table.column("place").to_numpy() == 0)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(file, record, header, block) of every record of the archives in ``path``.

    ``record`` is its offset, header the text of its named fields, block its content as
    binary. A file whose records do not lead from its start to its end fails the job. What
    one task gathers of a file is a few numbers per candidate, not its content. The pieces are
    saved once; of these only the ones of split records are shuffled.
    """
    pieces = _saved(_pieces(spark, path), "warc-pieces")
    links = pieces.select("file", "part", "place", "size", "reach")
    found = links.groupBy("file").applyInArrow(_chain, "file string, part long, place long, start long, record long")
    found = _saved(found, "warc-chains")
    parts = found.where("place = 0").select("file", "part", F.col("start").alias("before"))
    split = found.where("record is not null").select("file", "part", "place", "record")
    lone = pieces.join(split, ["file", "part", "place"], "left_anti").join(parts, ["file", "part"])
    lone = lone.withColumn("record", F.col("before") + F.col("place")).where("record >= 0")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("part", "place", "piece"))), lambda x: F.hex(x["piece"]))
    whole = F.unhex(F.array_join(ordered, MAGIC.encode().hex()))
    joined = pieces.join(split, ["file", "part", "place"]).groupBy("file", "record").agg(whole.alias("whole"))
    records = lone.select("file", "record", F.col("piece").alias("whole")).unionByName(joined)
    head = F.substring_index(F.col("whole").cast("string"), "\r\n\r\n", 1)
    size = F.length("whole") - F.octet_length(head) - 8
    return records.select(
        "file", "record", head.alias("header"), F.substring(F.col("whole"), F.octet_length(head) + 5, size).alias("block")
    )


def field(name: str, pattern: str = "(.*)") -> Column:
    """A named field of ``header``, or what ``pattern`` finds in it; NULL if absent."""
    return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*{pattern}\r?$", 1), F.lit(""))


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """Per record that write_archives wrote: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of a response are those of the payload read; a revisit names them.
    """
    payload = F.substring(F.col("block"), len(HTTP) + 1, F.length("block"))
    response = field("WARC-Type") == "response"
    return read_archives(spark, path).select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
        F.when(response, F.length(payload)).otherwise(field("WARC-Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, base32_sha1(payload)).otherwise(field("WARC-Payload-Digest", "sha1:(.*)")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
    )
