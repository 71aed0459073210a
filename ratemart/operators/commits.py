"""Stored tables that change all at once.

A table is a folder with data folders, which are written once and never changed, and commit
records, small JSON files numbered from 0. The record with the highest number names the data
folders the table consists of now, by partition, its row count and schema, and notes of its
writer, such as how far it has read its source. A write puts new data beside the old and then
publishes a record, by a rename that fails if the number is taken. So a write that is stopped
anywhere leaves the table as it was, readers see the old or the new rows and never a mixture,
and of two writers that started from the same record the second one fails.

Data folders that no longer belong to the table are left in place: readers that started
earlier may still need them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors.exceptions.base import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_RECORDS = "_commits"


class ConcurrentWriteError(Exception):
    """Another writer changed the table in the meantime; run the write again."""


@dataclass(frozen=True)
class Commit:
    """What a table consists of: data folder by partition value, rows, schema and notes."""

    version: int
    rows: int
    schema: T.StructType
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def note(self, name: str, default: object = None) -> object:
        return self.notes.get(name, default)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = file_system(spark, path)
    return fs.exists(p)


def latest(spark: SparkSession, path: str) -> Commit | None:
    """The current commit of the table at ``path``; None if there is no such table."""
    fs, records = file_system(spark, f"{path}/{_RECORDS}")
    if not fs.exists(records):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(records)]
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_"))]
    if not numbers:
        return None
    _, record = file_system(spark, _record_path(path, max(numbers)))
    stream = fs.open(record)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Commit(**found | {"schema": T.StructType.fromJson(found["schema"])})


def _record_path(path: str, version: int) -> str:
    return f"{path}/{_RECORDS}/{version:012d}.json"


def publish(spark: SparkSession, path: str, commit: Commit) -> None:
    """Make ``commit`` the current one, unless its number is already taken."""
    text = json.dumps(asdict(replace(commit, schema=None)) | {"schema": commit.schema.jsonValue()})
    fs, draft = file_system(spark, f"{path}/{_RECORDS}/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(text.encode())
    out.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    _, record = file_system(spark, _record_path(path, commit.version))
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(draft, record, options)
    except Exception as error:
        fs.delete(draft, False)
        if fs.exists(record):
            raise ConcurrentWriteError(f"{path} has got version {commit.version} from another writer") from error
        raise


def write_data(spark: SparkSession, path: str, rows: DataFrame, partition_by: str | None = None) -> dict[str, str]:
    """Write ``rows`` to a new data folder of the table; the folders by partition value.

    They belong to the table only once a commit names them. If the write fails, the new folder
    is removed.
    """
    folder = f"data-{uuid.uuid4().hex}"
    fs, p = file_system(spark, f"{path}/{folder}")
    try:
        writer = rows.write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{path}/{folder}")
    except PySparkException:
        fs.delete(p, True)
        raise
    if not partition_by:
        return {"": folder}
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return {n.partition("=")[2]: f"{folder}/{n}" for n in names if "=" in n}


def read(
    spark: SparkSession, path: str, commit: Commit, *, parts: Iterable[str] | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """The rows of the table in ``commit``, or those of the partitions ``parts`` alone.

    ``schema`` names the columns to read, where they differ from the table's; those a file lacks
    are NULL.
    """
    wanted = commit.parts if parts is None else [p for p in parts if p in commit.parts]
    folders = [f"{path}/{commit.parts[p]}" for p in wanted]
    schema = schema or commit.schema
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
