"""The provider's HTTP rate feed as a Spark data source.

``spark.read.format("ratefeed")`` splits the requested date range into chunks, one input
partition each, and fetches every chunk on an executor, so a long backfill is fetched in
parallel and no single response grows with the range. Each chunk yields one row:
fetched_at, source and the response body (JSON text), ready to land.

Requests time out after 10 seconds and are retried 3 times with exponential backoff
(factor 1 second) on statuses 429, 500, 502, 503 and 504 and on lost or refused
connections; any other HTTP error fails the read. The transport is pluggable: option ``transport`` names a ``module:function`` taking
``(url, params, timeout)`` and returning ``(status, body)``; the default uses ``urllib``.

Options: ``url``, ``start`` (ISO date), ``end`` (ISO date, default today), ``base``
(default USD), ``quotes`` (comma separated, default THB,JPY,EUR,GBP,SGD), ``provider``
(default ECB), ``source`` (name stored with each batch, default the provider in lower
case), ``chunk_days`` (default 31), ``transport``.
"""

from __future__ import annotations

import datetime as dt
import importlib
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RETRY_STATUSES = (429, 500, 502, 503, 504)
RETRIES = 3
BACKOFF_FACTOR = 1.0
TIMEOUT_SECONDS = 10


class FeedError(Exception):
    """A response with a status that is not retried, or retries exhausted."""


def urllib_transport(url: str, params: dict, timeout: float):
    import urllib.error
    import urllib.parse
    import urllib.request

    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def fetch_with_retries(transport, url: str, params: dict, sleep=time.sleep) -> str:
    """Call ``transport`` until it answers 200, retrying the transient statuses."""
    for attempt in range(RETRIES + 1):
        try:
            status, body = transport(url, params, TIMEOUT_SECONDS)
        except OSError as error:  # timeouts, and connections that fail or break off
            if attempt == RETRIES:
                raise FeedError(f"{url} did not answer for {params}") from error
        else:
            if status == 200:
                return body
            if status not in RETRY_STATUSES or attempt == RETRIES:
                raise FeedError(f"{url} answered {status} for {params}")
        sleep(BACKOFF_FACTOR * (2**attempt))
    raise FeedError("unreachable")


def _resolve(name: str | None):
    if not name:
        return urllib_transport
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


class DateChunk(InputPartition):
    def __init__(self, start: str, end: str):
        self.start, self.end = start, end


class RateFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        start = dt.date.fromisoformat(self.options["start"])
        end = dt.date.fromisoformat(self.options.get("end") or dt.date.today().isoformat())
        step = dt.timedelta(days=int(self.options.get("chunk_days", 31)))
        chunks, lo = [], start
        while lo <= end:
            hi = min(lo + step - dt.timedelta(days=1), end)
            chunks.append(DateChunk(lo.isoformat(), hi.isoformat()))
            lo = hi + dt.timedelta(days=1)
        return chunks

    def read(self, partition: DateChunk):
        o = self.options
        params = {
            "from": partition.start,
            "to": partition.end,
            "base": o.get("base", "USD"),
            "quotes": o.get("quotes", "THB,JPY,EUR,GBP,SGD"),
            "providers": o.get("provider", "ECB"),
        }
        body = fetch_with_retries(_resolve(o.get("transport")), o["url"], params)
        source = o.get("source") or o.get("provider", "ECB").lower()
        yield (dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), source, body)


class RateFeedDataSource(DataSource):
    """``ratefeed``: daily rates from the provider's HTTP feed, one row per date chunk."""

    @classmethod
    def name(cls):
        return "ratefeed"

    def schema(self):
        return "fetched_at timestamp, source string, payload string"

    def reader(self, schema):
        return RateFeedReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("ratefeed")`` available in this session."""
    spark.dataSource.register(RateFeedDataSource)
