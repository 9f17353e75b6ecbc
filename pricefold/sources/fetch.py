"""Bulk page fetch as a Spark job, with retries, writing a landing table.

Requests are spread over tasks and fetched inside ``mapInArrow``; each task
calls an injected transport ``transport(url) -> (status, text)`` that raises on
a timeout or connection error. HTTP errors are recorded, not raised, so one
failed day never stops the others. Retries use exponential waits clamped to
``[min_wait, max_wait]`` seconds. Because Spark may rerun a task, the result
is written once to a landing table and read back before any reuse.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricefold.session import ship_code_with_tasks
from pricefold.sources.arrow import arrow_schema

ship_code_with_tasks()

Transport = Callable[[str], tuple[int, str]]

# Pages a task fetches before it hands them on.
GROUP_ROWS = 32

LANDING_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("pause_seconds", T.IntegerType()),
]


def http_transport(timeout: float = 30.0, headers: dict | None = None) -> Transport:
    """A GET transport over the standard library; HTTP error statuses are returned, not raised."""

    def get(url: str) -> tuple[int, str]:
        req = urllib.request.Request(url, headers=headers or {})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, ""

    return get


def fetch_one(url: str, transport: Transport, max_attempts: int = 3, min_wait: float = 4.0, max_wait: float = 10.0,
              sleep: Callable[[float], None] = time.sleep) -> tuple[int | None, int, str | None, str | None]:
    """(status, attempts, error, html) for one URL; every failure is retried."""
    error = None
    status = None
    for attempt in range(1, max_attempts + 1):
        try:
            status, body = transport(url)
            if status == 200:
                return status, attempt, None, body
            error = f"HTTP {status}"
        except Exception as e:  # timeouts and connection errors are recorded per request
            status, error = None, f"{type(e).__name__}: {e}"
        if attempt < max_attempts:
            sleep(min(max(min_wait, 2 ** attempt), max_wait))
    return status, max_attempts, error, None


def fetch_pages(requests: DataFrame, transport: Transport, partitions: int | None = None, url_col: str = "url",
                max_attempts: int = 3, min_wait: float = 4.0, max_wait: float = 10.0,
                pause: Callable[[str], int] = lambda html: 0, wait: bool = True) -> DataFrame:
    """Fetch every request row once; adds status, attempts, error, html, fetched_at and pause_seconds.

    Requests are dealt over ``partitions`` tasks, by default one for each task slot of
    the cluster; fewer tasks lower the request rate per host, as does ``pause``, which
    gives the seconds a task waits after a page. Without ``wait`` no task waits, between
    tries neither. Rows with a null URL are recorded as failed. A task holds a few pages at a time.
    """
    keep = list(requests.columns)
    src = requests.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism)
    schema = T.StructType(list(src.schema.fields) + LANDING_FIELDS)
    out_schema = arrow_schema(schema)

    def sleep(seconds: float) -> None:
        if wait and seconds:
            time.sleep(seconds)

    def run(batches):
        for batch in (b.slice(i, GROUP_ROWS) for b in batches for i in range(0, b.num_rows, GROUP_ROWS)):
            cols = {n: batch.column(n).to_pylist() for n in batch.schema.names}
            out = {n: [] for n in out_schema.names}
            for i, url in enumerate(cols[url_col]):
                if url is None:
                    status, attempts, error, html = None, 0, "no url", None
                else:
                    status, attempts, error, html = fetch_one(url, transport, max_attempts, min_wait, max_wait, sleep)
                fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                seconds = pause(html) if html else 0
                sleep(seconds)
                for n in keep:
                    out[n].append(cols[n][i])
                out["status"].append(status)
                out["attempts"].append(attempts)
                out["error"].append(error)
                out["html"].append(html)
                out["fetched_at"].append(fetched_at)
                out["pause_seconds"].append(seconds)
            yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    return src.mapInArrow(run, schema)
