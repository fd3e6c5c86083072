"""Download pages on the executors, with per-host rate limiting.

Spark partitions the URLs into a few queues per host. Each queue has one connection and a share of
the host's rate limit, so the limits hold cluster-wide without coordination between tasks. A
cross-host redirect is not followed immediately, but is queued for the target host in the next pass.
"""

import heapq
import re
import socket
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import reduce
from http.client import HTTPException, InvalidURL
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, pmod, regexp_extract, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from clareira.execution import materialize
from clareira.sources.http_client import HttpResponse, HttpClient, PageTooLarge

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
MAX_REDIRECTS = 30

_HOST_PATTERN = r"\A\s*[A-Za-z]+://(?:[^/?#]*@)?([^/?#:]*)"
_URL_BATCH_SIZE = 4_096

# Takes a URL and a timeout and returns the response. If it has a ``session`` method, each queue
# enters that as a context manager and uses the transport it yields.
Transport = Callable[[str, float], HttpResponse]

_FETCH_SCHEMA = pa.schema(
    {
        "source_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "redirect_url": pa.string(),
        "page_bytes": pa.binary(),
        "error_text": pa.string(),
        "hop": pa.int32(),
        "attempt": pa.int32(),
        "leaves_host": pa.bool_(),
    }
)


@dataclass(frozen=True)
class FetchPolicy:
    """Per-host rate limits and retry settings.

    Each host is limited to ``requests_per_second`` over at most ``connections`` connections. A
    request that gets no response, or one of the ``RETRYABLE_STATUSES``, is retried up to ``retries``
    times with exponential backoff, starting at ``backoff`` seconds and doubling each time.

    A queue pauses for the duration of a failed response's ``Retry-After`` header. If consecutive
    pauses total more than ``max_pause`` seconds, its pending URLs are recorded as not requested.
    """

    timeout: float = 10.0
    requests_per_second: float = 4.0
    connections: int = 2
    retries: int = 3
    backoff: float = 0.5
    max_redirects: int = MAX_REDIRECTS
    max_pause: float = 120.0


class _FetchRequest(NamedTuple):
    due: float
    source_id: int
    url: str
    hop: int
    attempt: int = 0


def _extract_host(url: str) -> str:
    return match[1].lower() if (match := re.match(_HOST_PATTERN, url)) else ""


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` value (seconds or a date) into a delay in seconds; 0 if invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        retry_at = parsedate_to_datetime(retry_after)
    except (ValueError, OverflowError):
        return 0.0
    delay = retry_at.replace(tzinfo=retry_at.tzinfo or UTC) - datetime.now(UTC)
    return max(0.0, delay.total_seconds())


def _build_fetch_row(request: _FetchRequest) -> dict:
    return {**request._asdict(), "fetched_at": datetime.now(UTC).replace(tzinfo=None)}


def _send_request(
    request: _FetchRequest, http_get: Transport, timeout: float
) -> tuple[dict, Exception | None]:
    row = _build_fetch_row(request)
    try:
        row["status"], header_value, row["page_bytes"] = http_get(request.url, timeout)
        if header_value and row["status"] in REDIRECT_STATUSES:
            row["redirect_url"] = urljoin(request.url, header_value)
        elif header_value and row["status"] in RETRYABLE_STATUSES:
            row["pause"] = _parse_retry_after(header_value)
    except (OSError, HTTPException, ValueError) as error:
        return {**row, "error_text": f"{type(error).__name__}: {error}"}, error
    return row, None


def _is_url_or_dns_error(error: Exception | None) -> bool:
    """Return whether the error is an invalid URL or a DNS failure.

    Neither puts load on a host, and the resolver has its own retries.
    """
    is_invalid_url = isinstance(error, (ValueError, InvalidURL)) and not isinstance(
        error, OSError
    )
    return is_invalid_url or isinstance(error, socket.gaierror)


def fetch_host_queue(
    url_rows: Iterable[dict], transport: Transport, policy: FetchPolicy
) -> Iterator:
    """Fetch one host's URLs sequentially, yielding one row per request.

    A URL in backoff does not block the others. The queue waits until its next request would be
    allowed before finishing, so the queue that follows it also respects the rate limit.
    """
    pending = sorted(
        _FetchRequest(0.0, item["source_id"], item["url"], item["hop"])
        for item in url_rows
    )
    next_allowed_at = time.monotonic()
    total_pause = 0.0
    with (
        transport.session() if hasattr(transport, "session") else nullcontext(transport)
    ) as http_get:
        while pending and total_pause <= policy.max_pause:
            request = heapq.heappop(pending)
            time.sleep(max(0.0, max(next_allowed_at, request.due) - time.monotonic()))
            started_at = time.monotonic()
            row, error = _send_request(request, http_get, policy.timeout)
            if not _is_url_or_dns_error(error):
                next_allowed_at = (
                    started_at + policy.connections / policy.requests_per_second
                )
                if not isinstance(error, PageTooLarge) and (
                    next_request := _get_next_request(request, row, policy)
                ):
                    heapq.heappush(pending, next_request)
            total_pause = total_pause + row["pause"] if "pause" in row else 0.0
            if 0 < total_pause <= policy.max_pause and pending:
                next_allowed_at = max(next_allowed_at, time.monotonic() + row["pause"])
            yield row
    for request in sorted(pending):
        yield {
            **_build_fetch_row(request),
            "error_text": f"NotRequested: the host asked for {total_pause:.0f} s",
        }
    time.sleep(max(0.0, next_allowed_at - time.monotonic()))


def _get_next_request(
    request: _FetchRequest, row: dict, policy: FetchPolicy
) -> _FetchRequest | None:
    """Return the retry or same-host redirect to enqueue, if any.

    A redirect that crosses hosts or exceeds the limit is flagged in ``row``, in place.
    """
    if "error_text" in row or row["status"] in RETRYABLE_STATUSES:
        retry_at = time.monotonic() + policy.backoff * 2**request.attempt
        retry = request._replace(due=retry_at, attempt=request.attempt + 1)
        return retry if request.attempt < policy.retries else None
    if redirect_url := row.get("redirect_url"):
        if request.hop >= policy.max_redirects:
            row["error_text"] = f"TooManyRedirects: gave up after {request.hop}"
        elif _extract_host(redirect_url) == _extract_host(request.url):
            return _FetchRequest(0.0, request.source_id, redirect_url, request.hop + 1)
        else:
            row["leaves_host"] = True
    return None


def _run_queues_concurrently(
    queues: Iterator[tuple[object, Iterator]], threads: int
) -> Iterator[dict]:
    """Yield rows from up to ``threads`` queues at a time. Queues with the same key run serially."""
    running: dict[Future, tuple[object, Iterator]] = {}

    def collect_completed() -> Iterator[dict]:
        for future in wait(running, return_when=FIRST_COMPLETED).done:
            key, queue = running.pop(future)
            if row := future.result():
                running[pool.submit(next, queue, None)] = key, queue
                yield row

    with ThreadPoolExecutor(threads) as pool:
        for key, queue in queues:
            while len(running) == threads or any(
                key == running_key for running_key, _ in running.values()
            ):
                yield from collect_completed()
            running[pool.submit(next, queue, None)] = key, queue
        while running:
            yield from collect_completed()


def _run_fetch_pass(
    urls_df: DataFrame,
    transport: Transport,
    policy: FetchPolicy,
    threads: int,
    tasks: int,
) -> DataFrame:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        queues = (
            (queue_key, fetch_host_queue(url_batch, transport, policy))
            for queue_key, queue_rows in groupby(rows, itemgetter("host", "lane"))
            for url_batch in batched(queue_rows, _URL_BATCH_SIZE)
        )
        # Emit small batches so that only a few response bodies are in memory at a time.
        for fetch_rows in batched(_run_queues_concurrently(queues, threads), threads):
            yield pa.RecordBatch.from_pylist(list(fetch_rows), _FETCH_SCHEMA)

    host = lower(regexp_extract("url", _HOST_PATTERN, 1))
    queue_index = pmod(xxhash64("source_id"), policy.connections)
    partitioned_df = urls_df.withColumns(
        {"host": host, "lane": queue_index}
    ).repartition(tasks, "host", "lane")
    schema = from_arrow_schema(_FETCH_SCHEMA, prefer_timestamp_ntz=True)
    return materialize(
        partitioned_df.sortWithinPartitions("host", "lane").mapInArrow(
            fetch_partition, schema
        )
    )


def fetch_pages(
    sites: DataFrame,
    transport: Transport | None = None,
    policy: FetchPolicy = FetchPolicy(),
    threads: int = 16,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch each site's ``url``, following redirects, and return rows in the ``page_fetches`` schema.

    There is one row per request, including retries. ``error_text`` is set if there was no response
    or the redirect limit was exceeded. Each of the ``tasks`` tasks runs ``threads`` queues
    concurrently. Pages are fetched eagerly and materialized in the shared folder, so requests are
    only repeated if a task is lost.
    """
    tasks = tasks or sites.sparkSession.sparkContext.defaultParallelism
    pending_df = sites.select("source_id", "url", lit(0).alias("hop")).fillna("")
    pass_dfs = []
    while not pass_dfs or not pending_df.isEmpty():
        pass_dfs.append(
            _run_fetch_pass(
                pending_df, transport or HttpClient(), policy, threads, tasks
            )
        )
        redirect_cols = (
            "source_id",
            col("redirect_url").alias("url"),
            (col("hop") + 1).alias("hop"),
        )
        pending_df = pass_dfs[-1].where("leaves_host").select(*redirect_cols)
    fetch_id = xxhash64("source_id", "fetched_at", "hop", "attempt").alias("fetch_id")
    return reduce(DataFrame.union, pass_dfs).select(fetch_id, *_FETCH_SCHEMA.names[:-3])
