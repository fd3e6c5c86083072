"""Test HTTP requests, per-host queues and retries, using fake hosts and responses."""

import io
import socket
import uuid
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from itertools import pairwise
from types import SimpleNamespace

import pytest

from clareira import AMAZON
from clareira.operators import fetch_log, pages
from clareira.plans import scraping
from clareira.sources import http_client, web
from clareira.sources.datasets import read_dataset
from clareira.sources.web import FetchPolicy
from tests.helpers import rows_of, write_datasets

NO_DELAY_POLICY = FetchPolicy(requests_per_second=10_000, backoff=0)


def make_sites_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "source_id bigint, url string")


def test_fetch_logs_one_row_per_request_and_follows_redirects(spark):
    page = f'<table class="{AMAZON.table_class}"><tr><th>ano</th></tr></table>'.encode()

    def transport(url, timeout):
        path = url.rpartition("/")[2]
        if path == "down":
            raise TimeoutError("no answer")
        redirects = {"moved": (301, "page", b""), "loop": (302, "/loop", b"")}
        return {**redirects, "page": (200, None, page)}.get(path, (404, None, page))

    paths = ["page", "moved", "loop", "down", "gone"]
    sites_df = make_sites_df(spark, [f"http://tables.invalid/{path}" for path in paths])
    fetches_df = web.fetch_pages(sites_df, transport, NO_DELAY_POLICY, tasks=2)

    outcomes_df = (
        pages.parse_pages(fetches_df).groupBy("source_id", "status", "outcome").count()
    )
    assert rows_of(outcomes_df) == [
        (0, 200, "ok", 1),
        (1, 200, "ok", 1),
        (1, 301, "http_error", 1),
        (2, 302, "http_error", web.MAX_REDIRECTS + 1),
        (3, None, "http_error", 4),
        (4, 404, "http_error", 1),
    ]
    assert rows_of(fetches_df.select("source_id", "error_text").dropna()) == [
        (2, "TooManyRedirects: gave up after 30"),
        *[(3, "TimeoutError: no answer")] * 4,
    ]
    assert fetches_df.select("fetch_id").distinct().count() == fetches_df.count()
    resolved_df = fetch_log.resolve_redirects(sites_df, fetches_df).select(
        "source_id", "hops", "final_status"
    )
    assert rows_of(resolved_df) == [
        (0, 0, 200),
        (1, 1, 200),
        (2, None, None),
        (3, 0, None),
        (4, 0, 404),
    ]


def test_per_host_connection_and_rate_limits_apply_across_tasks_and_redirects(spark):
    def open_session():
        connection_id = uuid.uuid4().bytes

        def get(url, timeout):
            return (
                (200, None, connection_id)
                if "busy" in url
                else (301, "//busy.invalid/", b"")
            )

        return nullcontext(get)

    urls = [f"http://{'busy' if n < 30 else n}.invalid/{n}" for n in range(40)]
    policy = FetchPolicy(requests_per_second=40, connections=2)
    fetches_df = web.fetch_pages(
        make_sites_df(spark, urls),
        SimpleNamespace(session=open_session),
        policy,
        tasks=5,
    )
    ok_rows = sorted(
        fetches_df.filter("status = 200").collect(), key=lambda row: row.fetched_at
    )
    assert sorted(row.source_id for row in ok_rows) == list(range(40))
    for pass_rows in (ok_rows[:30], ok_rows[30:]):
        assert len({bytes(row.page_bytes) for row in pass_rows}) == 2
    intervals = (
        last.fetched_at - first.fetched_at for first, last in zip(ok_rows, ok_rows[10:])
    )
    assert min(intervals).total_seconds() >= 0.2


@pytest.fixture
def clock(monkeypatch):
    """Provide a fake clock that advances only when ``sleep`` is called."""
    clock = SimpleNamespace(now=0.0)
    clock.monotonic = lambda: clock.now
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(web, "time", clock)
    return clock


def test_retries_back_off_without_blocking_queue(clock):
    responses = {
        "down": [503] * 9,
        "flaky": [ConnectionResetError(), 429, 200],
        "gone": [404],
    }
    responses |= {"unknown": [socket.gaierror()], "fine": [200]}
    request_times = {url: [] for url in responses}

    def transport(url, timeout):
        request_times[url].append(clock.now)
        if isinstance(response := responses[url].pop(0), Exception):
            raise response
        return response, None, b""

    queue = [
        {"source_id": source_id, "url": url, "hop": 0}
        for source_id, url in enumerate(responses)
    ]
    policy = FetchPolicy(requests_per_second=1, connections=1, retries=3, backoff=10)
    assert len(list(web.fetch_host_queue(queue, transport, policy))) == 10
    assert request_times == {
        "down": [0, 10, 30, 70],
        "flaky": [1, 11, 31],
        "gone": [2],
        "unknown": [3],
        "fine": [3],
    }


def fetch_three_urls(clock, responses, **limits):
    """Return the (time, URL) request log and fetch rows for a host serving ``responses``, then 200s."""
    requests = []

    def transport(url, timeout):
        requests.append((round(clock.now), url))
        return responses.pop(0) if responses else (200, None, b"")

    queue = [
        {"source_id": source_id, "url": url, "hop": 0}
        for source_id, url in enumerate("abc")
    ]
    policy = FetchPolicy(requests_per_second=1, connections=1, **limits)
    return requests, list(web.fetch_host_queue(queue, transport, policy))


@pytest.mark.parametrize(
    "retry_after, pause",
    [("30", 30), ("soon", 1), ("-5", 1), ("Sun, 06 Nov 1994 08:49:37 GMT", 1)],
)
def test_retry_after_pauses_entire_host_queue(clock, retry_after, pause):
    requests, _ = fetch_three_urls(clock, [(429, retry_after, b"")])
    assert requests == [(0, "a"), (pause, "b"), (pause + 1, "c"), (pause + 2, "a")]


def test_retry_after_accepts_http_date(clock):
    retry_after = format_datetime(
        datetime.now(UTC) + timedelta(seconds=60), usegmt=True
    )
    requests, _ = fetch_three_urls(clock, [(503, retry_after, b"")])
    assert requests[1][0] == pytest.approx(60, abs=5)


def test_pending_urls_are_skipped_and_recorded_when_max_pause_is_exceeded(clock):
    requests, rows = fetch_three_urls(clock, [(503, "40", b"")] * 9, max_pause=60)
    assert requests == [(0, "a"), (40, "b")] and clock.now == 41
    errors_by_url = {
        row["url"]: row["error_text"] for row in rows if "status" not in row
    }
    assert errors_by_url == dict.fromkeys(
        "abc", "NotRequested: the host asked for 80 s"
    )


def test_queue_chunks_run_sequentially_and_redirects_are_limited(clock):
    request_times = []
    policy = FetchPolicy(requests_per_second=1, max_redirects=2)

    def transport(url, timeout):
        request_times.append(clock.now)
        return 302, "/again", b""

    request = {"source_id": 1, "url": "http://tables.invalid/", "hop": 0}
    chunks = (
        ("queue", web.fetch_host_queue([request], transport, policy)) for _ in range(3)
    )
    errors = [
        row.get("error_text") for row in web._run_queues_concurrently(chunks, threads=4)
    ]
    assert errors == [None, None, "TooManyRedirects: gave up after 2"] * 3
    assert {later - earlier for earlier, later in pairwise(request_times)} == {2}


def test_non_http_urls_are_rejected_and_each_run_appends_rows(
    spark, workspace, tmp_path
):
    data_dir = write_datasets(
        tmp_path / "data", {"sites": [(1, f"file://{__file__}", *[None] * 3)]}
    )
    for _ in range(2):
        fetches_df = scraping.fetch_pages(spark, data_dir, workspace)
        expected_row = (None, None, "ValueError: not an HTTP address")
        assert rows_of(fetches_df.select("status", "page_bytes", "error_text")) == [
            expected_row
        ]
    assert read_dataset(spark, workspace.folder, "page_fetches").count() == 2


class FakeSocket:
    """Socket stub that simulates a server redirecting two requests and then disconnecting."""

    ANSWER = "HTTP/1.1 301 Moved\r\nLocation: /pará 2\r\nContent-Length: 5\r\n\r\nmoved".encode()

    def __init__(self, address):
        self.address = address
        self.requests = []
        self.is_closed = False

    def setsockopt(self, *options):
        return None

    def sendall(self, request):
        self.requests.append(request.decode().split()[1])

    def makefile(self, mode):
        return io.BytesIO(self.ANSWER if len(self.requests) <= 2 else b"")

    def close(self):
        self.is_closed = True


@pytest.fixture
def wires(monkeypatch):
    sockets = []

    def connect(connection):
        sockets.append(FakeSocket((connection.host, connection.port)))
        connection.sock = sockets[-1]

    monkeypatch.setattr(http_client.HTTPConnection, "connect", connect)
    monkeypatch.setattr(http_client, "getproxies", dict)
    return sockets


def test_client_reuses_connection_and_reconnects_after_server_disconnect(wires):
    with http_client.HttpClient().session() as get:
        assert [get(f"http://tables.invalid/{n}", 1)[0] for n in range(4)] == [301] * 4
    assert [sock.requests for sock in wires] == [["/0", "/1", "/2"], ["/2", "/3"]]
    assert all(sock.is_closed for sock in wires)


def test_client_returns_retry_after_header(wires, monkeypatch):
    response = b"HTTP/1.1 429 Slow\r\nRetry-After: 7\r\nContent-Length: 0\r\n\r\n"
    monkeypatch.setattr(FakeSocket, "ANSWER", response)
    client = http_client.HttpClient()
    assert [client("http://tables.invalid", 1) for _ in range(2)] == [
        (429, "7", b"")
    ] * 2
    assert len(wires) == 1


@pytest.mark.parametrize(
    "rest, limits, results",
    [
        (
            b"Transfer-Encoding: chunked\r\n\r\n2\r\npa\r\n2\r\nge\r\n0\r\n\r\n",
            {},
            [b"page"],
        ),
        (b"Content-Length: 4\r\n\r\npage", {"max_bytes": 4}, [b"page"]),
        (b"\r\npage", {"max_bytes": 3}, ["PageTooLarge"]),
        (b"\r\npage", {"max_seconds": -1}, ["TimeoutError"] * 4),
        (b"Content-Length: 9\r\n\r\npage", {}, ["IncompleteRead"] * 4),
    ],
)
def test_response_body_is_read_in_full_or_fetch_fails(
    wires, monkeypatch, rest, limits, results
):
    monkeypatch.setattr(FakeSocket, "ANSWER", b"HTTP/1.1 200 OK\r\n" + rest)
    queue = [{"source_id": 1, "url": "http://tables.invalid/", "hop": 0}]
    rows = web.fetch_host_queue(
        queue, http_client.HttpClient(**limits), NO_DELAY_POLICY
    )
    assert [
        row.get("page_bytes") or row["error_text"].split(":")[0] for row in rows
    ] == results


def test_urls_with_accents_and_spaces_are_encoded(wires):
    url = "http://amazônia.invalid/amazônia legal/%41?ano=até 2020#topo"
    assert http_client.HttpClient()(url, 1) == (301, "/par%C3%A1%202", b"moved")
    assert wires[0].address == ("xn--amaznia-w0a.invalid", 80)
    assert wires[0].requests == ["/amaz%C3%B4nia%20legal/%41?ano=at%C3%A9%202020"]


def test_proxy_requests_use_absolute_url(wires, monkeypatch):
    monkeypatch.setattr(
        http_client, "getproxies", lambda: {"http": "http://proxy.invalid:3128/"}
    )
    http_client.HttpClient()("http://tables.invalid", 1)
    assert wires[0].address == ("proxy.invalid", 3128)
    assert wires[0].requests == ["http://tables.invalid/"]
