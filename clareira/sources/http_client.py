"""HTTP client with persistent (keep-alive) connections."""

import sys
import time
from base64 import b64encode
from collections.abc import Callable
from contextlib import AbstractContextManager, closing
from http.client import (
    HTTPConnection,
    HTTPException,
    HTTPResponse,
    HTTPSConnection,
    IncompleteRead,
)
from typing import NamedTuple
from urllib.parse import SplitResult, quote, unquote, urlsplit
from urllib.request import getproxies, proxy_bypass

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_URL_SAFE_CHARS = "!$%&'()*+,/:;=?@[]"
_HEADERS = {"User-Agent": "clareira"}
_CHUNK_BYTES = 2**16

# A (status code, header value, body) tuple. The header is ``Location`` for a redirect and
# ``Retry-After`` for an error response.
HttpResponse = tuple[int, str | None, bytes]


class PageTooLarge(HTTPException):
    """The response body exceeded the client's size limit. Retrying would fail the same way."""


def encode_url(url: str) -> SplitResult:
    """Split ``url`` and encode it as ASCII, preserving existing percent-encoding."""
    parts = urlsplit(url.strip())
    if parts.scheme not in ("http", "https"):
        raise ValueError("not an HTTP address")
    path, query = (
        quote(part, _URL_SAFE_CHARS) for part in (parts.path or "/", parts.query)
    )
    host = (
        parts.netloc if parts.netloc.isascii() else parts.netloc.encode("idna").decode()
    )
    return parts._replace(netloc=host, path=path, query=query, fragment="")


class _Route(NamedTuple):
    """A connection to a host, or to a proxy that is sent absolute URLs and ``proxy_headers``."""

    connection: HTTPConnection
    proxy_headers: dict[str, str] | None = None

    @classmethod
    def to(cls, url_parts: SplitResult, timeout: float) -> "_Route":
        connection_cls = (
            HTTPSConnection if url_parts.scheme == "https" else HTTPConnection
        )
        proxy = getproxies().get(url_parts.scheme)
        if not proxy or proxy_bypass(url_parts.netloc):
            return cls(connection_cls(url_parts.netloc, timeout=timeout))
        userinfo, _, proxy_host = proxy.rpartition("//")[2].rstrip("/").rpartition("@")
        credentials = f"Basic {b64encode(unquote(userinfo).encode()).decode()}"
        headers = {"Proxy-Authorization": credentials} if userinfo else {}
        connection = connection_cls(proxy_host, timeout=timeout)
        if url_parts.scheme == "http":
            return cls(connection, headers)
        connection.set_tunnel(url_parts.netloc, headers=headers)
        return cls(connection)

    def get(
        self, url_parts: SplitResult, read: Callable[[HTTPResponse], bytes]
    ) -> HttpResponse:
        target = (
            url_parts._replace(scheme="", netloc="")
            if self.proxy_headers is None
            else url_parts
        )
        try:
            headers = _HEADERS | (self.proxy_headers or {})
            self.connection.request("GET", target.geturl(), headers=headers)
            with self.connection.getresponse() as response:
                body = read(response)
        except Exception:
            self.connection.close()
            raise
        if response.status >= 400:
            return response.status, response.headers.get("Retry-After"), body
        # Headers are decoded as Latin-1, so this percent-encodes the exact bytes the server sent.
        location = quote(
            response.headers.get("Location", ""), f"{_URL_SAFE_CHARS}#", "latin-1"
        )
        return response.status, location or None, body


class HttpClient:
    """An HTTP transport that reuses one connection per origin and honors environment proxy settings.

    A socket timeout does not interrupt a response that keeps streaming data, so a request fails
    once its body exceeds ``max_bytes`` or takes over ``max_seconds`` to read. A partial body is
    never returned.
    """

    def __init__(self, max_bytes: int = 32 * 2**20, max_seconds: float = 120.0):
        self.max_bytes = max_bytes
        self.max_seconds = max_seconds
        self._routes: dict[tuple[str, str], _Route] = {}

    def session(self) -> AbstractContextManager["HttpClient"]:
        """Return a context-managed client for a single thread that closes its connections on exit."""
        return closing(HttpClient(self.max_bytes, self.max_seconds))

    def __call__(self, url: str, timeout: float) -> HttpResponse:
        """Send a GET request and return the response. Only HTTP(S) URLs are allowed."""
        url_parts = encode_url(url)
        if (origin := url_parts[:2]) not in self._routes:
            self._routes[origin] = _Route.to(url_parts, timeout)
        route = self._routes[origin]
        was_open = route.connection.sock is not None
        try:
            return route.get(url_parts, self._read)
        except ConnectionError:
            # A server may close an idle connection at any time, so retry once if it was reused.
            if not was_open:
                raise
            return route.get(url_parts, self._read)

    def _read(self, response: HTTPResponse) -> bytes:
        body = bytearray()
        deadline = time.monotonic() + self.max_seconds
        while chunk := response.read1(_CHUNK_BYTES):
            body += chunk
            if len(body) > self.max_bytes:
                raise PageTooLarge(f"over {self.max_bytes} bytes")
            if time.monotonic() > deadline:
                raise TimeoutError(f"the body took over {self.max_seconds:g} s")
        if response.length:
            raise IncompleteRead(bytes(body), response.length)
        return bytes(body)

    def close(self) -> None:
        for route in self._routes.values():
            route.connection.close()
