"""Client for a paginated, rate-limited JSON search API.

The service responds to ``GET <endpoint>?keywords=...&search_index=...&page=N`` with
``{"items": [...], "total_pages": N}`` and expects a bearer token. To use another protocol, pass a
custom ``transport``, which may add a ``replied_at`` datetime to each page.
"""

import json
import random
import time
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from loadbay.operators.fetch import TimestampedItem
from loadbay.schemas import SEARCH_KEY
from loadbay.sources.storage import read_file, write_file

Transport = Callable[[Mapping[str, Any], Mapping[str, Any]], Any]

_TIMEOUT_SECONDS = 30

# Polling interval for the pause file, which bounds how stale the shared backoff deadline can be.
_PAUSE_CHECK_SECONDS = 0.1

# Job metadata columns in a keyword row, excluded from the search query.
_METADATA_FIELDS = {"request_id", "slice_index"}


class Clock(Protocol):
    def time(self) -> float: ...

    def sleep(self, seconds: float) -> None: ...


class Throttled(Exception):
    """A rate limit or server error. The request can be retried after ``seconds``."""

    def __init__(self, seconds: float, status: int = 429):
        super().__init__(f"status {status}, retry after {seconds:g} s")
        self.seconds = seconds


def parse_response(
    status: int, retry_after: float | None, body: str | bytes | None
) -> Any:
    """Parse the JSON body of a 200 response. Other statuses raise, and only 429 and 5xx are retryable."""
    if status == 429 or 500 <= status <= 599:
        raise Throttled(1.0 if retry_after is None else retry_after, status)
    if status != 200:
        raise ConnectionError(f"status {status}")
    return json.loads(body or "", parse_constant=_reject_json_constant)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def https_transport(settings: Mapping[str, Any], query: Mapping[str, Any]) -> Any:
    """Fetch one page from ``settings['endpoint']``, authenticated by ``settings['token']``."""
    if not settings["endpoint"].startswith("https://"):
        raise ValueError("the token is only sent to an https endpoint")
    request = Request(f"{settings['endpoint']}?{urlencode(query)}")
    request.add_unredirected_header("Authorization", f"Bearer {settings['token']}")
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return parse_response(200, None, response.read())
    except HTTPError as error:
        status = error.code
        retry_after = error.headers.get("Retry-After", "")
    return parse_response(
        status, float(retry_after) if retry_after.isdecimal() else None, None
    )


def _is_valid_page(payload: Any) -> bool:
    return (
        isinstance(payload, dict)
        and type(payload.get("total_pages")) is int
        and type(payload.get("items")) is list
    )


class PagedSearchClient:
    """Fetches every page of a search, rate-limited to ``settings['requests_per_second']``.

    Each page is attempted up to ``page_attempts`` times. When throttled, the client writes its
    backoff deadline to ``pause_file`` so that other clients in the same run also back off.
    """

    def __init__(
        self,
        settings: Mapping[str, Any],
        transport: Transport = https_transport,
        page_attempts: int = 6,
        pause_file: str | None = None,
        clock: Clock | None = None,
    ):
        self._settings = settings
        self._transport = transport
        self._page_attempts = page_attempts
        self._pause_file = pause_file
        self._pause_checked = 0.0
        self._clock = clock or time
        self._interval = 1 / settings["requests_per_second"]
        # Add jitter to stagger requests from clients that start at the same time.
        self._next_turn = self._clock.time() + random.uniform(0, self._interval)

    def search(self, request: Mapping[str, Any]) -> Iterator[Any]:
        """Yield the items from every result page for a keyword row.

        All non-null, non-metadata columns are sent as query parameters. The page count comes from the first page.
        """
        query = {
            name: value
            for name, value in request.items()
            if name not in _METADATA_FIELDS and value is not None
        }
        page = 0
        n_pages = int(query.keys() >= set(SEARCH_KEY))
        while (page := page + 1) <= n_pages:
            payload = self._get({**query, "page": page})
            if not _is_valid_page(payload):
                raise ValueError(
                    f"page {page} lacks a whole number total_pages or a list items"
                )
            n_pages = payload["total_pages"] if page == 1 else n_pages
            replied_at = payload.get("replied_at")
            for item in payload["items"]:
                yield (
                    TimestampedItem(item, replied_at)
                    if isinstance(replied_at, datetime)
                    else item
                )

    def _get(self, query: Mapping[str, Any]) -> Any:
        for attempt in range(1, self._page_attempts + 1):
            while (delay := self._turn() - self._clock.time()) > 0:
                self._clock.sleep(delay)
            self._next_turn = self._clock.time() + self._interval
            try:
                return self._transport(self._settings, query)
            except Throttled as error:
                self._pause_until(self._clock.time() + error.seconds)
                if attempt == self._page_attempts:
                    raise

    def _turn(self) -> float:
        """Return the earliest time for the next request, given the rate limit and any shared backoff."""
        if (
            self._pause_file
            and self._clock.time() >= self._pause_checked + _PAUSE_CHECK_SECONDS
        ):
            self._pause_checked = self._clock.time()
            self._next_turn = max(
                self._next_turn, float(read_file(self._pause_file) or 0)
            )
        return self._next_turn

    def _pause_until(self, resume_at: float) -> None:
        self._next_turn = max(self._next_turn, resume_at)
        if self._pause_file and resume_at > float(read_file(self._pause_file) or 0):
            write_file(self._pause_file, repr(resume_at).encode())
