"""HTTP client with retries. Runs on executors and depends only on the standard library."""

from __future__ import annotations

from collections.abc import Callable
from http.client import HTTPException
from time import sleep
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import urlopen

TIMEOUT_SECONDS = 30

# Status codes that indicate a transient failure rather than an invalid request.
RETRIED_STATUSES = (429, 500, 502, 503, 504)


def http_get(url: str) -> tuple[int, str]:
    """Send a GET request and return the response status code and body."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status or 200, response.read().decode(errors="replace")
    except HTTPError as exc:
        return exc.code, exc.read().decode(errors="replace")


class HttpClient(NamedTuple):
    """HTTP client that retries transient failures with exponential backoff."""

    get: Callable[[str], tuple[int, str]] = http_get
    retries: int = 5
    backoff_seconds: float = 0.2

    def fetch(self, url: str) -> dict[str, str | None]:
        """Return the ``url`` with its ``body``, or the last attempt's ``error`` instead of raising."""
        for attempt in range(self.retries + 1):
            if attempt:
                sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.get(url)
            except (OSError, HTTPException) as exc:
                error = f"{type(exc).__name__}: {exc}"
                continue
            if status == 200:
                return {"url": url, "body": body, "error": None}
            error = f"status {status}: {body}"
            if status not in RETRIED_STATUSES:
                break
        return {"url": url, "body": None, "error": error}
