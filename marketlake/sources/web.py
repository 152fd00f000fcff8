"""Opening links from tasks, politely and with retries. It takes http, https and file links."""

from __future__ import annotations

import urllib.request
import zlib
from collections.abc import Callable
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from time import monotonic, sleep
from typing import BinaryIO, NamedTuple
from urllib.error import HTTPError, URLError

# Replies that mean "try again later".
_TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)


class HttpResponse(NamedTuple):
    """The last status, None if nothing answered, and what was made of the body if one came."""

    status: int | None
    value: object = None


@dataclass
class WebClient:
    """Each task works with its own copy, so ``min_interval_s`` limits the rate of one task."""

    attempts: int = 5
    first_pause_s: float = 4.0
    min_interval_s: float = 0.0
    timeout_s: float = 60.0
    proxy: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    _not_before: float = field(default=0.0, init=False, repr=False)

    def open(self, url: str) -> BinaryIO:
        """One request. Override this to use another HTTP library or to authenticate."""
        proxies = {"http": self.proxy, "https": self.proxy} if self.proxy else None
        opener = urllib.request.build_opener(urllib.request.ProxyHandler(proxies))
        return opener.open(
            urllib.request.Request(url, headers=self.headers), timeout=self.timeout_s
        )

    def get(
        self, url: str, consume: Callable[[BinaryIO], object] = lambda body: body.read()
    ) -> HttpResponse:
        """Pass the body behind ``url`` to ``consume``, trying again after ever longer pauses."""
        for attempt in range(self.attempts):
            backoff = self.first_pause_s * 2 ** (attempt - 1) if attempt else 0.0
            sleep(max(backoff, self._not_before - monotonic()))
            self._not_before = monotonic() + self.min_interval_s
            reply = self._try(url, consume)
            if reply.status not in (None, *_TRANSIENT_STATUSES):
                break
        return reply

    def text(self, url: str) -> str | None:
        """The UTF-8 text behind ``url``, None if it can't be had."""
        return self.get(url, lambda body: body.read().decode(errors="replace")).value

    def _try(self, url: str, consume: Callable[[BinaryIO], object]) -> HttpResponse:
        try:
            with self.open(url) as body:
                return HttpResponse(HTTPStatus.OK.value, consume(body))
        except HTTPError as refusal:
            return HttpResponse(refusal.code)
        except URLError as error:
            return HttpResponse(
                HTTPStatus.NOT_FOUND.value
                if isinstance(error.reason, FileNotFoundError)
                else None
            )
        except (OSError, EOFError, HTTPException, ValueError, zlib.error):
            return HttpResponse(None)
