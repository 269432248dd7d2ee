"""Retry policy and transient error detection for fetcher, OCR and language model calls."""

from dataclasses import dataclass
from urllib.error import URLError


class ServiceError(Exception):
    """Raised by a plugin to report the HTTP status of a failed call."""

    def __init__(self, status: int):
        super().__init__(f"status {status}")
        self.status = status


@dataclass(frozen=True)
class Retries:
    """Exponential backoff: up to ``attempts`` calls, each delay (in seconds) ``growth`` times the previous one."""

    attempts: int = 3
    first_wait: float = 1.0
    growth: float = 2.0

    def wait_after(self, attempt: int) -> float:
        """Return the backoff delay in seconds after the given attempt (1-based)."""
        return self.first_wait * self.growth ** (attempt - 1)


def http_status(error: Exception) -> int | None:
    """Return the error's HTTP status, if any, from the attributes that HTTP clients commonly use."""
    statuses = (getattr(error, name, None) for name in ("status", "status_code"))
    return next((status for status in statuses if isinstance(status, int)), None)


def is_transient(error: Exception) -> bool:
    """Return whether the error is a rate limit, server error, timeout or connection failure."""
    if (status := http_status(error)) is not None:
        return status == 429 or status >= 500
    return isinstance(error, TimeoutError | ConnectionError | URLError)
