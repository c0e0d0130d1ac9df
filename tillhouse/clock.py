"""Clocks for job output timestamps, injected to keep replays deterministic."""

from collections.abc import Callable
from datetime import UTC, datetime

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def fixed_clock(timestamp: datetime) -> Clock:
    """Create a clock that always returns ``timestamp``."""
    if timestamp.tzinfo is None:
        raise ValueError("the instant needs a time zone")
    return lambda: timestamp
