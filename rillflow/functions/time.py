"""Time functions: epoch values to instants, UTC formatting and epoch-aligned window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_time(ms) -> Column:
    """Epoch milliseconds to a timestamp (a UTC instant)."""
    return F.timestamp_millis(_col(ms))


def seconds_to_time(sec) -> Column:
    """Epoch seconds to a timestamp (a UTC instant)."""
    return F.timestamp_seconds(_col(sec))


def format_utc_millis(ts) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` (session zone pinned to UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSS")


def window_bounds(event_ms, size_ms: int, slide_ms: int | None = None) -> Column:
    """Epoch-aligned half-open windows ``[start, end)`` holding ``event_ms``, as an array of starts.

    A tumbling window (no slide) gives one start; a hopping window gives every
    start ``k * slide`` with ``start <= t < start + size``.  Integer arithmetic on
    epoch milliseconds keeps the expansion JVM-side and exact.
    """
    t = _col(event_ms)
    slide = slide_ms or size_ms
    last = t - F.pmod(t, F.lit(slide))
    if slide >= size_ms:
        return F.array(last)
    count = -(-size_ms // slide)  # windows that can hold one instant
    starts = F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: last - k * slide)
    return F.filter(starts, lambda st: t < st + size_ms)


def row_time(window_end) -> Column:
    """The row time of a window: its end minus one millisecond."""
    return _col(window_end) - F.expr("INTERVAL 1 MILLISECOND")
