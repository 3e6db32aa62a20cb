"""Event-time windows and feed-order lateness.

Windows are epoch-aligned and half-open ``[start, end)``; a hopping window of
size ``s`` and slide ``d`` puts a row in up to ``ceil(s / d)`` windows.

Lateness follows a per-row rule over the feed order: a row's watermark is the
greatest event time among rows strictly earlier in the feed, minus a disorder
bound, and a (row, window) pair is dropped when ``window_end - 1 ms`` is at
most that watermark.  The prefix maximum is computed in two distributed levels
(within fixed-size ranges of the feed position, then across the range maxima),
so no step funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.sequence import DEFAULT_RANGE_ROWS, prefix_max_before



def _seconds(ms: int) -> str:
    if ms % 1000 == 0:
        return f"{ms // 1000} seconds"
    return f"{ms} milliseconds"


def with_windows(df: DataFrame, time_col: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (timestamps), one row per window holding ``time_col``."""
    if slide_ms and slide_ms != size_ms:
        w = F.window(time_col, _seconds(size_ms), _seconds(slide_ms))
    else:
        w = F.window(time_col, _seconds(size_ms))
    return (
        df.withColumn("_w", w)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def with_feed_watermark(
    df: DataFrame, order_col: str, time_ms_col: str, delay_ms: int, out_col: str = "watermark_ms",
    range_rows: int = DEFAULT_RANGE_ROWS,
) -> DataFrame:
    """Add the per-row watermark in epoch milliseconds (null for the first row of the feed)."""
    return prefix_max_before(df, order_col, time_ms_col, "_seen_max", range_rows=range_rows).withColumn(
        out_col, F.col("_seen_max") - F.lit(delay_ms)
    ).drop("_seen_max")


def window_open(watermark_ms_col: str = "watermark_ms") -> Column:
    """True when the pair's window was still open for its row: no watermark, or end - 1 ms above it."""
    end_ms = F.unix_millis(F.col("window_end"))
    wm = F.col(watermark_ms_col)
    return wm.isNull() | (end_ms - 1 > wm)
