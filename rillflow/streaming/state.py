"""Per-key state on streams with ``applyInPandasWithState``: the twins of the batch feed-order operators.

Each function keeps one small value per key in Spark's state store (a count, the
last reading, a pending partial group), so results carry across micro-batches
and restarts from the checkpoint.  A key's rows of one micro-batch can reach the
function in several Arrow chunks; they are put in feed order before folding.
Streams must deliver each key's feed positions in rising order from one
micro-batch to the next, as a replayable log does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _in_feed_order(chunks: Iterator[pd.DataFrame], order_col: str) -> pd.DataFrame:
    frame = pd.concat(list(chunks), ignore_index=True)
    return frame.sort_values(order_col, kind="stable", ignore_index=True)


def running_count_stream(stream: DataFrame, key: str, order_col: str = "seq", key_type: str = "string") -> DataFrame:
    """For every row, its key's count so far (key, seq, running_count), with the count kept in state."""

    def fold(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        rows = _in_feed_order(chunks, order_col)
        counts = np.arange(seen + 1, seen + len(rows) + 1, dtype="int64")
        state.update((int(seen + len(rows)),))
        yield pd.DataFrame({key: rows[key], order_col: rows[order_col], "running_count": counts})

    return stream.select(key, order_col).groupBy(key).applyInPandasWithState(
        fold, f"{key} {key_type}, {order_col} bigint, running_count bigint", "seen bigint", "append",
        GroupStateTimeout.NoTimeout,
    )


def jump_alert_stream(
    stream: DataFrame, key: str = "id", value_col: str = "temperature", order_col: str = "seq", threshold: float = 10.0
) -> DataFrame:
    """Alerts (key, seq, previous_value, current_value) with the last non-null value per key in state."""

    def fold(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        rows = _in_feed_order(chunks, order_col)
        rows = rows[rows[value_col].notna()]
        if len(rows) == 0:
            return
        values = rows[value_col].to_numpy(dtype="float64")
        previous = np.concatenate([[np.nan if last is None else last], values[:-1]])
        hit = ~np.isnan(previous) & (np.abs(values - previous) >= threshold)
        state.update((float(values[-1]),))
        yield pd.DataFrame({
            key: rows[key].to_numpy()[hit], order_col: rows[order_col].to_numpy()[hit],
            "previous_value": previous[hit], "current_value": values[hit],
        })

    return stream.select(key, order_col, value_col).groupBy(key).applyInPandasWithState(
        fold, f"{key} string, {order_col} bigint, previous_value double, current_value double", "last double",
        "append", GroupStateTimeout.NoTimeout,
    )


def count_window_stream(
    stream: DataFrame, key: str = "key", value_col: str = "value", order_col: str = "seq", size: int = 2
) -> DataFrame:
    """Per key, the truncated mean of every ``size`` consecutive non-null values; the partial group stays in state."""

    def fold(keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            next_group, pending_values, pending_seqs = state.get
            pending_values, pending_seqs = list(pending_values), list(pending_seqs)
        else:
            next_group, pending_values, pending_seqs = 1, [], []
        rows = _in_feed_order(chunks, order_col)
        rows = rows[rows[value_col].notna()]
        values = pending_values + [int(v) for v in rows[value_col]]
        seqs = pending_seqs + [int(s) for s in rows[order_col]]
        full = len(values) // size
        out = []
        for g in range(full):
            chunk = values[g * size:(g + 1) * size]
            total = sum(chunk)
            mean = abs(total) // size * (1 if total >= 0 else -1)  # truncated toward zero
            out.append((keys[0], next_group + g, seqs[(g + 1) * size - 1], mean))
        rest = full * size
        state.update((next_group + full, values[rest:], seqs[rest:]))
        if out:
            yield pd.DataFrame(out, columns=[key, "group_no", "last_seq", "avg_value"])

    return stream.select(key, order_col, value_col).groupBy(key).applyInPandasWithState(
        fold, f"{key} bigint, group_no bigint, last_seq bigint, avg_value bigint",
        "next_group bigint, pending_values array<bigint>, pending_seqs array<bigint>", "append",
        GroupStateTimeout.NoTimeout,
    )
