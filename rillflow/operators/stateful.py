"""Per-key feed-order operators in batch form: running counts, count windows and jump alerts.

Each one has a streaming twin in :mod:`rillflow.streaming.state` that keeps the
same per-key value in Spark's state store; both give the same rows when the
feed order rises from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions import trunc_div
from rillflow.operators.sequence import previous_value, running_totals


def running_count(df: DataFrame, key: str, order_col: str = "seq", out_col: str = "running_count") -> DataFrame:
    """For every row, how many rows its key has had so far in feed order (itself included)."""
    return running_totals(df, [key], order_col, position_col=out_col)


def bucket_of(order_col: str, buckets: int):
    """A stable bucket in ``[0, buckets)`` from the feed position."""
    return F.pmod(F.col(order_col), F.lit(buckets)).cast("int")


def running_count_by_bucket(df: DataFrame, buckets: int = 4, order_col: str = "seq") -> DataFrame:
    """For every row, the running count of its bucket ``order_col mod buckets`` in feed order."""
    return running_count(df.withColumn("bucket", bucket_of(order_col, buckets)), "bucket", order_col)


def jump_alerts(
    df: DataFrame, key: str = "id", value_col: str = "temperature", order_col: str = "seq", threshold: float = 10.0
) -> DataFrame:
    """Rows whose value differs from the key's previous non-null value by ``threshold`` or more.

    Null values are skipped entirely; the first value of a key never alerts.
    """
    readings = df.where(F.col(value_col).isNotNull()).select(key, order_col, value_col)
    with_prev = previous_value(readings, [key], order_col, value_col, "previous_value")
    return with_prev.where(F.abs(F.col(value_col) - F.col("previous_value")) >= F.lit(threshold)).select(
        key, order_col, F.col("previous_value"), F.col(value_col).alias("current_value")
    )


def count_window_means(
    df: DataFrame, key: str = "key", value_col: str = "value", order_col: str = "seq", size: int = 2
) -> DataFrame:
    """Per key, every ``size`` consecutive non-null values give their truncated integer mean.

    A final incomplete group gives nothing.  Columns: key, group_no, last_seq, avg_value.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(key, order_col, value_col)
    numbered = running_count(vals, key, order_col, "_pos").withColumn(
        "group_no", trunc_div(F.col("_pos") - 1, size) + 1
    )
    groups = numbered.groupBy(key, "group_no").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value_col).alias("_sum"), F.max(order_col).alias("last_seq")
    )
    return groups.where(F.col("_n") == size).select(
        key, "group_no", "last_seq", trunc_div(F.col("_sum"), size).alias("avg_value")
    )
