"""Runs of numbers that never arrived, and late arrivals, in numbered deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.operators.sequence import previous_value


def numbering_gaps(records: DataFrame, key: str, number: str, delay_ms: str, bound_ms: int = 2000) -> DataFrame:
    """For each ``key``, the runs of missing values of ``number`` and the delays of its ``records``, one row a number.

    Each number is compared with the one before it within its range of numbers, and across ranges by their last
    ones, so that the records of a busy key are spread over many tasks. ``delay_ms`` may be null.
    """
    n = F.col(number)
    near = previous_value(records.select(key, number, delay_ms), [key], number, number, "before")
    gap = F.when(n - F.col("before") > 1, F.struct((F.col("before") + 1).alias("from_pos"), (n - 1).alias("to_pos")))
    return near.withColumn("gap", gap).groupBy(key).agg(
        F.count("*").alias("received"), F.min(number).alias("first_pos"), F.max(number).alias("last_pos"),
        F.coalesce(F.sum(F.col("gap.to_pos") - F.col("gap.from_pos") + 1), F.lit(0)).alias("missing"),
        F.array_sort(F.collect_list("gap")).alias("gaps"),
        F.coalesce(F.max(F.col("gap.to_pos") - F.col("gap.from_pos") + 1), F.lit(0)).alias("longest_gap"),
        F.count_if(F.col(delay_ms) > bound_ms).alias("late"), F.max(delay_ms).alias("max_delay_ms"))
