"""Retract changelogs: every step of a running aggregate as withdrawn and added rows.

For each input row in its key's feed order, the previous aggregate is withdrawn
(``is_add = false``) and the new one added (``is_add = true``).  Steps that leave
the aggregate unchanged can be skipped, as an upsert sink would see nothing.
Adds minus withdrawals always leave the final aggregate per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.sequence import previous_value, running_totals


def retract_changelog(
    steps: DataFrame, key: str, value_cols: list[str], changed: Column | None = None
) -> DataFrame:
    """Turn one row per (key, step) with the aggregate after that step into changelog rows.

    ``steps`` has ``key``, ``step`` (1-based), the aggregate columns ``value_cols``
    and, for each, ``prev_<col>`` with the aggregate before the step.  ``changed``
    decides whether a step emits anything (default: always).
    """
    emit = steps if changed is None else steps.where(changed)
    prev = emit.where(F.col("step") > 1).select(
        key, "step", F.lit(False).alias("is_add"), *[F.col(f"prev_{c}").alias(c) for c in value_cols]
    )
    new = emit.select(key, "step", F.lit(True).alias("is_add"), *value_cols)
    return prev.unionByName(new)


def count_and_mean_steps(df: DataFrame, key: str, value_col: str, order_col: str) -> DataFrame:
    """Per key and step: count so far and mean of the non-null values so far, before and after."""
    totals = running_totals(
        df, [key], order_col,
        sums={"_sum": F.col(value_col).cast("double"), "_nn": F.col(value_col).isNotNull().cast("bigint")},
        position_col="step",
    )
    means = totals.select(key, "step", F.when(F.col("_nn") > 0, F.col("_sum") / F.col("_nn")).alias("avg_temp"))
    # The mean before a step is that of the step before; taking the value off the sum again would lose digits.
    return previous_value(means, [key], "step", "avg_temp", "prev_avg_temp").select(
        key, "step", F.col("step").alias("cnt"), "avg_temp", (F.col("step") - 1).alias("prev_cnt"), "prev_avg_temp",
    )


def running_sum_steps(df: DataFrame, key: str, value_col: str, order_col: str) -> DataFrame:
    """Per key and step: the sum of non-null values so far (null if none), before and after the step."""
    v = F.col(value_col)
    totals = running_totals(
        df, [key], order_col, sums={"_sum": v, "_nn": v.isNotNull().cast("bigint")}, position_col="step"
    )
    prev_nn = F.col("_nn") - v.isNotNull().cast("bigint")
    total = F.when(F.col("_nn") > 0, F.col("_sum"))
    prev_total = F.when(prev_nn > 0, F.col("_sum") - F.coalesce(v, F.lit(0)))
    return totals.select(key, "step", total.alias("total_duration"), prev_total.alias("prev_total_duration"))
