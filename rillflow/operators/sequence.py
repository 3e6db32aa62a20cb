"""Feed-order operators that stay distributed when one key holds a large share of the rows.

A window partitioned by key alone would put a hot key's rows in one task.  These
helpers split each key's feed into ranges of ``range_rows`` consecutive order
positions, work inside each (key, range) in parallel, and carry totals across
ranges with a window over the small per-range table (one row per key and range).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE_ROWS = 1 << 16


def _range_of(order_col: str, range_rows: int) -> Column:
    # Integer division keeps ranges exact for any 64-bit position; it only has to be
    # non-decreasing in the position, which truncation toward zero also is.
    return F.call_function("div", F.col(order_col).cast("bigint"), F.lit(range_rows).cast("bigint"))


def _with_carried(staged: DataFrame, carried: DataFrame, keys: list[str]) -> DataFrame:
    """Each row with what its keys and range carry; null keys and order values are values like others."""
    by = [*keys, "_rng"]
    other = carried.select(*[F.col(k).alias(f"_of_{k}") for k in by], *[c for c in carried.columns if c not in by])
    same = F.lit(True)
    for k in by:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return staged.join(other, same).drop(*[f"_of_{k}" for k in by])


def running_totals(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    sums: dict[str, Column] | None = None,
    position_col: str = "position",
    range_rows: int = DEFAULT_RANGE_ROWS,
    tiebreak: list[Column] | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its keys in ``order_col`` order, and running sums.

    ``sums`` maps an output column to an expression; its running total covers the
    row itself and every earlier row of the same keys (SQL ``sum`` semantics: nulls
    are skipped and a total over only nulls is null).  Rows sharing an order value
    get consecutive positions, ordered by ``tiebreak`` when given.
    """
    sums = sums or {}
    order = [F.col(order_col), *(tiebreak or [])]
    staged = df.withColumn("_rng", _range_of(order_col, range_rows))
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    inner = Window.partitionBy(*keys, "_rng").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_pos_in", F.row_number().over(Window.partitionBy(*keys, "_rng").orderBy(*order)))
    for name in sums:
        staged = staged.withColumn(f"_s_{name}", F.sum(f"_v_{name}").over(inner))

    per_range = staged.groupBy(*keys, "_rng").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    )
    before = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(
        *keys, "_rng",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *[F.sum(f"_t_{name}").over(before).alias(f"_b_{name}") for name in sums],
    )
    out = _with_carried(staged, carried, keys).withColumn(position_col, F.col("_n_before") + F.col("_pos_in"))
    for name in sums:
        b, s = F.col(f"_b_{name}"), F.col(f"_s_{name}")
        out = out.withColumn(name, F.when(b.isNull(), s).when(s.isNull(), b).otherwise(b + s))
    drop = ["_rng", "_pos_in", "_n_before"] + [f"_{p}_{n}" for n in sums for p in ("v", "s", "b")]
    return out.drop(*drop)


def previous_value(
    df: DataFrame, keys: list[str], order_col: str, value_col: str, out_col: str,
    range_rows: int = DEFAULT_RANGE_ROWS, tiebreak: list[Column] | None = None,
) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row just before in the same keys (null for the first row).

    Rows sharing an order value are ordered by ``tiebreak`` when given.
    """
    order = [F.col(order_col), *(tiebreak or [])]
    staged = df.withColumn("_rng", _range_of(order_col, range_rows))
    w = Window.partitionBy(*keys, "_rng").orderBy(*order)
    staged = staged.withColumn("_lag_in", F.lag(value_col).over(w)).withColumn("_first_in", F.row_number().over(w) == 1)
    last_of_range = staged.groupBy(*keys, "_rng").agg(
        F.max_by(F.col(value_col), F.struct(*order)).alias("_last")
    )
    carried = last_of_range.select(
        *keys, "_rng", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_rng")).alias("_last_before")
    )
    return (
        _with_carried(staged, carried, keys)
        .withColumn(out_col, F.when(F.col("_first_in"), F.col("_last_before")).otherwise(F.col("_lag_in")))
        .drop("_rng", "_lag_in", "_first_in", "_last_before")
    )


def prefix_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, keys: list[str] | None = None,
    range_rows: int = DEFAULT_RANGE_ROWS,
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of the same keys with a strictly smaller order value.

    Rows sharing an order value (replays) do not see each other.  Without keys the
    carried maxima come from a window over the per-range table, one row per
    ``range_rows`` feed positions.
    """
    keys = keys or []
    staged = df.withColumn("_rng", _range_of(order_col, range_rows))
    per_range = staged.groupBy(*keys, "_rng").agg(F.max(value_col).alias("_rng_max"))
    before = (Window.partitionBy(*keys) if keys else Window).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(*keys, "_rng", F.max("_rng_max").over(before).alias("_before_rng"))
    inner = Window.partitionBy(*keys, "_rng").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    return (
        _with_carried(staged.withColumn("_in_rng", F.max(value_col).over(inner)), carried, keys)
        .withColumn(out_col, F.greatest("_before_rng", "_in_rng"))
        .drop("_rng", "_in_rng", "_before_rng")
    )
