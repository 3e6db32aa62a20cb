"""First rows, per-key first and smallest rows, partition-local sorts and global top rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (planned as a per-partition top-n and a merge)."""
    return df.orderBy(order_col).limit(n)


def group_first_rows(df: DataFrame, key: str, order_cols: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key in the given order, with their 1-based rank.

    A rank filter over ``row_number`` is planned with a partial per-key limit
    before the shuffle, so a hot key ships at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(key).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sort_within_partitions(df: DataFrame, order_cols: list, part_col: str = "part", pos_col: str = "pos") -> DataFrame:
    """Sort every partition locally, adding its index and each row's 1-based position in it.

    No row moves between partitions.  The position comes from the monotonically
    increasing id, whose low 33 bits count rows within the partition.
    """
    sorted_df = df.sortWithinPartitions(*order_cols)
    mono = F.monotonically_increasing_id()
    return sorted_df.select(
        F.spark_partition_id().alias(part_col),
        (F.pmod(mono, F.lit(1 << 33)) + 1).alias(pos_col),
        *df.columns,
    )


def global_top_rows(df: DataFrame, order_cols: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table in the given order, ranked 1 to n.

    The limit runs first (a top-n per partition, then one merge of at most
    ``n`` rows per partition), so the ranking window only sees ``n`` rows.
    """
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
