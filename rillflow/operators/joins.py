"""Equi-joins, lookups, side files and enrichment through an external call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_by_version(df: DataFrame, key: str, value_cols: list[str], version_col: str = "version") -> DataFrame:
    """One row per key: the values of its highest version (later writes overwrite earlier ones)."""
    packed = F.struct(*[F.col(c) for c in value_cols])
    return df.groupBy(key).agg(F.max_by(packed, F.col(version_col)).alias("_v")).select(key, "_v.*")


def lookup(df: DataFrame, on, table: DataFrame, table_key: str, value_cols: list[str]) -> DataFrame:
    """Left-join ``value_cols`` of ``table`` (unique on ``table_key``) onto ``df`` where ``on`` equals the key.

    The planner broadcasts a small table by its own estimate; rows of ``df`` are never repeated or dropped.
    """
    side = table.select(F.col(table_key).alias("_lk"), *value_cols)
    on_col = F.col(on) if isinstance(on, str) else on
    return df.join(side, on_col == F.col("_lk"), "left").drop("_lk")


def nested_pairs(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Inner equi-join keeping each side's whole row as a struct column."""
    l2 = left.select(F.col(key).alias("_k"), F.struct(*left.columns).alias(left_name))
    r2 = right.select(F.col(key).alias("_k"), F.struct(*right.columns).alias(right_name))
    return l2.join(r2, "_k").select(left_name, right_name)


def side_file_content(side_files: DataFrame, path: str, path_col: str = "path", content_col: str = "content") -> Column:
    """The whole content of one side file, read once for the query that uses it; fails unless there is exactly one."""
    missing = F.raise_error(F.lit(f"not exactly one side file {path!r}")).cast("string")
    return side_files.where(F.col(path_col) == F.lit(path)).agg(
        F.when(F.count(F.lit(1)) == 1, F.first(content_col)).otherwise(missing)).scalar()


def append_side_file(df: DataFrame, text_col: str, content: Column, separator: str, out_col: str) -> DataFrame:
    """Append ``separator`` and a side file's content to ``text_col``, without a shuffle or join."""
    return df.withColumn(out_col, F.concat(F.col(text_col), F.lit(separator), content))
