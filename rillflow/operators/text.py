"""Text operators: tokenizing lines, word counts, distinct tokens and ranked words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions import java_split
from rillflow.functions.text import NON_WORD_RUN, WHITESPACE


def words(lines: DataFrame, line_col: str = "line", regex: str = WHITESPACE, out_col: str = "word") -> DataFrame:
    """One row per piece of each line split at ``regex`` (trailing empty pieces dropped)."""
    return lines.select(F.explode(java_split(line_col, regex)).alias(out_col))


def word_count(lines: DataFrame, line_col: str = "line", regex: str = WHITESPACE) -> DataFrame:
    """Occurrences of every piece over all lines (partial counts are combined before the shuffle)."""
    return words(lines, line_col, regex).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def distinct_tokens(lines: DataFrame, line_col: str = "line", regex: str = NON_WORD_RUN) -> DataFrame:
    """Every distinct piece over all lines, compared exactly."""
    return words(lines, line_col, regex).distinct()


def top_words(counts: DataFrame, n: int = 20, drop_empty: bool = True) -> DataFrame:
    """The ``n`` most frequent words (count descending, then word ascending) with ranks 1 to n."""
    if drop_empty:
        counts = counts.where(F.col("word") != "")
    order = [F.col("cnt").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "cnt")


# Partition-level tokenizing, for callers that need per-task set-up and tear-down.

def java_style_pieces(line: str, pattern: re.Pattern) -> list[str]:
    """Split like the JVM's ``String.split``: trailing empty pieces dropped, ``''`` gives ``['']``."""
    if line == "":
        return [""]
    pieces = pattern.split(line)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def map_partitions(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: str,
    setup: Callable[[], object] = lambda: None,
    teardown: Callable[[object], None] = lambda resource: None,
) -> DataFrame:
    """Run ``fn(batch, resource)`` over every Arrow batch of a partition, with set-up once per partition.

    ``setup`` runs before the first batch of each partition and ``teardown`` after
    its last one, also when the partition fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def tokenize_partitions(
    lines: DataFrame,
    regex: str = r"[^A-Za-z0-9_]+",
    setup: Callable[[], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """One row per piece occurrence (path, line_no, pos, word), tokenized per partition.

    The compiled pattern is the per-partition set-up; callers may add their own
    set-up and tear-down (opening a dictionary, a connection, a log).
    """
    user_setup = setup or (lambda: None)
    user_teardown = teardown or (lambda resource: None)

    def open_partition():
        return re.compile(regex), user_setup()

    def close_partition(resource):
        user_teardown(resource[1])

    def tokenize(batch: pd.DataFrame, resource) -> pd.DataFrame:
        pattern = resource[0]
        rows = [
            (path, line_no, i + 1, piece)
            for path, line_no, line in zip(batch["path"], batch["line_no"], batch["line"])
            for i, piece in enumerate(java_style_pieces(line, pattern))
        ]
        return pd.DataFrame(rows, columns=["path", "line_no", "pos", "word"])

    return map_partitions(
        lines.select("path", "line_no", "line"), tokenize, "path string, line_no bigint, pos int, word string",
        open_partition, close_partition,
    )


def rising_words(counts: DataFrame, top: int) -> DataFrame:
    """The ``top`` words of each hour by the rise of their count over the hour before, from (word, hour_start, cnt).

    Each count meets the next hour's in one aggregation; an hour without the word, or without any lines, counts as 0.
    """
    hour, zero = F.expr("INTERVAL 1 HOUR"), F.lit(0).cast("bigint")
    before = counts.select("word", (F.col("hour_start") + hour).alias("hour_start"), zero.alias("cnt"), F.col("cnt").alias("previous"))
    both = counts.withColumn("previous", zero).unionByName(before).groupBy("word", "hour_start").agg(
        F.sum("cnt").alias("cnt"), F.sum("previous").alias("previous"))
    order = Window.partitionBy("hour_start").orderBy(F.desc("rise"), F.desc("cnt"), "word")
    ranked = both.withColumn("rise", F.col("cnt") - F.col("previous")).where("rise > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("hour_start", "rank", "word", "cnt", "previous", "rise")
