"""Keyed-value jobs: arithmetic, first and smallest rows, partition sorts, count windows and routing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import java_rem, trunc_div
from rillflow.functions import parity_partition as parity_index
from rillflow.operators import ranking as R
from rillflow.operators import stateful as S
from rillflow.operators.enrich import async_enrich
from rillflow.session import job_folder
from rillflow.streaming.carried import CountWindowStep
from rillflow.streaming.runner import append_to_folder, run_until_idle
from rillflow.streaming.windowed import run_window_partials, windowed
from rillflow.tables import load, load_stream


def _values(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "keyed_value")


def increment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every value plus one."""
    return _values(spark, folder).select("seq", (F.col("value") + 1).alias("value_plus_one"))


INCREMENT_SQL = "SELECT seq, value + 1 AS value_plus_one FROM keyed_value"


def scalar_math(spark: SparkSession, folder: str) -> DataFrame:
    """Per value: plus one, signed remainder, key parity, truncating and floating halves, abs, max with 0."""
    v = F.col("value")
    return _values(spark, folder).select(
        "seq", (v + 1).alias("plus_one"), java_rem(v, 2).alias("rem2"), parity_index("key").alias("part"),
        trunc_div(v, 3).alias("div3"), (v / F.lit(2.0)).alias("half"), F.abs(v).alias("abs_value"),
        F.when(v.isNotNull(), F.greatest(v, F.lit(0).cast("bigint"))).alias("at_least_zero"),
    )


KEYED_MATH_SQL = """
SELECT seq, value + 1 AS plus_one, value % 2 AS rem2, CAST(((key % 2) + 2) % 2 AS INTEGER) AS part,
       CAST(trunc(value / 3) AS BIGINT) AS div3, value / 2.0 AS half, abs(value) AS abs_value,
       CASE WHEN value IS NULL THEN NULL ELSE greatest(value, 0) END AS at_least_zero
FROM keyed_value
"""


def first_rows(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` keyed values in feed order."""
    return R.first_rows(_values(spark, folder).select("seq", "key", "value"), "seq", n)


FIRST_ROWS_SQL = "SELECT seq, key, value FROM keyed_value ORDER BY seq LIMIT 3"


def group_first_rows(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The first ``n`` rows of every key in feed order, ranked."""
    ranked = R.group_first_rows(_values(spark, folder), "key", [F.col("seq")], n)
    return ranked.select("key", "rank", "seq", "value")


GROUP_FIRST_ROWS_SQL = """
SELECT key, rank, seq, value FROM (
  SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY seq) AS INTEGER) AS rank, seq, value FROM keyed_value)
WHERE rank <= 2
"""


def group_smallest_rows(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` rows with the smallest values of every key (nulls last, ties by feed order)."""
    ranked = R.group_first_rows(_values(spark, folder), "key", [F.col("value").asc_nulls_last(), F.col("seq")], n)
    return ranked.select("key", "rank", "seq", "value")


GROUP_SMALLEST_ROWS_SQL = """
SELECT key, rank, seq, value FROM (
  SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY value ASC NULLS LAST, seq) AS INTEGER) AS rank, seq, value
  FROM keyed_value)
WHERE rank <= 2
"""


def sort_within_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each partition sorted locally by key ascending, value descending (nulls last), then seq."""
    df = _values(spark, folder).select("seq", "key", "value")
    return R.sort_within_partitions(df, [F.col("key").asc(), F.col("value").desc_nulls_last(), F.col("seq").asc()])


def global_top_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by key ascending, value descending (nulls last), then seq."""
    df = _values(spark, folder).select("seq", "key", "value")
    top = R.global_top_rows(df, [F.col("key").asc(), F.col("value").desc_nulls_last(), F.col("seq").asc()], n)
    return top.select("rank", "seq", "key", "value")


GLOBAL_TOP_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY key, value DESC NULLS LAST, seq) AS INTEGER) AS rank, seq, key, value
FROM keyed_value ORDER BY key, value DESC NULLS LAST, seq LIMIT 5
"""


def count_window_avg(spark: SparkSession, folder: str, size: int = 2) -> DataFrame:
    """Per key, the truncated mean of every ``size`` consecutive non-null values, as a stream."""
    job = job_folder(spark, "count_window_avg")
    step = CountWindowStep(f"{job}/state", size=size)
    out = step.run(load_stream(spark, folder, "keyed_value"), f"{job}/checkpoint")
    return out.select("key", "group_no", "last_seq", "avg_value")


def count_window_avg_batch(spark: SparkSession, folder: str, size: int = 2) -> DataFrame:
    """Batch twin over the whole table."""
    return S.count_window_means(_values(spark, folder), "key", "value", "seq", size)


COUNT_WINDOW_AVG_SQL = """
WITH n AS (SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS pos
           FROM keyed_value WHERE value IS NOT NULL),
g AS (SELECT key, (pos - 1) // 2 + 1 AS group_no, max(seq) AS last_seq, sum(value) AS s, count(*) AS c
      FROM n GROUP BY key, (pos - 1) // 2 + 1)
SELECT key, group_no, last_seq, CAST(trunc(s / 2) AS BIGINT) AS avg_value FROM g WHERE c = 2
"""


def parity_tags(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``tags``: ['even'] or ['odd'] by the value's parity, [] for a null value."""
    v = F.col(value_col)
    return df.withColumn(
        "tags",
        F.when(v.isNull(), F.array().cast("array<string>"))
        .when(F.pmod(v, F.lit(2)) == 0, F.array(F.lit("even")))
        .otherwise(F.array(F.lit("odd"))),
    )


def parity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per keyed value and tag (seq, value, tag); null values have no tag."""
    tagged = parity_tags(_values(spark, folder))
    return tagged.select("seq", "value", F.explode("tags").alias("tag"))


def parity_split_select(spark: SparkSession, folder: str) -> DataFrame:
    """Route rows into per-tag sub-streams written to one folder per tag in a single pass; read back."""
    out = job_folder(spark, "parity_split_select") + "/by_tag"
    parity_rows(spark, folder).write.partitionBy("tag").parquet(out)
    return select_tag(spark, out, "even").unionByName(select_tag(spark, out, "odd"))


def select_tag(spark: SparkSession, out: str, tag: str) -> DataFrame:
    """One tag's sub-stream from the routed folder (reads only that tag's folder); empty if no row has the tag."""
    return spark.read.schema("seq bigint, value bigint, tag string").parquet(out).where(F.col("tag") == tag)


def parity_partition_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The parity repartition on a stream: each micro-batch is placed by the user function."""
    job = job_folder(spark, "parity_partition_stream")
    moved = parity_partition_rows(load_stream(spark, folder, "keyed_value").select("seq", "key"))
    placed = moved.select("seq", "key", F.spark_partition_id().alias("partition_id"))
    run_until_idle(append_to_folder(placed, f"{job}/rows"), f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/rows")


PARITY_SPLIT_SQL = """
SELECT seq, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS tag FROM keyed_value WHERE value IS NOT NULL
"""


def parity_partition_rows(df: DataFrame, key: str = "key") -> DataFrame:
    """Repartition into two partitions by a user function: even keys to 0, odd keys to 1."""
    return df.repartitionById(2, parity_index(key))


def parity_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed value with the index of the partition that holds it after the parity repartition."""
    moved = parity_partition_rows(_values(spark, folder).select("seq", "key"))
    return moved.select("seq", "key", F.spark_partition_id().alias("partition_id"))


PARITY_PARTITION_SQL = "SELECT seq, key, CAST(((key % 2) + 2) % 2 AS INTEGER) AS partition_id FROM keyed_value"


# Processing-time windows: each micro-batch adds its own sums, so input files may come in any order.

def keyed_sums(df: DataFrame, keyed: bool) -> DataFrame:
    """Sum of non-null values per (key and) 5-second tumbling window of arrival time."""
    return windowed(df, "arrival_ts", 5000, None, ["key"] if keyed else [], [F.sum("value").alias("total")])


def keyed_counts(df: DataFrame, keyed: bool) -> DataFrame:
    """Rows per (key and) 5-second tumbling window of arrival time."""
    return windowed(df, "arrival_ts", 5000, None, ["key"] if keyed else [], [F.count(F.lit(1)).alias("cnt")])


def run_tumble_stream(spark: SparkSession, folder: str, job: str, keyed: bool, measure: str) -> DataFrame:
    """Run (or resume) one of the processing-time window streams over ``folder``; return its current table."""
    aggregate = keyed_sums if measure == "sum" else keyed_counts
    return run_window_partials(load_stream(spark, folder, "keyed_value"), lambda df: aggregate(df, keyed),
                               ["key"] if keyed else [], job)


def tumble_sum_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, sum of values over 5-second processing-time tumbling windows (stream)."""
    return run_tumble_stream(spark, folder, job_folder(spark, "tumble_sum_keyed"), True, "sum").select(
        "key", "window_start", "window_end", "total"
    )


def tumble_sum_all(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all values over 5-second processing-time tumbling windows (stream)."""
    return run_tumble_stream(spark, folder, job_folder(spark, "tumble_sum_all"), False, "sum").select(
        "window_start", "window_end", "total"
    )


def tumble_count_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, rows and window bounds over 5-second processing-time tumbling windows (stream)."""
    return run_tumble_stream(spark, folder, job_folder(spark, "tumble_count_keyed"), True, "count").select(
        "key", "window_start", "window_end", "cnt"
    )


def tumble_count_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per 5-second processing-time tumbling window over the whole stream."""
    return run_tumble_stream(spark, folder, job_folder(spark, "tumble_count_all"), False, "count").select(
        "window_start", "window_end", "cnt"
    )


_ARRIVAL_WINDOW = "epoch_us(arrival_ts) // 5000000"

TUMBLE_SUM_KEYED_SQL = f"""
SELECT key, make_timestamp({_ARRIVAL_WINDOW} * 5000000) AS window_start,
       make_timestamp({_ARRIVAL_WINDOW} * 5000000 + 5000000) AS window_end, CAST(sum(value) AS BIGINT) AS total
FROM keyed_value GROUP BY key, {_ARRIVAL_WINDOW}
"""

TUMBLE_SUM_ALL_SQL = f"""
SELECT make_timestamp({_ARRIVAL_WINDOW} * 5000000) AS window_start,
       make_timestamp({_ARRIVAL_WINDOW} * 5000000 + 5000000) AS window_end, CAST(sum(value) AS BIGINT) AS total
FROM keyed_value GROUP BY {_ARRIVAL_WINDOW}
"""

TUMBLE_COUNT_KEYED_SQL = f"""
SELECT key, make_timestamp({_ARRIVAL_WINDOW} * 5000000) AS window_start,
       make_timestamp({_ARRIVAL_WINDOW} * 5000000 + 5000000) AS window_end, count(*) AS cnt
FROM keyed_value GROUP BY key, {_ARRIVAL_WINDOW}
"""

TUMBLE_COUNT_ALL_SQL = f"""
SELECT make_timestamp({_ARRIVAL_WINDOW} * 5000000) AS window_start,
       make_timestamp({_ARRIVAL_WINDOW} * 5000000 + 5000000) AS window_end, count(*) AS cnt
FROM keyed_value GROUP BY {_ARRIVAL_WINDOW}
"""


def async_lookup(spark: SparkSession, folder: str, call: Callable[[dict], dict], out_schema: str, capacity: int = 20,
                 threads: int = 4, timeout_s: float = 60.0) -> DataFrame:
    """Every keyed value through ``call``, which asks a service; at most ``capacity`` calls in flight per task."""
    rows = _values(spark, folder).select("seq", "key", "value")
    return async_enrich(rows, call, out_schema, capacity=capacity, threads=threads, timeout_s=timeout_s)
