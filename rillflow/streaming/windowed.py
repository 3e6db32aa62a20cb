"""Windowed aggregations that run the same way on a batch table and on a stream.

On a stream the window is grouped as Spark's ``window`` struct of a watermarked
time column, so state for windows behind the watermark is dropped.  Two ways
to deliver results:

* :func:`run_window_partials` writes each micro-batch's own sums and counts and
  adds them up on reading, so that rows may come in any order and no state is kept;
* :func:`run_windowed_append` emits each window once, after it closes, to a
  folder with Spark's exactly-once file sink, and when a bounded input ends,
  :func:`flush_open_windows` adds the windows the watermark had not closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.streaming.runner import append_to_folder, final_watermark, run_until_idle
from rillflow.streaming.versions import BatchVersions


def _duration(ms: int) -> str:
    return f"{ms // 1000} seconds" if ms % 1000 == 0 else f"{ms} milliseconds"


def windowed(
    df: DataFrame, time_col: str, size_ms: int, slide_ms: int | None, keys: list[str], aggs: list[Column]
) -> DataFrame:
    """Group by ``keys`` and epoch-aligned half-open windows of ``time_col``; columns keys, bounds, aggs."""
    if slide_ms and slide_ms != size_ms:
        w = F.window(time_col, _duration(size_ms), _duration(slide_ms))
    else:
        w = F.window(time_col, _duration(size_ms))
    grouped = df.groupBy(*keys, w.alias("window")).agg(*aggs)
    names = [a for a in grouped.columns if a not in (*keys, "window")]
    return grouped.select(
        *keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *names
    )


def partials_writer(path: str, aggregate: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``aggregate`` of each batch; a replayed batch replaces its own rows."""
    versions = BatchVersions(path)
    return lambda batch, batch_id: versions.write(aggregate(batch), batch_id)


def read_partials(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Windows with the sums of what all batches have written for them; ``keys`` come before the bounds."""
    log = BatchVersions(path).read_all(spark).drop("batch_id")
    by = [*keys, "window_start", "window_end"]
    return log.groupBy(*by).agg(*[F.sum(c).alias(c) for c in log.columns if c not in by])


def run_window_partials(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], keys: list[str], job: str) -> DataFrame:
    """Run (or resume) ``aggregate``, made of sums and counts, over ``stream``; return the windows so far."""
    run_until_idle(stream.writeStream.foreachBatch(partials_writer(f"{job}/table", aggregate)), f"{job}/checkpoint")
    return read_partials(stream.sparkSession, f"{job}/table", keys)


def run_windowed_append(agg_stream: DataFrame, job: str):
    """Run (or resume) a windowed stream in append mode: each closed window is written once.

    A row for a window that is already written can't be counted any more.  It fails the run and, since Spark has
    passed it by then, every later run of the job: only a new job over the whole input counts it.
    Returns the event-time watermark after the run (a timestamp string, or None).
    """
    spark, missed = agg_stream.sparkSession, BatchVersions(f"{job}/late")
    known = missed.latest_before(spark, 1)
    if known is not None:
        raise ValueError(f"{known.first()[0]} counts arrived for windows that were already written; start a new job")
    query = run_until_idle(append_to_folder(agg_stream, f"{job}/windows"), f"{job}/checkpoint")
    late = sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
    if late:
        missed.write(spark.createDataFrame([(late,)], "late bigint"), 0)
        raise ValueError(f"{late} counts arrived for windows that were already written; start a new job")
    return final_watermark(query)


def flush_open_windows(
    spark: SparkSession, job: str, batch_result: Callable[[Column | None], DataFrame], keys: list[str],
    watermark: str | None = None, size_ms: int | None = None,
) -> None:
    """At the end of a bounded input, write the windows the stream has not emitted yet.

    ``batch_result(row_filter)`` builds the same aggregation over the input rows
    passing ``row_filter``.  Windows still open end after the final watermark, so
    they only hold rows newer than ``watermark - size``; with both given, only
    that tail of the input is aggregated.  Windows already written by the stream
    are final; the rest are exactly the open windows.
    """
    since = None
    if watermark is not None and size_ms is not None:
        since = F.to_timestamp(F.lit(watermark)) - F.expr(f"INTERVAL {size_ms} MILLISECONDS")
    tail = batch_result(since)
    emitted = spark.read.parquet(f"{job}/windows")
    if since is not None:
        emitted = emitted.where(F.col("window_end") > since)
    missing = tail.join(emitted.select(*keys, "window_start"), [*keys, "window_start"], "left_anti")
    missing.write.mode("overwrite").parquet(f"{job}/flushed")


def windowed_output(spark: SparkSession, job: str, flushed: bool = True) -> DataFrame:
    """Everything the append-mode job wrote, plus the flushed windows if any."""
    out = spark.read.parquet(f"{job}/windows")
    if flushed:
        out = out.unionByName(spark.read.parquet(f"{job}/flushed"))
    return out
