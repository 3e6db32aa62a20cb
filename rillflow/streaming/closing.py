"""Event-time windows closed by a per-row feed watermark, emitted once each, restartable.

Spark's own watermark advances between micro-batches and is shared by all rows of
a batch.  Jobs whose lateness rule is per row (a row is late when its window end
minus 1 ms is at most the greatest event time of earlier rows minus a delay) run
through this ``foreachBatch`` step instead:

* inside a micro-batch the per-row watermark is the distributed prefix maximum
  of :func:`rillflow.operators.windows.with_feed_watermark`, raised by the
  maximum carried from earlier batches;
* (row, window) pairs are aggregated partially, merged with the open windows
  carried from the previous batch, and split into windows that can no longer
  change (closed, written once) and the rest (open, carried on);
* the carried maximum and the open windows are small tables written under the
  job folder per batch id, so a replayed batch rewrites the same files and a
  restart resumes from the last completed batch.

When a bounded input ends, :meth:`ClosingWindows.result` with ``flush=True``
adds the windows still open after the last batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.windows import window_open, with_feed_watermark, with_windows
from rillflow.streaming.versions import BatchVersions, LatestVersion


class ClosingWindows:
    """A windowed aggregation whose windows close by the per-row feed watermark.

    ``prepare`` maps a batch of input rows to rows with ``order_col``, ``time_ms``
    (epoch milliseconds, the rows that advance time) and a boolean ``use`` (rows
    that are aggregated).  ``partial`` aggregates (row, window) pairs; ``merge``
    combines partial rows with the same output names; ``final`` maps merged rows
    to the output columns.
    """

    def __init__(
        self,
        path: str,
        keys: list[str],
        size_ms: int,
        slide_ms: int | None,
        delay_ms: int,
        prepare: Callable[[DataFrame], DataFrame],
        partial: list[Column],
        merge: list[Column],
        final: list[Column],
        order_col: str = "seq",
    ):
        self.path = path.rstrip("/")
        self.keys = keys
        self.size_ms, self.slide_ms, self.delay_ms = size_ms, slide_ms, delay_ms
        self.prepare, self.partial, self.merge, self.final = prepare, partial, merge, final
        self.order_col = order_col

        self.windows = BatchVersions(f"{self.path}/windows")
        self.marks = LatestVersion(f"{self.path}/marks")

    def _previous(self, spark: SparkSession, batch_id: int):
        marks = self.marks.before(spark, batch_id)
        if marks is None:
            return None, None
        last, mark = batch_id - 1, marks.first()["max_ms"]
        carried = None
        if self.windows.exists(spark, last, "status=open"):
            carried = spark.read.parquet(f"{self.windows.folder(last)}/status=open")
        return mark, carried

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` step: aggregate, merge with open windows, split closed from open."""
        spark = batch.sparkSession
        prev_max, carried = self._previous(spark, batch_id)
        rows = self.prepare(batch).persist()
        try:
            batch_max = rows.agg(F.max("time_ms")).first()[0]
            marked = with_feed_watermark(rows, self.order_col, "time_ms", self.delay_ms)
            if prev_max is not None:
                marked = marked.withColumn(
                    "watermark_ms", F.greatest("watermark_ms", F.lit(prev_max - self.delay_ms))
                )
            timed = marked.where("use").withColumn("event_time", F.timestamp_millis("time_ms"))
            pairs = with_windows(timed, "event_time", self.size_ms, self.slide_ms).where(window_open())
            group = [*self.keys, "window_start", "window_end"]
            merged = pairs.groupBy(*group).agg(*self.partial)
            if carried is not None:
                merged = merged.unionByName(carried.select(*merged.columns)).groupBy(*group).agg(*self.merge)
            seen = [v for v in (prev_max, batch_max) if v is not None]
            new_max = max(seen) if seen else None
            if new_max is None:
                closed = F.lit(False)
            else:
                closed = F.unix_millis("window_end") - 1 <= F.lit(new_max - self.delay_ms)
            status = F.when(closed, F.lit("closed")).otherwise(F.lit("open"))
            self.windows.write(merged.withColumn("status", status), batch_id, ["status"])
            self.marks.write(spark.createDataFrame([(new_max,)], "max_ms bigint"), batch_id)
        finally:
            rows.unpersist()

    def result(self, spark: SparkSession, flush: bool = False) -> DataFrame:
        """Every closed window written so far; with ``flush`` also the windows still open at the end."""
        done = self.windows.done(spark)
        if not done:
            raise FileNotFoundError(f"no completed batches under {self.windows.path}")
        written = self.windows.read_all(spark)
        keep = F.col("status") == F.lit("closed")
        if flush:
            keep = keep | ((F.col("batch_id") == F.lit(done[-1])) & (F.col("status") == F.lit("open")))
        return written.where(keep).select(*self.final)
