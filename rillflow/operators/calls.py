"""Call-log operators: cleaning, success statistics per station and window, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions import java_trim, millis_to_time
from rillflow.operators.windows import window_open, with_feed_watermark, with_windows

CALL_TYPES = ["success", "busy", "barring", "fail"]  # the valid call outcomes
SUCCESS = "success"


def normalize_calls(calls: DataFrame) -> DataFrame:
    """Trim ``sid`` and ``call_type`` (characters up to U+0020) and add ``event_time`` from epoch ms."""
    return calls.withColumn("sid", java_trim("sid")).withColumn("call_type", java_trim("call_type")).withColumn(
        "event_time", millis_to_time("call_time")
    )


def is_success():
    return F.col("call_type") == F.lit(SUCCESS)


def _success_aggregate(pairs: DataFrame) -> DataFrame:
    # call_type is constant ('success') inside every group, so grouping on it equals
    # taking its greatest value while keeping the hash-based partial aggregation.
    return pairs.groupBy("sid", "window_start", "window_end", "call_type").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration")
    ).select("sid", "call_type", "calls", "total_duration", "window_start", "window_end")


def success_window_stats(calls: DataFrame, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Per trimmed station and window: greatest call type, successful calls and their total duration."""
    ok = normalize_calls(calls).where(is_success()).select("sid", "call_type", "duration", "event_time")
    return _success_aggregate(with_windows(ok, "event_time", size_ms, slide_ms))


def late_success_window_stats(
    calls: DataFrame, size_ms: int, slide_ms: int | None = None, delay_ms: int = 2000, order_col: str = "feed_pos"
) -> DataFrame:
    """As :func:`success_window_stats`, dropping (row, window) pairs whose window had closed in feed order.

    Every call, failed or not, raises the watermark for later rows, so the
    watermark is computed before the success filter.
    """
    base = normalize_calls(calls).select(order_col, "sid", "call_type", "duration", "call_time", "event_time")
    marked = with_feed_watermark(base, order_col, "call_time", delay_ms)
    pairs = with_windows(marked.where(is_success()), "event_time", size_ms, slide_ms).where(window_open())
    return _success_aggregate(pairs)


def call_window_counts(calls: DataFrame, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Per trimmed station and window: every call counted, with window start, end and row time."""
    rows = calls.select(java_trim("sid").alias("sid"), millis_to_time("call_time").alias("event_time"))
    return (
        with_windows(rows, "event_time", size_ms, slide_ms)
        .groupBy("sid", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("calls"))
        .select(
            "sid", "window_start", "window_end",
            (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("row_time"), "calls",
        )
    )


def success_totals(calls: DataFrame) -> DataFrame:
    """Per trimmed station: greatest call type and total duration of successful calls."""
    ok = normalize_calls(calls).where(is_success())
    return ok.groupBy("sid", "call_type").agg(F.sum("duration").alias("total_duration")).select(
        "sid", "call_type", "total_duration"
    )


def success_counts(calls: DataFrame) -> DataFrame:
    """Per trimmed station: number of successful calls and their total duration."""
    ok = normalize_calls(calls).where(is_success())
    return ok.groupBy("sid").agg(F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration"))


def success_closing_windows(path: str, size_ms: int, slide_ms: int | None, delay_ms: int):
    """The streaming form of :func:`late_success_window_stats` as a ``foreachBatch`` step.

    Every call advances event time; only successful ones are aggregated.
    """
    from rillflow.streaming.closing import ClosingWindows

    def prepare(batch: DataFrame) -> DataFrame:
        return normalize_calls(batch).select(
            "feed_pos", F.col("call_time").alias("time_ms"), is_success().alias("use"), "sid", "call_type", "duration"
        )

    return ClosingWindows(
        path, ["sid", "call_type"], size_ms, slide_ms, delay_ms, prepare,
        partial=[F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration")],
        merge=[F.sum("calls").alias("calls"), F.sum("total_duration").alias("total_duration")],
        final=["sid", "call_type", "calls", "total_duration", "window_start", "window_end"],
        order_col="feed_pos",
    )


CLEAN_CALL_COLUMNS = ["feed_pos", "sid", "call_out", "call_in", "call_type", "call_time", "duration"]


def validate_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the call log into clean typed rows (one per feed position) and quarantined rows with a reason.

    A row is bad when its trimmed call type is not one of the valid outcomes or its
    duration is missing.  Replays (equal feed position) keep one row.
    """
    trimmed = calls.withColumn("sid", java_trim("sid")).withColumn("call_type", java_trim("call_type"))
    reason = (
        F.when(F.col("call_type").isNull(), F.lit("missing call_type"))
        .when(~F.col("call_type").isin(*CALL_TYPES), F.lit("unknown call_type"))
        .when(F.col("duration").isNull(), F.lit("missing duration"))
    )
    checked = trimmed.withColumn("reason", reason)
    clean = (
        checked.where(F.col("reason").isNull())
        .dropDuplicates(["feed_pos"])
        .select(
            "feed_pos", "sid", "call_out", "call_in", "call_type",
            millis_to_time("call_time").alias("call_time"), "duration",
        )
        .withColumn("call_date", F.to_date("call_time"))
    )
    quarantine = checked.where(F.col("reason").isNotNull())
    return clean, quarantine


def daily_report(calls: DataFrame) -> DataFrame:
    """Outcomes, talk time, callers and busiest UTC hour of the calls of each station and day.

    Replays count once.  Calls that ``validate_calls`` would reject are counted as ``rejected`` and nowhere else.
    """
    once = calls.dropDuplicates(["feed_pos"]).select(
        java_trim("sid").alias("sid"), java_trim("call_type").alias("call_type"), "call_out", "duration",
        millis_to_time("call_time").alias("at"))
    valid = F.coalesce(F.col("call_type").isin(*CALL_TYPES) & F.col("duration").isNotNull(), F.lit(False))
    outcome = lambda name: F.count_if(F.col("valid") & (F.col("call_type") == name))
    talk = F.when(F.col("valid") & (F.col("call_type") == "success"), F.col("duration"))
    by_hour = F.array(*[F.count_if(F.col("valid") & (F.hour("at") == hour)) for hour in range(24)])
    days = once.withColumn("valid", valid).groupBy("sid", F.to_date("at").alias("call_date")).agg(
        F.count_if("valid").alias("calls"), F.count_if(~F.col("valid")).alias("rejected"),
        outcome("success").alias("succeeded"), outcome("busy").alias("busy"), outcome("barring").alias("barring"),
        outcome("fail").alias("failed"), F.coalesce(F.sum(talk), F.lit(0)).alias("talk_seconds"),
        F.percentile(talk, 0.5).alias("median_talk"),
        F.count_distinct(F.when(F.col("valid"), F.col("call_out"))).alias("callers"), by_hour.alias("by_hour"))
    busiest = F.array_position("by_hour", F.array_max("by_hour")) - 1  # the first of equal hours
    return days.select(
        "sid", "call_date", "calls", "rejected", "succeeded", "busy", "barring", "failed",
        F.when(F.col("calls") > 0, F.col("succeeded") / F.col("calls")).alias("success_rate"), "talk_seconds",
        "median_talk", "callers", F.when(F.col("calls") > 0, busiest).cast("int").alias("busiest_hour"))


class StationTotalsMerge:
    """Merge each batch's per-station totals into a keyed target, remembering applied feed positions.

    Per batch ``k``: rows whose feed position was applied by an earlier batch are
    removed (an anti-join against the applied set, read only between the batch's own
    smallest and greatest position), replays inside the batch collapse, the new rows are aggregated per station and
    added to target version ``k - 1`` to give version ``k``.  A replayed batch
    reads the same earlier versions and rewrites the same files.
    """

    def __init__(self, path: str):
        from rillflow.streaming.versions import BatchVersions

        self.path = path.rstrip("/")
        self.applied = BatchVersions(f"{self.path}/applied")
        self.target = BatchVersions(f"{self.path}/target")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (
            batch.select("feed_pos", java_trim("sid").alias("sid"), java_trim("call_type").alias("call_type"),
                         "call_time", "duration")
            .dropDuplicates(["feed_pos"])
        ).persist()
        cached = [rows]
        try:
            earlier = self.applied.before(spark, batch_id)
            if earlier:
                low, high = rows.agg(F.min("feed_pos"), F.max("feed_pos")).first()
                applied = spark.read.parquet(self.applied.path).where(
                    F.col("batch_id").isin(earlier) & F.col("feed_pos").between(F.lit(low), F.lit(high))
                )
                rows = rows.join(applied.select("feed_pos"), "feed_pos", "left_anti")
                rows = rows.persist()
                cached.append(rows)
            ok = F.col("call_type") == F.lit(SUCCESS)
            delta = rows.groupBy("sid").agg(
                F.count(F.lit(1)).alias("calls"),
                F.count(F.when(ok, 1)).alias("successes"),
                F.coalesce(F.sum(F.when(ok, F.col("duration"))), F.lit(0)).alias("total_duration"),
                F.max("call_time").alias("last_call_ms"),
            )
            prior = self.target.latest_before(spark, batch_id)
            if prior is not None:
                delta = delta.unionByName(prior).groupBy("sid").agg(
                    F.sum("calls").alias("calls"), F.sum("successes").alias("successes"),
                    F.sum("total_duration").alias("total_duration"), F.max("last_call_ms").alias("last_call_ms"),
                )
            self.target.write(delta, batch_id)
            self.applied.write(rows.select("feed_pos"), batch_id)
        finally:
            for df in cached:
                df.unpersist()

    def history(self, spark) -> DataFrame:
        """Every completed version of the target: batch_id and the totals after that batch."""
        versions = self.target.read_all(spark)
        return versions.select(
            "batch_id", "sid", "calls", "successes", "total_duration",
            millis_to_time("last_call_ms").alias("last_call_time"),
        )

    def current(self, spark) -> DataFrame:
        """The target's latest version: sid, calls, successes, total_duration, last_call_time."""
        done = self.target.done(spark)
        if not done:
            raise FileNotFoundError(f"no merged batches under {self.path}")
        latest = spark.read.parquet(self.target.folder(done[-1]))
        return latest.select(
            "sid", "calls", "successes", "total_duration", millis_to_time("last_call_ms").alias("last_call_time")
        )


def late_success_drops(
    calls: DataFrame, size_ms: int, slide_ms: int | None = None, delay_ms: int = 2000, order_col: str = "feed_pos"
) -> DataFrame:
    """Per station and window: successful (row, window) pairs the feed-order bound drops as late."""
    base = normalize_calls(calls).select(order_col, "sid", "call_type", "call_time", "event_time")
    marked = with_feed_watermark(base, order_col, "call_time", delay_ms)
    pairs = with_windows(marked.where(is_success()), "event_time", size_ms, slide_ms).where(~window_open())
    return pairs.groupBy("sid", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("dropped"), F.max("watermark_ms").alias("max_watermark_ms")
    )
