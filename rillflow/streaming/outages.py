"""Outages: keys whose events fail several times in a row, as alerts that are updated until an event succeeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.sequence import prefix_max_before, running_totals
from rillflow.streaming.carried import FeedStateStep
from rillflow.streaming.versions import BatchVersions

# What is known of a run of failures that an earlier batch left open.
OPEN_RUN = "struct<first_pos: bigint, raised_pos: bigint, began_ms: bigint, failed: bigint>"


def failure_runs(calls: DataFrame, limit: int) -> DataFrame:
    """The longest runs of adjacent failed calls of each ``sid`` in ``feed_pos`` order, whatever their length.

    ``calls`` has ``sid``, ``feed_pos`` (once a station), ``call_time``, ``ok``, and ``run``: null, or the open run
    that the row stands for. A run is known by the station's failures before it. Rows are counted within ranges of
    the feed, so that a busy station is spread over many tasks.
    """
    ok, run = F.col("ok"), F.col("run")
    failures = F.when(ok, F.lit(0)).otherwise(F.coalesce(run["failed"], F.lit(1)))
    counted = running_totals(calls, ["sid"], "feed_pos", sums={"so_far": failures})
    settled = prefix_max_before(counted.withColumn("at_success", F.when(ok, F.col("so_far"))), "feed_pos", "at_success",
                                "before_run", keys=["sid"])
    number = F.col("so_far") - F.coalesce("before_run", F.lit(0))
    ends = ok & (number > 0)
    return settled.withColumn("before_run", F.coalesce("before_run", F.lit(0))).groupBy("sid", "before_run").agg(
        F.min(F.when(~ok, F.coalesce(run["first_pos"], F.col("feed_pos")))).alias("first_pos"),
        F.min(F.when(~ok & (number >= limit), F.coalesce(run["raised_pos"], F.col("feed_pos")))).alias("raised_pos"),
        F.min_by(F.coalesce(run["began_ms"], F.col("call_time")), F.when(~ok, F.col("feed_pos"))).alias("began_ms"),
        F.sum(failures).alias("failed"), F.max(F.when(~ok, F.col("feed_pos"))).alias("last_pos"),
        F.bool_or(ends).alias("ended"), F.max(F.when(ends, F.col("call_time"))).alias("ended_ms"),
        F.bool_or(run.isNull()).alias("changed"),
    ).where("failed > 0")


class OutageStep(FeedStateStep):
    """Outages of at least ``limit`` failed calls; state = each station's open run.

    An outage is written by the batch that holds the call which reaches the limit, and again by each batch that adds to
    it or ends it. Calls at or before the position that earlier batches reached are not counted but set aside in
    :meth:`late_calls`. Those are calls that came out of order, and replays of calls already counted.
    """

    def __init__(self, path: str, limit: int = 8):
        super().__init__(path, "feed_pos")
        self.limit = limit
        self.late = BatchVersions(f"{self.path}/late")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        reached, first = self.move_on(batch, batch_id)
        if reached is not None and first is not None and first <= reached:
            self.late.write(batch.where(F.col("feed_pos") <= reached), batch_id)
            batch = batch.where(F.col("feed_pos") > reached)
        self.advance(batch, batch_id)

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["feed_pos"]).select("sid", "feed_pos", "call_time", "ok", F.lit(None).cast(OPEN_RUN).alias("run"))
        earlier = self.state.before(batch.sparkSession, batch_id)
        if earlier is not None:
            rows = rows.unionByName(earlier)
        runs = failure_runs(rows, self.limit).persist()
        try:
            self.output.write(runs.where(F.col("changed") & (F.col("failed") >= self.limit)).select(
                "sid", "first_pos", "raised_pos", "failed", F.timestamp_millis("began_ms").alias("began_at"),
                F.timestamp_millis("ended_ms").alias("ended_at")), batch_id)
            self.state.write(runs.where(~F.col("ended")).select(
                "sid", F.col("last_pos").alias("feed_pos"), F.col("began_ms").alias("call_time"), F.lit(False).alias("ok"),
                F.struct("first_pos", "raised_pos", "began_ms", "failed").alias("run")), batch_id)
        finally:
            runs.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        """Each outage as its newest alert has it; ``ended_at`` is null while it lasts."""
        alerts = self.output.read_all(spark)
        key = ["sid", "first_pos"]
        newest = F.max_by(F.struct(*[c for c in alerts.columns if c not in (*key, "batch_id")]), "batch_id")
        return alerts.groupBy(*key).agg(newest.alias("alert")).select(*key, "alert.*")

    def late_calls(self, spark: SparkSession) -> DataFrame | None:
        """The calls set aside, with the batch that brought them; None if there are none."""
        return self.late.read_all(spark) if self.late.done(spark) else None
