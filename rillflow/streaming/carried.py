"""Feed-order state on streams as ``foreachBatch`` steps over the skew-safe batch operators.

Spark's per-key state functions receive a key's whole micro-batch in one task.
For large micro-batches with hot keys these steps instead run the batch
operators of :mod:`rillflow.operators.sequence` (split by key *and* feed range)
on each micro-batch, with each key's state carried from the previous batch as
one extra row placed before the batch's rows:

* running count: the count so far, as a row of weight ``count``;
* jump alerts: the last non-null reading;
* count windows: the pending rows of the incomplete group, plus the number of
  groups already emitted.

Outputs are written per batch id (:class:`BatchVersions`) and state in two
alternating versions (:class:`LatestVersion`), so a replayed batch rewrites the
same files, a restart resumes from the last completed batch, and the state does
not grow with the number of batches.  Feed positions must not go back from one
micro-batch to the next; a batch that does so fails instead of being miscounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import trunc_div
from rillflow.operators.sequence import previous_value, running_totals
from rillflow.streaming.runner import run_until_idle
from rillflow.streaming.versions import BatchVersions, LatestVersion

# Carried rows sort before batch rows that share their feed position (a replay of the
# last row of the previous batch).
def carried_first() -> list:
    return [(~F.col("_carried")).cast("int")]


class FeedStateStep:
    """Common plumbing: output by batch, state of the last batch and the feed position reached, under ``path``."""

    def __init__(self, path: str, order_col: str):
        self.path, self.order_col = path.rstrip("/"), order_col
        self.output = BatchVersions(f"{self.path}/output")
        self.state = LatestVersion(f"{self.path}/state")
        self.reached = LatestVersion(f"{self.path}/reached")

    def result(self, spark: SparkSession) -> DataFrame:
        """Everything emitted by completed batches."""
        return self.output.read_all(spark).drop("batch_id")

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        run_until_idle(stream.writeStream.foreachBatch(self.process), checkpoint)
        return self.result(stream.sparkSession)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` step; fails if ``batch`` holds a position before those of earlier batches."""
        reached, first = self.move_on(batch, batch_id)
        if reached is not None and first is not None and first < reached:
            raise ValueError(f"batch {batch_id} goes back to {self.order_col} {first}, after {reached} was processed")
        self.advance(batch, batch_id)

    def move_on(self, batch: DataFrame, batch_id: int) -> tuple[int | None, int | None]:
        """The greatest position before ``batch`` and the smallest in it; remembers the greatest up to its end."""
        spark = batch.sparkSession
        earlier = self.reached.before(spark, batch_id)
        reached = None if earlier is None else earlier.first()["reached"]
        first, last = batch.agg(F.min(self.order_col), F.max(self.order_col)).first()
        now = max((p for p in (reached, last) if p is not None), default=None)
        self.reached.write(spark.createDataFrame([(now,)], "reached bigint"), batch_id)
        return reached, first

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        """Write the output and the new state of one batch."""
        raise NotImplementedError


class RunningCountStep(FeedStateStep):
    """For every row, its key's count so far; state = (key, count, last feed position)."""

    def __init__(self, path: str, key: str, order_col: str = "seq", out_col: str = "running_count"):
        super().__init__(path, order_col)
        self.key, self.out_col = key, out_col

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(self.key, self.order_col, F.lit(1).cast("bigint").alias("_w"), F.lit(False).alias("_carried"))
        prev = self.state.before(spark, batch_id)
        if prev is not None:
            rows = rows.unionByName(prev.select(
                self.key, F.col("_last").alias(self.order_col), F.col("_count").alias("_w"), F.lit(True).alias("_carried")
            ))
        rows = rows.persist()
        try:
            counted = running_totals(rows, [self.key], self.order_col, sums={self.out_col: F.col("_w")},
                                     tiebreak=carried_first())
            self.output.write(counted.where(~F.col("_carried")).select(self.key, self.order_col, self.out_col), batch_id)
            state = rows.groupBy(self.key).agg(F.sum("_w").alias("_count"), F.max(self.order_col).alias("_last"))
            self.state.write(state, batch_id)
        finally:
            rows.unpersist()


class JumpAlertStep(FeedStateStep):
    """Alerts on consecutive non-null readings differing by ``threshold`` or more; state = last reading."""

    def __init__(self, path: str, key: str = "id", value_col: str = "temperature", order_col: str = "seq",
                 threshold: float = 10.0):
        super().__init__(path, order_col)
        self.key, self.value_col, self.threshold = key, value_col, threshold

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(self.value_col).isNotNull()).select(
            self.key, self.order_col, self.value_col, F.lit(False).alias("_carried")
        )
        prev = self.state.before(spark, batch_id)
        if prev is not None:
            rows = rows.unionByName(prev.select(
                self.key, F.col("_last").alias(self.order_col), F.col("_value").alias(self.value_col),
                F.lit(True).alias("_carried"),
            ))
        rows = rows.persist()
        try:
            with_prev = previous_value(rows, [self.key], self.order_col, self.value_col, "previous_value",
                                       tiebreak=carried_first())
            alerts = with_prev.where(
                ~F.col("_carried") & (F.abs(F.col(self.value_col) - F.col("previous_value")) >= F.lit(self.threshold))
            ).select(self.key, self.order_col, "previous_value", F.col(self.value_col).alias("current_value"))
            self.output.write(alerts, batch_id)
            last = F.max_by(F.struct(F.col(self.value_col).alias("v"), F.col(self.order_col).alias("o")),
                            F.struct(F.col(self.order_col), ~F.col("_carried")))
            state = rows.groupBy(self.key).agg(last.alias("_s")).select(
                self.key, F.col("_s.v").alias("_value"), F.col("_s.o").alias("_last")
            )
            self.state.write(state, batch_id)
        finally:
            rows.unpersist()


class CountWindowStep(FeedStateStep):
    """Truncated mean of every ``size`` consecutive non-null values per key; state = pending rows and group count."""

    def __init__(self, path: str, key: str = "key", value_col: str = "value", order_col: str = "seq", size: int = 2):
        super().__init__(path, order_col)
        self.key, self.value_col, self.size = key, value_col, size
        self.groups = LatestVersion(f"{self.path}/groups")

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        k, v, o = self.key, self.value_col, self.order_col
        rows = batch.where(F.col(v).isNotNull()).select(k, o, v)
        pending = self.state.before(spark, batch_id)
        if pending is not None:
            rows = rows.unionByName(pending.select(k, o, v))
        done = self.groups.before(spark, batch_id)
        numbered = running_totals(rows, [k], o, position_col="_pos")
        if done is not None:
            numbered = numbered.join(done, k, "left")
        else:
            numbered = numbered.withColumn("_emitted", F.lit(0).cast("bigint"))
        numbered = numbered.withColumn("_emitted", F.coalesce("_emitted", F.lit(0).cast("bigint"))).withColumn(
            "group_no", F.col("_emitted") + trunc_div(F.col("_pos") - 1, self.size) + 1
        ).persist()
        try:
            sizes = numbered.groupBy(k, "group_no").agg(
                F.count(F.lit(1)).alias("_n"), F.sum(v).alias("_sum"), F.max(o).alias("last_seq"),
                F.first("_emitted").alias("_emitted"),
            )
            complete = sizes.where(F.col("_n") == self.size)
            self.output.write(
                complete.select(k, "group_no", "last_seq", trunc_div(F.col("_sum"), self.size).alias("avg_value")),
                batch_id,
            )
            partial = sizes.where(F.col("_n") < self.size).select(k, "group_no")
            self.state.write(numbered.join(partial, [k, "group_no"]).select(k, o, v), batch_id)
            emitted = sizes.groupBy(k).agg(
                F.greatest(F.max("_emitted"), F.max(F.when(F.col("_n") == self.size, F.col("group_no")))).alias("_emitted")
            )
            if done is not None:
                emitted = emitted.unionByName(done).groupBy(k).agg(F.max("_emitted").alias("_emitted"))
            self.groups.write(emitted, batch_id)
        finally:
            numbered.unpersist()
