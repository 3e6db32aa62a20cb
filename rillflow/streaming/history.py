"""A table of hourly sensor temperatures that stays right however late readings come, and from whichever input.

All readings are kept by hour. A batch adds its own, then only the hours it touches are computed anew from them, so the
work follows the batch and not the table. Every write replaces what an earlier attempt at the same batch wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sinks.files import write_partitioned
from rillflow.streaming.runner import run_until_idle

READINGS = "id string, ts bigint, temperature double, input string, batch bigint, hour bigint"
HISTORY = "id string, readings bigint, min_temp double, max_temp double, avg_temp double, last_temp double, hour bigint"


class HourlyHistory:
    """The history below ``path``. Its inputs may have any names; run them one after another."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def add(self, name: str, batch: DataFrame, batch_id: int) -> None:
        """Take the readings (id, ts in epoch seconds, temperature) of one micro-batch of the input ``name``."""
        spark = batch.sparkSession
        hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))
        rows = batch.where(F.col("temperature").isNotNull()).select("id", "ts", "temperature").distinct().select(
            "*", F.lit(name).alias("input"), F.lit(batch_id).cast("long").alias("batch"), hour.alias("hour"))
        write_partitioned(rows, f"{self.path}/readings", ["input", "batch", "hour"], replace_partitions=True)
        every = spark.read.schema(READINGS).parquet(f"{self.path}/readings")
        touched = every.where((F.col("input") == name) & (F.col("batch") == batch_id)).select("hour").distinct()
        once = every.join(touched, "hour").select("hour", "id", "ts", "temperature").distinct()
        hours = once.groupBy("id", "hour").agg(
            F.count("*").alias("readings"), F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
            F.avg("temperature").alias("avg_temp"), F.max(F.struct("ts", "temperature")).alias("last"))
        write_partitioned(hours.withColumn("last_temp", F.col("last.temperature")).drop("last"), f"{self.path}/history",
                          ["hour"], replace_partitions=True)

    def add_messages(self, batch: DataFrame, batch_id: int) -> None:
        """As :meth:`add` for parsed topic records; those that are no readings go to the quarantine with their raw value."""
        bad = batch.where(~F.col("ok")).select("partition", "offset", F.col("value").alias("raw_value"))
        bad.write.mode("overwrite").parquet(f"{self.path}/quarantine/batch={batch_id}")
        self.add("messages", batch.where("ok"), batch_id)

    def run(self, readings: DataFrame, messages: DataFrame) -> None:
        """Take what is new in both streams."""
        run_until_idle(readings.writeStream.foreachBatch(lambda b, k: self.add("readings", b, k)), f"{self.path}/checkpoint/readings")
        run_until_idle(messages.writeStream.foreachBatch(self.add_messages), f"{self.path}/checkpoint/messages")

    def current(self, spark: SparkSession) -> DataFrame:
        """One row for each sensor and hour with a reading."""
        rows = spark.read.schema(HISTORY).parquet(f"{self.path}/history")
        return rows.select("id", F.timestamp_seconds("hour").alias("hour_start"), "readings", "min_temp", "max_temp", "avg_temp", "last_temp")
