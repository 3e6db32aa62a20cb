"""Clean ingestion of parsed topic records: quarantine, retry removal and exactly-once append.

Used as a ``foreachBatch`` step.  Per micro-batch ``k``:

* records that do not parse go to ``quarantine/batch_id=k`` with partition,
  offset and the raw value;
* parsed records equal in (id, ts, temperature) are retries of one reading; the
  one with the smallest (timestamp, partition, offset) goes to ``clean/batch_id=k``.

Every write replaces the batch's own folder, so a replayed batch changes nothing.
Retries that fell into different batches are removed by the same rule on reading, so
the result does not depend on how the records were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.streaming.versions import BatchVersions

KEY = ["id", "ts", "temperature"]


def first_of_retries(readings: DataFrame) -> DataFrame:
    """One row per reading: the record with the smallest (timestamp, partition, offset)."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return readings.groupBy(*KEY).agg(first).select(*KEY, "first.partition", "first.offset", "first.timestamp")


class ReadingIngest:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.quarantined = BatchVersions(f"{self.path}/quarantine")
        self.kept = BatchVersions(f"{self.path}/clean")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where(~F.col("ok")).select(
                "partition", "offset", F.col("value").alias("raw_value"), F.lit("unparsable").alias("reason")
            )
            self.quarantined.write(bad, batch_id)
            self.kept.write(first_of_retries(batch.where("ok")), batch_id)
        finally:
            batch.unpersist()

    def clean(self, spark: SparkSession) -> DataFrame:
        """The clean readings table: id, ts (UTC instant), temperature, partition, offset."""
        rows = first_of_retries(self.kept.read_all(spark))
        return rows.select("id", F.timestamp_seconds("ts").alias("ts"), "temperature", "partition", "offset")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self.quarantined.read_all(spark)
