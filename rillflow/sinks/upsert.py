"""A keyed upsert table on plain files: each micro-batch's changed rows, newest batch wins.

Every batch writes its changed rows under ``batch_id=<n>``, replacing that
folder if the batch is replayed after a failure, so the write is idempotent.
Reading takes, per key, the row of the highest batch id, which is the table's
current state; it is one partial-then-final aggregation, not a driver loop,
and is skipped when a single batch wrote the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillflow.streaming.versions import BatchVersions


def upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's rows into the table at ``path``.

    Rows are counted while they are written; a batch that changed nothing (such as
    one that only advanced the watermark) is marked empty so readers skip it.
    """
    versions = BatchVersions(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = Observation(f"upsert_rows_{batch_id}")
        versions.write(batch.observe(counted, F.count(F.lit(1)).alias("rows")), batch_id)
        if counted.get["rows"] == 0:
            versions.mark_empty(batch.sparkSession, batch_id)

    return write


def read_upserts(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table: for every key, its row from the latest batch that changed it."""
    versions = BatchVersions(path)
    changed = versions.with_rows(spark)
    if len(changed) == 1:
        return spark.read.parquet(versions.folder(changed[0]))
    log = versions.read_all(spark).where(F.col("batch_id").isin(changed or versions.done(spark)))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
