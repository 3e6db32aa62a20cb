"""Run streaming queries over bounded or growing inputs and read their outputs back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (off-heap, spilling to local disk, changelog checkpoints).

    The in-heap default holds every key of every retained version in executor
    memory; windowed counts over many words or keys outgrow it.  An explicit
    choice made by the session is left alone.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current in (None, "", _DEFAULT_STATE_STORE):
        spark.conf.set(key, _ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        # Counting rows needs a read before every write; the count is only a metric.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def run_until_idle(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    Running it again with the same checkpoint resumes after the last committed
    micro-batch, so a job can be stopped and resumed any number of times.
    """
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        use_rocksdb_state(active)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def append_to_folder(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataStreamWriter:
    """An append-mode writer to a file folder; Spark's sink log makes each batch land once."""
    w = df.writeStream.outputMode("append").format(fmt).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def final_watermark(query: StreamingQuery):
    """The event-time watermark after the query's last batch (None when no watermark is defined)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    return mark
