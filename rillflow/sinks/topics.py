"""Publishing to topics: message encoding and broker or folder delivery.

Spark's Kafka sink delivers at least once.  Where readers must see every
message exactly once, the folder delivery uses Spark's file sink, whose commit
log makes a micro-batch's files visible only together with the checkpointed
progress; readers that read the folder through Spark see committed messages
only, and a restarted job rewrites an uncommitted batch instead of adding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def messages(df: DataFrame, value: Column, key: Column | None = None, headers: dict[str, Column] | None = None) -> DataFrame:
    """Kafka-shaped messages: ``key`` and ``value`` as UTF-8 bytes, optional string headers."""
    cols = [
        (key.cast("string").cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.cast("string").cast("binary").alias("value"),
    ]
    if headers:
        cols.append(
            F.array(*[
                F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value"))
                for k, v in headers.items()
            ]).alias("headers")
        )
    return df.select(*cols)


def publish_stream(msgs: DataFrame, topic: str, servers: str | None = None, path: str | None = None):
    """A stream writer for ``topic``: the Kafka sink with ``servers``, else an exactly-once folder."""
    if servers:
        return msgs.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    if path is None:
        raise ValueError("give either servers or path")
    with_topic = msgs.withColumn("topic", F.lit(topic)).withColumn("timestamp", F.current_timestamp())
    return with_topic.writeStream.outputMode("append").format("parquet").option("path", f"{path}/topic={topic}")


def read_published(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Committed messages of a folder topic, as a committed-read consumer sees them."""
    return spark.read.parquet(f"{path}/topic={topic}")


def header(name: str) -> Column:
    """A message header's value as text (null when the header is missing)."""
    hit = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.try_element_at(hit, F.lit(1))["value"].cast("string")
