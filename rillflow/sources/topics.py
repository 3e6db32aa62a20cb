"""Topic records: subscribe by name, decode keys and values, parse CSV values.

With ``servers`` set, topics are read with Spark's Kafka source; the consumer's
position lives in the streaming checkpoint, so a stopped job resumes after the
last committed offsets.  Without servers, a folder of Parquet files in the same
record layout stands in for the broker, which is how jobs run where no broker is
reachable (development, tests, replays of an archived topic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.parsing import decode_utf8
from rillflow.session import use_utc
from rillflow.tables import is_directory

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"
)


def subscribe(
    spark: SparkSession, topic: str, servers: str | None = None, path: str | None = None,
    starting_offsets: str = "earliest", stream: bool = True, file_filter: str | None = None,
) -> DataFrame:
    """Records of ``topic`` from a broker (``servers``) or from an archived-record folder (``path``).

    ``file_filter`` names what holds the records in ``path``: files, or one folder of files.
    """
    use_utc(spark)
    if servers:
        reader = spark.readStream if stream else spark.read
        return (
            reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", starting_offsets).load()
        )
    if path is None:
        raise ValueError("give either servers or path")
    reader = (spark.readStream if stream else spark.read).schema(RECORD_SCHEMA)
    if file_filter and is_directory(spark, f"{path.rstrip('/')}/{file_filter}"):
        path = f"{path.rstrip('/')}/{file_filter}"
    elif file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path).where(F.col("topic") == F.lit(topic))


def decoded(records: DataFrame) -> DataFrame:
    """partition, offset, key and value as UTF-8 text (invalid bytes become U+FFFD), timestamp."""
    return records.select(
        "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "timestamp"
    )
