"""Topic jobs: reading and parsing sensor messages, ingesting them cleanly, relaying and publishing.

The sensor topic's records are the ``sensor_message`` table (the layout a topic
reader returns).  Published topics go to a folder under the job folder unless a
broker is given; see :mod:`rillflow.sinks.topics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import decimal_text
from rillflow.operators.parsing import decode_utf8, parse_sensor_csv, parse_sensor_lines as parse_lines
from rillflow.operators.series import exact_medians, with_nearest
from rillflow.plans.sensors import finite_readings
from rillflow.session import job_folder
from rillflow.sinks.topics import header, messages, publish_stream, read_published
from rillflow.sources import topics as T
from rillflow.streaming.carried import JumpAlertStep
from rillflow.streaming.history import HourlyHistory
from rillflow.streaming.runner import append_to_folder, run_until_idle
from rillflow.tables import load, load_stream

SENSOR_TOPIC = "sensor-readings"


def _sensor_records(spark: SparkSession, folder: str, stream: bool) -> DataFrame:
    """The sensor topic, subscribed by name; ``folder`` holds its archived records."""
    if stream:
        return T.subscribe(spark, SENSOR_TOPIC, path=folder, file_filter="sensor_message.parquet")
    return load(spark, folder, "sensor_message").where(F.col("topic") == F.lit(SENSOR_TOPIC))


def kafka_string_source(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor topic's records as strings, consumed as a stream whose offsets live in the checkpoint."""
    job = job_folder(spark, "kafka_string_source")
    records = T.decoded(_sensor_records(spark, folder, stream=True))
    run_until_idle(append_to_folder(records, f"{job}/records"), f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/records")


STRING_RECORDS_SQL = """
SELECT "partition", "offset", CAST(key AS VARCHAR) AS key, CAST(value AS VARCHAR) AS value, timestamp
FROM sensor_message WHERE topic = 'sensor-readings'
"""


def sensor_csv_records(records: DataFrame) -> DataFrame:
    """Topic records with CSV sensor values as typed rows: partition, offset, id, ts, temperature, ok."""
    lines = records.select("partition", "offset", decode_utf8("value").alias("line"))
    return parse_sensor_csv(lines)


def kafka_csv_source(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor topic as a typed table of (id, ts, temperature) with an ``ok`` flag."""
    return sensor_csv_records(_sensor_records(spark, folder, stream=False))


_CSV_FIELDS = r"""
WITH f AS (SELECT "partition", "offset",
                  list_transform(string_split(CAST(value AS VARCHAR), ','),
                                 lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p
           FROM sensor_message WHERE topic = 'sensor-readings'),
g AS (SELECT *, len(p) = 3 AND regexp_full_match(p[2], '-?[0-9]+')
                AND regexp_full_match(p[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS good FROM f)
"""

CSV_RECORDS_SQL = _CSV_FIELDS + """
SELECT "partition", "offset", CASE WHEN good THEN p[1] END AS id, CASE WHEN good THEN CAST(p[2] AS BIGINT) END AS ts,
       CASE WHEN good THEN CAST(p[3] AS DOUBLE) END AS temperature, coalesce(good, false) AS ok
FROM g
"""


def parse_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor topic values as lines 'id,seconds,temperature': id kept as is, extra fields ignored."""
    records = _sensor_records(spark, folder, stream=False).where(F.col("value").isNotNull())
    return parse_lines(records.select("partition", "offset", decode_utf8("value").alias("line")))


SENSOR_LINES_SQL = r"""
WITH f AS (SELECT "partition", "offset", string_split(CAST(value AS VARCHAR), ',') AS p
           FROM sensor_message WHERE topic = 'sensor-readings' AND value IS NOT NULL),
g AS (SELECT *, regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2,
                regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3 FROM f),
h AS (SELECT *, len(p) >= 3 AND regexp_full_match(t2, '-?[0-9]+')
                AND regexp_full_match(t3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS good FROM g)
SELECT "partition", "offset", p[1] AS id, CASE WHEN good THEN CAST(t2 AS BIGINT) END AS ts,
       CASE WHEN good THEN CAST(t3 AS DOUBLE) END AS temperature, coalesce(good, false) AS ok
FROM h
"""


def kafka_csv_relay(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """Topic to topic: keep one sensor's parsable messages and publish 'id,temperature' to a second topic.

    Each published message carries its source partition and offset as headers.
    """
    job = job_folder(spark, "kafka_csv_relay")
    parsed = sensor_csv_records(_sensor_records(spark, folder, stream=True))
    kept = parsed.where(F.col("ok") & (F.col("id") == F.lit(sensor)))
    msgs = messages(
        kept, F.concat(F.col("id"), F.lit(","), decimal_text("temperature")),
        headers={"source_partition": F.col("partition"), "source_offset": F.col("offset")},
    )
    run_until_idle(publish_stream(msgs, "sensor-relay", path=f"{job}/topics"), f"{job}/checkpoint")
    out = read_published(spark, f"{job}/topics", "sensor-relay")
    return out.select(
        header("source_partition").cast("int").alias("source_partition"),
        header("source_offset").cast("bigint").alias("source_offset"),
        F.col("value").cast("string").alias("value"),
    )


RELAY_SQL = _CSV_FIELDS + """
SELECT "partition" AS source_partition, "offset" AS source_offset, p[1] || ',' || CAST(CAST(p[3] AS DOUBLE) AS VARCHAR) AS value
FROM g WHERE good AND p[1] = 'sensor_1'
"""


def sensor_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings from the sensor topic: parsed, bad records quarantined, producer retries dropped."""
    from rillflow.operators.ingest import ReadingIngest

    job = job_folder(spark, "sensor_message_ingest")
    ingest = ReadingIngest(f"{job}/tables")
    stream = sensor_csv_records_with_raw(_sensor_records(spark, folder, stream=True))
    run_until_idle(stream.writeStream.foreachBatch(ingest.process), f"{job}/checkpoint")
    return ingest.clean(spark)


def sensor_csv_records_with_raw(records: DataFrame) -> DataFrame:
    """As :func:`sensor_csv_records`, keeping the broker timestamp and the raw value for quarantine."""
    lines = records.select("partition", "offset", "timestamp", "value", decode_utf8("value").alias("line"))
    return parse_sensor_csv(lines)


INGEST_SQL = _CSV_FIELDS.replace('SELECT "partition", "offset",', 'SELECT "partition", "offset", timestamp,') + """
, k AS (SELECT p[1] AS id, CAST(p[2] AS BIGINT) AS ts, CAST(p[3] AS DOUBLE) AS temperature,
               arg_min("partition", (timestamp, "partition", "offset")) AS "partition",
               arg_min("offset", (timestamp, "partition", "offset")) AS "offset"
        FROM g WHERE good GROUP BY 1, 2, 3)
SELECT id, to_timestamp(ts) AS ts, temperature, "partition", "offset" FROM k
"""


def jump_alert_to_topic(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Sensor jump alerts as CSV messages keyed by sensor, from a stream that carries each sensor's last reading.

    Alerts are found first, split by sensor and feed range, and published by a second stream over what is complete.
    """
    job = job_folder(spark, "jump_alert_to_topic")
    step = JumpAlertStep(f"{job}/alerts", threshold=threshold)
    found = step.run(load_stream(spark, folder, "sensor_reading"), f"{job}/alerts/checkpoint")
    alerts = spark.readStream.schema(found.schema).parquet(step.output.path)
    value = F.concat_ws(",", F.col("id"), decimal_text("previous_value"), decimal_text("current_value"))
    msgs = messages(alerts, value, key=F.col("id"), headers={"seq": F.col("seq")})
    run_until_idle(publish_stream(msgs, "sensor-alerts", path=f"{job}/topics"), f"{job}/checkpoint")
    out = read_published(spark, f"{job}/topics", "sensor-alerts")
    return out.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        header("seq").cast("bigint").alias("seq"),
    )


ALERT_MESSAGES_SQL = """
WITH r AS (SELECT id, seq, temperature AS cur, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
           FROM sensor_reading WHERE temperature IS NOT NULL)
SELECT id AS key, id || ',' || CAST(prev AS VARCHAR) || ',' || CAST(cur AS VARCHAR) AS value, seq
FROM r WHERE abs(cur - prev) >= 10.0
"""


def kafka_exactly_once_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings published so that committed readers see each exactly once across restarts.

    Key = seq, value = 'id,ts,temperature' (empty temperature when null).  Read back
    as a committed-read consumer.
    """
    job = job_folder(spark, "kafka_exactly_once_sink")
    run_exactly_once_publish(spark, folder, job)
    out = read_published(spark, f"{job}/topics", "sensor-readings-out")
    return out.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def run_exactly_once_publish(spark: SparkSession, folder: str, job: str, commit_interval: str | None = None,
                             max_files_per_trigger: int | None = None) -> None:
    """Run or resume the exactly-once publisher; ``commit_interval`` (e.g. '5 seconds') keeps it running."""
    readings = load_stream(spark, folder, "sensor_reading", max_files_per_trigger)
    value = F.concat_ws(
        ",", F.col("id"), F.col("ts").cast("string"), F.coalesce(decimal_text("temperature"), F.lit(""))
    )
    writer = publish_stream(messages(readings, value, key=F.col("seq")), "sensor-readings-out", path=f"{job}/topics")
    if commit_interval:
        writer.option("checkpointLocation", f"{job}/checkpoint").trigger(processingTime=commit_interval).start()
        return
    run_until_idle(writer, f"{job}/checkpoint")


EXACTLY_ONCE_SQL = """
SELECT CAST(seq AS VARCHAR) AS key, id || ',' || CAST(ts AS VARCHAR) || ',' || coalesce(CAST(temperature AS VARCHAR), '') AS value
FROM sensor_reading
"""


def sensor_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records the clean ingest rejects: partition, offset, raw value (as text) and reason."""
    from rillflow.operators.ingest import ReadingIngest

    job = job_folder(spark, "sensor_message_quarantine")
    ingest = ReadingIngest(f"{job}/tables")
    stream = sensor_csv_records_with_raw(_sensor_records(spark, folder, stream=True))
    run_until_idle(stream.writeStream.foreachBatch(ingest.process), f"{job}/checkpoint")
    return ingest.quarantine(spark).select(
        "partition", "offset", decode_utf8("raw_value").alias("raw_value"), "reason"
    )


QUARANTINE_SQL = _CSV_FIELDS.replace('SELECT "partition", "offset",', 'SELECT "partition", "offset", value,') + """
SELECT "partition", "offset", CAST(value AS VARCHAR) AS raw_value, 'unparsable' AS reason
FROM g WHERE NOT coalesce(good, false)
"""


def sensor_hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperatures of each sensor from the delivered readings and the topic's messages, each reading once."""
    return run_hourly_history(spark, folder, job_folder(spark, "sensor_hourly_history"))


def run_hourly_history(spark: SparkSession, folder: str, job: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the history in ``job`` up to date with both inputs in ``folder`` and return it."""
    history = HourlyHistory(job)
    history.run(load_stream(spark, folder, "sensor_reading", max_files_per_trigger),
                sensor_csv_records_with_raw(load_stream(spark, folder, "sensor_message", max_files_per_trigger)))
    return history.current(spark)


HOURLY_HISTORY_SQL = _CSV_FIELDS + """
, r AS (SELECT id, ts, temperature FROM sensor_reading WHERE temperature IS NOT NULL
        UNION SELECT p[1], CAST(p[2] AS BIGINT), CAST(p[3] AS DOUBLE) FROM g WHERE good)
SELECT id, to_timestamp(ts // 3600 * 3600) AS hour_start, count(*) AS readings, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS avg_temp, arg_max(temperature, (ts, temperature)) AS last_temp
FROM r GROUP BY id, ts // 3600
"""


def sensor_input_drift(spark: SparkSession, folder: str, bound: int = 300) -> DataFrame:
    """How far each sensor's topic readings lie from the delivered readings nearest in time, to find inputs that disagree."""
    topic = sensor_message_ingest(spark, folder).select("id", F.unix_seconds("ts").alias("ts"), "temperature")
    delivered = finite_readings(spark, folder).groupBy("id", "ts").agg(F.min_by("temperature", "seq").alias("temperature"))
    pairs = with_nearest(topic, delivered, "id", "ts", "temperature", bound)
    difference = (F.col("temperature") - F.col("partner")).alias("difference")
    counts = pairs.groupBy("id", difference).agg(F.count("*").alias("n"))
    totals = counts.groupBy("id").agg(
        F.sum("n").alias("readings"), F.coalesce(F.sum(F.when(F.col("difference").isNotNull(), F.col("n"))), F.lit(0)).alias("compared"),
        F.max(F.abs("difference")).alias("greatest_difference"))
    return totals.join(exact_medians(counts, "id", "difference"), "id").select(
        "id", "readings", "compared", F.col("median").alias("median_difference"), "greatest_difference")


INPUT_DRIFT_SQL = _CSV_FIELDS + """
, k AS (SELECT DISTINCT p[1] AS id, CAST(p[2] AS BIGINT) AS ts, CAST(p[3] AS DOUBLE) AS temperature FROM g WHERE good)
, d AS (SELECT id, ts, arg_min(temperature, seq) AS t FROM sensor_reading WHERE isfinite(temperature) GROUP BY id, ts)
, m AS (SELECT k.id, k.temperature - arg_min(d.t, (abs(d.ts - k.ts), d.ts)) AS difference
        FROM k LEFT JOIN d ON d.id = k.id AND abs(d.ts - k.ts) <= 300 GROUP BY k.id, k.ts, k.temperature)
SELECT id, count(*) AS readings, count(difference) AS compared, median(difference) AS median_difference,
       max(abs(difference)) AS greatest_difference FROM m GROUP BY id
"""
