"""Sensor-reading jobs: per-sensor statistics, windows with lateness, running state and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import changelog as CL
from rillflow.operators import stateful as S
from rillflow.operators.series import regular_series
from rillflow.operators.windows import window_open, with_feed_watermark, with_windows
from rillflow.functions.registry import register_mean_aggregate, register_split_pieces, register_string_hash
from rillflow.session import job_folder
from rillflow.sinks.files import create_csv_table
from rillflow.sinks.upsert import read_upserts, upsert_writer
from rillflow.sources.feed import read_feed
from rillflow.streaming.carried import JumpAlertStep, RunningCountStep
from rillflow.streaming.changelog import ChangelogStep
from rillflow.streaming.closing import ClosingWindows
from rillflow.streaming.runner import append_to_folder, run_until_idle
from rillflow.streaming.silences import run_silences
from rillflow.tables import ddl, load, load_stream, table_path


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sensor_reading")


def sensor_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: number of readings and mean of the non-null temperatures (SQL form)."""
    return spark.sql(
        "SELECT id, count(id) AS cnt, avg(temperature) AS avg_temp FROM {readings} GROUP BY id",
        readings=_readings(spark, folder),
    )


def sensor_count_avg_fluent(spark: SparkSession, folder: str) -> DataFrame:
    """The same statistics in fluent form."""
    return _readings(spark, folder).groupBy("id").agg(
        F.count("id").alias("cnt"), F.avg("temperature").alias("avg_temp")
    )


SENSOR_COUNT_AVG_SQL = "SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp FROM sensor_reading GROUP BY id"


def filter_rows(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """One sensor's readings with the temperature renamed (SQL form)."""
    return spark.sql(
        "SELECT id, temperature AS temp FROM {readings} WHERE id = :sensor",
        args={"sensor": sensor}, readings=_readings(spark, folder),
    )


def filter_rows_fluent(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """The same selection in fluent form."""
    return _readings(spark, folder).where(F.col("id") == F.lit(sensor)).select("id", F.col("temperature").alias("temp"))


SENSOR_FILTER_SQL = "SELECT id, temperature AS temp FROM sensor_reading WHERE id = 'sensor_1'"


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Pick, reorder and rename sensor columns: temp, id, ts."""
    return _readings(spark, folder).selectExpr("temperature AS temp", "id", "ts")


SENSOR_PROJECT_SQL = "SELECT temperature AS temp, id, ts FROM sensor_reading"


def windowed_sensor_stats(
    readings: DataFrame, size_ms: int, delay_ms: int, unit: str = "seconds", order_col: str = "seq"
) -> DataFrame:
    """Per sensor and tumbling window: kept readings, mean temperature and bounds, dropping late rows.

    A row is late when its window's end minus 1 ms is at most the greatest event
    time of earlier rows (by ``order_col``) minus ``delay_ms``.
    """
    factor = 1000 if unit in ("seconds", "s") else 1
    rows = readings.withColumn("_t_ms", F.col("ts") * F.lit(factor)).withColumn(
        "event_time", F.timestamp_millis("_t_ms")
    )
    marked = with_feed_watermark(rows, order_col, "_t_ms", delay_ms)
    pairs = with_windows(marked, "event_time", size_ms).where(window_open())
    return pairs.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")
    )


def sensor_closing_windows(path: str, size_ms: int, delay_ms: int, unit: str = "seconds") -> ClosingWindows:
    """Streaming form of :func:`windowed_sensor_stats`: each window emitted once when it closes."""
    factor = 1000 if unit in ("seconds", "s") else 1

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select(
            "seq", (F.col("ts") * F.lit(factor)).alias("time_ms"), F.lit(True).alias("use"), "id", "temperature"
        )

    return ClosingWindows(
        path, ["id"], size_ms, None, delay_ms, prepare,
        partial=[F.count(F.lit(1)).alias("cnt"), F.sum("temperature").alias("temp_sum"),
                 F.count("temperature").alias("temp_n")],
        merge=[F.sum("cnt").alias("cnt"), F.sum("temp_sum").alias("temp_sum"), F.sum("temp_n").alias("temp_n")],
        final=["id", "cnt", F.when(F.col("temp_n") > 0, F.col("temp_sum") / F.col("temp_n")).alias("avg_temp"),
               "window_start", "window_end"],
        order_col="seq",
    )


def run_sensor_windows(spark: SparkSession, folder: str, job: str, delay_ms: int, unit: str = "seconds",
                       flush: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run or resume the 10-second sensor window stream with state and checkpoint in ``job``."""
    closing = sensor_closing_windows(f"{job}/state", 10_000, delay_ms, unit)
    stream = load_stream(spark, folder, "sensor_reading", max_files_per_trigger)
    run_until_idle(stream.writeStream.foreachBatch(closing.process), f"{job}/checkpoint")
    return closing.result(spark, flush=flush)


def tumble_sensor_avg(spark: SparkSession, folder: str, unit: str = "seconds") -> DataFrame:
    """Per sensor and 10-second window, 2-second disorder bound: count, mean and bounds, as an append stream."""
    stats = run_sensor_windows(spark, folder, job_folder(spark, "tumble_sensor_avg"), 2000, unit)
    return stats.select("id", "cnt", "avg_temp", "window_start", "window_end")


def tumble_sensor_avg_batch(spark: SparkSession, folder: str, unit: str = "seconds") -> DataFrame:
    """Batch twin over the whole table."""
    stats = windowed_sensor_stats(_readings(spark, folder), 10_000, 2000, unit)
    return stats.select("id", "cnt", "avg_temp", "window_start", "window_end")


_SENSOR_LATE = """
WITH m AS (SELECT seq, max(ts) AS mx FROM sensor_reading GROUP BY seq),
w AS (SELECT seq, max(mx) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - {delay} AS wm FROM m),
k AS (SELECT r.*, ts * 1000 // 10000 * 10000 AS ws, wm FROM sensor_reading r JOIN w USING (seq))
"""

SENSOR_TUMBLE_AVG_SQL = _SENSOR_LATE.format(delay=2000) + """
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end
FROM k WHERE wm IS NULL OR ws + 10000 - 1 > wm GROUP BY id, ws
"""


def ascending_sensor_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10-second window, readings counted under an ascending (zero-delay) watermark, as a stream."""
    stats = run_sensor_windows(spark, folder, job_folder(spark, "ascending_sensor_window_count"), 0)
    return stats.select("id", "window_start", "window_end", "cnt")


def ascending_sensor_window_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch twin over the whole table."""
    stats = windowed_sensor_stats(_readings(spark, folder), 10_000, 0)
    return stats.select("id", "window_start", "window_end", "cnt")


SENSOR_ASCENDING_COUNT_SQL = _SENSOR_LATE.format(delay=0) + """
SELECT id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS cnt
FROM k WHERE wm IS NULL OR ws + 10000 - 1 > wm GROUP BY id, ws
"""


def running_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, how many readings its sensor has had so far, as a stream with carried counts."""
    job = job_folder(spark, "running_count_by_key")
    step = RunningCountStep(f"{job}/state", "id")
    return step.run(load_stream(spark, folder, "sensor_reading"), f"{job}/checkpoint").select("seq", "id", "running_count")


def running_count_by_key_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch twin: running counts over the whole table."""
    return S.running_count(_readings(spark, folder), "id").select("seq", "id", "running_count")


SENSOR_RUNNING_COUNT_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS running_count FROM sensor_reading
"""


def running_count_by_bucket(spark: SparkSession, folder: str, buckets: int = 4) -> DataFrame:
    """For every reading, the running count of its bucket ``seq mod buckets``, as a stream with carried counts."""
    job = job_folder(spark, "running_count_by_bucket")
    stream = load_stream(spark, folder, "sensor_reading").withColumn("bucket", S.bucket_of("seq", buckets))
    step = RunningCountStep(f"{job}/state", "bucket")
    return step.run(stream, f"{job}/checkpoint").select("seq", "bucket", "running_count")


def running_count_by_bucket_batch(spark: SparkSession, folder: str, buckets: int = 4) -> DataFrame:
    """Batch twin: bucket running counts over the whole table."""
    return S.running_count_by_bucket(_readings(spark, folder), buckets).select("seq", "bucket", "running_count")


SENSOR_BUCKET_COUNT_SQL = """
SELECT seq, CAST(seq % 4 AS INTEGER) AS bucket, row_number() OVER (PARTITION BY seq % 4 ORDER BY seq) AS running_count
FROM sensor_reading
"""


def jump_alert(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Readings that differ from the sensor's previous reading by ``threshold`` or more, as a stream."""
    job = job_folder(spark, "jump_alert")
    step = JumpAlertStep(f"{job}/state", threshold=threshold)
    alerts = step.run(load_stream(spark, folder, "sensor_reading"), f"{job}/checkpoint")
    return alerts.select(
        "id", "seq", F.col("previous_value").alias("previous_temp"), F.col("current_value").alias("current_temp")
    )


def jump_alert_batch(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Batch twin: alerts over the whole table."""
    alerts = S.jump_alerts(_readings(spark, folder), "id", "temperature", "seq", threshold)
    return alerts.select(
        "id", "seq", F.col("previous_value").alias("previous_temp"), F.col("current_value").alias("current_temp")
    )


SENSOR_JUMP_ALERT_SQL = """
WITH r AS (SELECT id, seq, temperature AS cur,
                  lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
           FROM sensor_reading WHERE temperature IS NOT NULL)
SELECT id, seq, prev AS previous_temp, cur AS current_temp FROM r WHERE abs(cur - prev) >= 10.0
"""


def sensor_count_avg_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every step of the per-sensor count and mean as withdrawn and added rows, as a stream with carried totals."""
    return run_sensor_changelog(spark, folder, job_folder(spark, "sensor_count_avg_changelog"))


def run_sensor_changelog(spark: SparkSession, folder: str, job: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the changelog over ``folder`` with its state, output and checkpoint in ``job``."""
    temperature = F.col("temperature")
    step = ChangelogStep(
        f"{job}/state", "id", "seq", {"total": temperature, "filled": temperature.isNotNull().cast("bigint")},
        [F.col("step").alias("cnt"), F.when(F.col("filled") > 0, F.col("total") / F.col("filled")).alias("avg_temp")])
    return step.run(load_stream(spark, folder, "sensor_reading", max_files_per_trigger), f"{job}/checkpoint")


def sensor_count_avg_changelog_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch twin: the changelog of the whole table."""
    steps = CL.count_and_mean_steps(_readings(spark, folder), "id", "temperature", "seq")
    return CL.retract_changelog(steps, "id", ["cnt", "avg_temp"]).select(
        "id", "step", "is_add", "cnt", "avg_temp"
    )


SENSOR_CHANGELOG_SQL = """
WITH s AS (
  SELECT id, row_number() OVER w AS step, avg(temperature) OVER w AS avg_temp
  FROM sensor_reading WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT id, step, avg_temp, lag(avg_temp) OVER (PARTITION BY id ORDER BY step) AS prev_avg FROM s)
SELECT id, step, true AS is_add, step AS cnt, avg_temp FROM p
UNION ALL
SELECT id, step, false AS is_add, step - 1 AS cnt, prev_avg AS avg_temp FROM p WHERE step > 1
"""


def udf_string_hash(spark: SparkSession, folder: str, factor: int = 5) -> DataFrame:
    """The registered 32-bit string hash of every sensor id times ``factor``, called from SQL."""
    name = register_string_hash(spark)
    return spark.sql(
        f"SELECT id, {name}(id, :factor) AS id_hash, temperature FROM {{readings}}",
        args={"factor": factor}, readings=_readings(spark, folder),
    )


def udtf_split_explode(spark: SparkSession, folder: str, separator: str = "_") -> DataFrame:
    """Every sensor id split at ``separator`` into (word, length) rows by a registered lateral table function."""
    name = register_split_pieces(spark)
    return spark.sql(
        f"SELECT r.id, p.word, p.length FROM {{readings}} r, LATERAL {name}(r.id, :sep) p",
        args={"sep": separator}, readings=_readings(spark, folder),
    )


SPLIT_PIECES_SQL = """
WITH s AS (SELECT id, string_split_regex(id, '_') AS p FROM sensor_reading),
t AS (SELECT id, CASE WHEN id = '' THEN [''] ELSE
        p[1:coalesce(list_max(list_transform(generate_series(1, len(p)), lambda i: CASE WHEN p[i] = '' THEN 0 ELSE i END)), 0)]
      END AS pieces FROM s)
SELECT id, unnest(pieces) AS word, CAST(length(unnest(pieces)) AS INTEGER) AS length FROM t
"""


def udaf_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor from a running (sum, count) accumulator, in SQL on a stream.

    Each micro-batch upserts the sensors whose mean changed; the keyed result is
    read back at the end.
    """
    job = job_folder(spark, "udaf_avg")
    name = register_mean_aggregate(spark)
    means = spark.sql(
        f"SELECT id, {name}(sum(temperature), count(temperature)) AS avg_temp FROM {{readings}} GROUP BY id",
        readings=load_stream(spark, folder, "sensor_reading"),
    )
    run_until_idle(means.writeStream.outputMode("update").foreachBatch(upsert_writer(f"{job}/table")), f"{job}/checkpoint")
    return read_upserts(spark, f"{job}/table", ["id"])


SENSOR_MEAN_SQL = "SELECT id, avg(temperature) AS avg_temp FROM sensor_reading GROUP BY id"


def sensor_csv_table_insert(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """One sensor's (id, temp) rows appended to a declared headerless CSV table, read back from the table."""
    job = job_folder(spark, "sensor_csv_table_insert")
    table = f"sensor_temps_{job.rsplit('/', 1)[-1]}"
    create_csv_table(spark, table, "id STRING, temp DOUBLE", f"{job}/table")
    rows = _readings(spark, folder).where(F.col("id") == F.lit(sensor)).select("id", F.col("temperature").alias("temp"))
    rows.write.insertInto(table)
    return spark.table(table)


def custom_sensor_source(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings served by the partitioned feed source, with event time and a bounded-disorder watermark.

    The stream is written to a folder with Spark's exactly-once file sink and
    read back.
    """
    job = job_folder(spark, "custom_sensor_source")
    stream = read_feed(spark, table_path(folder, "sensor_reading"), ddl("sensor_reading"), "seq")
    timed = stream.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "2 seconds")
    run_until_idle(append_to_folder(timed, f"{job}/readings"), f"{job}/checkpoint")
    return spark.read.parquet(f"{job}/readings")


FEED_ROWS_SQL = "SELECT id, ts, temperature, seq, to_timestamp(ts) AS event_time FROM sensor_reading"


STRING_HASH_SQL = """
WITH u AS (
  SELECT id, temperature, flatten([[0]] || list_transform(CASE WHEN id = '' THEN [] ELSE string_split(id, '') END,
      lambda c: CASE WHEN unicode(c) > 65535
                     THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                     ELSE [unicode(c)] END)) AS units
  FROM sensor_reading),
h AS (SELECT id, temperature, (list_reduce(units, lambda h, x: (h * 31 + x) % 4294967296) * 5) % 4294967296 AS w FROM u)
SELECT id, CAST(CASE WHEN w >= 2147483648 THEN w - 4294967296 ELSE w END AS INTEGER) AS id_hash, temperature FROM h
"""


def sensor_silences(spark: SparkSession, folder: str, limit: int = 1800) -> DataFrame:
    """Stretches of more than ``limit`` seconds without a reading of a sensor, also those that still last, as a stream."""
    return run_silences(load_stream(spark, folder, "sensor_reading"), job_folder(spark, "sensor_silences"), limit)


SENSOR_SILENCES_SQL = """
WITH r AS (SELECT DISTINCT id, ts FROM sensor_reading),
n AS (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS following, (SELECT max(ts) FROM sensor_reading) AS now FROM r)
SELECT id, make_timestamp(ts * 1000000) AS silent_from, make_timestamp(following * 1000000) AS silent_until,
       coalesce(following, now) - ts AS silent_seconds
FROM n WHERE coalesce(following, now) - ts > 1800
"""


def finite_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered readings that have a finite temperature."""
    t = F.col("temperature")
    return _readings(spark, folder).where(t.isNotNull() & ~F.isnan(t) & (F.abs(t) < float("inf")))


def sensor_regular_series(spark: SparkSession, folder: str, step: int = 300) -> DataFrame:
    """Each sensor's temperature every ``step`` seconds, read off the lines between its readings, for charts and forecasts."""
    points = finite_readings(spark, folder).dropDuplicates(["seq"]).groupBy("id", "ts").agg(F.avg("temperature").alias("temperature"))
    return regular_series(points, "id", "ts", "temperature", step)


SENSOR_SERIES_SQL = """
WITH p AS (SELECT id, ts, avg(temperature) AS t FROM (SELECT DISTINCT * FROM sensor_reading WHERE isfinite(temperature)) GROUP BY 1, 2),
g AS (SELECT id, unnest(generate_series((min(ts) + 299) // 300 * 300, max(ts), 300)) AS g FROM p GROUP BY id)
SELECT g.id, to_timestamp(g) AS grid_time, a.ts - b.ts AS gap_seconds,
       CASE WHEN b.ts = g THEN b.t ELSE b.t + (a.t - b.t) * (g - b.ts) / (a.ts - b.ts) END AS temperature
FROM g ASOF JOIN p b ON g.id = b.id AND g >= b.ts ASOF JOIN p a ON g.id = a.id AND g <= a.ts
"""
