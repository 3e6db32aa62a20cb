"""Station jobs: lines in use, gaps in deliveries, outages, and how active stations are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import java_trim
from rillflow.operators.calls import is_success
from rillflow.operators.gaps import numbering_gaps
from rillflow.operators.lines import hourly_line_load
from rillflow.session import job_folder
from rillflow.streaming.histogram import run_histogram
from rillflow.streaming.outages import OutageStep
from rillflow.tables import load, load_stream


def _trimmed(calls: DataFrame) -> DataFrame:
    return calls.withColumn("sid", java_trim("sid")).withColumn("call_type", java_trim("call_type"))


def station_line_load(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in use per station and hour: the peak, when it was reached first, and the time in use, to plan capacity.

    Only successful calls of a positive duration hold a line; replays count once.
    """
    calls = _trimmed(load(spark, folder, "call_log")).where(is_success() & (F.col("duration") > 0)).dropDuplicates(["feed_pos"])
    return hourly_line_load(calls.select(
        "sid", F.col("call_time").alias("start_ms"), (F.col("call_time") + 1000 * F.col("duration")).alias("end_ms")))


STATION_LINE_LOAD_SQL = r"""
WITH calls AS (
  SELECT DISTINCT feed_pos, regexp_replace(sid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sid, call_time AS s,
         call_time + 1000 * duration AS e
  FROM call_log WHERE regexp_replace(call_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'success' AND duration > 0),
hours AS (SELECT sid, s, e, unnest(generate_series(s // 3600000, (e - 1) // 3600000)) * 3600000 AS h FROM calls),
cut AS (SELECT sid, h, greatest(s, h) AS s, least(e, h + 3600000) AS e FROM hours),
load AS (SELECT a.sid, a.h, a.s AS t, count(*) AS n
         FROM (SELECT DISTINCT sid, h, s FROM cut) a JOIN cut c ON c.sid = a.sid AND c.h = a.h AND c.s <= a.s AND c.e > a.s
         GROUP BY ALL),
peak AS (SELECT sid, h, n, t FROM load QUALIFY row_number() OVER (PARTITION BY sid, h ORDER BY n DESC, t) = 1)
SELECT sid, epoch_ms(h) AS hour_start, n AS peak_lines, epoch_ms(t) AS peak_at, CAST(busy AS BIGINT) AS busy_ms
FROM peak JOIN (SELECT sid, h, sum(e - s) AS busy FROM cut GROUP BY ALL) USING (sid, h)
"""


def station_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many stations have each number of successful calls, as a stream that moves stations between the numbers."""
    return run_station_histogram(spark, folder, job_folder(spark, "station_activity_histogram"))


def run_station_histogram(spark: SparkSession, folder: str, job: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the histogram over ``folder`` with its changes and checkpoint in ``job``."""
    calls = _trimmed(load_stream(spark, folder, "call_log", max_files_per_trigger))
    counts = run_histogram(calls.where(is_success()).select("sid"), job)
    return counts.select(F.col("cnt").alias("calls"), F.col("keys").alias("stations"))


STATION_HISTOGRAM_SQL = r"""
SELECT calls, count(*) AS stations FROM (
  SELECT regexp_replace(sid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS station, count(*) AS calls FROM call_log
  WHERE regexp_replace(call_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'success' GROUP BY station) GROUP BY calls
"""


def call_feed_gaps(spark: SparkSession, folder: str, bound_ms: int = 2000) -> DataFrame:
    """Per station: record numbers that never arrived and records later than ``bound_ms``, to judge a delivery.

    Of the records with one number, the first to arrive counts.
    """
    delivered = load(spark, folder, "call_delivery").withColumn("sid", java_trim("sid"))
    first = F.min(F.struct("arrival_time", F.col("call_time").isNull().alias("untimed"), "call_time"))
    records = delivered.groupBy("sid", "station_pos").agg(first.alias("first")).select(
        "sid", "station_pos", (F.col("first.arrival_time") - F.col("first.call_time")).alias("delay_ms"))
    return numbering_gaps(records, "sid", "station_pos", "delay_ms", bound_ms)


CALL_FEED_GAPS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (sid, station_pos) regexp_replace(d.sid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sid, station_pos,
         arrival_time - call_time AS delay
  FROM call_delivery d ORDER BY arrival_time, call_time NULLS LAST),
n AS (SELECT *, lag(station_pos) OVER (PARTITION BY sid ORDER BY station_pos) AS before FROM r)
SELECT sid, count(*) AS received, min(station_pos) AS first_pos, max(station_pos) AS last_pos,
       max(station_pos) - min(station_pos) + 1 - count(*) AS missing,
       coalesce(list({'from_pos': before + 1, 'to_pos': station_pos - 1} ORDER BY station_pos)
                FILTER (station_pos - before > 1), []) AS gaps,
       coalesce(max(station_pos - before - 1), 0) AS longest_gap, count(*) FILTER (delay > 2000) AS late,
       max(delay) AS max_delay_ms
FROM n GROUP BY sid
"""


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stations where eight or more calls in a row failed, with the call that raised the alert and the end, as a stream."""
    return run_outages(spark, folder, job_folder(spark, "station_outages"))


def run_outages(spark: SparkSession, folder: str, job: str, limit: int = 8, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the alerts over ``folder`` with their state, output and checkpoint in ``job``."""
    calls = _trimmed(load_stream(spark, folder, "call_log", max_files_per_trigger))
    ok = F.coalesce(is_success(), F.lit(False)).alias("ok")
    return OutageStep(f"{job}/state", limit).run(calls.select("sid", "feed_pos", "call_time", ok), f"{job}/checkpoint")


STATION_OUTAGES_SQL = r"""
WITH c AS (
  SELECT DISTINCT feed_pos, call_time, regexp_replace(sid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sid,
         coalesce(regexp_replace(call_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'success', false) AS ok FROM call_log),
r AS (SELECT *, count(*) FILTER (ok) OVER (PARTITION BY sid ORDER BY feed_pos) - ok::INT AS run FROM c)
SELECT sid, min(feed_pos) AS first_pos, list(feed_pos ORDER BY feed_pos)[8] AS raised_pos, count(*) FILTER (NOT ok) AS failed,
       make_timestamp(arg_min(call_time, feed_pos) * 1000) AS began_at,
       make_timestamp(max(call_time) FILTER (ok) * 1000) AS ended_at
FROM r GROUP BY sid, run HAVING count(*) FILTER (NOT ok) >= 8
"""
