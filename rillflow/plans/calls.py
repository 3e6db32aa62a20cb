"""Call-log jobs: windowed success statistics, call counts, lateness and per-station totals.

The DuckDB SQL constants state each job's result over the same tables registered
as views; they serve as independent checks of the Spark plans.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import format_utc_millis, java_trim, millis_to_time
from rillflow.operators import calls as C
from rillflow.operators import changelog as CL
from rillflow.operators.pseudonyms import with_tokens
from rillflow.operators.sequence import prefix_max_before, running_totals
from rillflow.operators.windows import with_windows
from rillflow.session import job_folder
from rillflow.sinks.files import create_csv_table, read_dates, replace_dates
from rillflow.sinks.upsert import read_upserts, upsert_writer
from rillflow.streaming.changelog import ChangelogStep
from rillflow.streaming.runner import run_until_idle
from rillflow.tables import load, load_stream

# Shared DuckDB prelude: call_log with sid and call_type trimmed of characters up to U+0020.
_TRIMMED_CALLS = r"""
WITH c AS (
  SELECT regexp_replace(sid, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sid,
         regexp_replace(call_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS call_type,
         call_out, call_in, call_time, duration, feed_pos
  FROM call_log)
"""


def tumble_call_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls per station and 3-second tumbling event-time window."""
    return C.success_window_stats(load(spark, folder, "call_log"), 3000)


SUCCESS_TUMBLE_STATS_SQL = _TRIMMED_CALLS + """
SELECT sid, max(call_type) AS call_type, count(*) AS calls, CAST(sum(duration) AS BIGINT) AS total_duration,
       epoch_ms(call_time // 3000 * 3000) AS window_start, epoch_ms(call_time // 3000 * 3000 + 3000) AS window_end
FROM c WHERE call_type = 'success'
GROUP BY sid, call_time // 3000
"""


def hop_call_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls per station over 5-second windows starting every 3 seconds."""
    return C.success_window_stats(load(spark, folder, "call_log"), 5000, 3000)


SUCCESS_HOP_STATS_SQL = _TRIMMED_CALLS + """
, p AS (SELECT sid, call_type, duration, call_time, (call_time // 3000 - k) * 3000 AS ws
        FROM c, range(2) r(k) WHERE call_type = 'success')
SELECT sid, max(call_type) AS call_type, count(*) AS calls, CAST(sum(duration) AS BIGINT) AS total_duration,
       epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end
FROM p WHERE call_time < ws + 5000
GROUP BY sid, ws
"""


def tumble_call_count(spark: SparkSession, folder: str) -> DataFrame:
    """All calls per station and 5-second tumbling window, with the window's row time."""
    return C.call_window_counts(load(spark, folder, "call_log"), 5000)


CALL_TUMBLE_COUNT_SQL = _TRIMMED_CALLS + """
SELECT sid, epoch_ms(call_time // 5000 * 5000) AS window_start, epoch_ms(call_time // 5000 * 5000 + 5000) AS window_end,
       epoch_ms(call_time // 5000 * 5000 + 4999) AS row_time, count(*) AS calls
FROM c GROUP BY sid, call_time // 5000
"""


def slide_call_count(spark: SparkSession, folder: str) -> DataFrame:
    """All calls per station over 5-second windows starting every 2 seconds."""
    return C.call_window_counts(load(spark, folder, "call_log"), 5000, 2000)


CALL_SLIDE_COUNT_SQL = _TRIMMED_CALLS + """
, p AS (SELECT sid, call_time, (call_time // 2000 - k) * 2000 AS ws FROM c, range(3) r(k))
SELECT sid, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, epoch_ms(ws + 4999) AS row_time,
       count(*) AS calls
FROM p WHERE call_time < ws + 5000 GROUP BY sid, ws
"""


def late_call_stats(spark: SparkSession, folder: str) -> DataFrame:
    """3-second success statistics in feed order with a 2-second disorder bound; closed windows drop rows."""
    return C.late_success_window_stats(load(spark, folder, "call_log"), 3000, None, delay_ms=2000)


LATE_SUCCESS_TUMBLE_STATS_SQL = _TRIMMED_CALLS + """
, m AS (SELECT feed_pos, max(call_time) AS mx FROM c GROUP BY feed_pos)
, w AS (SELECT feed_pos, max(mx) OVER (ORDER BY feed_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
        FROM m)
, k AS (SELECT c.*, call_time // 3000 * 3000 AS ws, wm FROM c JOIN w USING (feed_pos)
        WHERE call_type = 'success')
SELECT sid, max(call_type) AS call_type, count(*) AS calls, CAST(sum(duration) AS BIGINT) AS total_duration,
       epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end
FROM k WHERE wm IS NULL OR ws + 3000 - 1 > wm
GROUP BY sid, ws
"""


def scalar_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per call: event time, its UTC text, and the bounds and row time of its 3-second window."""
    calls = load(spark, folder, "call_log").select("feed_pos", millis_to_time("call_time").alias("event_time"))
    return with_windows(calls, "event_time", 3000).select(
        "feed_pos", "event_time", format_utc_millis("event_time").alias("event_text"), "window_start", "window_end",
        (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("row_time"),
    )


CALL_TIME_PARTS_SQL = """
SELECT feed_pos, epoch_ms(call_time) AS event_time, strftime(epoch_ms(call_time), '%Y-%m-%d %H:%M:%S.%g') AS event_text,
       epoch_ms(call_time // 3000 * 3000) AS window_start, epoch_ms(call_time // 3000 * 3000 + 3000) AS window_end,
       epoch_ms(call_time // 3000 * 3000 + 2999) AS row_time
FROM call_log
"""


def success_duration_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: greatest call type and total duration of successful calls (the upsert result)."""
    return C.success_totals(load(spark, folder, "call_log"))


SUCCESS_TOTALS_SQL = _TRIMMED_CALLS + """
SELECT sid, max(call_type) AS call_type, CAST(sum(duration) AS BIGINT) AS total_duration
FROM c WHERE call_type = 'success' GROUP BY sid
"""


def hop_call_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship stream: hopping 5 s / 3 s success statistics with a 2-second feed watermark.

    The call log is read as a file stream in feed order; closed windows are
    written once per micro-batch under the job folder, the run is restartable
    from its checkpoint, and the windows still open when the input ends are
    flushed into the result.
    """
    job = job_folder(spark, "hop_call_stats_stream")
    return run_hop_call_stats_stream(spark, folder, job, flush=True)


def run_hop_call_stats_stream(spark: SparkSession, folder: str, job: str, flush: bool = True,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the flagship stream over ``folder`` with state and checkpoint in ``job``."""
    closing = C.success_closing_windows(f"{job}/state", 5000, 3000, 2000)
    stream = load_stream(spark, folder, "call_log", max_files_per_trigger)
    run_until_idle(stream.writeStream.foreachBatch(closing.process), f"{job}/checkpoint")
    return closing.result(spark, flush=flush)


def hop_call_stats_late(spark: SparkSession, folder: str) -> DataFrame:
    """Batch twin of the flagship stream: hopping statistics with the same feed lateness."""
    return C.late_success_window_stats(load(spark, folder, "call_log"), 5000, 3000, delay_ms=2000)


LATE_SUCCESS_HOP_STATS_SQL = _TRIMMED_CALLS + """
, m AS (SELECT feed_pos, max(call_time) AS mx FROM c GROUP BY feed_pos)
, w AS (SELECT feed_pos, max(mx) OVER (ORDER BY feed_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
        FROM m)
, k AS (SELECT c.*, (call_time // 3000 - r.k) * 3000 AS ws, wm FROM c JOIN w USING (feed_pos), range(2) r(k)
        WHERE call_type = 'success')
SELECT sid, max(call_type) AS call_type, count(*) AS calls, CAST(sum(duration) AS BIGINT) AS total_duration,
       epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end
FROM k WHERE call_time < ws + 5000 AND (wm IS NULL OR ws + 5000 - 1 > wm)
GROUP BY sid, ws
"""


def success_count_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls per station as a continuously updated keyed table, read back at the end.

    The stream keeps one aggregate per station in Spark's state store and, in
    update mode, upserts each changed station row into the keyed output table.
    """
    job = job_folder(spark, "success_count_upsert")
    counts = C.success_counts(load_stream(spark, folder, "call_log"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_writer(f"{job}/table"))
    run_until_idle(writer, f"{job}/checkpoint")
    return read_upserts(spark, f"{job}/table", ["sid"])


SUCCESS_COUNTS_SQL = _TRIMMED_CALLS + """
SELECT sid, count(*) AS calls, CAST(sum(duration) AS BIGINT) AS total_duration
FROM c WHERE call_type = 'success' GROUP BY sid
"""


def success_duration_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every changing step of the per-station success duration total as withdrawn and added rows, as a stream."""
    return run_duration_changelog(spark, folder, job_folder(spark, "success_duration_changelog"))


def run_duration_changelog(spark: SparkSession, folder: str, job: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the changelog over ``folder`` with its state, output and checkpoint in ``job``."""
    step = ChangelogStep(f"{job}/state", "sid", "feed_pos", {"total": F.col("duration")},
                         [F.lit(C.SUCCESS).alias("call_type"), F.col("total").alias("total_duration")], changes_only=True)
    calls = C.normalize_calls(load_stream(spark, folder, "call_log", max_files_per_trigger))
    return step.run(calls.where(C.is_success()), f"{job}/checkpoint")


def success_duration_changelog_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch twin: the changelog of the whole log."""
    ok = C.normalize_calls(load(spark, folder, "call_log")).where(C.is_success())
    steps = CL.running_sum_steps(ok, "sid", "duration", "feed_pos").withColumn("call_type", F.lit(C.SUCCESS)).withColumn(
        "prev_call_type", F.lit(C.SUCCESS)
    )
    changed = (F.col("step") == 1) | ~F.col("prev_total_duration").eqNullSafe(F.col("total_duration"))
    return CL.retract_changelog(steps, "sid", ["call_type", "total_duration"], changed).select(
        "sid", "step", "is_add", "call_type", "total_duration"
    )


SUCCESS_CHANGELOG_SQL = _TRIMMED_CALLS + """
, s AS (SELECT sid, duration, row_number() OVER (PARTITION BY sid ORDER BY feed_pos) AS step FROM c
        WHERE call_type = 'success')
, t AS (SELECT sid, step, sum(duration) OVER (PARTITION BY sid ORDER BY step ROWS UNBOUNDED PRECEDING) AS total FROM s)
, p AS (SELECT sid, step, total, lag(total) OVER (PARTITION BY sid ORDER BY step) AS prev FROM t)
SELECT sid, step, true AS is_add, 'success' AS call_type, CAST(total AS BIGINT) AS total_duration
FROM p WHERE step = 1 OR prev IS DISTINCT FROM total
UNION ALL
SELECT sid, step, false AS is_add, 'success' AS call_type, CAST(prev AS BIGINT) AS total_duration
FROM p WHERE step > 1 AND prev IS DISTINCT FROM total
"""


def call_log_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the call log into a new clean table and return it."""
    return load_clean_calls(spark, folder, job_folder(spark, "call_log_clean_load"))


def load_clean_calls(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Validate the call log, quarantine bad rows, drop replays and write the clean table of ``target`` by call date.

    Returns the clean table read back; rejected rows are in ``quarantine`` beside it, by call date too.  A load
    replaces all rows of the dates it holds, so each delivery must hold whole days; rerunning it changes nothing.
    """
    calls = load(spark, folder, "call_log")
    clean, rejected = C.validate_calls(calls)
    made_on = F.to_date(millis_to_time("call_time")).alias("call_date")
    dates = calls.select(made_on).distinct()
    replace_dates(clean, f"{target}/clean", dates, "feed_pos")
    replace_dates(rejected.select("*", made_on), f"{target}/quarantine", dates, "feed_pos")
    return read_dates(spark, f"{target}/clean", clean.schema, "feed_pos").select(*C.CLEAN_CALL_COLUMNS)


CLEAN_CALLS_SQL = _TRIMMED_CALLS + """
SELECT DISTINCT feed_pos, sid, call_out, call_in, call_type, epoch_ms(call_time) AS call_time, duration
FROM c WHERE call_type IN ('success', 'busy', 'barring', 'fail') AND duration IS NOT NULL
"""


def station_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report per station over the whole call log, written to a new table."""
    return write_daily_report(spark, folder, job_folder(spark, "station_daily_report"))


def write_daily_report(spark: SparkSession, folder: str, target: str, date: str | None = None) -> DataFrame:
    """Write the daily report per station, of one ``date`` or of all, to the table ``target`` and return the table.

    The table is partitioned by call date; only the dates that are reported are replaced.
    """
    calls = load(spark, folder, "call_log")
    made_on = F.to_date(millis_to_time("call_time")).alias("call_date")
    dates = calls.select(made_on).distinct()
    if date is not None:
        day = F.lit(date).cast("date")
        calls, dates = calls.where(made_on == day), spark.range(1).select(day.alias("call_date"))
    report = C.daily_report(calls)
    replace_dates(report, target, dates, "sid")
    return read_dates(spark, target, report.schema, "sid").select(report.columns)


DAILY_REPORT_SQL = _TRIMMED_CALLS + """
, once AS (SELECT DISTINCT ON (feed_pos) *, epoch_ms(call_time) AS made,
                  coalesce(call_type IN ('success', 'busy', 'barring', 'fail') AND duration IS NOT NULL, false) AS valid
           FROM c),
hours AS (SELECT sid, CAST(made AS DATE) AS call_date, hour(made) AS h, count(*) AS n FROM once WHERE valid GROUP BY ALL),
busiest AS (SELECT sid, call_date, h FROM hours
            QUALIFY row_number() OVER (PARTITION BY sid, call_date ORDER BY n DESC, h) = 1),
days AS (
  SELECT sid, CAST(made AS DATE) AS call_date, count(*) FILTER (valid) AS calls, count(*) FILTER (NOT valid) AS rejected,
         count(*) FILTER (valid AND call_type = 'success') AS succeeded,
         count(*) FILTER (valid AND call_type = 'busy') AS busy,
         count(*) FILTER (valid AND call_type = 'barring') AS barring,
         count(*) FILTER (valid AND call_type = 'fail') AS failed,
         CAST(coalesce(sum(duration) FILTER (valid AND call_type = 'success'), 0) AS BIGINT) AS talk_seconds,
         CAST(median(duration) FILTER (valid AND call_type = 'success') AS DOUBLE) AS median_talk,
         count(DISTINCT call_out) FILTER (valid) AS callers
  FROM once GROUP BY ALL)
SELECT d.sid, d.call_date, calls, rejected, succeeded, busy, barring, failed,
       CASE WHEN calls > 0 THEN succeeded / calls END AS success_rate, talk_seconds, median_talk, callers,
       CAST(h AS INTEGER) AS busiest_hour
FROM days d LEFT JOIN busiest b ON d.sid IS NOT DISTINCT FROM b.sid AND d.call_date IS NOT DISTINCT FROM b.call_date
"""


def station_stats_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station call totals merged batch by batch into a keyed target table; replays count once."""
    job = job_folder(spark, "station_stats_merge")
    return run_station_stats_merge(spark, folder, job)


def run_station_stats_merge(spark: SparkSession, folder: str, job: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the merge stream over ``folder`` with its target and checkpoint in ``job``."""
    merge = C.StationTotalsMerge(f"{job}/target")
    stream = load_stream(spark, folder, "call_log", max_files_per_trigger)
    run_until_idle(stream.writeStream.foreachBatch(merge.process), f"{job}/checkpoint")
    return merge.current(spark)


STATION_TOTALS_SQL = _TRIMMED_CALLS + """
SELECT sid, count(*) AS calls, count(*) FILTER (WHERE call_type = 'success') AS successes,
       CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT) AS total_duration,
       epoch_ms(max(call_time)) AS last_call_time
FROM (SELECT DISTINCT * FROM c) GROUP BY sid
"""


def late_call_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and 3 s window: successful calls dropped as late under the 2 s feed-order bound."""
    drops = C.late_success_drops(load(spark, folder, "call_log"), 3000, None, delay_ms=2000)
    return drops.select("sid", "window_start", "window_end", "dropped", "max_watermark_ms")


LATE_DROPS_SQL = _TRIMMED_CALLS + """
, m AS (SELECT feed_pos, max(call_time) AS mx FROM c GROUP BY feed_pos)
, w AS (SELECT feed_pos, max(mx) OVER (ORDER BY feed_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
        FROM m)
, k AS (SELECT c.*, call_time // 3000 * 3000 AS ws, wm FROM c JOIN w USING (feed_pos) WHERE call_type = 'success')
SELECT sid, epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end, count(*) AS dropped,
       max(wm) AS max_watermark_ms
FROM k WHERE wm IS NOT NULL AND ws + 3000 - 1 <= wm GROUP BY sid, ws
"""


def call_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Call-log rows the clean load rejects (one per feed position), with the reason."""
    _, quarantine = C.validate_calls(load(spark, folder, "call_log"))
    return quarantine.dropDuplicates(["feed_pos"]).select("feed_pos", "sid", "call_type", "duration", "reason")


CALL_QUARANTINE_SQL = _TRIMMED_CALLS + """
SELECT DISTINCT feed_pos, sid, call_type, duration,
       CASE WHEN call_type IS NULL THEN 'missing call_type'
            WHEN call_type NOT IN ('success', 'busy', 'barring', 'fail') THEN 'unknown call_type'
            ELSE 'missing duration' END AS reason
FROM c WHERE call_type IS NULL OR call_type NOT IN ('success', 'busy', 'barring', 'fail') OR duration IS NULL
"""


def success_duration_upsert_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """SQL over a declared headerless CSV call table, kept as an upsert result.

    The table is declared with its six-column schema over ``csv_path``; SQL selects
    the successful calls; every step of the per-station total becomes a changelog
    row, and only the added rows are upserted into a keyed table (latest step per
    station wins), which is read back.  Steps follow the order rows are read in.
    """
    job = job_folder(spark, "success_duration_upsert")
    table = f"call_csv_{job.rsplit('/', 1)[-1]}"
    create_csv_table(spark, table, CALL_CSV_DDL, csv_path, read_options=True)
    trimmed = spark.table(table).select(
        java_trim("sid").alias("sid"), java_trim("call_type").alias("call_type"), "duration",
        F.monotonically_increasing_id().alias("feed_pos"),
    )
    ok = spark.sql("SELECT sid, call_type, duration, feed_pos FROM {calls} WHERE call_type = 'success'", calls=trimmed)
    steps = CL.running_sum_steps(ok, "sid", "duration", "feed_pos")
    adds = steps.select("sid", "step", F.lit(C.SUCCESS).alias("call_type"), "total_duration")
    adds.write.parquet(f"{job}/upserts")
    latest = spark.read.parquet(f"{job}/upserts").groupBy("sid").agg(
        F.max_by(F.struct("call_type", "total_duration"), F.col("step")).alias("_row")
    )
    return latest.select("sid", "_row.call_type", "_row.total_duration")


CALL_CSV_DDL = (
    "sid STRING, call_out STRING, call_in STRING, call_type STRING, call_time BIGINT, duration BIGINT"
)


def station_stats_merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the merged station totals, one per merged batch, to audit reruns."""
    job = job_folder(spark, "station_stats_merge_history")
    run_station_stats_merge(spark, folder, job)
    merge = C.StationTotalsMerge(f"{job}/target")
    return merge.history(spark)


# A single input file is merged as one batch, so its history is one version: batch 0.
STATION_HISTORY_ONE_BATCH_SQL = STATION_TOTALS_SQL.replace("SELECT sid,", "SELECT 0 AS batch_id, sid,", 1)


def call_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many calls each disorder bound, in whole seconds, accepts in time, to choose the bound of the call streams.

    A call needs a bound as long as it lies behind the newest call before it in the feed.
    """
    calls = load(spark, folder, "call_log").select("feed_pos", "call_time").dropDuplicates(["feed_pos"])
    behind = F.greatest(F.col("newest") - F.col("call_time"), F.lit(0))
    needed = prefix_max_before(calls, "feed_pos", "call_time", "newest").groupBy(
        F.call_function("div", F.coalesce(behind, F.lit(0)) + 999, F.lit(1000)).alias("bound_seconds")
    ).agg(F.count("*").alias("calls"))
    everything = needed.agg(F.sum("calls")).scalar()
    return running_totals(needed, [], "bound_seconds", sums={"accepted": F.col("calls")}).select(
        "bound_seconds", "calls", "accepted", (F.col("accepted") / everything).alias("accepted_share"))


CALL_LATENESS_SQL = """
WITH c AS (SELECT DISTINCT feed_pos, call_time FROM call_log),
l AS (SELECT greatest(0, max(call_time) OVER (ORDER BY feed_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - call_time) AS ms FROM c)
SELECT (ms + 999) // 1000 AS bound_seconds, count(*) AS calls, CAST(sum(count(*)) OVER (ORDER BY (ms + 999) // 1000) AS BIGINT) AS accepted,
       sum(count(*)) OVER (ORDER BY (ms + 999) // 1000) / sum(count(*)) OVER () AS accepted_share
FROM l GROUP BY (ms + 999) // 1000
"""


def shareable_call_log(spark: SparkSession, folder: str) -> DataFrame:
    """The call log with tokens in place of phone numbers, for analysts, under a secret that is forgotten afterwards."""
    return share_calls(spark, folder, f"{job_folder(spark, 'shareable_call_log')}/calls", secrets.token_hex(32))


def share_calls(spark: SparkSession, folder: str, target: str, secret: str) -> DataFrame:
    """Write each call once to the new table ``target``, with both numbers replaced by tokens.

    Runs with the same ``secret`` give a number the same token, so that their logs can be joined.
    """
    calls = load(spark, folder, "call_log").dropDuplicates(["feed_pos"]).select(
        "feed_pos", "sid", "call_out", "call_in", "call_type", "call_time", "duration")
    with_tokens(calls, {"call_out": "caller", "call_in": "callee"}, secret).write.parquet(target)
    return spark.read.parquet(target)
