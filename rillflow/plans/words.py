"""Timed-word jobs: parsing 'word,millis' lines, sorted events per window, and publishing the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators import parsing as P
from rillflow.operators.windows import window_open, with_feed_watermark, with_windows
from rillflow.session import job_folder
from rillflow.sinks.lists import FolderLists, folder_list_contents, list_pusher
from rillflow.sinks.topics import messages, publish_stream, read_published
from rillflow.streaming.closing import ClosingWindows
from rillflow.streaming.runner import run_until_idle
from rillflow.tables import load, load_stream


def parse_timed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every 'word,epoch_millis' line as word, ts_ms, UTC date text and an ``ok`` flag."""
    return P.parse_timed_words(load(spark, folder, "timed_word_line"))


TIMED_WORDS_SQL = """
WITH s AS (SELECT seq, line, string_split(line, ',') AS p0 FROM timed_word_line),
t AS (SELECT *, CASE WHEN line = '' THEN [''] ELSE
        p0[1:coalesce(list_max(list_transform(generate_series(1, len(p0)), lambda i: CASE WHEN p0[i] = '' THEN 0 ELSE i END)), 0)]
      END AS p FROM s),
u AS (SELECT *, len(p) >= 2 AND regexp_full_match(p[2], '-?[0-9]+') AS good FROM t)
SELECT seq, coalesce(p[1], '') AS word, CASE WHEN good THEN CAST(p[2] AS BIGINT) END AS ts_ms,
       CASE WHEN good THEN strftime(epoch_ms(CAST(p[2] AS BIGINT)), '%Y-%m-%d %H:%M:%S.%g') END AS date,
       coalesce(good, false) AS ok
FROM u
"""


def _sorted_events_prepare(batch: DataFrame) -> DataFrame:
    parsed = P.parse_timed_words(batch).where("ok")
    return parsed.select("seq", F.col("ts_ms").alias("time_ms"), F.lit(True).alias("use"), "word")


def sorted_events_windows(path: str) -> ClosingWindows:
    """Per word and 3-second window: count and sorted event times; watermark = greatest time seen - 10 s."""
    return ClosingWindows(
        path, ["word"], 3000, None, 10_000, _sorted_events_prepare,
        partial=[F.count(F.lit(1)).alias("cnt"), F.collect_list("time_ms").alias("event_times")],
        merge=[F.sum("cnt").alias("cnt"), F.flatten(F.collect_list("event_times")).alias("event_times")],
        final=["word", "window_start", "window_end", "cnt", F.sort_array("event_times").alias("event_times")],
        order_col="seq",
    )


def window_sorted_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stream job: windows emitted once when they close, the rest flushed when the input ends."""
    job = job_folder(spark, "window_sorted_events")
    return run_window_sorted_events(spark, folder, job, flush=True)


def run_window_sorted_events(spark: SparkSession, folder: str, job: str, flush: bool = True,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run or resume the sorted-events stream over ``folder`` with state and checkpoint in ``job``."""
    closing = sorted_events_windows(f"{job}/state")
    stream = load_stream(spark, folder, "timed_word_line", max_files_per_trigger)
    run_until_idle(stream.writeStream.foreachBatch(closing.process), f"{job}/checkpoint")
    return closing.result(spark, flush=flush)


def window_sorted_events_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch twin of the stream job over the whole table."""
    rows = _sorted_events_prepare(load(spark, folder, "timed_word_line"))
    marked = with_feed_watermark(rows, "seq", "time_ms", 10_000).withColumn("event_time", F.timestamp_millis("time_ms"))
    pairs = with_windows(marked, "event_time", 3000).where(window_open())
    return pairs.groupBy("word", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list("time_ms")).alias("event_times")
    )


SORTED_EVENTS_SQL = f"""
WITH parsed AS ({TIMED_WORDS_SQL}),
ok AS (SELECT seq, word, ts_ms FROM parsed WHERE ok),
m AS (SELECT seq, max(ts_ms) AS mx FROM ok GROUP BY seq),
w AS (SELECT seq, max(mx) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm FROM m),
k AS (SELECT ok.*, ts_ms // 3000 * 3000 AS ws, wm FROM ok JOIN w USING (seq))
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end, count(*) AS cnt,
       list_sort(list(ts_ms)) AS event_times
FROM k WHERE wm IS NULL OR ws + 3000 - 1 > wm GROUP BY word, ws
"""


def kafka_string_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Every timed-word line published as a message (null key) on a topic; the messages read back."""
    job = job_folder(spark, "kafka_string_sink")
    lines = load_stream(spark, folder, "timed_word_line")
    run_until_idle(publish_stream(messages(lines, F.col("line")), "timed-words", path=f"{job}/topics"),
                   f"{job}/checkpoint")
    return read_published(spark, f"{job}/topics", "timed-words").select(F.col("value").cast("string").alias("value"))


LINES_SQL = "SELECT line AS value FROM timed_word_line"


def redis_list_sink(spark: SparkSession, folder: str, list_name: str = "timed-words",
                    open_store=None) -> DataFrame:
    """Every timed-word line pushed onto one list, one store connection per task; contents as counts.

    ``open_store`` builds a task's store client, e.g. ``lambda: RedisLists(host)``;
    by default the lists are kept in a folder store under the job folder, whose
    contents are returned.
    """
    job = job_folder(spark, "redis_list_sink")
    store = f"{job}/lists"
    opener = open_store or (lambda: FolderLists(store))
    lines = load_stream(spark, folder, "timed_word_line")
    writer = lines.writeStream.foreachBatch(list_pusher(F.lit(list_name), F.col("line"), opener))
    run_until_idle(writer, f"{job}/checkpoint")
    return folder_list_contents(spark, store)


LIST_COUNTS_SQL = "SELECT 'timed-words' AS list_key, line AS value, count(*) AS copies FROM timed_word_line GROUP BY line"
