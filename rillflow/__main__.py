"""Command-line entry points for the streaming jobs.

    python -m rillflow [JOB] --input FOLDER [--state FOLDER] [--until-idle]

With no JOB the sliding word count runs: it watches ``--input`` for new text
files (or, with ``--table``, for ``text_line`` Parquet files) and keeps the
per-window counts in an upsert table under ``--state``.  Without
``--until-idle`` a job runs until stopped, one micro-batch per ``--trigger``;
stopping and starting it again with the same ``--state`` resumes from its
checkpoint.  Every job prints the folder its results are written to.  Jobs that
write a window when it closes leave the last ones open; with ``--until-idle`` they
also write all windows, open ones included, to a new folder, and print it.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rillflow.operators.calls import success_closing_windows
from rillflow.plans import keyed, text, words
from rillflow.session import job_folder, use_utc
from rillflow.sources.files import text_lines
from rillflow.streaming.runner import use_rocksdb_state
from rillflow.streaming.windowed import partials_writer
from rillflow.tables import load_stream

DEFAULT_JOB = "sliding_word_count"


def _word_lines(spark: SparkSession, args) -> object:
    if args.table:
        return load_stream(spark, args.input, "text_line", args.max_files)
    lines = text_lines(spark, args.input, stream=True, max_files_per_trigger=args.max_files)
    return lines.withColumn("arrival_ts", F.current_timestamp())


def _keyed_job(keyed_flag: bool, measure: str):
    def build(spark, args):
        stream = load_stream(spark, args.input, "keyed_value", args.max_files)
        aggregate = keyed.keyed_sums if measure == "sum" else keyed.keyed_counts
        writer = partials_writer(f"{args.state}/table", lambda df: aggregate(df, keyed_flag))
        return stream.writeStream.foreachBatch(writer), "table"

    return build


def _sliding(spark, args):
    writer = partials_writer(f"{args.state}/table", text.second_counts)
    return _word_lines(spark, args).writeStream.foreachBatch(writer), "table"


#: Jobs that write a window when it closes: their table, and the windows for a state folder.
CLOSING_JOBS = {
    "hop_call_stats": ("call_log", lambda path: success_closing_windows(path, 5000, 3000, 2000)),
    "window_sorted_events": ("timed_word_line", words.sorted_events_windows),
}


def _closing_job(name: str):
    def build(spark, args):
        table, windows = CLOSING_JOBS[name]
        stream = load_stream(spark, args.input, table, args.max_files)
        return stream.writeStream.foreachBatch(windows(f"{args.state}/state").process), "state/windows"

    return build


JOBS = {
    "sliding_word_count": _sliding,
    "tumble_sum_keyed": _keyed_job(True, "sum"),
    "tumble_sum_all": _keyed_job(False, "sum"),
    "tumble_count_keyed": _keyed_job(True, "count"),
    "tumble_count_all": _keyed_job(False, "count"),
    **{name: _closing_job(name) for name in CLOSING_JOBS},
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rillflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", default=DEFAULT_JOB, choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder the job reads (watched for new files)")
    parser.add_argument("--state", help="folder for checkpoint, state and results (default: under spark.checkpoint.dir)")
    parser.add_argument("--table", action="store_true", help="read text_line Parquet files instead of raw text")
    parser.add_argument("--trigger", default="1 second", help="micro-batch interval when running continuously")
    parser.add_argument("--until-idle", action="store_true", help="process what is available, then stop")
    parser.add_argument("--max-files-per-trigger", dest="max_files", type=int, default=1000,
                        help="input files per micro-batch, bounding batch size on large backlogs")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rillflow-{args.job}").getOrCreate()
    use_utc(spark)
    use_rocksdb_state(spark)
    args.state = args.state or job_folder(spark, args.job)
    writer, results = JOBS[args.job](spark, args)
    writer = writer.option("checkpointLocation", f"{args.state}/checkpoint")
    writer = writer.trigger(availableNow=True) if args.until_idle else writer.trigger(processingTime=args.trigger)
    query = writer.start()
    print(f"{args.job}: results in {args.state}/{results}", flush=True)
    query.awaitTermination()
    if args.until_idle and args.job in CLOSING_JOBS:
        whole = f"{args.state}/all-windows-{time.time_ns()}"
        CLOSING_JOBS[args.job][1](f"{args.state}/state").result(spark, flush=True).write.parquet(whole)
        print(f"{args.job}: all windows in {whole}", flush=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
