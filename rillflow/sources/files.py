"""File sources: lines of text files and headerless CSV with a declared schema, batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sinks.files import CSV_READ_OPTIONS

CALL_CSV_SCHEMA = "sid string, call_out string, call_in string, call_type string, call_time bigint, duration bigint"


def text_lines(spark: SparkSession, path: str, stream: bool = False, line_sep: str | None = "\n",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of the text files under ``path`` (``line``), with the file each came from.

    Lines end at ``line_sep`` (LF by default, so a carriage return stays part of
    its line; ``None`` accepts LF, CR and CRLF).  As a stream, new files dropped
    into the watched folder are picked up as they land.
    """
    reader = spark.readStream if stream else spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.text(path)
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"))


def csv_table(spark: SparkSession, path: str, schema: str, stream: bool = False) -> DataFrame:
    """Headerless CSV files read with a declared schema; nothing is inferred and a malformed line fails.

    Unquoted empty fields are null, ``""`` is the empty string, white space is kept.
    """
    reader = (spark.readStream if stream else spark.read).schema(schema).options(**CSV_READ_OPTIONS)
    return reader.csv(path)


def call_csv(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Call-log CSV files (sid, call_out, call_in, call_type, call_time, duration)."""
    return csv_table(spark, path, CALL_CSV_SCHEMA, stream)
