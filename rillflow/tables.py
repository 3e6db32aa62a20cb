"""Declared schemas of the input tables and a loader that reads them by name.

Schemas are fixed before a job starts and never inferred from the data: the
loader projects and casts every column to its declared type, so a file with a
wider or differently typed layout fails early instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import use_utc

# Column name -> Spark SQL type of each input table.
SCHEMAS: dict[str, dict[str, str]] = {
    "call_log": {
        "sid": "string", "call_out": "string", "call_in": "string", "call_type": "string",
        "call_time": "bigint", "duration": "bigint", "feed_pos": "bigint",
    },
    "sensor_reading": {"id": "string", "ts": "bigint", "temperature": "double", "seq": "bigint"},
    "sensor_message": {
        "topic": "string", "partition": "int", "offset": "bigint", "key": "binary",
        "value": "binary", "timestamp": "timestamp", "timestampType": "int",
    },
    "text_line": {"path": "string", "line_no": "bigint", "line": "string", "arrival_ts": "timestamp"},
    "timed_word_line": {"seq": "bigint", "line": "string"},
    "person": {"person_id": "bigint", "name": "string"},
    "person_city": {"person_id": "bigint", "city": "string"},
    "name_age": {"name": "string", "age": "int", "version": "bigint"},
    "side_text": {"path": "string", "content": "string"},
    "keyed_value": {"seq": "bigint", "key": "bigint", "value": "bigint", "arrival_ts": "timestamp"},
    "word_tally": {"word": "string", "frequency": "int"},
    "call_delivery": {"sid": "string", "station_pos": "bigint", "call_time": "bigint", "arrival_time": "bigint"},
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string, e.g. for ``readStream.schema``."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name].items())


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name].items()])


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema (batch)."""
    use_utc(spark)
    return _typed(spark.read.parquet(table_path(folder, name)), name)


def load_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` as a file stream with its declared schema.

    ``folder`` may hold the table as one ``<name>.parquet`` file or as a folder of
    that name with many files; a directory is what a file stream watches.  A
    micro-batch takes all new files, or as many as one of the two limits allows.
    """
    use_utc(spark)
    reader = spark.readStream.schema(ddl(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(folder, name)
    try:
        is_dir = bool(spark.sparkContext._jvm) and is_directory(spark, path)
    except Exception:
        is_dir = False
    if is_dir:
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return _typed(df, name)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system Spark finds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
