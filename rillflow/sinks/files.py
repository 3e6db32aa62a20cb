"""Text and headerless CSV output that reads back to the same rows.

Spark's CSV writer trims white space by default; these sinks keep values
unchanged, write nulls as empty unquoted fields and empty strings as ``""``, and
escape quotes by doubling them, so a reader with the same options gets back
exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, an unquoted empty field is null and a quoted one ("") is the empty string.  Spark
# maps any field equal to nullValue to null after parsing, so nullValue is set to a text
# that never occurs in data (U+0000) to keep "" apart from a missing value.
CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",  # a quoted value may hold line breaks, which a stated lineSep keeps as they are
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "inferSchema": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as headerless CSV files under ``path`` (one file per task); an existing path is an error."""
    w = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV files with a declared schema; a malformed line fails the read."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-string-column DataFrame as text files, one LF-terminated line per row."""
    df.write.mode(mode).option("lineSep", "\n").text(path)


def create_csv_table(spark: SparkSession, name: str, schema: str, path: str, read_options: bool = False) -> None:
    """Declare an external headerless CSV table over ``path`` with its schema.

    With ``read_options`` the table reads existing files strictly (the reader's
    options, failing on malformed lines); otherwise it is set up for inserts.
    """
    chosen = CSV_READ_OPTIONS if read_options else {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    def literal(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'").replace("\x00", "\\u0000") + "'"

    opts = ", ".join(f"'{k}' {literal(v)}" for k, v in chosen.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING csv OPTIONS ({opts}) LOCATION '{path}'")


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                      replace_partitions: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``; rows of one partition gather in few files of even size.

    With ``replace_partitions`` only the partitions present in ``df`` are replaced
    (dynamic overwrite), so reloading the same rows leaves the table unchanged;
    otherwise the rows are appended.  Use it only on a table the job owns.
    """
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).format(fmt)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)


def replace_dates(df: DataFrame, path: str, dates: DataFrame, key: str, date: str = "call_date") -> None:
    """Write ``df`` to the table at ``path``, partitioned by ``date``, in place of all rows of the given ``dates``.

    Spark replaces only partitions that get rows. So a date that has none now gets one without values, which
    :func:`read_dates` leaves out; column ``key`` has to be filled in all others.
    """
    bare = dates.select(date).distinct().join(df.select(date).distinct(), date, "left_anti")
    write_partitioned(df.unionByName(bare, allowMissingColumns=True), path, [date], replace_partitions=True)


def read_dates(spark: SparkSession, path: str, schema, key: str) -> DataFrame:
    """The table that :func:`replace_dates` wrote; without any dates it is empty."""
    return spark.read.schema(schema).parquet(path).where(F.col(key).isNotNull())
