"""A search index over text files: which lines of which file hold a word.

The index is a folder with two tables. ``entries`` is split into shards by the hash of the word and sorted by word, so a
search reads a small part of one shard. ``files`` notes when each file was last indexed; older entries of a file no
longer count. An update therefore writes new entries for its own files and leaves all others as they are.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"
SHARDS = 64
ENTRIES = "word string, path string, occurrences bigint, line_nos array<bigint>, load bigint, shard int"


def _shard(word: Column) -> Column:
    return F.pmod(F.crc32(F.encode(word, "UTF-8")), F.lit(SHARDS)).cast("int")


def word_entries(lines: DataFrame) -> DataFrame:
    """For each lower-case word and ``path``, how often it occurs and the numbers of the lines that hold it."""
    words = lines.select("path", "line_no", F.explode(F.regexp_extract_all("line", F.lit(WORD), F.lit(0))).alias("word"))
    by_line = words.groupBy(F.lower("word").alias("word"), "path", "line_no").agg(F.count("*").alias("n"))
    return by_line.groupBy("word", "path").agg(
        F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def update_index(lines: DataFrame, index: str) -> None:
    """Index the files of ``lines`` (``path``, ``line_no``, ``line``) anew; each must be there with all its lines.

    The note in ``files`` is written last, so an update that fails halfway changes nothing.
    """
    load = F.lit(time.time_ns())
    entries = word_entries(lines).withColumn("load", load).withColumn("shard", _shard(F.col("word")))
    entries.repartitionByRange("shard", "word", "path").sortWithinPartitions("shard", "word", "path").write.mode(
        "append").partitionBy("shard").parquet(f"{index}/entries")
    lines.select("path").distinct().withColumn("load", load).write.mode("append").parquet(f"{index}/files")


def read_index(spark: SparkSession, index: str, word: str | None = None) -> DataFrame:
    """The current entries of all words, or those of one ``word`` in any case."""
    entries = spark.read.schema(ENTRIES).parquet(f"{index}/entries")
    if word is not None:
        sought = F.lower(F.lit(word))
        entries = entries.where((F.col("shard") == _shard(sought)) & (F.col("word") == sought))
    current = spark.read.schema("path string, load bigint").parquet(f"{index}/files").groupBy("path").agg(F.max("load").alias("load"))
    return entries.join(current, ["path", "load"]).select("word", "path", "occurrences", "line_nos")
