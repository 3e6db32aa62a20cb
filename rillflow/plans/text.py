"""Text-line jobs: word counts written as CSV, ranked words, tokens, string functions and side files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillflow.functions import concat_text, java_hash32, java_split, java_trim, utf16_length
from rillflow.functions.text import WHITESPACE
from rillflow.operators import joins as J
from rillflow.operators import text as T
from rillflow.operators.search import read_index, update_index
from rillflow.session import job_folder
from rillflow.sinks import files as K
from rillflow.sources.files import text_lines
from rillflow.streaming.windowed import flush_open_windows, run_windowed_append, run_window_partials, windowed, windowed_output
from rillflow.tables import load, load_stream


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "text_line")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every whitespace-separated word over all lines (not written anywhere)."""
    return T.word_count(_lines(spark, folder).select("line"))


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over all lines of the text_line table, written as headerless CSV files and read back."""
    return write_word_counts(spark, word_counts(spark, folder))


def count_words_in_files(spark: SparkSession, text_path: str) -> DataFrame:
    """Word count over the text files under ``text_path`` (one row per line), written as CSV and read back."""
    return write_word_counts(spark, T.word_count(text_lines(spark, text_path).select("line")))


def write_word_counts(spark: SparkSession, counts: DataFrame) -> DataFrame:
    out = job_folder(spark, "file_word_count") + "/counts"
    K.write_csv(counts, out)
    return K.read_csv(spark, out, "word string, cnt bigint")


# Java-style whitespace split in DuckDB: split at each of the six whitespace characters,
# then cut the trailing empty pieces.
_PIECES = r"""
WITH s AS (SELECT *, regexp_split_to_array(line, '[ \t\n\x0B\f\r]') AS p FROM text_line),
t AS (SELECT *, CASE WHEN line = '' THEN [''] ELSE
        p[1:coalesce(list_max(list_transform(generate_series(1, len(p)), lambda i: CASE WHEN p[i] = '' THEN 0 ELSE i END)), 0)]
      END AS pieces FROM s)
"""

WORD_COUNT_SQL = _PIECES + "SELECT word, count(*) AS cnt FROM (SELECT unnest(pieces) AS word FROM t) GROUP BY word"


def top_words(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-empty words of the whitespace word count, ranked."""
    return T.top_words(word_counts(spark, folder), n)


TOP_WORDS_SQL = _PIECES + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM (
  SELECT word, count(*) AS cnt FROM (SELECT unnest(pieces) AS word FROM t) WHERE word <> '' GROUP BY word)
ORDER BY cnt DESC, word LIMIT 20
"""


def distinct_nonword_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pieces of all lines split at runs of characters outside A-Z, a-z, 0-9 and underscore."""
    return T.distinct_tokens(_lines(spark, folder).select("line"))


_NONWORD_PIECES = r"""
WITH s AS (SELECT *, regexp_split_to_array(line, '[^A-Za-z0-9_]+') AS p FROM text_line),
t AS (SELECT *, CASE WHEN line = '' THEN [''] ELSE
        p[1:coalesce(list_max(list_transform(generate_series(1, len(p)), lambda i: CASE WHEN p[i] = '' THEN 0 ELSE i END)), 0)]
      END AS pieces FROM s)
"""

DISTINCT_TOKENS_SQL = _NONWORD_PIECES + "SELECT DISTINCT unnest(pieces) AS word FROM t"


def partition_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence with its position, tokenized once per partition with set-up and tear-down."""
    return T.tokenize_partitions(_lines(spark, folder))


PARTITION_TOKENS_SQL = _NONWORD_PIECES + """
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, pieces[pos] AS word
FROM t, generate_series(1, len(pieces)) g(pos) WHERE len(pieces) > 0
"""


def scalar_string(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: whitespace pieces, trimmed text, UTF-16 length, 32-bit hash and a labelled copy."""
    return _lines(spark, folder).select(
        "path", "line_no", java_split("line", WHITESPACE).alias("pieces"), java_trim("line").alias("trimmed"),
        utf16_length("line").alias("utf16_len"), java_hash32("line").alias("hash32"),
        concat_text("path", F.lit(":"), F.col("line_no"), F.lit(": "), "line").alias("labelled"),
    )


def scalar_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Per line: pieces, their count, first piece, sorted pieces, and the age of the first piece by name."""
    pieces = java_split("line", WHITESPACE)
    lines = _lines(spark, folder).select(
        "path", "line_no", pieces.alias("pieces"), F.size(pieces).alias("n"),
        F.try_element_at(pieces, F.lit(1)).alias("first_piece"), F.array_sort(pieces).alias("sorted_pieces"),
    )
    ages = J.latest_by_version(load(spark, folder, "name_age"), "name", ["age"])
    out = J.lookup(lines, "first_piece", ages, "name", ["age"])
    return out.select(
        "path", "line_no", "pieces", "n", "first_piece", "sorted_pieces", F.col("age").alias("age_of_first")
    )


SCALAR_COLLECTION_SQL = _PIECES + """
, a AS (SELECT name, arg_max_null(age, version) AS age FROM name_age GROUP BY name)
SELECT path, line_no, pieces, CAST(len(pieces) AS INTEGER) AS n, pieces[1] AS first_piece,
       list_sort(pieces) AS sorted_pieces, a.age AS age_of_first
FROM t LEFT JOIN a ON a.name = t.pieces[1]
"""


def row_counter_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write every line to a text folder and report the rows counted while writing."""
    out = job_folder(spark, "row_counter_text_sink") + "/lines"
    counted = Observation("rows_written")
    lines = _lines(spark, folder).select("line").observe(counted, F.count(F.lit(1)).alias("rows"))
    K.write_text(lines, out)
    return spark.createDataFrame([(int(counted.get["rows"]),)], "rows bigint")


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM text_line"


def side_file_enrich(spark: SparkSession, folder: str, file: str = "side/notes-1.txt") -> DataFrame:
    """Every line followed by 22 tildes and the whole content of one side file."""
    content = J.side_file_content(load(spark, folder, "side_text"), file)
    return J.append_side_file(_lines(spark, folder).select("path", "line_no", "line"), "line", content, "~" * 22,
                              "enriched").select("path", "line_no", "enriched")


SIDE_FILE_SQL = """
SELECT t.path, t.line_no, t.line || repeat('~', 22) || s.content AS enriched
FROM text_line t, (SELECT content FROM side_text WHERE path = 'side/notes-1.txt') s
"""


def word_frequency_sum(spark: SparkSession, folder: str) -> DataFrame:
    """SQL total of reported frequencies per word, words compared exactly as stored."""
    return spark.sql(
        "SELECT word, sum(frequency) AS frequency FROM {tally} GROUP BY word", tally=load(spark, folder, "word_tally")
    )


WORD_FREQUENCY_SQL = "SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_tally GROUP BY word"


SCALAR_STRING_SQL = _PIECES + r"""
, u AS (
  SELECT *, flatten([[0]] || list_transform(CASE WHEN line = '' THEN [] ELSE string_split(line, '') END,
      lambda c: CASE WHEN unicode(c) > 65535
                     THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                     ELSE [unicode(c)] END)) AS units
  FROM t)
SELECT path, line_no, pieces,
       regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
       CAST(len(units) - 1 AS INTEGER) AS utf16_len,
       CAST(CASE WHEN list_reduce(units, lambda h, x: (h * 31 + x) % 4294967296) >= 2147483648
                 THEN list_reduce(units, lambda h, x: (h * 31 + x) % 4294967296) - 4294967296
                 ELSE list_reduce(units, lambda h, x: (h * 31 + x) % 4294967296) END AS INTEGER) AS hash32,
       path || ':' || CAST(line_no AS VARCHAR) || ': ' || line AS labelled
FROM u
"""


# Streaming word counts over sliding processing-time windows (arrival_ts stands for the
# time a line was read; it is the event-time column of the stream).

def _timed_words(lines: DataFrame) -> DataFrame:
    return lines.select("arrival_ts", F.explode(java_split("line", WHITESPACE)).alias("word"))


def sliding_counts(lines: DataFrame) -> DataFrame:
    """Word occurrences per 5-second window starting every second."""
    return windowed(_timed_words(lines), "arrival_ts", 5000, 1000, ["word"], [F.count(F.lit(1)).alias("cnt")])


def _line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return load_stream(spark, folder, "text_line").withWatermark("arrival_ts", "0 seconds")


def second_counts(lines: DataFrame) -> DataFrame:
    """Word occurrences per second; each second's count is a part of five sliding windows."""
    return windowed(_timed_words(lines), "arrival_ts", 1000, None, ["word"], [F.count(F.lit(1)).alias("cnt")])


def windows_of_seconds(seconds: DataFrame) -> DataFrame:
    """Counts per 5-second window starting every second, from counts per second, as the command line's job keeps them."""
    second = F.expr("INTERVAL 1 SECOND")
    starts = F.sequence(F.col("window_start") - 4 * second, F.col("window_start"), second)
    spread = seconds.select("word", F.explode(starts).alias("window_start"), "cnt")
    return spread.groupBy("word", "window_start").agg(F.sum("cnt").alias("cnt")).select(
        "word", "window_start", (F.col("window_start") + 5 * second).alias("window_end"), "cnt")


BLOCK = 20  # sliding windows that are counted in one row


def block_counts(lines: DataFrame) -> DataFrame:
    """Word occurrences of 20 sliding windows at a time: ``cnt_i`` is that of the window starting ``i`` seconds into the block.

    A block lasts until its last window ends. Most words fall into one block but always into five windows, so there is
    far less to group, shuffle and keep as state.
    """
    words = _timed_words(lines).withColumn("window", F.window("arrival_ts", f"{BLOCK + 4} seconds", f"{BLOCK} seconds"))
    second = F.unix_seconds("arrival_ts") - F.unix_seconds("window.start")
    counts = words.withColumn("second", second).groupBy("word", "window").agg(
        *[F.count_if(F.col("second").between(i, i + 4)).alias(f"cnt_{i}") for i in range(BLOCK)])
    return counts.select("word", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         *[f"cnt_{i}" for i in range(BLOCK)])


def windows_of_blocks(blocks: DataFrame) -> DataFrame:
    """Counts per 5-second window starting every second, from the counts of whole blocks."""
    each = F.posexplode(F.array(*[f"cnt_{i}" for i in range(BLOCK)])).alias("i", "cnt")
    start = F.unix_seconds("window_start") + F.col("i")
    return blocks.select("word", "window_start", each).where("cnt > 0").select(
        "word", F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + 5).alias("window_end"), "cnt")


def sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming word count over sliding 5 s / 1 s windows of arrival time; the final table is read back."""
    job = job_folder(spark, "sliding_word_count")
    lines = load_stream(spark, folder, "text_line", max_bytes_per_trigger=32 << 20)
    return windows_of_blocks(run_window_partials(lines, block_counts, ["word"], job))


def run_restartable_word_count(spark: SparkSession, folder: str, job: str, end_of_input: bool) -> DataFrame:
    """Run or resume the append-mode sliding word count; with ``end_of_input`` flush open windows."""
    watermark = run_windowed_append(windows_of_blocks(block_counts(_line_stream(spark, folder))), job)

    def tail_counts(since):
        lines = _lines(spark, folder)
        return sliding_counts(lines if since is None else lines.where(F.col("arrival_ts") > since))

    if end_of_input:
        flush_open_windows(spark, job, tail_counts, ["word"], watermark, (BLOCK + 4) * 1000)
    return windowed_output(spark, job, flushed=end_of_input).select("word", "window_start", "window_end", "cnt")


def restartable_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding word count as a restartable job writing each closed window once; flushed at the end."""
    return run_restartable_word_count(spark, folder, job_folder(spark, "restartable_word_count"), end_of_input=True)


SLIDING_WORD_COUNT_SQL = _PIECES + """
, w AS (SELECT unnest(pieces) AS word, epoch_us(arrival_ts) // 1000000 AS sec FROM t)
SELECT word, make_timestamp((sec - k) * 1000000) AS window_start, make_timestamp((sec - k + 5) * 1000000) AS window_end,
       count(*) AS cnt
FROM w, range(5) r(k) GROUP BY word, sec - k
"""


def trending_words(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """For every hour of the text stream, the ``top`` words whose use rose most against the hour before."""
    return run_trending_words(spark, folder, job_folder(spark, "trending_words"), top)


def run_trending_words(spark: SparkSession, folder: str, job: str, top: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count (or go on counting) words by hour in ``job`` and rank them; late lines change their hour and the next."""
    hourly = lambda lines: windowed(_timed_words(lines).where("word != ''"), "arrival_ts", 3_600_000, None, ["word"],
                                    [F.count(F.lit(1)).alias("cnt")])
    counts = run_window_partials(load_stream(spark, folder, "text_line", max_files_per_trigger), hourly, ["word"], job)
    return T.rising_words(counts.select("word", F.col("window_start").alias("hour_start"), "cnt"), top)


TRENDING_WORDS_SQL = r"""
WITH w AS (SELECT epoch_us(arrival_ts) // 3600000000 AS h, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]')) AS word FROM text_line),
c AS (SELECT h, word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY ALL),
r AS (SELECT c.*, coalesce(b.cnt, 0) AS previous FROM c LEFT JOIN c b ON b.word = c.word AND b.h = c.h - 1)
SELECT make_timestamp(h * 3600000000) AS hour_start,
       CAST(row_number() OVER (PARTITION BY h ORDER BY cnt - previous DESC, cnt DESC, word) AS INTEGER) AS rank,
       word, cnt, previous, cnt - previous AS rise
FROM r WHERE cnt > previous QUALIFY rank <= 10
"""


def text_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """A new search index over all text files: the lines of each file that hold a word, whatever its case and punctuation."""
    index = job_folder(spark, "text_search_index")
    update_index(load(spark, folder, "text_line"), index)
    return read_index(spark, index)


SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT path, line_no, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM text_line)
SELECT word, path, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos FROM w GROUP BY word, path
"""
