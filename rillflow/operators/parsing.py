"""Parsers for delimited lines: call records, sensor readings, timed words and topic values.

They split with column expressions (not a CSV reader) so that extra fields can be
ignored and a bad line becomes ``ok = false`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions import format_utc_millis, java_split, java_trim, millis_to_time, strict_double, strict_long

#: Greatest epoch milliseconds that a timestamp of microseconds holds.
MOST_MILLIS = (2**63 - 1) // 1000
CALL_FIELDS = ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


def decode_utf8(binary) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    c = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(c.cast("string"))


def parse_call_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Comma-separated call lines to typed rows; every field trimmed; ``ok`` flags bad lines.

    Fields after the sixth are ignored.  ``ok`` is false when a line has fewer than
    six fields or a number field is empty or not a base-10 integer (that number is
    then null).
    """
    parts = F.split(F.col(line_col), ",")
    fields = [java_trim(_field(parts, i + 1)) for i in range(6)]
    call_time, duration = strict_long(fields[4]), strict_long(fields[5])
    ok = (F.size(parts) >= 6) & call_time.isNotNull() & duration.isNotNull()
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        *[fields[i].alias(CALL_FIELDS[i]) for i in range(4)],
        call_time.alias("call_time"), duration.alias("duration"), ok.alias("ok"),
    )


def parse_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id,seconds,temperature`` lines to readings; the id is kept as is, numbers are trimmed.

    Fields after the third are ignored.  When a line has fewer than three fields or
    a number does not parse, ``ok`` is false and both numbers are null.
    """
    parts = F.split(F.col(line_col), ",")
    ts = strict_long(java_trim(_field(parts, 2)))
    temp = strict_double(java_trim(_field(parts, 3)))
    ok = (F.size(parts) >= 3) & ts.isNotNull() & temp.isNotNull()
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        _field(parts, 1).alias("id"),
        F.when(ok, ts).alias("ts"), F.when(ok, temp).alias("temperature"), ok.alias("ok"),
    )


def parse_sensor_csv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strict form for topic values: exactly three trimmed fields, else all values null and ``ok`` false."""
    parts = F.transform(F.split(F.col(line_col), ","), lambda x: java_trim(x))
    ts = strict_long(_field(parts, 2))
    temp = strict_double(_field(parts, 3))
    ok = F.coalesce((F.size(parts) == 3) & ts.isNotNull() & temp.isNotNull(), F.lit(False))
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        F.when(ok, _field(parts, 1)).alias("id"), F.when(ok, ts).alias("ts"),
        F.when(ok, temp).alias("temperature"), ok.alias("ok"),
    )


def parse_timed_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word,epoch_millis`` lines to word, ts_ms and UTC date text; ``ok`` flags bad lines.

    Trailing empty fields are dropped first; the word is not trimmed; the time must
    be an optional minus sign and digits.  Times beyond what a timestamp holds have no date.
    """
    parts = java_split(line_col, ",")
    raw_ts = _field(parts, 2)
    ts = F.when(raw_ts.rlike(r"^-?[0-9]+\z"), raw_ts.try_cast("bigint"))
    ok = (F.size(parts) >= 2) & ts.isNotNull()
    ts_ok = F.when(ok, ts)
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        F.coalesce(_field(parts, 1), F.lit("")).alias("word"), ts_ok.alias("ts_ms"),
        format_utc_millis(millis_to_time(F.when(F.abs(ts_ok) <= MOST_MILLIS, ts_ok))).alias("date"), ok.alias("ok"),
    )
