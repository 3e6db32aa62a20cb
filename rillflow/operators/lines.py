"""Lines in use: how many calls of a station overlap, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.operators.sequence import running_totals

HOUR_MS = 3_600_000


def hourly_line_load(calls: DataFrame) -> DataFrame:
    """The load of each ``sid`` and hour from ``calls`` (sid, start_ms, end_ms); a call holds its line up to ``end_ms``.

    Every call is cut at full hours, so that hours can be worked on by themselves. Within an hour, changes at the same
    millisecond are summed first; then the running sum of changes is the load. Long hours are summed minute by minute.
    """
    start, end = F.col("start_ms"), F.col("end_ms")
    hour_of = lambda at: at - F.pmod(at, F.lit(HOUR_MS))
    hours = F.sequence(hour_of(start), hour_of(end - 1), F.lit(HOUR_MS).cast("long"))
    cut = calls.where(end > start).withColumn("hour", F.explode(hours)).select(
        "sid", "hour", F.greatest(start, "hour").alias("since"), F.least(end, F.col("hour") + HOUR_MS).alias("until"))
    begins = F.struct(F.col("since").alias("at"), F.lit(1).cast("long").alias("change"), (F.col("until") - F.col("since")).alias("busy"))
    ends = F.struct(F.col("until").alias("at"), F.lit(-1).cast("long").alias("change"), F.lit(0).cast("long").alias("busy"))
    changes = cut.select("sid", "hour", F.inline(F.array(begins, ends))).where(F.col("at") < F.col("hour") + HOUR_MS)
    instants = changes.groupBy("sid", "hour", "at").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    load = running_totals(instants, ["sid", "hour"], "at", sums={"lines": F.col("change")}, range_rows=60_000)
    return load.groupBy("sid", "hour").agg(
        F.max(F.struct("lines", (-F.col("at")).alias("before"))).alias("peak"), F.sum("busy").alias("busy_ms"),
    ).select("sid", F.timestamp_millis("hour").alias("hour_start"), F.col("peak.lines").alias("peak_lines"),
             F.timestamp_millis(-F.col("peak.before")).alias("peak_at"), "busy_ms")
