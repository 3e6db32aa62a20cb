"""Readings over time: a regular series between irregular points, nearest readings of two inputs, exact medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.sequence import previous_value, running_totals


def regular_series(points: DataFrame, key: str, time: str, value: str, step: int) -> DataFrame:
    """``value`` at all multiples of ``step`` seconds between the first and last point of each ``key``.

    ``points`` has one row a key and ``time`` (epoch seconds). Between two points the value lies on the straight line
    that joins them; ``gap_seconds`` is their distance, 0 at a point. Each point fills the stretch back to the one
    before it, so busy keys are split by time.
    """
    near = previous_value(points.select(key, time, value, F.struct(time, value).alias("point")), [key], time, "point", "before")
    at, then = F.col(time), F.col("before")[time]
    start = F.coalesce(then + 1, at)
    first = start + F.pmod(-start, F.lit(step))
    grid = near.select("*", F.explode(F.when(first <= at, F.sequence(first, at, F.lit(step).cast("bigint")))).alias("grid"))
    share = (F.col("grid") - then) / (at - then)
    on_point = F.col("grid") == at
    return grid.select(
        key, F.timestamp_seconds("grid").alias("grid_time"),
        F.when(on_point, F.col(value)).otherwise(F.col("before")[value] * (1 - share) + F.col(value) * share).alias(value),
        F.when(on_point, F.lit(0)).otherwise(at - then).cast("bigint").alias("gap_seconds"))


def with_nearest(readings: DataFrame, others: DataFrame, key: str, time: str, value: str, bound: int) -> DataFrame:
    """Each reading with ``partner``: ``value`` of the row of ``others`` nearest in time, at most ``bound`` seconds away.

    ``others`` has one row a ``key`` and ``time`` (epoch seconds); of two equally near rows the earlier counts. Both
    inputs are cut into stretches of time, and rows of ``others`` near an edge go to both sides, so that no stretch
    needs another one.
    """
    width = max(bound, 3600)

    def stretch(seconds):
        return F.call_function("div", seconds - F.pmod(seconds, F.lit(width)), F.lit(width))

    at = F.col(time)
    edges = F.array_distinct(F.array(stretch(at - bound), stretch(at), stretch(at + bound)))
    known = others.select(key, time, F.struct(F.col(time).alias("at"), F.col(value).alias("value")).alias("known"),
                          F.lit(None).cast("double").alias(value), F.explode(edges).alias("stretch"))
    asked = readings.select(key, time, F.lit(None).cast(known.schema["known"].dataType).alias("known"), value,
                            stretch(at).alias("stretch"))
    by = Window.partitionBy(key, "stretch")
    reach = (Window.unboundedPreceding, Window.currentRow)
    both = known.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
    near = both.withColumn("earlier", F.last("known", ignorenulls=True).over(by.orderBy(F.asc(time)).rangeBetween(*reach))
                           ).withColumn("later", F.last("known", ignorenulls=True).over(by.orderBy(F.desc(time)).rangeBetween(*reach)))
    back, ahead = at - F.col("earlier.at"), F.col("later.at") - at
    take_earlier = (back <= bound) & (ahead.isNull() | (back <= ahead))
    partner = F.when(take_earlier, F.col("earlier.value")).when(ahead <= bound, F.col("later.value"))
    return near.where("asks").select(key, time, value, partner.alias("partner"))


def exact_medians(counts: DataFrame, key: str, value: str) -> DataFrame:
    """The exact ``median`` of the non-null values of each ``key``: the mean of the middle two for an even number.

    ``counts`` has each value once a key, with its number ``n``. The numbers are added up in stretches of one unit of the
    value, so no task holds all of a key. The median of nulls alone is null.
    """
    unit = F.greatest(F.least(F.floor(value).cast("double"), F.lit(9e18)), F.lit(-9e18)).cast("bigint")
    number = F.when(F.col(value).isNull(), F.lit(0)).otherwise(F.col("n"))
    ranked = running_totals(counts.withColumn("unit", F.when(F.col(value).isNotNull(), unit)), [key], "unit",
                            sums={"up_to": number}, range_rows=1, tiebreak=[F.col(value)])
    sizes = counts.groupBy(key).agg(F.sum(number).alias("size"))
    middle = [F.min(F.when(2 * F.col("up_to") >= F.col("size") + extra, F.col(value))) / 2 for extra in (0, 1)]
    return ranked.join(sizes, key).groupBy(key).agg((middle[0] + middle[1]).alias("median"))
