"""Ingestion and merging give the one-batch result however the input is split, also with empty batches."""

import random

import pytest

from rillflow.operators.calls import StationTotalsMerge
from rillflow.operators.ingest import ReadingIngest

# Made-up topic records: the third and fourth are retries of the first, and the fourth was written before it.
RECORDS = [(0, 5, 50, b"a", "a", 100, 1.5, True), (0, 6, 51, b"?", None, None, None, False),
           (1, 2, 60, b"a", "a", 100, 1.5, True), (1, 1, 40, b"a", "a", 100, 1.5, True),
           (1, 3, 61, b"b", "b", 7200, None, True), (0, 7, 62, b"b", "b", 7200, 2.0, True)]
RECORD_SCHEMA = ("partition int, offset bigint, timestamp bigint, value binary, id string, ts bigint, "
                 "temperature double, ok boolean")
# Made-up calls; position 1 is delivered twice.
CALLS = [(0, "s", "success", 10, 3), (1, "s", "busy", 20, 0), (2, "t", "success", 30, None), (1, "s", "busy", 20, 0),
         (1 << 21, "t ", "success", 5, 4)]
CALL_SCHEMA = "feed_pos bigint, sid string, call_type string, call_time bigint, duration bigint"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _splits(rows, seed):
    """The rows in random order and random batches; the first is empty and one is delivered again."""
    luck = random.Random(seed)
    rows = luck.sample(rows, len(rows))
    cuts = sorted(luck.sample(range(len(rows) + 1), 2))
    parts = [[], rows[:cuts[0]], rows[cuts[0]:cuts[1]], rows[cuts[1]:]]
    return [*enumerate(parts), (3, parts[3])]


@pytest.mark.parametrize("seed", range(3))
def test_ingest_keeps_the_smallest_record_over_all_batches(spark, scratch, seed):
    ingest = ReadingIngest(f"{scratch}/tables")
    for k, part in _splits(RECORDS, seed):
        ingest.process(spark.createDataFrame(part, RECORD_SCHEMA), k)
    kept = ingest.clean(spark).select("id", "temperature", "partition", "offset")
    assert _rows(kept) == [("a", 1.5, 1, 1), ("b", 2.0, 0, 7), ("b", None, 1, 3)]
    assert [(r.partition, r.offset) for r in ingest.quarantine(spark).collect()] == [(0, 6)]


def test_ingest_of_bad_records_alone(spark, scratch):
    ingest = ReadingIngest(f"{scratch}/tables")
    for k in (0, 1):
        ingest.process(spark.createDataFrame(RECORDS[1:2], RECORD_SCHEMA), k)
    assert ingest.clean(spark).count() == 0 and ingest.quarantine(spark).count() == 2


@pytest.mark.parametrize("seed", range(3))
def test_station_totals_count_every_position_once(spark, scratch, seed):
    merge = StationTotalsMerge(f"{scratch}/totals")
    for k, part in _splits(CALLS, seed):
        merge.process(spark.createDataFrame(part, CALL_SCHEMA), k)
    totals = merge.current(spark).select("sid", "calls", "successes", "total_duration")
    assert _rows(totals) == [("s", 2, 1, 3), ("t", 2, 2, 4)]
