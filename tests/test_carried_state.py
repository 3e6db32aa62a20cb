"""Streams with carried state: changelogs over several batches and restarts, feed order, and bounded state."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from rillflow.plans import calls, sensors
from rillflow.streaming.carried import RunningCountStep
from tests.compare import canonical
from tests.streams import write_part

# Made-up readings: missing and repeated values, a replay over a batch boundary and a very large reading.
READINGS = [("a", 1, None, 0), ("b", 1, 5.0, 1), ("a", 2, 3.0, 2), ("a", 2, 3.0, 2), ("a", 3, None, 3), ("b", 4, 1e21, 4),
            (None, 5, 2.0, 5), ("a", 6, 4.5, 6), (None, 7, 4.0, 7)]
# Made-up calls: stations with surrounding blanks, a null and a zero duration, and failed calls between.
CALLS = [("s", "o", "i", "success", 10, None, 0), (" s", "o", "i", "success ", 20, 4, 1), ("s", "o", "i", "fail", 30, 9, 2),
         ("t", "o", "i", "success", 40, 0, 3), ("s", "o", "i", "success", 50, 0, 4), ("t", "o", "i", "success", 60, 2, 5)]


@pytest.mark.parametrize("cuts", [(3,), (1, 2, 8)])
def test_sensor_changelog_is_the_same_over_batches_and_restarts(spark, scratch, cuts):
    for part, (start, end) in enumerate(zip((0, *cuts), (*cuts, len(READINGS)))):
        write_part(f"{scratch}/in", "sensor_reading", READINGS[start:end], part)
        if part != 1:  # the second file waits for the third, so that one run has two batches
            got = sensors.run_sensor_changelog(spark, f"{scratch}/in", f"{scratch}/job", max_files_per_trigger=1)
    got = sensors.run_sensor_changelog(spark, f"{scratch}/in", f"{scratch}/job", max_files_per_trigger=1)
    whole = sensors.sensor_count_avg_changelog_batch(spark, f"{scratch}/in")
    assert canonical(got.select(*whole.columns).collect()) == canonical(whole.collect())
    assert got.count() == 2 * len(READINGS) - 3


def test_duration_changelog_gives_changes_only(spark, scratch):
    for part in range(3):
        write_part(f"{scratch}/in", "call_log", CALLS[2 * part:2 * part + 2], part)
        got = calls.run_duration_changelog(spark, f"{scratch}/in", f"{scratch}/job", max_files_per_trigger=1)
    rows = got.select("sid", "step", "is_add", "total_duration").collect()
    assert sorted(map(tuple, rows), key=repr) == [
        ("s", 1, True, None), ("s", 2, False, None), ("s", 2, True, 4), ("t", 1, True, 0), ("t", 2, False, 0), ("t", 2, True, 2)]


def test_a_feed_that_goes_back_fails(spark, scratch):
    write_part(f"{scratch}/in", "sensor_reading", READINGS[5:], 0)
    sensors.run_sensor_changelog(spark, f"{scratch}/in", f"{scratch}/job")
    write_part(f"{scratch}/in", "sensor_reading", READINGS[:2], 1)
    for _ in range(2):  # the next run fails as well
        with pytest.raises(StreamingQueryException, match="goes back to seq 0, after 7"):
            sensors.run_sensor_changelog(spark, f"{scratch}/in", f"{scratch}/job")


def test_state_does_not_grow_with_the_number_of_batches(spark, scratch):
    step = RunningCountStep(f"{scratch}/counts", "id")
    for k in range(5):
        step.process(spark.createDataFrame([("a", k)], "id string, seq bigint"), k)
        if k == 3:  # delivered again after a failure
            step.process(spark.createDataFrame([("a", k)], "id string, seq bigint"), k)
    assert sorted(r.running_count for r in step.result(spark).collect()) == [1, 2, 3, 4, 5]
    assert len(os.listdir(f"{scratch}/counts/state")) == len(os.listdir(f"{scratch}/counts/reached")) == 2
