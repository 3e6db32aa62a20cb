"""Outages over batches, the regular series, nearest readings, medians, the search index and shareable calls."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from rillflow.operators.search import read_index, update_index
from rillflow.operators.series import exact_medians, regular_series, with_nearest
from rillflow.plans.calls import share_calls
from rillflow.streaming.outages import OutageStep
from tests.compare import canonical
from tests.streams import write_part

OUTCOMES = "sid string, feed_pos bigint, call_time bigint, ok boolean"


def _outages(calls, limit):
    """Plain statement of the rule: (station, first position, raising position, failed calls, ended)."""
    found = []
    for sid in {c[0] for c in calls}:
        run = []
        for _, pos, _, ok in [*sorted(c for c in set(calls) if c[0] == sid), (sid, None, None, None)]:
            if ok is False:
                run.append(pos)
                continue
            if len(run) >= limit:
                found.append((sid, run[0], run[limit - 1], len(run), ok is True))
            run = []
    return sorted(found)


@pytest.mark.parametrize("seed", range(3))
def test_outages_do_not_depend_on_batches(spark, scratch, seed):
    luck = random.Random(seed)
    # Made-up calls of two stations, mostly failed, over two ranges of the feed.
    calls = [(luck.choice("ab"), pos + (65_520 if seed else 0), 1000 * pos, luck.random() < 0.25) for pos in range(40)]
    cuts = sorted(luck.sample(range(41), 3))
    step = OutageStep(f"{scratch}/job", limit=3)
    for k, (start, end) in enumerate(zip((0, *cuts), (*cuts, 40))):
        part = calls[max(start - 1, 0):end] + calls[start:start + 1]  # replays within the batch and of the batch before
        step.process(spark.createDataFrame(part, OUTCOMES), k)
    step.process(spark.createDataFrame(part, OUTCOMES), k)  # delivered again after a failure
    got = [(r.sid, r.first_pos, r.raised_pos, r.failed, r.ended_at is not None) for r in step.result(spark).collect()]
    assert sorted(got) == _outages(calls, 3) and got


def test_outage_is_raised_at_the_limit_and_late_calls_are_reported(spark, scratch):
    step = OutageStep(f"{scratch}/job", limit=2)
    step.process(spark.createDataFrame([("a", 5, 50, False), ("a", 6, 60, False)], OUTCOMES), 0)
    (alert,) = step.result(spark).collect()
    assert (alert.raised_pos, alert.failed, alert.ended_at) == (6, 2, None) and step.late_calls(spark) is None
    step.process(spark.createDataFrame([("a", 4, 40, False), ("a", 7, 70, True)], OUTCOMES), 1)
    (alert,) = step.result(spark).collect()
    assert alert.failed == 2 and alert.ended_at.microsecond == 70_000
    assert [r.feed_pos for r in step.late_calls(spark).collect()] == [4]


def test_regular_series_between_points(spark):
    points = spark.createDataFrame([("a", -7, 1.0), ("a", 10, 18.0), ("a", 12, 0.0), ("b", 3, 5.0)], "id string, ts bigint, t double")
    rows = regular_series(points, "id", "ts", "t", 5).selectExpr("id", "unix_seconds(grid_time)", "round(t, 9)", "gap_seconds").collect()
    assert canonical(rows) == canonical([("a", -5, 3.0, 17), ("a", 0, 8.0, 17), ("a", 5, 13.0, 17), ("a", 10, 18.0, 0)])


@pytest.mark.parametrize("seed", range(2))
def test_nearest_readings_equal_brute_force(spark, seed):
    luck = random.Random(seed)
    times = luck.sample(range(-9000, 9000), 60)
    others = [("a", t, float(t)) for t in times]
    asked = [("a", luck.choice([t, t + 40, t - 40, luck.randrange(-12000, 12000)]), 0.0) for t in times] + [("b", 1, 0.0)]

    def partner(key, at):
        near = [(abs(t - at), t) for k, t, _ in others if k == key and abs(t - at) <= 40]
        return float(min(near)[1]) if near else None

    schema = "id string, ts bigint, t double"
    got = with_nearest(spark.createDataFrame(asked, schema), spark.createDataFrame(others, schema), "id", "ts", "t", 40)
    assert canonical(got.collect()) == canonical([(k, at, t, partner(k, at)) for k, at, t in asked])


def test_medians_are_exact(spark):
    luck = random.Random(1)
    groups = {"a": [luck.uniform(-3, 3) for _ in range(101)], "b": [-0.5, -0.25, 0.25, 0.25], "c": [1e300, 1e21, -1e300], "d": [2.0, 2.0]}
    schema = "id string, v double"
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]]
    counts = spark.createDataFrame([*rows, ("e", None)], schema).groupBy("id", "v").agg(F.count("*").alias("n"))
    got = exact_medians(counts, "id", "v").collect()
    assert {r.id: r["median"] for r in got} == {k: statistics.median(v) for k, v in groups.items()} | {"e": None}


def test_index_replaces_changed_files_alone(spark, scratch):
    lines = [("x", 1, "Été_été, no"), ("x", 2, "--"), ("y", 1, "NO 42no"), ("y", 2, "no")]
    schema = "path string, line_no bigint, line string"
    update_index(spark.createDataFrame(lines, schema), f"{scratch}/index")
    assert canonical(read_index(spark, f"{scratch}/index").collect()) == canonical([
        ("été", "x", 2, [1]), ("no", "x", 1, [1]), ("no", "y", 2, [1, 2]), ("42no", "y", 1, [1])])
    update_index(spark.createDataFrame([("x", 1, "!"), ("z", 7, "No")], schema), f"{scratch}/index")
    assert canonical(read_index(spark, f"{scratch}/index", "NO").collect()) == canonical([("no", "y", 2, [1, 2]), ("no", "z", 1, [7])])
    assert read_index(spark, f"{scratch}/index").count() == 3


def test_shared_calls_link_numbers_without_showing_them(spark, scratch):
    # Made-up phone numbers; position 1 is delivered twice.
    calls = [("s ", "0791", None, "fail", 5, None, 0), ("t", "0792", "0791", None, 6, 1, 1), ("t", "0792", "0791", None, 6, 1, 1)]
    write_part(f"{scratch}/in", "call_log", calls, 0)
    first, again, other = (share_calls(spark, f"{scratch}/in", f"{scratch}/{name}", secret).orderBy("feed_pos").collect()
                           for name, secret in (("a", "made-up secret"), ("b", "made-up secret"), ("c", "another one")))
    assert first == again and len(first) == 2 and first[0].callee is None
    assert first[0].caller == first[1].callee != first[1].caller and len(first[0].caller) == 64
    assert not {r.caller for r in first} & {r.caller for r in other}
    assert (first[0].sid, first[0].call_type, first[0].call_time, first[0].duration) == ("s ", "fail", 5, None)
