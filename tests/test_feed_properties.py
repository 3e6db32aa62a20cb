"""Feed-order operators against a plain Python fold over random small feeds (replays and nulls included)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.operators import changelog as CL
from rillflow.operators import stateful as S
from rillflow.operators.sequence import previous_value, running_totals
from rillflow.operators.windows import with_feed_watermark

feeds = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-30, 30)), st.booleans()),
    min_size=1, max_size=25,
)


def _table(spark, feed):
    rows, seq = [], 0
    for key, value, replay in feed:
        rows.append((key, seq, None if value is None else float(value)))
        if replay:
            rows.append((key, seq, None if value is None else float(value)))
        seq += 1
    return rows, spark.createDataFrame(rows, "id string, seq bigint, temperature double")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds)
def test_running_state_matches_fold(spark, feed):
    rows, df = _table(spark, feed)
    # Tiny feed ranges so the carry across ranges is exercised.

    got = sorted(
        (r.id, r.seq, r.position) for r in running_totals(df, ["id"], "seq", range_rows=3).collect()
    )
    seen, want = {}, []
    for key, seq, _ in sorted(rows, key=lambda r: r[1]):
        seen[key] = seen.get(key, 0) + 1
        want.append((key, seq, seen[key]))
    assert got == sorted(want)

    alerts = S.jump_alerts(df, threshold=10.0).collect()
    last, want_alerts = {}, []
    for key, seq, value in sorted(rows, key=lambda r: r[1]):
        if value is None:
            continue
        if key in last and abs(value - last[key]) >= 10.0:
            want_alerts.append((key, seq, last[key], value))
        last[key] = value
    assert sorted(tuple(a) for a in alerts) == sorted(want_alerts)

    prev = previous_value(df.where("temperature IS NOT NULL"), ["id"], "seq", "temperature", "p", range_rows=2)
    before, want_prev = {}, []
    for key, seq, value in sorted((r for r in rows if r[2] is not None), key=lambda r: r[1]):
        want_prev.append((key, seq, value, before.get(key)))
        before[key] = value
    assert sorted(map(tuple, prev.select("id", "seq", "temperature", "p").collect()), key=repr) == sorted(
        want_prev, key=repr
    )


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds)
def test_changelog_leaves_final_aggregate(spark, feed):
    rows, df = _table(spark, feed)
    steps = CL.count_and_mean_steps(df, "id", "temperature", "seq")
    log = CL.retract_changelog(steps, "id", ["cnt", "avg_temp"]).collect()
    for key in {r[0] for r in rows}:
        values = [r[2] for r in rows if r[0] == key]
        adds = [(r.cnt, r.avg_temp) for r in log if r.id == key and r.is_add]
        subs = [(r.cnt, r.avg_temp) for r in log if r.id == key and not r.is_add]
        assert len(adds) == len(values) and len(subs) == len(values) - 1
        final = max(adds)
        nn = [v for v in values if v is not None]
        assert final[0] == len(values)
        assert (final[1] is None) == (not nn)
        if nn:
            assert abs(final[1] - sum(nn) / len(nn)) < 1e-9


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 40), min_size=1, max_size=20))
def test_feed_watermark_is_prefix_maximum(spark, times):
    df = spark.createDataFrame([(i, t * 1000) for i, t in enumerate(times)], "seq bigint, t bigint")
    got = {r.seq: r.watermark_ms for r in with_feed_watermark(df, "seq", "t", 2000, range_rows=3).collect()}
    for i in range(len(times)):
        want = None if i == 0 else max(times[:i]) * 1000 - 2000
        assert got[i] == want


def test_null_keys_and_positions_are_kept(spark):
    rows = [("a", None), ("a", 1), ("a", 9), (None, 2), (None, 7), (None, None)]
    df = spark.createDataFrame(rows, "id string, seq bigint")
    counted = running_totals(df, ["id"], "seq", range_rows=3)
    assert sorted(((r.id, r.seq, r.position) for r in counted.collect()), key=repr) == sorted(
        [("a", None, 1), ("a", 1, 2), ("a", 9, 3), (None, None, 1), (None, 2, 2), (None, 7, 3)], key=repr)
    before = previous_value(df.withColumn("v", F.col("seq")), ["id"], "seq", "v", "p", range_rows=3)
    assert sorted(((r.id, r.seq, r.p) for r in before.collect()), key=repr) == sorted(
        [("a", None, None), ("a", 1, None), ("a", 9, 1), (None, None, None), (None, 2, None), (None, 7, 2)], key=repr)
