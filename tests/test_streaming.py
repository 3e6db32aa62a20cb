"""Streams give the same rows as their batch twins, across micro-batches and restarts."""

import datetime

from rillflow.operators import calls as C
from rillflow.operators import stateful as S
from rillflow.plans import calls, keyed, text, topics, words
from rillflow.sources.feed import read_feed
from rillflow.streaming import state as ST
from rillflow.streaming import windowed
from rillflow.streaming.runner import append_to_folder, final_watermark, run_until_idle
from rillflow.streaming.windowed import run_window_partials
from rillflow.tables import load, load_stream
from tests.streams import write_part

BASE_MS = 1_709_510_400_000  # 2024-03-04 00:00:00 UTC


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _run_to_folder(spark, stream, out, checkpoint):
    run_until_idle(append_to_folder(stream, out), checkpoint)
    return spark.read.parquet(out)


def test_running_count_and_jump_alerts_survive_restarts(spark, scratch):
    # Made-up sensor readings; seq 3 appears twice (a replay) and one temperature is missing.
    parts = [
        [("s1", 10, 20.0, 0), ("s2", 10, 5.0, 1), ("s1", 11, 30.0, 2)],
        [("s1", 12, 39.5, 3), ("s1", 12, 39.5, 3), ("s2", 12, None, 4)],
        [("s1", 13, 29.0, 5), ("s2", 14, 16.0, 6), ("s3", 14, 1.0, 7)],
    ]
    data = f"{scratch}/in"
    for i, rows in enumerate(parts[:2]):
        write_part(data, "sensor_reading", rows, i)
    counts_out, alerts_out = f"{scratch}/counts", f"{scratch}/alerts"

    def run():
        stream = load_stream(spark, data, "sensor_reading", max_files_per_trigger=1)
        c = _run_to_folder(spark, ST.running_count_stream(stream, "id"), counts_out, f"{scratch}/ck1")
        a = _run_to_folder(spark, ST.jump_alert_stream(stream), alerts_out, f"{scratch}/ck2")
        return c, a

    run()
    write_part(data, "sensor_reading", parts[2], 2)
    counts, alerts = run()

    batch = load(spark, data, "sensor_reading")
    assert _rows(counts.select("id", "seq", "running_count")) == _rows(
        S.running_count(batch, "id").select("id", "seq", "running_count")
    )
    got = _rows(alerts.select("id", "seq", "previous_value", "current_value"))
    assert got == _rows(S.jump_alerts(batch, threshold=10.0))
    assert got == [("s1", 2, 20.0, 30.0), ("s1", 5, 39.5, 29.0), ("s2", 6, 5.0, 16.0)]


def test_count_window_stream_keeps_pending_value(spark, scratch):
    data = f"{scratch}/in"
    values = [10, -3, 0, 8, 1, 1, 6]
    write_part(data, "keyed_value", [(i, 1, v, None) for i, v in enumerate(values[:3])], 0)
    write_part(data, "keyed_value", [(3 + i, 1, v, None) for i, v in enumerate(values[3:])], 1)
    write_part(data, "keyed_value", [(10, 2, -7, None), (11, 2, None, None), (12, 2, -4, None)], 2)
    stream = load_stream(spark, data, "keyed_value", max_files_per_trigger=1)
    out = _run_to_folder(spark, ST.count_window_stream(stream), f"{scratch}/out", f"{scratch}/ck")
    expected = [(1, 1, 1, 3), (1, 2, 3, 4), (1, 3, 5, 1), (2, 1, 12, -5)]
    assert _rows(out.select("key", "group_no", "last_seq", "avg_value")) == expected
    assert _rows(S.count_window_means(load(spark, data, "keyed_value"))) == expected


def _call(sid, call_type, at_ms, duration, pos):
    # Made-up call record: numbers are placeholders, not real subscribers.
    return (sid, "00000000001", "00000000002", call_type, BASE_MS + at_ms, duration, pos)


def test_late_rows_follow_the_feed_rule(spark, scratch):
    # Feed order 1 s, 27 s, 2 s, 3 s, 21 s, 100 s with 10 s windows and a 2 s bound:
    # 2 s and 3 s arrive after 27 s was seen, when [0, 10) had already closed.
    feed = [1000, 27000, 2000, 3000, 21000, 100000]
    rows = [_call("s", "success", t, 1, i) for i, t in enumerate(feed)]
    data = f"{scratch}/in"
    write_part(data, "call_log", rows, 0)
    got = C.late_success_window_stats(load(spark, data, "call_log"), 10_000, None, delay_ms=2000)
    starts = {r.window_start.timestamp() * 1000 - BASE_MS: r.calls for r in got.collect()}
    assert starts == {0: 1, 20000: 2, 100000: 1}


def test_failed_calls_close_windows(spark, scratch):
    data = f"{scratch}/in"
    write_part(data, "call_log", [_call("s", "success", 1000, 4, 0)], 0)
    write_part(data, "call_log", [_call("s", "fail", 100_000, 0, 1)], 1)
    write_part(data, "call_log", [_call("s", "busy", 200_000, 0, 2)], 2)
    closing = C.success_closing_windows(f"{scratch}/state", 3000, None, 2000)
    stream = load_stream(spark, data, "call_log", max_files_per_trigger=1)
    run_until_idle(stream.writeStream.foreachBatch(closing.process), f"{scratch}/ck")
    emitted = closing.result(spark, flush=False).collect()
    assert [(r.sid, r.calls, r.total_duration) for r in emitted] == [("s", 1, 4)]


def test_flagship_stream_restarts_equal_batch(spark, scratch):
    # Out-of-order feed with a far-ahead row and late rows, in four files, run in two sittings.
    times = [100, 900, 2500, 400, 3100, 7000, 2900, 6100, 5000, 12000, 8000, 11900, 9100, 20000, 13000, 12500]
    kinds = ["success", "busy", "success", "success", "fail", "success", "success", "success",
             "success", "barring", "success", "success", " success", "success", "success", "Success"]
    rows = [_call(f"st{i % 3}", kinds[i], t, i, i) for i, t in enumerate(times)]
    rows.insert(5, rows[4])  # a replay sharing its twin's feed position
    data, job = f"{scratch}/in", f"{scratch}/job"
    for p in range(2):
        write_part(data, "call_log", rows[p * 4:(p + 1) * 4], p)
    calls.run_hop_call_stats_stream(spark, data, job, flush=False, max_files_per_trigger=1)
    for p in range(2, 4):
        write_part(data, "call_log", rows[p * 4:(p + 1) * 4 + (1 if p == 3 else 0)], p)
    result = calls.run_hop_call_stats_stream(spark, data, job, flush=True, max_files_per_trigger=1)
    expected = C.late_success_window_stats(load(spark, data, "call_log"), 5000, 3000, delay_ms=2000)
    got = _rows(result)
    assert got == _rows(expected)
    assert len(got) == len(set((r[0], r[4]) for r in got))


def test_sorted_events_stream_equals_batch(spark, scratch):
    lines = ["a,1000", "b,1500", "a,14000", "a,2000", "bad", "a,x", "b,16000", "a,2500,extra", "b,1600", ""]
    data, job = f"{scratch}/in", f"{scratch}/job"
    for p in range(0, len(lines), 3):
        write_part(data, "timed_word_line", [(i, lines[i]) for i in range(p, min(p + 3, len(lines)))], p)
    got = words.run_window_sorted_events(spark, data, job, flush=True, max_files_per_trigger=1)
    assert _rows(got) == _rows(words.window_sorted_events_batch(spark, data))


def test_station_merge_is_idempotent(spark, scratch):
    rows = [_call("a", "success", 0, 5, 0), _call("a", "busy", 10, 0, 1), _call(" b\t", "success", 20, None, 2)]
    replay = [_call("a", "success", 0, 5, 0), _call("b", "success", 30, 7, 3)]
    merge = C.StationTotalsMerge(f"{scratch}/target")
    schema = "sid string, call_out string, call_in string, call_type string, call_time bigint, duration bigint, feed_pos bigint"
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(replay, schema)
    merge.process(first, 0)
    merge.process(second, 1)
    merge.process(second, 1)  # a rerun of the same batch
    got = {r.sid: (r.calls, r.successes, r.total_duration) for r in merge.current(spark).collect()}
    assert got == {"a": (2, 1, 5), "b": (2, 2, 7)}


def test_restartable_word_count_writes_each_window_once(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    lines = [("f", i, line, t0 + dt.timedelta(seconds=s)) for i, (line, s) in enumerate(
        [("a b", 0.5), ("a", 1.2), ("b  c", 3.0), ("", 7.5), ("a", 9.9), (" c", 15.0)]
    )]
    data, job = f"{scratch}/in", f"{scratch}/job"
    write_part(data, "text_line", lines[:3], 0)
    text.run_restartable_word_count(spark, data, job, end_of_input=False)
    write_part(data, "text_line", lines[3:], 1)
    got = text.run_restartable_word_count(spark, data, job, end_of_input=True)
    rows = _rows(got)
    assert len(rows) == len(set((r[0], r[1]) for r in rows))
    assert rows == _rows(text.sliding_counts(load(spark, data, "text_line")))


def _spoken(seconds):
    # Made-up lines: one word at each of the given seconds.
    return [("f", i, "a", datetime.datetime.fromtimestamp(BASE_MS // 1000 + s, datetime.timezone.utc)) for i, s in enumerate(seconds)]


def test_sliding_word_count_groups_before_it_spreads_windows(spark, scratch):
    for part, seconds in enumerate([[0, 3.5, 18, 19.9, 20], [19, 23.99, 24, 41, 100]]):
        write_part(scratch, "text_line", _spoken(seconds), part)
    got = text.sliding_word_count(spark, scratch)
    assert _rows(got) == _rows(text.sliding_counts(load(spark, scratch, "text_line")))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Generate")]


def test_restartable_word_count_keeps_few_rows_of_state(spark, scratch, monkeypatch):
    queries = []
    monkeypatch.setattr(windowed, "final_watermark", lambda query: queries.append(query) or final_watermark(query))
    write_part(f"{scratch}/in", "text_line", _spoken(range(100)), 0)
    got = text.run_restartable_word_count(spark, f"{scratch}/in", f"{scratch}/job", end_of_input=True)
    assert _rows(got) == _rows(text.sliding_counts(load(spark, f"{scratch}/in", "text_line")))
    assert 0 < sum(s.numRowsUpdated for p in queries[0].recentProgress for s in p.stateOperators) <= 10


def test_exactly_once_publisher_after_restart(spark, scratch):
    data, job = f"{scratch}/in", f"{scratch}/job"
    write_part(data, "sensor_reading", [("s1", 1, 35.8, 0), ("s1", 1, 35.8, 0)], 0)
    topics.run_exactly_once_publish(spark, data, job, max_files_per_trigger=1)
    write_part(data, "sensor_reading", [("s2", 2, None, 1), ("s3", 3, 25.0, 2)], 1)
    topics.run_exactly_once_publish(spark, data, job, max_files_per_trigger=1)
    out = spark.read.parquet(f"{job}/topics/topic=sensor-readings-out")
    got = sorted((r.key.decode(), r.value.decode()) for r in out.select("key", "value").collect())
    assert got == [("0", "s1,1,35.8"), ("0", "s1,1,35.8"), ("1", "s2,2,"), ("2", "s3,3,25.0")]


def test_success_filter_is_exact(spark, scratch):
    data = f"{scratch}/in"
    kinds = ["success", " success\t", "Success", "SUCCESS", None, "success "]
    write_part(data, "call_log", [_call("s", k, i * 10, 1, i) for i, k in enumerate(kinds)], 0)
    got = C.success_counts(load(spark, data, "call_log")).collect()
    assert [(r.sid, r.calls) for r in got] == [("s", 2)]


def test_carried_state_steps_equal_batch_across_restarts(spark, scratch):
    from rillflow.streaming.carried import CountWindowStep, JumpAlertStep, RunningCountStep

    # Made-up readings: seq 2 is replayed across the batch boundary, s2 has a missing value.
    parts = [
        [("s1", 1, 20.0, 0), ("s2", 1, 5.0, 1), ("s1", 2, 31.0, 2)],
        [("s1", 2, 31.0, 2), ("s2", 3, None, 3), ("s1", 4, 19.5, 4)],
        [("s2", 5, 16.0, 5), ("s1", 6, 19.0, 6), ("s3", 6, -3.0, 7)],
    ]
    data = f"{scratch}/in"
    counts = RunningCountStep(f"{scratch}/counts", "id")
    alerts = JumpAlertStep(f"{scratch}/alerts")
    for i, rows in enumerate(parts):
        write_part(data, "sensor_reading", rows, i)
        stream = load_stream(spark, data, "sensor_reading", max_files_per_trigger=1)
        got_counts = counts.run(stream, f"{scratch}/ck-counts")
        got_alerts = alerts.run(stream, f"{scratch}/ck-alerts")
    batch = load(spark, data, "sensor_reading")
    assert _rows(got_counts.select("id", "seq", "running_count")) == _rows(
        S.running_count(batch, "id").select("id", "seq", "running_count")
    )
    assert _rows(got_alerts) == _rows(S.jump_alerts(batch)) == [("s1", 2, 20.0, 31.0), ("s1", 4, 31.0, 19.5),
                                                                ("s2", 5, 5.0, 16.0)]

    kv = f"{scratch}/kv"
    groups = CountWindowStep(f"{scratch}/groups", size=2)
    values = [(0, 1, 3), (1, 1, 5), (2, 1, 7), (3, 2, -7), (4, 1, 4), (5, 2, None), (6, 2, -4), (7, 1, 2), (8, 1, 9)]
    for i in range(0, len(values), 3):
        write_part(kv, "keyed_value", [(s, k, v, None) for s, k, v in values[i:i + 3]], i)
        got = groups.run(load_stream(spark, kv, "keyed_value", max_files_per_trigger=1), f"{scratch}/ck-groups")
    expected = [(1, 1, 1, 4), (1, 2, 4, 5), (1, 3, 8, 5), (2, 1, 6, -5)]
    assert _rows(got.select("key", "group_no", "last_seq", "avg_value")) == expected


def test_window_streams_take_files_in_reverse_time_order(spark, scratch):
    data = f"{scratch}/in"
    at = lambda second: datetime.datetime(2024, 3, 4, 0, 0, second, tzinfo=datetime.timezone.utc)
    for part, second in enumerate((40, 21, 3)):
        write_part(data, "keyed_value", [(part, 1, second, at(second)), (9 + part, 2, None, at(second))], part)
    stream = load_stream(spark, data, "keyed_value", max_files_per_trigger=1)
    counts = run_window_partials(stream, lambda df: keyed.keyed_counts(df, False), [], f"{scratch}/counts")
    assert sorted(r.cnt for r in counts.collect()) == [2, 2, 2]
    sums = run_window_partials(stream, lambda df: keyed.keyed_sums(df, True), ["key"], f"{scratch}/sums")
    assert sorted((r.key, r.total) for r in sums.where("key = 1").collect()) == [(1, 3), (1, 21), (1, 40)]


def test_feed_source_serves_positions_below_zero(spark, scratch):
    spark.createDataFrame([(-5, "a"), (2, "b")], "seq bigint, id string").write.parquet(f"{scratch}/feed")
    stream = read_feed(spark, f"{scratch}/feed", "seq bigint, id string")
    run_until_idle(append_to_folder(stream, f"{scratch}/out"), f"{scratch}/ck")
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [-5, 2]
