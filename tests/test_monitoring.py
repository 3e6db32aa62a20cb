"""Silences, line loads, histograms and gaps against plain Python, however their made-up input is split."""

import random
from collections import Counter, defaultdict

from rillflow.operators import lines as lines_in_use
from rillflow.operators.gaps import numbering_gaps
from rillflow.plans.stations import run_station_histogram
from rillflow.streaming.silences import CHANGES, run_silences
from rillflow.tables import load_stream
from tests.streams import write_part


def _silences(readings, limit):
    by_id, now = defaultdict(set), max(ts for _, ts, *_ in readings)
    for name, ts, *_ in readings:
        by_id[name].add(ts)
    out = set()
    for name, times in by_id.items():
        order = sorted(times)
        out |= {(name, a, b, b - a) for a, b in zip(order, order[1:]) if b - a > limit}
        if now - order[-1] > limit:
            out.add((name, order[-1], None, now - order[-1]))
    return out


def _seconds(rows):
    stamp = lambda t: None if t is None else round(t.timestamp())
    return {(r.id, stamp(r.silent_from), stamp(r.silent_until), r.silent_seconds) for r in rows}


def test_silences_are_right_after_every_restart(spark, scratch):
    luck = random.Random(6)
    readings = [(luck.choice(["a", "a", "a", "b", "c"]), luck.randint(0, 4000), None, n) for n in range(90)]
    readings += readings[:5]
    for part in range(4):  # in random order, so most readings are late
        write_part(scratch, "sensor_reading", readings[part::4], part)
        stream = load_stream(spark, scratch, "sensor_reading")
        got = run_silences(stream, f"{scratch}/job", limit=100).collect()
        seen = [r for k in range(part + 1) for r in readings[k::4]]
        assert _seconds(got) == _silences(seen, 100) and len(got) == len(_seconds(got))


def test_an_alert_is_raised_during_the_silence_and_withdrawn_after_it(spark, scratch):
    for part, rows in enumerate([[("a", 1000, 1.0, 1), ("b", 1000, 1.0, 2)], [("b", 3500, 1.0, 3)], [("a", 2900, 1.0, 4)]]):
        write_part(scratch, "sensor_reading", rows, part)
        left = run_silences(load_stream(spark, scratch, "sensor_reading"), f"{scratch}/job", limit=1800)
        assert _seconds(left.collect()) == [set(), {("a", 1000, None, 2500), ("b", 1000, 3500, 2500)},
                                            {("a", 1000, 2900, 1900), ("b", 1000, 3500, 2500)}][part]
    changes = spark.read.schema(CHANGES).parquet(f"{scratch}/job/changes").where("id = 'a'")
    assert {tuple(r)[2:] for r in changes.collect()} == {(1000, None, True), (1000, None, False), (1000, 2900, True)}


def test_histogram_moves_stations_between_counts(spark, scratch):
    luck = random.Random(2)
    calls = [(luck.choice(["s", " s", "t", "u", "v\t"]), "1", None, luck.choice(["success", " success", "busy", None]), n, 1, n)
             for n in range(60)]
    for part in range(3):
        write_part(scratch, "call_log", calls[part::3], part)
        got = run_station_histogram(spark, scratch, f"{scratch}/job", max_files_per_trigger=1)
        seen = [c for k in range(part + 1) for c in calls[k::3]]
        counts = Counter(c[0].strip() for c in seen if (c[3] or "").strip() == "success")
        assert dict(map(tuple, got.collect())) == Counter(counts.values())


def test_line_load_equals_a_count_for_every_instant(spark, monkeypatch):
    monkeypatch.setattr(lines_in_use, "HOUR_MS", 50)
    luck = random.Random(7)
    calls = []
    for _ in range(60):
        start = luck.randint(-5, 60)
        calls.append((luck.choice("xxy"), start, start + luck.choice([-1, 0, 1, 4, 9, 70])))
    lines = defaultdict(Counter)
    for sid, start, end in calls:
        for at in range(start, end):
            lines[sid, at // 50 * 50][at] += 1
    want = {(sid, hour, n[peak], peak, n.total()) for (sid, hour), n in lines.items() for peak in [max(sorted(n), key=n.get)]}
    ms = lambda t: round(t.timestamp() * 1000)
    got = lines_in_use.hourly_line_load(spark.createDataFrame(calls, "sid string, start_ms long, end_ms long")).collect()
    assert {(r.sid, ms(r.hour_start), r.peak_lines, ms(r.peak_at), r.busy_ms) for r in got} == want and len(got) == len(want)


def test_gaps_reach_across_ranges_of_numbers(spark):
    numbers = [n for n in range(65_000, 66_500) if n % 500 and not 65_530 <= n < 65_540] + [300_000]
    rows = spark.createDataFrame([("a", n, None if n % 2 else n - 65_000) for n in numbers] + [("b", 7, None)],
                                 "sid string, n long, delay long")
    got = {r.sid: r for r in numbering_gaps(rows, "sid", "n", "delay", 1000).collect()}
    a, b = got["a"], got["b"]
    assert [tuple(g) for g in a.gaps] == [(65_500, 65_500), (65_530, 65_539), (66_000, 66_000), (66_500, 299_999)]
    assert a.received + a.missing == a.last_pos - a.first_pos + 1 and a.longest_gap == 233_500
    assert a.late == sum(n % 2 == 0 and n - 65_000 > 1000 for n in numbers) and a.max_delay_ms == 235_000
    assert (b.received, b.missing, b.gaps, b.longest_gap, b.late, b.max_delay_ms) == (1, 0, [], 0, 0, None)


def test_history_corrects_the_hours_of_late_readings(spark, scratch):
    from rillflow.plans.topics import run_hourly_history

    luck = random.Random(5)
    readings = [(luck.choice("ab"), luck.randint(0, 4) * 1800, luck.choice([None, 1.0, 2.5, -4.0]), n) for n in range(24)]
    message = lambda n, r: ("t", 0, n, None, None if n == 3 else f" {r[0]},{r[1]} ,{r[2]}".encode(), None, 0)
    kept = set()
    for part in range(3):  # every input repeats some readings of the other
        write_part(scratch, "sensor_reading", readings[part::4], part)
        records = [message(n, r) for n, r in enumerate(readings) if n % 3 == part]
        write_part(scratch, "sensor_message", records, part)
        kept |= {r[:3] for r in readings[part::4] if r[2] is not None}
        kept |= {r[:3] for n, r in enumerate(readings) if n % 3 == part and r[2] is not None and n != 3}
        hours = defaultdict(list)
        for name, ts, temperature in kept:
            hours[name, ts // 3600 * 3600].append((ts, temperature))
        want = {(k, h, len(v), min(t for _, t in v), max(t for _, t in v), max(v)[1]) for (k, h), v in hours.items()}
        got = run_hourly_history(spark, scratch, f"{scratch}/job", max_files_per_trigger=1).collect()
        assert {(r.id, round(r.hour_start.timestamp()), r.readings, r.min_temp, r.max_temp, r.last_temp) for r in got} == want
        assert len(got) == len(want)
    bad = {r.offset for r in spark.read.parquet(f"{scratch}/job/quarantine").collect()}
    assert bad == {3} | {n for n, r in enumerate(readings) if r[2] is None}


def test_a_late_file_changes_two_hours_of_trends(spark, scratch):
    import datetime as dt

    from rillflow.plans.text import run_trending_words

    line = lambda n, hour, words: ("f", n, words, dt.datetime(2024, 3, 4, hour, 5, tzinfo=dt.timezone.utc))
    write_part(scratch, "text_line", [line(1, 1, "a a b"), line(2, 2, "a a a b"), line(3, 4, "a \t b")], 0)
    trends = lambda: {(r.hour_start.astimezone(dt.timezone.utc).hour, r["rank"], r.word, r.cnt, r.previous)
                      for r in run_trending_words(spark, scratch, f"{scratch}/job", top=2).collect()}
    after_a_gap = {(4, 1, "a", 1, 0), (4, 2, "b", 1, 0)}
    assert trends() == {(1, 1, "a", 2, 0), (1, 2, "b", 1, 0), (2, 1, "a", 3, 2)} | after_a_gap
    write_part(scratch, "text_line", [line(4, 1, "a a b b b")], 1)
    assert trends() == {(1, 1, "a", 4, 0), (1, 2, "b", 4, 0)} | after_a_gap
