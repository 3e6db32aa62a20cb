"""Loads that are repeated, days without good rows, late lines and other input that once lost rows. All rows are made up."""

import pytest

from rillflow.operators.changelog import count_and_mean_steps, retract_changelog
from rillflow.plans import calls, keyed, text
from rillflow.tables import ddl
from tests.streams import write_part

DAY = 86_400_000


def _load(spark, folder, target, rows):
    write_part(str(folder), "call_log", rows, 0)
    return sorted(r.feed_pos for r in calls.load_clean_calls(spark, str(folder), target).collect())


def _call(pos, day, kind="success", duration=5):
    return ("s", "1", None, kind, day * DAY, duration, pos)


def test_clean_load_replaces_the_days_it_holds(spark, tmp_path):
    target = str(tmp_path / "table")
    assert _load(spark, tmp_path / "a", target, []) == []
    assert _load(spark, tmp_path / "b", target, [_call(1, 0), _call(2, 0, "?")]) == [1]
    assert _load(spark, tmp_path / "c", target, [_call(3, 1), _call(4, 1, "?")]) == [1, 3]
    rejected = lambda: sorted(r.feed_pos for r in spark.read.parquet(f"{target}/quarantine").collect() if r.feed_pos)
    assert rejected() == [2, 4]  # the second day leaves the first one's rows
    assert _load(spark, tmp_path / "d", target, [_call(5, 0, "?")]) == [3]  # the first day again, with bad rows alone
    assert rejected() == [4, 5]


def test_daily_report_of_a_day_without_calls_is_empty(spark, tmp_path):
    target = str(tmp_path / "report")
    write_part(str(tmp_path / "a"), "call_log", [_call(1, 0), _call(2, 1)], 0)
    write_part(str(tmp_path / "b"), "call_log", [_call(2, 1)], 0)
    assert calls.write_daily_report(spark, str(tmp_path / "a"), target).count() == 2
    left = calls.write_daily_report(spark, str(tmp_path / "b"), target, "1970-01-01").collect()
    assert [str(r.call_date) for r in left] == ["1970-01-02"]


def test_a_late_line_fails_every_later_run(spark, tmp_path):
    import datetime as dt

    data, job = str(tmp_path / "in"), str(tmp_path / "job")
    at = lambda second: dt.datetime(2024, 3, 4, 0, 0, second, tzinfo=dt.timezone.utc)
    write_part(data, "text_line", [("f", 1, "on time", at(1)), ("f", 2, "later", at(40))], 0)
    text.run_restartable_word_count(spark, data, job, end_of_input=False)
    write_part(data, "text_line", [("f", 3, "late", at(2)), ("f", 4, "last", at(50))], 1)
    for _ in range(2):
        with pytest.raises(ValueError, match="already written"):
            text.run_restartable_word_count(spark, data, job, end_of_input=False)


def test_a_tag_without_rows_is_empty(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, 4, None), (2, 1, None, None)], ddl("keyed_value"))
    rows.write.parquet(str(tmp_path / "keyed_value.parquet"))
    assert [tuple(r) for r in keyed.parity_split_select(spark, str(tmp_path)).collect()] == [(1, 4, "even")]


def test_changelog_of_very_large_readings(spark):
    rows = spark.createDataFrame([("a", 1, 1.5), ("a", 2, 1e21), ("a", 3, None)], "id string, seq bigint, t double")
    log = retract_changelog(count_and_mean_steps(rows, "id", "t", "seq"), "id", ["cnt", "avg_temp"])
    assert sorted((r.step, r.is_add, r.cnt, r.avg_temp) for r in log.collect()) == [
        (1, True, 1, 1.5), (2, False, 1, 1.5), (2, True, 2, 5e20), (3, False, 2, 5e20), (3, True, 3, 5e20)]
