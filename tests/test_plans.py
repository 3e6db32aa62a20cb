"""Plan checks: scans are pruned and filtered, native operators stay JVM-side, lookups broadcast."""

from rillflow.plans import calls, people, sensors, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark, small_dir):
    plan = _plan(sensors.filter_rows_fluent(spark, small_dir))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_1)]" in plan
    assert "ReadSchema: struct<id:string,temperature:double>" in plan


def test_native_operators_run_no_python(spark, small_dir):
    for df in (
        calls.hop_call_stats(spark, small_dir), calls.late_call_stats(spark, small_dir),
        text.scalar_string(spark, small_dir), sensors.running_count_by_key_batch(spark, small_dir),
        sensors.jump_alert_batch(spark, small_dir), text.file_word_count(spark, small_dir),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_age_lookup_broadcasts_the_small_side(spark, small_dir):
    plan = _plan(people.broadcast_age_lookup(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_feed_order_windows_are_partitioned(spark, small_dir):
    # The per-key running count is partitioned by key and feed range, never by key alone.
    plan = _plan(sensors.running_count_by_key_batch(spark, small_dir))
    assert "hashpartitioning(id" in plan and "_rng" in plan


def test_per_key_top_rows_limit_before_the_shuffle(spark, small_dir):
    from rillflow.plans import keyed

    plan = _plan(keyed.group_smallest_rows(spark, small_dir))
    # The plan prints top-down: the partial limit appears below (after) the exchange it feeds.
    assert "WindowGroupLimit" in plan
    assert plan.index("Exchange hashpartitioning") < plan.rindex("row_number(), 2, Partial")


def test_lateness_keeps_aggregation_partial(spark, small_dir):
    plan = _plan(calls.late_call_stats(spark, small_dir))
    assert "partial_count" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_rerun_of_the_clean_load_leaves_its_table_unchanged(spark, small_dir, tmp_path):
    first = sorted(map(str, calls.load_clean_calls(spark, small_dir, str(tmp_path)).collect()))
    again = sorted(map(str, calls.load_clean_calls(spark, small_dir, str(tmp_path)).collect()))
    assert first and again == first


def test_report_of_one_date_replaces_that_date_alone(spark, small_dir, tmp_path):
    whole = sorted(map(str, calls.write_daily_report(spark, small_dir, str(tmp_path)).collect()))
    for date in ("2024-03-04", "1999-01-01"):  # the second has no calls
        again = calls.write_daily_report(spark, small_dir, str(tmp_path), date)
        assert sorted(map(str, again.collect())) == whole
