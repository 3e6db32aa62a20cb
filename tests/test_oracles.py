"""Every table job against an independent DuckDB statement of its result, on small and odd tables."""

import pytest

from rillflow.plans import calls, keyed, people, sensors, stations, text, topics, words
from tests.compare import diff

CASES = [
    (calls.tumble_call_stats, calls.SUCCESS_TUMBLE_STATS_SQL),
    (calls.hop_call_stats, calls.SUCCESS_HOP_STATS_SQL),
    (calls.tumble_call_count, calls.CALL_TUMBLE_COUNT_SQL),
    (calls.slide_call_count, calls.CALL_SLIDE_COUNT_SQL),
    (calls.late_call_stats, calls.LATE_SUCCESS_TUMBLE_STATS_SQL),
    (calls.hop_call_stats_late, calls.LATE_SUCCESS_HOP_STATS_SQL),
    (calls.hop_call_stats_stream, calls.LATE_SUCCESS_HOP_STATS_SQL),
    (calls.scalar_time, calls.CALL_TIME_PARTS_SQL),
    (calls.success_duration_upsert, calls.SUCCESS_TOTALS_SQL),
    (calls.success_count_upsert, calls.SUCCESS_COUNTS_SQL),
    (calls.success_duration_changelog, calls.SUCCESS_CHANGELOG_SQL),
    (calls.success_duration_changelog_batch, calls.SUCCESS_CHANGELOG_SQL),
    (calls.call_log_clean_load, calls.CLEAN_CALLS_SQL),
    (calls.station_daily_report, calls.DAILY_REPORT_SQL),
    (calls.station_stats_merge, calls.STATION_TOTALS_SQL),
    (calls.late_call_drops, calls.LATE_DROPS_SQL),
    (calls.call_quarantine, calls.CALL_QUARANTINE_SQL),
    (calls.station_stats_merge_history, calls.STATION_HISTORY_ONE_BATCH_SQL),
    (stations.station_line_load, stations.STATION_LINE_LOAD_SQL),
    (stations.station_activity_histogram, stations.STATION_HISTOGRAM_SQL),
    (stations.call_feed_gaps, stations.CALL_FEED_GAPS_SQL),
    (stations.station_outages, stations.STATION_OUTAGES_SQL),
    (calls.call_lateness_profile, calls.CALL_LATENESS_SQL),
    (sensors.sensor_regular_series, sensors.SENSOR_SERIES_SQL),
    (topics.sensor_input_drift, topics.INPUT_DRIFT_SQL),
    (text.text_search_index, text.SEARCH_INDEX_SQL),
    (sensors.sensor_silences, sensors.SENSOR_SILENCES_SQL),
    (sensors.sensor_count_avg, sensors.SENSOR_COUNT_AVG_SQL),
    (sensors.sensor_count_avg_fluent, sensors.SENSOR_COUNT_AVG_SQL),
    (sensors.filter_rows, sensors.SENSOR_FILTER_SQL),
    (sensors.filter_rows_fluent, sensors.SENSOR_FILTER_SQL),
    (sensors.project_rename, sensors.SENSOR_PROJECT_SQL),
    (sensors.tumble_sensor_avg, sensors.SENSOR_TUMBLE_AVG_SQL),
    (sensors.tumble_sensor_avg_batch, sensors.SENSOR_TUMBLE_AVG_SQL),
    (sensors.ascending_sensor_window_count, sensors.SENSOR_ASCENDING_COUNT_SQL),
    (sensors.ascending_sensor_window_count_batch, sensors.SENSOR_ASCENDING_COUNT_SQL),
    (sensors.running_count_by_key, sensors.SENSOR_RUNNING_COUNT_SQL),
    (sensors.running_count_by_key_batch, sensors.SENSOR_RUNNING_COUNT_SQL),
    (sensors.running_count_by_bucket, sensors.SENSOR_BUCKET_COUNT_SQL),
    (sensors.running_count_by_bucket_batch, sensors.SENSOR_BUCKET_COUNT_SQL),
    (sensors.jump_alert, sensors.SENSOR_JUMP_ALERT_SQL),
    (sensors.jump_alert_batch, sensors.SENSOR_JUMP_ALERT_SQL),
    (sensors.sensor_count_avg_changelog, sensors.SENSOR_CHANGELOG_SQL),
    (sensors.sensor_count_avg_changelog_batch, sensors.SENSOR_CHANGELOG_SQL),
    (sensors.udf_string_hash, sensors.STRING_HASH_SQL),
    (sensors.udtf_split_explode, sensors.SPLIT_PIECES_SQL),
    (sensors.udaf_avg, sensors.SENSOR_MEAN_SQL),
    (sensors.sensor_csv_table_insert, sensors.SENSOR_FILTER_SQL),
    (sensors.custom_sensor_source, sensors.FEED_ROWS_SQL),
    (keyed.increment_rows, keyed.INCREMENT_SQL),
    (keyed.scalar_math, keyed.KEYED_MATH_SQL),
    (keyed.first_rows, keyed.FIRST_ROWS_SQL),
    (keyed.group_first_rows, keyed.GROUP_FIRST_ROWS_SQL),
    (keyed.group_smallest_rows, keyed.GROUP_SMALLEST_ROWS_SQL),
    (keyed.global_top_rows, keyed.GLOBAL_TOP_ROWS_SQL),
    (keyed.count_window_avg, keyed.COUNT_WINDOW_AVG_SQL),
    (keyed.count_window_avg_batch, keyed.COUNT_WINDOW_AVG_SQL),
    (keyed.parity_rows, keyed.PARITY_SPLIT_SQL),
    (keyed.parity_split_select, keyed.PARITY_SPLIT_SQL),
    (keyed.parity_partition_stream, keyed.PARITY_PARTITION_SQL),
    (keyed.parity_partition, keyed.PARITY_PARTITION_SQL),
    (keyed.tumble_sum_keyed, keyed.TUMBLE_SUM_KEYED_SQL),
    (keyed.tumble_sum_all, keyed.TUMBLE_SUM_ALL_SQL),
    (keyed.tumble_count_keyed, keyed.TUMBLE_COUNT_KEYED_SQL),
    (keyed.tumble_count_all, keyed.TUMBLE_COUNT_ALL_SQL),
    (text.file_word_count, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.distinct_nonword_tokens, text.DISTINCT_TOKENS_SQL),
    (text.partition_tokenize, text.PARTITION_TOKENS_SQL),
    (text.scalar_string, text.SCALAR_STRING_SQL),
    (text.scalar_collection, text.SCALAR_COLLECTION_SQL),
    (text.row_counter_text_sink, text.ROW_COUNT_SQL),
    (text.side_file_enrich, text.SIDE_FILE_SQL),
    (text.word_frequency_sum, text.WORD_FREQUENCY_SQL),
    (text.trending_words, text.TRENDING_WORDS_SQL),
    (topics.sensor_hourly_history, topics.HOURLY_HISTORY_SQL),
    (text.sliding_word_count, text.SLIDING_WORD_COUNT_SQL),
    (text.restartable_word_count, text.SLIDING_WORD_COUNT_SQL),
    (people.person_city_inner_join, people.INNER_JOIN_SQL),
    (people.person_city_pairs, people.PAIRS_SQL),
    (people.person_city_left_join, people.LEFT_JOIN_SQL),
    (people.person_city_right_join, people.RIGHT_JOIN_SQL),
    (people.person_city_full_join, people.FULL_JOIN_SQL),
    (people.broadcast_age_lookup, people.AGE_LOOKUP_SQL),
    (people.person_profile_report, people.PROFILE_SQL),
    (topics.kafka_string_source, topics.STRING_RECORDS_SQL),
    (topics.kafka_csv_source, topics.CSV_RECORDS_SQL),
    (topics.parse_sensor_lines, topics.SENSOR_LINES_SQL),
    (topics.kafka_csv_relay, topics.RELAY_SQL),
    (topics.sensor_message_ingest, topics.INGEST_SQL),
    (topics.jump_alert_to_topic, topics.ALERT_MESSAGES_SQL),
    (topics.kafka_exactly_once_sink, topics.EXACTLY_ONCE_SQL),
    (topics.sensor_message_quarantine, topics.QUARANTINE_SQL),
    (words.parse_timed_words, words.TIMED_WORDS_SQL),
    (words.window_sorted_events, words.SORTED_EVENTS_SQL),
    (words.window_sorted_events_batch, words.SORTED_EVENTS_SQL),
    (words.kafka_string_sink, words.LINES_SQL),
    (words.redis_list_sink, words.LIST_COUNTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert diff(job(spark, small_dir), sql, small_dir) is None


@pytest.mark.parametrize("job, sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert diff(job(spark, odd_dir), sql, odd_dir) is None
