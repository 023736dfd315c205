"""Every batch job against an independent DuckDB statement of its result, on the sf0.01 tables."""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same_rows

JOBS = [
    ("shop", "hot_items", "TOP_ITEMS_PER_WINDOW_DUCKDB"),
    ("sensors", "sensor_tumbling_avg", "TUMBLING_AVG_DUCKDB"),
    ("sensors", "sensor_min_max", "TUMBLING_MIN_MAX_DUCKDB"),
    ("sensors", "sensor_sliding_min", "SLIDING_MIN_DUCKDB"),
    ("sensors", "sensor_sliding_count", "SLIDING_COUNT_DUCKDB"),
    ("sensors", "processing_time_count", "PROCESSING_TIME_COUNT_DUCKDB"),
    ("sensors", "sensor_window_stats", "WINDOW_STATS_DUCKDB"),
    ("sensors", "window_apply_avg", "WINDOW_APPLY_AVG_DUCKDB"),
    ("sensors", "early_firing_counts", "EARLY_FIRING_DUCKDB"),
    ("sensors", "running_sum", "RUNNING_SUM_DUCKDB"),
    ("sensors", "running_min", "RUNNING_MIN_DUCKDB"),
    ("sensors", "running_reduce", "RUNNING_REDUCE_DUCKDB"),
    ("sensors", "running_avg", "RUNNING_AVG_DUCKDB"),
    ("sensors", "sensor_min_max_all_time", "MIN_MAX_ALL_TIME_DUCKDB"),
    ("sensors", "sensor_top2", "TOP2_DUCKDB"),
    ("sensors", "min_max_changelog", "MIN_MAX_CHANGELOG_DUCKDB"),
    ("sensors", "temp_jump", "JUMP_DUCKDB"),
    ("sensors", "temp_jump_skip_first", "JUMP_SKIP_FIRST_DUCKDB"),
    ("sensors", "temp_jump_expiring", "JUMP_EXPIRING_DUCKDB"),
    ("sensors", "temp_rising", "RISING_DUCKDB"),
    ("sensors", "freezing_side_output", "FREEZING_SIDE_OUTPUT_DUCKDB"),
    ("sensors", "sensor_alerts", "SENSOR_ALERTS_DUCKDB"),
    ("sensors", "switch_filter", "SWITCH_FILTER_DUCKDB"),
    ("sensors", "followup_timers", "FOLLOWUP_TIMERS_DUCKDB"),
    ("sensors", "processing_time_followup", "PROCESSING_TIME_FOLLOWUP_DUCKDB"),
    ("sensors", "ascending_order_check", "ASCENDING_ORDER_CHECK_DUCKDB"),
    ("sensors", "scalar_hash", "SCALAR_HASH_DUCKDB"),
    ("sensors", "map_with_setup", "MAP_WITH_SETUP_DUCKDB"),
    ("sensors", "co_map", "CO_MAP_DUCKDB"),
    ("sensors", "co_flat_map", "CO_FLAT_MAP_DUCKDB"),
    ("sensors", "union_readings", "UNION_READINGS_DUCKDB"),
    ("sensors", "sensor_latest_upsert", "LATEST_UPSERT_DUCKDB"),
    ("sensors", "sensor_latest_hash", "LATEST_HASH_DUCKDB"),
    ("sensors", "sensor_search_index", "SEARCH_INDEX_DUCKDB"),
    ("orders", "order_timeout_pattern", "ORDER_TIMEOUT_PATTERN_DUCKDB"),
    ("orders", "order_timeout", "ORDER_TIMEOUT_DUCKDB"),
    ("orders", "reconcile_payments", "RECONCILE_DUCKDB"),
    ("orders", "payment_interval_join", "PAYMENT_INTERVAL_JOIN_DUCKDB"),
    ("orders", "payment_window_join", "PAYMENT_WINDOW_JOIN_DUCKDB"),
    ("orders", "feed_progress", "FEED_PROGRESS_DUCKDB"),
    ("orders", "login_fail_pattern", "LOGIN_FAIL_PATTERN_DUCKDB"),
    ("orders", "login_fail_alert", "LOGIN_FAIL_ALERT_DUCKDB"),
    ("orders", "login_ip_history", "LOGIN_IP_HISTORY_DUCKDB"),
    ("feeds", "ingest_user_behavior", "INGEST_USER_BEHAVIOR_DUCKDB"),
    ("feeds", "ingest_keyed_times", "INGEST_KEYED_TIMES_DUCKDB"),
    ("feeds", "keyed_time_counts", "KEYED_TIME_COUNTS_DUCKDB"),
    ("feeds", "late_rows_report", "LATE_ROWS_REPORT_DUCKDB"),
    ("feeds", "allowed_lateness_counts", "ALLOWED_LATENESS_DUCKDB"),
    ("feeds", "sensor_csv_table", "SENSOR_CSV_TABLE_DUCKDB"),
    ("feeds", "hot_items_from_topic", "HOT_ITEMS_FROM_TOPIC_DUCKDB"),
    ("feeds", "publish_behavior_to_topic", "PUBLISH_BEHAVIOR_DUCKDB"),
    ("weblog", "ingest_access_log", "INGEST_ACCESS_LOG_DUCKDB"),
    ("weblog", "hot_urls", "HOT_URLS_DUCKDB"),
    ("marketing", "marketing_by_channel", "MARKETING_BY_CHANNEL_DUCKDB"),
    ("marketing", "marketing_total", "MARKETING_TOTAL_DUCKDB"),
    ("marketing", "marketing_funnel", "MARKETING_FUNNEL_DUCKDB"),
    ("visits", "visitor_sessions", "VISITOR_SESSIONS_DUCKDB"),
    ("visits", "takeover_purchases", "TAKEOVER_PURCHASES_DUCKDB"),
    ("visits", "hourly_shop_report", "HOURLY_SHOP_REPORT_DUCKDB"),
    ("clickstream", "clickstream_table", "CLICKSTREAM_TABLE_DUCKDB"),
    ("sensors", "plant_hourly_mean", "PLANT_HOURLY_MEAN_DUCKDB"),
    ("orders", "guessed_login_pattern", "GUESSED_LOGIN_DUCKDB"),
    ("text", "word_count", "WORD_COUNT_DUCKDB"),
    ("text", "split_words_lateral", "SPLIT_WORDS_LATERAL_DUCKDB"),
    ("text", "split_words_left", "SPLIT_WORDS_LEFT_DUCKDB"),
    ("text", "flat_map", "FLAT_MAP_DUCKDB"),
    ("text", "split_select", "SPLIT_SELECT_DUCKDB"),
]


@pytest.mark.parametrize("module,job,statement", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_duckdb(spark, sf001, duck, module, job, statement):
    m = importlib.import_module(f"eddy.plans.{module}")
    assert_same_rows(getattr(m, job)(spark, sf001), duck, getattr(m, statement))
