import pytest

from tidemark.plans import access, arrival, behavior, caller, calls, logins, messages, shop
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("hot_items", behavior.hot_items, behavior.HOT_ITEMS_SQL),
    ("hot_categories", behavior.hot_categories, behavior.HOT_CATEGORIES_SQL),
    ("hot_items_dedup", behavior.hot_items_dedup, behavior.HOT_ITEMS_DEDUP_SQL),
    ("dedup_rows", behavior.dedup_rows, behavior.DEDUP_ROWS_SQL),
    ("bounded_watermark", behavior.bounded_watermark, behavior.BOUNDED_WATERMARK_SQL),
    ("access_log_etl", access.access_log_etl, access.ACCESS_LOG_ETL_SQL),
    ("hot_urls", access.hot_urls, access.HOT_URLS_SQL),
    ("url_latency_by_window", access.url_latency_by_window, access.URL_LATENCY_BY_WINDOW_SQL),
    ("hot_urls_sliding", access.hot_urls_sliding, access.HOT_URLS_SLIDING_SQL),
    ("daily_url_requests", access.daily_url_requests, access.DAILY_URL_REQUESTS_SQL),
    ("login_fail_burst", logins.login_fail_burst, logins.LOGIN_FAIL_BURST_SQL),
    ("login_fail_pairs", logins.login_fail_pairs, logins.LOGIN_FAIL_PAIRS_SQL),
    ("daily_key_count", logins.daily_key_count, logins.DAILY_KEY_COUNT_SQL),
    ("monotonic_watermark", logins.monotonic_watermark, logins.MONOTONIC_WATERMARK_SQL),
    ("longest_call", calls.longest_call, calls.LONGEST_CALL_SQL),
    ("station_daily_calls", calls.station_daily_calls, calls.STATION_DAILY_CALLS_SQL),
    ("shop_running_sales", shop.shop_running_sales, shop.SHOP_RUNNING_SALES_SQL),
    ("hourly_shop_ranking", shop.hourly_shop_ranking, shop.HOURLY_SHOP_RANKING_SQL),
    ("expiring_totals", shop.expiring_totals, shop.EXPIRING_TOTALS_SQL),
    ("item_funnel", behavior.item_funnel, behavior.ITEM_FUNNEL_SQL),
    ("station_peak_load", calls.station_peak_load, calls.STATION_PEAK_LOAD_SQL),
    ("url_status_report", access.url_status_report, access.URL_STATUS_REPORT_SQL),
    ("item_interest", caller.item_interest, caller.ITEM_INTEREST_SQL),
    ("unusual_readings", caller.unusual_readings, caller.UNUSUAL_READINGS_SQL),
    ("top_n_per_key", messages.top_n_per_key, messages.TOP_N_PER_KEY_SQL),
    ("global_top_k", messages.global_top_k, messages.GLOBAL_TOP_K_SQL),
    ("order_by", messages.order_by, messages.ORDER_BY_SQL),
    ("serial_dedup", messages.serial_dedup, messages.SERIAL_DEDUP_SQL),
    ("top_n_updates", messages.top_n_updates, messages.TOP_N_UPDATES_SQL),
    ("top_n_stays", messages.top_n_stays, messages.TOP_N_STAYS_SQL),
    ("question_entry_report", messages.question_entry_report, messages.QUESTION_ENTRY_REPORT_SQL),
    ("url_latency_percentiles", access.url_latency_percentiles, access.URL_LATENCY_PERCENTILES_SQL),
    ("watermark_loss_report", arrival.watermark_loss_report, arrival.WATERMARK_LOSS_REPORT_SQL),
    ("processing_time_window", messages.processing_time_window, messages.PROCESSING_TIME_WINDOW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, name, job, sql):
    assert_same(rows_of(job(spark, root)), duck(root, sql))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same(rows_of(job(spark, odd_root)), duck(odd_root, sql))
