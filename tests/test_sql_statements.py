"""Every job with a DuckDB statement of its result returns exactly those rows.

Runs on the ``odd`` tables (nulls, repeated rows and repeated keys) and on
sf0.01.
"""

from __future__ import annotations

import pytest

from keyedflow.plans import audit, orders, regions, stock, visits, words
from tests.conftest import duck, duck_rows, spark_rows

CASES = {
    "region_click_totals": (regions.region_click_totals_job, regions.REGION_CLICK_TOTALS_SQL),
    "latest_user_regions": (regions.latest_user_regions_job, regions.LATEST_USER_REGIONS_SQL),
    "decode_region_values": (regions.decode_region_values_job, regions.DECODE_REGION_VALUES_SQL),
    "decode_click_values": (regions.decode_click_values_job, regions.DECODE_CLICK_VALUES_SQL),
    "click_value_rejects": (regions.click_value_rejects_job, regions.CLICK_VALUE_REJECTS_SQL),
    "clicks_with_region": (regions.clicks_with_region_job, regions.CLICKS_WITH_REGION_SQL),
    "region_click_rejects": (regions.region_click_rejects_job, regions.REGION_CLICK_REJECTS_SQL),
    "unknown_user_clicks": (regions.unknown_user_clicks_job, regions.UNKNOWN_USER_CLICKS_SQL),
    "region_active_users": (regions.region_active_users_job, regions.REGION_ACTIVE_USERS_SQL),
    "running_region_clicks": (regions.running_region_clicks_job, regions.RUNNING_REGION_CLICKS_SQL),
    "region_clicks_per_window": (regions.region_clicks_per_window_job, regions.REGION_CLICKS_PER_WINDOW_SQL),
    "user_region_history": (regions.user_region_history_job, regions.USER_REGION_HISTORY_SQL),
    "clicks_region_as_of": (regions.clicks_region_as_of_job, regions.CLICKS_REGION_AS_OF_SQL),
    "region_click_totals_as_of": (regions.region_click_totals_as_of_job, regions.REGION_CLICK_TOTALS_AS_OF_SQL),
    "stock_totals": (stock.stock_totals_job, stock.STOCK_TOTALS_SQL),
    "decode_tick_events": (stock.decode_tick_events_job, stock.DECODE_TICK_EVENTS_SQL),
    "tick_rejects": (stock.tick_rejects_job, stock.TICK_REJECTS_SQL),
    "running_stock_totals": (stock.running_stock_totals_job, stock.RUNNING_STOCK_TOTALS_SQL),
    "tick_window_totals": (stock.tick_window_totals_job, stock.TICK_WINDOW_TOTALS_SQL),
    "price_candles": (stock.price_candles_job, stock.PRICE_CANDLES_SQL),
    "click_sessions": (visits.click_sessions_job, visits.CLICK_SESSIONS_SQL),
    "windowed_word_counts": (words.windowed_word_counts_job, words.WINDOWED_WORD_COUNTS_SQL),
    "word_counts_short_grace": (words.word_counts_short_grace_job, words.WORD_COUNTS_SHORT_GRACE_SQL),
    "tokenize_lines": (words.tokenize_lines_job, words.TOKENIZE_LINES_SQL),
    "word_totals": (words.word_totals_job, words.WORD_TOTALS_SQL),
    "late_word_records": (words.late_word_records_job, words.LATE_WORD_RECORDS_SQL),
    "decode_order_events": (orders.decode_order_events_job, orders.DECODE_ORDER_EVENTS_SQL),
    "latest_customers": (orders.latest_customers_job, orders.LATEST_CUSTOMERS_SQL),
    "decode_customer_log": (orders.decode_customer_log_job, orders.DECODE_CUSTOMER_LOG_SQL),
    "decode_product_log": (orders.decode_product_log_job, orders.DECODE_PRODUCT_LOG_SQL),
    "changelog_rejects": (orders.changelog_rejects_job, orders.CHANGELOG_REJECTS_SQL),
    "order_rejects": (orders.order_rejects_job, orders.ORDER_REJECTS_SQL),
    "latest_products": (orders.latest_products_job, orders.LATEST_PRODUCTS_SQL),
    "orders_missing_lookup": (orders.orders_missing_lookup_job, orders.ORDERS_MISSING_LOOKUP_SQL),
    "customer_order_totals": (orders.customer_order_totals_job, orders.CUSTOMER_ORDER_TOTALS_SQL),
    "product_daily_revenue": (orders.product_daily_revenue_job, orders.PRODUCT_DAILY_REVENUE_SQL),
    "topic_partition_stats": (audit.topic_partition_stats_job, audit.TOPIC_PARTITION_STATS_SQL),
    "partition_offset_ranges": (audit.partition_offset_ranges_job, audit.PARTITION_OFFSET_RANGES_SQL),
    "duplicate_record_audit": (audit.duplicate_record_audit_job, audit.DUPLICATE_RECORD_AUDIT_SQL),
    "hot_keys_per_topic": (audit.hot_keys_per_topic_job, audit.HOT_KEYS_PER_TOPIC_SQL),
    "late_record_report": (audit.late_record_report_job, audit.LATE_RECORD_REPORT_SQL),
}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_statement(spark, data_root, dataset, name):
    job, sql = CASES[name]
    folder = f"{data_root}/{dataset}"
    got = spark_rows(job(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    assert got == want
