"""Every batch job against its reference SQL, on the sf0.01 tables and the odd tables."""

import os

import pytest

from helpers import DATA_ROOT, assert_same_bag, duck_rows
from tallyflow.plans import (
    alerts, clicks, regions, requests, staff, tenders, topics, traffic, words)

CASES = {
    "top_products_by_area": (clicks.run_top_products_by_area, clicks.TOP_PRODUCTS_BY_AREA_SQL),
    "daily_top_products_by_area": (clicks.run_daily_top_products_by_area,
                                   clicks.DAILY_TOP_PRODUCTS_BY_AREA_SQL),
    "salted_area_product_counts": (clicks.run_salted_area_product_counts,
                                   clicks.AREA_PRODUCT_CLICKS_SQL),
    "enrich_clicks": (clicks.run_enrich_clicks, clicks.ENRICHED_CLICKS_SQL),
    "unmatched_clicks": (clicks.run_unmatched_clicks, clicks.UNMATCHED_CLICKS_SQL),
    "area_product_grid": (clicks.run_area_product_grid, clicks.AREA_PRODUCT_GRID_SQL),
    "product_click_totals": (clicks.run_product_click_totals, clicks.PRODUCT_CLICK_TOTALS_SQL),
    "product_click_cogroup": (clicks.run_product_click_cogroup, clicks.PRODUCT_CLICK_COGROUP_SQL),
    "user_visit_sets": (clicks.run_user_visit_sets, clicks.USER_VISIT_SETS_SQL),
    "session_product_lists": (clicks.run_session_product_lists, clicks.SESSION_PRODUCT_LISTS_SQL),
    "top_clicked_products": (clicks.run_top_clicked_products, clicks.TOP_CLICKED_PRODUCTS_SQL),
    "city_product_click_counts": (clicks.run_city_product_click_counts,
                                  clicks.CITY_PRODUCT_CLICK_COUNTS_SQL),
    "products_name_like": (clicks.run_products_name_like, clicks.PRODUCTS_NAME_LIKE_SQL),
    "domain_traffic": (traffic.run_domain_traffic, traffic.DOMAIN_TRAFFIC_SQL),
    "top_resources_per_domain": (traffic.run_top_resources_per_domain,
                                 traffic.TOP_RESOURCES_PER_DOMAIN_SQL),
    "access_line_validation": (traffic.run_access_line_validation,
                               traffic.VALID_ACCESS_RECORDS_SQL),
    "resource_traffic": (traffic.run_resource_traffic, traffic.RESOURCE_TRAFFIC_SQL),
    "domain_daily_traffic": (traffic.run_domain_daily_traffic, traffic.DOMAIN_DAILY_TRAFFIC_SQL),
    "top_domains_by_traffic": (traffic.run_top_domains_by_traffic,
                               traffic.TOP_DOMAINS_BY_TRAFFIC_SQL),
    "staff_ingest_lenient": (staff.run_staff_ingest_lenient, staff.STAFF_LENIENT_SQL),
    "staff_ingest_strict": (staff.run_staff_ingest_strict, staff.STAFF_STRICT_SQL),
    "staff_line_rejects": (staff.run_staff_line_rejects, staff.STAFF_REJECTS_SQL),
    "top_paid_per_department": (staff.run_top_paid_per_department,
                                staff.TOP_PAID_PER_DEPARTMENT_SQL),
    "split_staff_by_hire_year": (staff.run_split_staff_by_hire_year, staff.HIRE_YEAR_LINES_SQL),
    "staff_export_delimited": (staff.run_staff_export_delimited, staff.STAFF_LENIENT_SQL),
    "staff_run_export": (staff.run_staff_run_export, staff.STAFF_RUN_EXPORT_SQL),
    "average_salary_by_department": (staff.run_average_salary_by_department,
                                     staff.AVERAGE_SALARY_BY_DEPARTMENT_SQL),
    "average_salary_sql": (staff.run_average_salary_sql, staff.AVERAGE_SALARY_SQL),
    "staff_sorted": (staff.run_staff_sorted, staff.STAFF_SORTED_SQL),
    "high_paid_staff": (staff.run_high_paid_staff, staff.HIGH_PAID_STAFF_SQL),
    "staff_name_length": (staff.run_staff_name_length, staff.STAFF_NAME_LENGTH_SQL),
    "department_rosters": (staff.run_department_rosters, staff.DEPARTMENT_ROSTERS_SQL),
    "staff_pay_projection": (staff.run_staff_pay_projection, staff.STAFF_PAY_PROJECTION_SQL),
    "cobidder_pairs": (tenders.run_cobidder_pairs, tenders.COBIDDER_PAIRS_SQL),
    "repeat_cobidder_pairs": (tenders.run_repeat_cobidder_pairs,
                              tenders.REPEAT_COBIDDER_PAIRS_SQL),
    "clean_tender_pairs": (tenders.run_clean_tender_pairs, tenders.CLEAN_BID_PAIRS_SQL),
    "lot_bidder_lists": (tenders.run_lot_bidder_lists, tenders.LOT_BIDDER_LISTS_SQL),
    "losing_bid_pairs": (tenders.run_losing_bid_pairs, tenders.LOSING_BID_PAIRS_SQL),
    "winning_bid_pairs": (tenders.run_winning_bid_pairs, tenders.WINNING_BID_PAIRS_SQL),
    "tender_companies": (tenders.run_tender_companies, tenders.TENDER_COMPANIES_SQL),
    "tender_pairs_union": (tenders.run_tender_pairs_union, tenders.TENDER_PAIRS_UNION_SQL),
    "awards_without_bids": (tenders.run_awards_without_bids, tenders.AWARDS_WITHOUT_BIDS_SQL),
    "word_count": (words.run_word_count, words.WORD_COUNT_SQL),
    "word_count_ignore_case": (words.run_word_count_ignore_case, words.WORD_COUNT_IGNORE_CASE_SQL),
    "word_count_by_frequency": (words.run_word_count_by_frequency,
                                words.WORD_COUNT_BY_FREQUENCY_SQL),
    "line_tokens": (words.run_line_tokens, words.LINE_TOKENS_SQL),
    "count_with_mapper": (words.run_count_with_mapper, words.LOWER_WORDS_COUNT_SQL),
    "partition_batch_transform": (words.run_partition_batch_transform, words.WORD_PAIRS_SQL),
    "enabled_keywords": (alerts.run_enabled_keywords, alerts.ENABLED_KEYWORDS_SQL),
    "warn_error_messages": (alerts.run_warn_error_messages, alerts.WARN_ERROR_MESSAGES_SQL),
    "keyword_matches": (alerts.run_keyword_matches, alerts.KEYWORD_MATCHES_SQL),
    "daily_keyword_counts": (alerts.run_daily_keyword_counts, alerts.DAILY_KEYWORD_COUNTS_SQL),
    "archive_level_counts": (alerts.run_archive_level_counts, alerts.ARCHIVE_LEVEL_COUNTS_SQL),
    "archive_daily_alerts": (alerts.run_archive_daily_alerts, alerts.ARCHIVE_DAILY_ALERTS_SQL),
    "parse_role_logs": (alerts.run_parse_role_logs, alerts.PARSE_ROLE_LOGS_SQL),
    "decode_message_payloads": (alerts.run_decode_message_payloads, alerts.DECODED_MESSAGES_SQL),
    "metric_lines": (alerts.run_metric_lines, alerts.METRIC_LINES_SQL),
    "error_rate_by_service": (alerts.run_error_rate_by_service, alerts.ERROR_RATE_BY_SERVICE_SQL),
    "late_click_share": (clicks.run_late_click_share, clicks.LATE_CLICK_SHARE_SQL),
    "nation_fold_concat": (regions.run_nation_fold_concat, regions.NATION_FOLD_CONCAT_SQL),
    "lot_bid_amounts": (tenders.run_lot_bid_amounts, tenders.LOT_BID_AMOUNTS_SQL),
    "domain_hourly_traffic": (traffic.run_domain_hourly_traffic,
                              traffic.DOMAIN_HOURLY_TRAFFIC_SQL),
    "session_durations": (clicks.run_session_durations, clicks.SESSION_DURATIONS_SQL),
    "staff_reporting_lines": (staff.run_staff_reporting_lines, staff.STAFF_REPORTING_LINES_SQL),
    "bidding_rings": (tenders.run_bidding_rings, tenders.BIDDING_RINGS_SQL),
    "also_clicked_products": (clicks.run_also_clicked_products, clicks.ALSO_CLICKED_PRODUCTS_SQL),
    "alert_incidents": (alerts.run_alert_incidents, alerts.ALERT_INCIDENTS_SQL),
    "domain_bandwidth_p95": (traffic.run_domain_bandwidth_p95, traffic.DOMAIN_BANDWIDTH_P95_SQL),
    "consumer_lag": (topics.run_consumer_lag, topics.CONSUMER_LAG_SQL),
    "domain_client_report": (requests.run_domain_client_report, requests.DOMAIN_CLIENT_REPORT_SQL),
    "lot_ring_activity": (tenders.run_lot_ring_activity, tenders.LOT_RING_ACTIVITY_SQL),
    "domain_error_report": (requests.run_domain_error_report, requests.DOMAIN_ERROR_REPORT_SQL),
    "cache_hot_set": (traffic.run_cache_hot_set, traffic.CACHE_HOT_SET_SQL),
    "cover_bidders": (tenders.run_cover_bidders, tenders.COVER_BIDDERS_SQL),
    "user_retention": (clicks.run_user_retention, clicks.USER_RETENTION_SQL),
    "alert_cascades": (alerts.run_alert_cascades, alerts.ALERT_CASCADES_SQL),
    "log_message_patterns": (alerts.run_log_message_patterns, alerts.LOG_MESSAGE_PATTERNS_SQL),
    "request_rate_peaks": (requests.run_request_rate_peaks, requests.REQUEST_RATE_PEAKS_SQL),
    "access_line_quality": (traffic.run_access_line_quality, traffic.ACCESS_LINE_QUALITY_SQL),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_ROOT, f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    path = os.path.join(DATA_ROOT, folder)
    assert_same_bag(run(spark, path).collect(), duck_rows(path, sql))


def test_smallest_folder_runs_flagship(spark):
    out = clicks.run_top_products_by_area(spark, os.path.join(DATA_ROOT, "sf0.001"))
    assert out.columns == ["area", "product_name", "click_num", "rank"]
    assert out.count() > 0
