"""Jobs over the test tables compared with their reference SQL in DuckDB,
plus plan checks on the same jobs."""

from __future__ import annotations

import os

import pytest

from logscope.plans import ads, events, geo, quality, text
from logscope.plans import reference_sql as sql
from tests.conftest import duck_rows, plan_text, rows_of

CASES = {
    "region_kpis": (ads.region_kpis, sql.REGION_KPIS),
    "bid_log_strict_load": (ads.bid_log_strict_load, sql.BID_LOG_STRICT_LOAD),
    "region_kpis_first_match": (ads.region_kpis_first_match, sql.REGION_KPIS_FIRST_MATCH),
    "ad_metric_flags": (ads.ad_metric_flags, sql.AD_METRIC_FLAGS),
    "region_kpis_daily": (ads.region_kpis_daily, sql.REGION_KPIS_DAILY),
    "region_kpis_daily_merge": (ads.region_kpis_daily_merge, sql.REGION_KPIS_DAILY),
    "region_top_cities_by_expense": (ads.region_top_cities_by_expense, sql.REGION_TOP_CITIES_BY_EXPENSE),
    "app_dict_load": (ads.app_dict_load, sql.APP_DICT_LOAD),
    "app_dict_publish": (ads.app_dict_publish, sql.APP_DICT_LOAD),
    "app_dict_conflicts": (ads.app_dict_conflicts, sql.APP_DICT_CONFLICTS),
    "app_name_backfill": (ads.app_name_backfill, sql.APP_NAME_BACKFILL),
    "app_name_backfill_hot_log": (ads.app_name_backfill_hot_log, sql.APP_NAME_BACKFILL_HOT_LOG),
    "access_log_visits": (geo.access_log_visits, sql.ACCESS_LOG_VISITS),
    "app_request_funnel": (ads.app_request_funnel, sql.APP_REQUEST_FUNNEL),
    "app_request_funnel_sql": (ads.app_request_funnel_sql, sql.APP_REQUEST_FUNNEL_SQL),
    "app_kpis": (ads.app_kpis, sql.APP_KPIS),
    "app_kpis_daily": (ads.app_kpis_daily, sql.APP_KPIS_DAILY),
    "app_dict_coverage": (ads.app_dict_coverage, sql.APP_DICT_COVERAGE),
    "province_city_counts_partitioned": (ads.province_city_counts_partitioned, sql.TYPED_PROVINCE_CITY_COUNTS),
    "province_city_counts_readback": (ads.province_city_counts_readback, sql.PROVINCE_CITY_COUNTS_READBACK),
    "province_city_counts_jdbc": (ads.province_city_counts_jdbc, sql.TYPED_PROVINCE_CITY_COUNTS),
    "province_city_counts_bucketed": (ads.province_city_counts_bucketed, sql.RAW_PROVINCE_CITY_COUNTS),
    "province_city_counts_sorted": (ads.province_city_counts_sorted, sql.RAW_PROVINCE_CITY_COUNTS),
    "province_counts_sorted": (ads.province_counts_sorted, sql.RAW_PROVINCE_COUNTS),
    "province_city_counts_by_province_file": (ads.province_city_counts_by_province_file, sql.RAW_PROVINCE_CITY_COUNTS),
    "distinct_province_count": (ads.distinct_province_count, sql.DISTINCT_PROVINCE_COUNT),
    "bid_log_clean_lines": (quality.bid_log_clean_lines, sql.BID_LOG_CLEAN_LINES),
    "bid_log_strict_rejects": (quality.bid_log_strict_rejects, sql.BID_LOG_STRICT_REJECTS),
    "bid_log_load_quality": (quality.bid_log_load_quality, sql.BID_LOG_LOAD_QUALITY),
    "bid_log_duplicate_lines": (quality.bid_log_duplicate_lines, sql.BID_LOG_DUPLICATE_LINES),
    "bid_log_late_lines": (quality.bid_log_late_lines, sql.BID_LOG_LATE_LINES),
    "numeric_field_coerce": (quality.numeric_field_coerce, sql.NUMERIC_FIELD_COERCE),
    "ip_rules_load": (geo.ip_rules_load, sql.IP_RULES_LOAD),
    "access_log_ip_numbers": (geo.access_log_ip_numbers, sql.ACCESS_LOG_IP_NUMBERS),
    "ip_range_lookup": (geo.ip_range_lookup, sql.IP_RANGE_LOOKUP),
    "ip_range_join": (geo.ip_range_join, sql.IP_RANGE_JOIN),
    "ip_province_hits_lookup": (geo.ip_province_hits_lookup, sql.IP_PROVINCE_HITS_LOOKUP),
    "ip_province_hits_join": (geo.ip_province_hits_join, sql.IP_PROVINCE_HITS_JOIN),
    "ip_city_hits": (geo.ip_city_hits, sql.IP_CITY_HITS),
    "ip_unmatched_hits": (geo.ip_unmatched_hits, sql.IP_UNMATCHED_HITS),
    "ip_rules_overlap_check": (geo.ip_rules_overlap_check, sql.IP_RULES_OVERLAP_CHECK),
    "top_city_per_province": (geo.top_city_per_province, sql.TOP_CITY_PER_PROVINCE),
    "ip_distinct_addresses_per_province": (geo.ip_distinct_addresses_per_province,
                                           sql.IP_DISTINCT_ADDRESSES_PER_PROVINCE),
    "ip_province_hits_daily": (geo.ip_province_hits_daily, sql.IP_PROVINCE_HITS_DAILY),
    "top_client_addresses": (geo.top_client_addresses, sql.TOP_CLIENT_ADDRESSES),
    "region_token_counts": (text.region_token_counts, sql.REGION_TOKEN_COUNTS),
    "explode_tokens": (text.explode_tokens, sql.EXPLODE_TOKENS),
    "approx_top_tokens": (text.approx_top_tokens, sql.APPROX_TOP_TOKENS),
    "teacher_top3_per_subject": (text.teacher_top3_per_subject, sql.TEACHER_TOP3_PER_SUBJECT),
    "teacher_top3_overall": (text.teacher_top3_overall, sql.TEACHER_TOP3_OVERALL),
    "url_dimensions": (text.url_dimensions, sql.URL_DIMENSIONS),
    "skewed_key_counts": (text.skewed_key_counts, sql.SKEWED_KEY_COUNTS),
    "json_corrupt_lines": (text.json_corrupt_lines, sql.JSON_CORRUPT_LINES),
    "json_field_inventory": (text.json_field_inventory, sql.JSON_FIELD_INVENTORY),
    "region_kpis_from_lines": (ads.region_kpis_from_lines, sql.REGION_KPIS_FROM_LINES),
    "sql_over_views": (geo.sql_over_views, sql.SQL_OVER_VIEWS),
    "bid_log_to_parquet": (ads.bid_log_to_parquet, sql.BID_LOG_TO_PARQUET),
    "ad_metrics_cube": (ads.ad_metrics_cube, sql.AD_METRICS_CUBE),
    "region_report_restatement": (ads.region_report_restatement, sql.REGION_REPORT_RESTATEMENT),
    "device_spend_curve": (ads.device_spend_curve, sql.DEVICE_SPEND_CURVE),
    "client_retention": (geo.client_retention, sql.CLIENT_RETENTION),
    "ordered_ad_funnel": (events.ordered_ad_funnel, sql.ORDERED_AD_FUNNEL),
    "purchase_last_click": (events.purchase_last_click, sql.PURCHASE_LAST_CLICK),
}

ORDERED = {
    "province_city_counts_sorted": ["provincename", "cityname"],
    "province_counts_sorted": ["provincename"],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, statement = CASES[name]
    df = job(spark, sf001)
    cols, want = duck_rows(statement, sf001)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert rows_of(df) == want


@pytest.mark.parametrize("name", ["region_kpis", "app_kpis", "ip_range_join", "bid_log_load_quality",
                                  "numeric_field_coerce", "app_dict_conflicts", "ad_metrics_cube", "access_log_visits",
                                  "region_report_restatement", "device_spend_curve", "client_retention",
                                  "ordered_ad_funnel", "purchase_last_click"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    job, statement = CASES[name]
    assert rows_of(job(spark, odd)) == duck_rows(statement, odd)[1]


def test_ordered_outputs(spark, sf001):
    for name, keys in ORDERED.items():
        rows = [tuple(r[k] for k in keys) for r in CASES[name][0](spark, sf001).collect()]
        assert rows == sorted(rows)
    tokens = [r["token"] for r in text.region_token_counts(spark, sf001).collect()]
    assert tokens == sorted(tokens, reverse=True)
    hits = [(-r["n"], r["province"]) for r in geo.ip_province_hits_join(spark, sf001).collect()]
    assert hits == sorted(hits)


def test_laws(spark, sf001):
    by_city = {}
    for r in geo.ip_city_hits(spark, sf001).collect():
        by_city[r["province"]] = by_city.get(r["province"], 0) + r["n"]
    assert by_city == {r["province"]: r["n"] for r in geo.ip_province_hits_join(spark, sf001).collect()}
    lookup_total = sum(r["pro_num"] for r in geo.lookup_province_counts(spark, sf001).collect())
    assert lookup_total == spark.read.parquet(f"{sf001}/access_log_lines.parquet").count()
    for r in ads.app_request_funnel_sql(spark, sf001).collect():
        assert r["OriginalRequest"] >= r["ValidRequest"] >= r["AdvertisingRequest"]


def test_approximate_jobs_are_within_bounds(spark, sf001):
    exact = {r["province"]: r["addresses"] for r in geo.ip_distinct_addresses_per_province(spark, sf001).collect()}
    approx = {r["province"]: r["approx_addresses"] for r in
              geo.approx_distinct_addresses_per_province(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    _, devices = duck_rows(
        "SELECT appid, count(DISTINCT CASE WHEN uuid <> '' THEN uuid END) FROM bid_log "
        "WHERE appid IS NOT NULL AND appid <> '' GROUP BY appid", sf001)
    want = dict(devices.keys())
    got = dict(map(tuple, ads.approx_unique_devices_per_app(spark, sf001).collect()))
    assert want.keys() == got.keys()
    assert all(abs(got[k] - want[k]) <= 0.1 * want[k] for k in want)


def test_quantiles_within_rank_bounds(spark, sf001):
    _, rows = duck_rows(
        "SELECT provincename, list_sort(list(winprice)) FROM bid_log WHERE iseffective = 1 AND isbilling = 1 "
        "AND iswin = 1 AND winprice IS NOT NULL AND NOT isnan(winprice) GROUP BY provincename", sf001)
    values = dict(rows.keys())
    for r in ads.approx_winprice_quantiles_per_province(spark, sf001).collect():
        sorted_vals = values[r["provincename"]]
        n = len(sorted_vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_plans_stay_on_the_jvm_and_avoid_nested_loops(spark, sf001):
    for job in (geo.ip_range_join, geo.ip_city_hits, geo.ip_unmatched_hits, ads.app_kpis, ads.region_kpis_daily,
                quality.bid_log_load_quality, text.teacher_top3_per_subject):
        plan = plan_text(job(spark, sf001))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan
    assert "MapInPandas" in plan_text(ads.partition_map_transform(spark, sf001))


def test_city_counts_sum_to_province_counts(spark, sf001):
    by_city = {}
    for r in ads.raw_province_city_counts(spark, sf001).collect():
        by_city[r["provincename"]] = by_city.get(r["provincename"], 0) + r["pccount"]
    assert by_city == {r["provincename"]: r["n"] for r in ads.province_counts_sorted(spark, sf001).collect()}


def test_parquet_round_trip_of_the_parse(spark, sf001):
    from logscope.operators.ad_reports import region_kpis
    from logscope.sources.bid_log import parse_bid_log

    stored = ads.bid_log_to_parquet(spark, sf001)
    direct = parse_bid_log(spark.read.parquet(f"{sf001}/bid_log_lines.parquet"))
    assert stored.dtypes == direct.dtypes
    assert rows_of(stored) == rows_of(direct)
    assert rows_of(region_kpis(stored)) == duck_rows(sql.REGION_KPIS_FROM_LINES, sf001)[1]


def test_partition_jobs_keep_every_row(spark, sf001):
    log = spark.read.parquet(f"{sf001}/bid_log.parquet")
    tagged = ads.partition_id_tagging(spark, sf001)
    assert tagged.count() == log.count()
    assert tagged.where("partition_id < 0").count() == 0
    doubled = ads.partition_map_transform(spark, sf001)
    want = rows_of(log.selectExpr("sessionid", "winprice * 2 AS winprice", "adpayment * 2 AS adpayment"))
    assert rows_of(doubled) == want


def test_daily_merge_over_runs_of_whole_days(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from logscope.operators.ad_reports import request_day

    log = spark.read.parquet(f"{sf001}/bid_log.parquet")
    day = request_day("requestdate")
    odd_days = F.coalesce(F.substring(day, 10, 1).isin("1", "3", "5", "7", "9"), F.lit(False))
    store = str(tmp_path / "daily")
    ads.merge_daily_report(spark, log.where(odd_days), store)
    ads.merge_daily_report(spark, log.where(~odd_days), store)
    merged = ads.merge_daily_report(spark, log.where(~odd_days), store)
    assert rows_of(merged) == duck_rows(sql.REGION_KPIS_DAILY, sf001)[1]
