"""Complete ad-log jobs over a folder of input tables.

Each job takes the session and the folder holding ``<table>.parquet`` files,
reads what it needs, runs the operators and publishes where the job says
so.  Output folders and databases default to places under the shared
checkpoint folder; pass explicit ones to publish elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from logscope.functions.metrics import COUNT_METRICS, paid_and_won
from logscope.operators import ad_reports as ads
from logscope.operators import audience
from logscope.operators.devices import device_identities
from logscope.operators.partitions import partition_transform, tag_partitions
from logscope.functions.sketches import approx_distinct
from logscope.plans.common import materialize, output_dir, report_db_url
from logscope.schema import AD_LOG_FIELD_NAMES, LONGITUDE_ALIASES, ad_log_schema
from logscope.session import shared_dir
from logscope.sinks import files, jdbc, key_value, report_store
from logscope.sources import bid_log as bid_log_source
from logscope.sources.dictionaries import app_dict_conflicts as dict_conflicts
from logscope.sources.dictionaries import app_dict_load as dict_load
from logscope.sources.tables import read_table, text_scan

PROVINCE_POS = AD_LOG_FIELD_NAMES.index("provincename")
CITY_POS = AD_LOG_FIELD_NAMES.index("cityname")


def bid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bid log table; older copies name the longitude differently."""
    return read_table(spark, data_dir, "bid_log").withColumnsRenamed(dict.fromkeys(LONGITUDE_ALIASES, "longitude"))


def bid_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bid-log lines table (log_file, line_no, value)."""
    return read_table(spark, data_dir, "bid_log_lines")


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app dictionary: one (appid, appname) per id, the last line winning."""
    return dict_load(read_table(spark, data_dir, "app_dict_lines"))


# ---------------------------------------------------------------- parsing


def bid_log_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines into the typed bid log and store it as Parquet.

    Map-only: no shuffle, one output file per input split.  Returns the
    stored table.
    """
    path = output_dir(spark, "bid_log_to_parquet", out_dir)
    parsed = bid_log_source.parse_bid_log(bid_log_lines(spark, data_dir))
    parsed.write.parquet(path)
    return spark.read.schema(ad_log_schema()).parquet(path)


def bid_log_strict_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load cleaned lines into the typed bid log and store it as Parquet.

    A line that is too short or holds a bad number fails the job, with the
    line in the message; ``pw`` and ``ph`` stay text.
    """
    path = output_dir(spark, "bid_log_strict_load", out_dir)
    parsed = bid_log_source.parse_bid_log_strict(read_table(spark, data_dir, "cleaned_bid_lines"))
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def bid_log_files_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw log files in folder ``data_dir`` into the typed bid log.

    With ``out_dir`` named ``<folder>/bid_log.parquet``, the other jobs read
    the result from that folder.
    """
    path = output_dir(spark, "bid_log_files_to_parquet", out_dir)
    bid_log_source.parse_bid_log(text_scan(spark, data_dir)).write.parquet(path)
    return spark.read.schema(ad_log_schema()).parquet(path)


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines parsed the way ``bid_log_to_parquet`` stores them."""
    return bid_log_source.parse_bid_log(bid_log_lines(spark, data_dir))


# ---------------------------------------------------------------- region reports


def region_kpis(spark: SparkSession, data_dir: str, db_url: str | None = None,
                table: str = "REGION_KPIS") -> DataFrame:
    """The eleven metrics per province and city, replacing a database table."""
    report = materialize(ads.region_kpis(bid_log(spark, data_dir)))
    jdbc.jdbc_overwrite(report, report_db_url(spark, db_url), table)
    return report


def region_kpis_first_match(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eleven metrics per region under first-match rules, also written as
    text lines ``((province,city),List(...))``."""
    report = materialize(ads.region_kpis_first_match(bid_log(spark, data_dir)))
    keys = files.pair_text(files.as_text("provincename"), files.as_text("cityname"))
    files.write_text(report, output_dir(spark, "region_kpis_first_match", out_dir), ads.metric_list_text(keys))
    return report


def region_kpis_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven metrics per province and city straight from raw lines:
    the parse and the report in one plan, reading only the fields the
    metrics use."""
    return ads.region_kpis(parsed_lines(spark, data_dir))


def ad_metric_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row metric contributions of the bid log under the report's rules."""
    return ads.ad_metric_flags(bid_log(spark, data_dir))


def region_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven metrics per request day, province and city."""
    return ads.region_kpis_daily(bid_log(spark, data_dir))


def daily_report_schema() -> StructType:
    """Columns of the stored daily regional report."""
    return StructType(
        [StructField("day", StringType()), StructField("provincename", StringType()), StructField("cityname", StringType())]
        + [StructField(m, LongType()) for m in COUNT_METRICS]
        + [StructField(m, DoubleType()) for m in ("Expense", "Cost")]
    )


def merge_daily_report(spark: SparkSession, log: DataFrame, store_path: str) -> DataFrame:
    """Merge the days of ``log`` into the stored daily report and return the store."""
    report_store.merge_days(ads.region_kpis_daily(log), store_path)
    return report_store.read_days(spark, store_path, daily_report_schema())


def region_kpis_daily_merge(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Keep a stored daily regional report current: each load replaces its days.

    Without a ``store_path`` each input folder has a store of its own, kept
    for as long as the application runs.
    """
    name = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    path = store_path or f"{shared_dir(spark)}/logscope/region_kpis_daily_store/{name}"
    return merge_daily_report(spark, bid_log(spark, data_dir), path)


def ad_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven metrics by day, province and app with all subtotals."""
    return ads.metrics_cube(bid_log(spark, data_dir))


def region_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late lines change in the daily regional reports already published."""
    return ads.report_restatement(bid_log_lines(spark, data_dir))


def region_top_cities_by_expense(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` cities with the highest spend in each province."""
    return ads.top_cities_by_expense(ads.region_kpis(bid_log(spark, data_dir)), k)


# ---------------------------------------------------------------- apps


def app_dict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the app dictionary into one name per id."""
    return app_dictionary(spark, data_dir)


def app_dict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids the dictionary defines more than once, with their names."""
    return dict_conflicts(read_table(spark, data_dir, "app_dict_lines"))


def app_dict_publish(spark: SparkSession, data_dir: str,
                     client_factory: Callable[[], object] | None = None,
                     store_dir: str | None = None) -> DataFrame:
    """Publish the app dictionary for lookups by id and return the pairs.

    Without a ``client_factory`` for a key-value store the pairs go to the
    table in ``store_dir``, or to one in the shared folder; other jobs read it
    with ``key_value.read_pairs``.
    """
    pairs = materialize(app_dictionary(spark, data_dir))
    if client_factory is not None:
        key_value.publish_pairs(pairs, "appid", "appname", client_factory)
    else:
        key_value.publish_table(pairs, "appid", "appname", store_dir or f"{shared_dir(spark)}/logscope/app_names")
    return pairs


def app_name_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bid-log row with its filled app name."""
    log = bid_log(spark, data_dir).select("sessionid", "appid", "appname")
    return ads.app_name_backfill(log, app_dictionary(spark, data_dir)).select(
        "sessionid", "appid", "appname_logged", "appname"
    )


def app_name_backfill_hot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of a log that one app dominates, with its filled app name."""
    log = read_table(spark, data_dir, "hot_app_log").select("event_id", "appid", "appname")
    return ads.app_name_backfill(log, app_dictionary(spark, data_dir), keep=("event_id",)).select(
        "event_id", "appid", "appname_logged", "appname"
    )


def app_request_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       rules: str = "first_match") -> DataFrame:
    """Request funnel per app name from raw lines, written as text lines
    ``(appname,List(original, valid, advertising))``."""
    lines = bid_log_lines(spark, data_dir)
    log = bid_log_source.parse_bid_log(lines)
    funnel = materialize(ads.app_request_funnel(log, app_dictionary(spark, data_dir), rules))
    line = ads.metric_list_text(files.as_text("appname"), COUNT_METRICS[:3])
    files.write_text(funnel, output_dir(spark, "app_request_funnel", out_dir), line)
    return funnel


def app_request_funnel_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request funnel per app name from raw lines under the report's SQL rules."""
    log = parsed_lines(spark, data_dir)
    return ads.app_request_funnel(log, app_dictionary(spark, data_dir), rules="sql")


def app_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven metrics per app name, names filled from the dictionary."""
    return ads.app_kpis(bid_log(spark, data_dir), app_dictionary(spark, data_dir))


def app_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven metrics per request day and app name."""
    return ads.app_kpis_daily(bid_log(spark, data_dir), app_dictionary(spark, data_dir))


def app_dict_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged app ids the dictionary lacks, with their traffic."""
    return ads.app_dict_coverage(bid_log(spark, data_dir), app_dictionary(spark, data_dir))


def approx_unique_devices_per_app(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct non-empty uuids per app id (HyperLogLog sketches of
    2^``lg_k`` registers, merged across tasks, so memory per app is fixed)."""
    rows = ads.with_app_id(bid_log(spark, data_dir).select("appid", "uuid"))
    device = F.when(F.col("uuid") != "", F.col("uuid"))
    return rows.groupBy("appid").agg(approx_distinct(device, lg_k).alias("approx_devices"))


def device_spend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """All devices ranked by ad spend, with the share that the top ones bring in."""
    return audience.spend_curve(bid_log(spark, data_dir))


def device_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identifier of the bid log with its device."""
    return device_identities(bid_log(spark, data_dir))


def approx_winprice_quantiles_per_province(spark: SparkSession, data_dir: str,
                                           accuracy: int = 10000) -> DataFrame:
    """Estimated median and 95th percentile of winning prices per province,
    from mergeable quantile sketches (rank error at most n / ``accuracy``)."""
    log = bid_log(spark, data_dir).select("provincename", "winprice", "iseffective", "isbilling", "iswin")
    priced = log.where(paid_and_won() & F.col("winprice").isNotNull() & ~F.isnan("winprice"))
    q = F.percentile_approx("winprice", [0.5, 0.95], accuracy)
    agg = priced.groupBy("provincename").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("provincename", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


# ---------------------------------------------------------------- province and city counts


def _raw_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bid_log_source.raw_fields(bid_log_lines(spark, data_dir), [PROVINCE_POS, CITY_POS])


def raw_province_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept raw lines per (provincename, cityname), fields exactly as written."""
    return _raw_regions(spark, data_dir).groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("pccount"))


def distinct_province_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct provinces among kept raw lines."""
    return _raw_regions(spark, data_dir).agg(F.count_distinct("provincename").alias("n"))


def province_city_counts_bucketed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per province and city written as ``(province,(city,count))``
    into as many hash buckets (files) as there are provinces, one province
    per bucket; the distinct provinces are counted to size the output."""
    counts = materialize(raw_province_city_counts(spark, data_dir))
    line = files.pair_text(F.col("provincename"), files.pair_text(F.col("cityname"), F.col("pccount").cast("string")))
    files.write_bucket_per_key(counts, output_dir(spark, "province_city_counts_bucketed", out_dir), "provincename", line)
    return counts


def _region_count_line() -> Column:
    return files.pair_text(files.pair_text(F.col("provincename"), F.col("cityname")), F.col("pccount").cast("string"))


def province_city_counts_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per province and city, written as ``((province,city),count)`` in key order."""
    counts = materialize(raw_province_city_counts(spark, data_dir))
    order = [F.col("provincename"), F.col("cityname")]
    files.write_sorted_text(counts, output_dir(spark, "province_city_counts_sorted", out_dir), _region_count_line(), order)
    return counts.orderBy(*order)


def province_counts_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per province, written as ``(province,count)`` in key order."""
    counts = materialize(_raw_regions(spark, data_dir).groupBy("provincename").agg(F.count(F.lit(1)).alias("n")))
    line = files.pair_text(F.col("provincename"), F.col("n").cast("string"))
    files.write_sorted_text(counts, output_dir(spark, "province_counts_sorted", out_dir), line, [F.col("provincename")])
    return counts.orderBy("provincename")


def province_city_counts_by_province_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per province and city, with exactly one output file per province."""
    counts = materialize(raw_province_city_counts(spark, data_dir))
    files.write_file_per_key(counts, output_dir(spark, "province_city_counts_by_province_file", out_dir),
                             "provincename", _region_count_line())
    return counts


def typed_province_city_counts(log: DataFrame) -> DataFrame:
    """Rows per (provincename, cityname) of the typed log; '' and null are keys."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("pccount"))


def province_city_counts_jdbc(spark: SparkSession, data_dir: str, db_url: str | None = None,
                              table: str = "PROVINCE_CITY_COUNTS") -> DataFrame:
    """Counts per province and city, replacing a database table."""
    counts = materialize(typed_province_city_counts(bid_log(spark, data_dir)))
    jdbc.jdbc_overwrite(counts, report_db_url(spark, db_url), table)
    return counts


REGION_COUNT_SCHEMA = "provincename string, cityname string, pccount bigint"


def write_region_counts(spark: SparkSession, data_dir: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Counts per province and city stored as Parquet with one folder per
    province, then per city, and one data file per city folder."""
    counts = materialize(typed_province_city_counts(bid_log(spark, data_dir)))
    files.write_partitioned_parquet(counts, path, ["provincename", "cityname"], mode=mode)
    return counts


def _region_counts_target(spark: SparkSession, out_dir: str | None) -> tuple[str, str]:
    # A folder this run names itself is written with overwrite, replacing
    # whatever a previous attempt left there; a caller's folder must be new.
    if out_dir is None:
        return output_dir(spark, "province_city_counts_partitioned", None), "overwrite"
    return out_dir, "errorifexists"


def province_city_counts_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per province and city, stored partitioned by province and city."""
    path, mode = _region_counts_target(spark, out_dir)
    return write_region_counts(spark, data_dir, path, mode)


def read_region_counts(spark: SparkSession, path: str, province: str) -> DataFrame:
    """The stored counts of one province, reading only that province's folders."""
    return files.read_partitioned_parquet(
        spark, path, REGION_COUNT_SCHEMA, where=F.col("provincename") == F.lit(province), restore_empty=["cityname"]
    ).select("provincename", "cityname", "pccount")


def most_frequent_province(log: DataFrame) -> str:
    """The provincename (neither null nor '') with the most rows; ties by name."""
    named = log.where(F.col("provincename").isNotNull() & (F.col("provincename") != ""))
    top = named.groupBy("provincename").count().orderBy(F.desc("count"), "provincename").first()
    if top is None:
        raise ValueError("no named province in the log")
    return top["provincename"]


def province_city_counts_readback(spark: SparkSession, data_dir: str, province: str | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Write the partitioned counts, then read back one province's folders."""
    path, mode = _region_counts_target(spark, out_dir)
    write_region_counts(spark, data_dir, path, mode)
    chosen = province if province is not None else most_frequent_province(bid_log(spark, data_dir))
    return read_region_counts(spark, path, chosen)


# ---------------------------------------------------------------- partition utilities


def _double_prices(batch: pd.DataFrame) -> pd.DataFrame:
    out = batch.copy()
    out["winprice"] = out["winprice"] * 2
    out["adpayment"] = out["adpayment"] * 2
    return out


def partition_map_transform(spark: SparkSession, data_dir: str,
                            fn: Callable[[pd.DataFrame], pd.DataFrame] = _double_prices) -> DataFrame:
    """Apply ``fn`` to each partition's rows at once; by default double the prices."""
    rows = bid_log(spark, data_dir).select("sessionid", "winprice", "adpayment")
    return partition_transform(rows, fn, rows.schema)


def partition_id_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bid-log row's session and region with the partition it sits in."""
    return tag_partitions(bid_log(spark, data_dir).select("sessionid", "provincename", "cityname"))
