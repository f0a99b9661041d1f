"""Ad reports over the typed bid log: regional and app metrics, app names.

All reports are one ``groupBy().agg()`` pass over the columns they need:
Spark computes the nine counts and two sums with a partial aggregate before
the shuffle, so only one row per group and map task crosses the network,
however hot a province or app is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.metrics import (
    ALL_METRICS,
    AMOUNT_METRICS,
    COUNT_METRICS,
    METRIC_INPUTS,
    metric_aggregates,
    metric_flag_columns,
)
from logscope.operators.joins import sized_side
from logscope.operators.quality import file_date, leading_date
from logscope.sources.bid_log import parse_bid_log

REGION_KEYS = ("provincename", "cityname")
# Name given to an app that has neither a logged nor a dictionary name ("unclear").
UNKNOWN_APP_NAME = "不明确"


def _metric_input(log: DataFrame, *keys: str | Column) -> DataFrame:
    return log.select(*keys, *METRIC_INPUTS)


def region_kpis(log: DataFrame, rules: str = "sql") -> DataFrame:
    """The eleven metrics per (provincename, cityname); '' and null are keys."""
    return _metric_input(log, *REGION_KEYS).groupBy(*REGION_KEYS).agg(*metric_aggregates(rules))


def region_kpis_first_match(log: DataFrame) -> DataFrame:
    """The eleven metrics per region under the row-classifier job's rules."""
    return region_kpis(log, rules="first_match")


def request_day(requestdate: Column | str) -> Column:
    """Day of a request: the first 10 characters of its date text as written."""
    c = F.col(requestdate) if isinstance(requestdate, str) else requestdate
    return F.substring(c, 1, 10)


def region_kpis_daily(log: DataFrame, rules: str = "sql") -> DataFrame:
    """The eleven metrics per (day, provincename, cityname)."""
    keyed = _metric_input(log, request_day("requestdate").alias("day"), *REGION_KEYS)
    return keyed.groupBy("day", *REGION_KEYS).agg(*metric_aggregates(rules))


def metrics_cube(log: DataFrame) -> DataFrame:
    """The eleven metrics by day, province and app with all subtotals.

    level tells which columns are summed over: 4 for day plus 2 for
    provincename plus 1 for appid; those columns are null.  Rows are added up
    at the finest level first, so only its groups are repeated for the others.
    """
    keys = ("day", "provincename", "appid")
    finest = (_metric_input(log, request_day("requestdate").alias("day"), *keys[1:])
              .groupBy(*keys).agg(*metric_aggregates()))
    return (finest.cube(*keys).agg(F.grouping_id().cast("int").alias("level"), *[F.sum(m).alias(m) for m in ALL_METRICS])
            .select("level", *keys, *ALL_METRICS))


def report_restatement(lines: DataFrame) -> DataFrame:
    """The daily regional metrics as first published and as they are with late lines.

    A line is late if its file is of a later day than its request.  Only
    regions and days with a late line are returned, each metric as
    ``<name>_published`` and ``<name>_final``.
    """
    log = (parse_bid_log(lines, keep=("log_file",)).withColumn("_day", leading_date("requestdate"))
           .where(F.col("_day").isNotNull()))
    late = F.coalesce(file_date("log_file") > F.col("_day"), F.lit(False))
    marked = _metric_input(log, late.alias("_late"), F.col("_day").cast("string").alias("day"), *REGION_KEYS)
    # Each side of the late mark is added up once; the final figures are both together.
    parts = marked.groupBy("day", *REGION_KEYS, "_late").agg(F.count(F.lit(1)).alias("_lines"), *metric_aggregates())

    def both(metric: str) -> list[Column]:
        none = F.lit(0.0 if metric in AMOUNT_METRICS else 0)
        return [F.coalesce(F.sum(F.when(~F.col("_late"), F.col(metric))), none).alias(f"{metric}_published"),
                F.sum(metric).alias(f"{metric}_final")]

    late_lines = F.coalesce(F.sum(F.when(F.col("_late"), F.col("_lines"))), F.lit(0)).alias("late_lines")
    return (parts.groupBy("day", *REGION_KEYS).agg(late_lines, *[c for m in ALL_METRICS for c in both(m)])
            .where(F.col("late_lines") > 0))


def ad_metric_flags(log: DataFrame, rules: str = "sql") -> DataFrame:
    """Per-row metric contributions: 0/1 per count metric, spend per row.

    Summing these columns per region gives ``region_kpis`` exactly.
    """
    return log.select("sessionid", *REGION_KEYS, *metric_flag_columns(rules))


def top_cities_by_expense(kpis: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cities with the largest Expense in each province.

    Ties are broken by cityname ascending with null first; the per-province
    limit is planned as a window group limit, so at most ``k`` rows per
    province and task survive before the sort.
    """
    order = Window.partitionBy("provincename").orderBy(F.desc("Expense"), F.asc_nulls_first("cityname"))
    ranked = kpis.select("provincename", "cityname", "Expense").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def app_name_backfill(log: DataFrame, app_dict: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """Give every log row an app name.

    The logged name wins when it is neither null nor ''; otherwise the
    dictionary's name for the appid, even if ''; otherwise ``不明确``.  A
    null appid matches nothing and matching is exact.  The dictionary is
    broadcast when a count shows it small; otherwise both sides are shuffled
    for a sort-merge join, with skew splitting for hot app ids.
    """
    dictionary = sized_side(
        app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_appname"))
    )
    joined = log.join(dictionary, log["appid"] == dictionary["_dict_appid"], "left")
    logged = F.col("appname")
    has_logged = logged.isNotNull() & (logged != "")
    filled = F.when(has_logged, logged).otherwise(F.coalesce(F.col("_dict_appname"), F.lit(UNKNOWN_APP_NAME)))
    others = [c for c in log.columns if c != "appname"]
    return joined.select(*others, logged.alias("appname_logged"), filled.alias("appname")).select(
        *keep, *[c for c in others if c not in keep], "appname_logged", "appname"
    )


def with_app_id(log: DataFrame) -> DataFrame:
    """Rows whose appid is neither null nor ''."""
    return log.where(F.col("appid").isNotNull() & (F.col("appid") != ""))


def _kpis_by_app_name(rows: DataFrame, app_dict: DataFrame, keys: tuple[str, ...], rules: str) -> DataFrame:
    """Metrics per ``keys`` and filled app name.

    Rows are added up per app id and logged name before the dictionary is
    joined, so the join sees a row per app rather than the log, however busy
    an app is.
    """
    per_app = with_app_id(rows).groupBy(*keys, "appid", "appname").agg(*metric_aggregates(rules))
    named = app_name_backfill(per_app, app_dict, keep=())
    return named.groupBy(*keys, "appname").agg(*[F.sum(m).alias(m) for m in ALL_METRICS])


def app_kpis(log: DataFrame, app_dict: DataFrame, rules: str = "sql") -> DataFrame:
    """The eleven metrics per app name, names filled from the dictionary.

    Ids sharing a name merge into one row.
    """
    return _kpis_by_app_name(log.select("appid", "appname", *METRIC_INPUTS), app_dict, (), rules)


def app_kpis_daily(log: DataFrame, app_dict: DataFrame, rules: str = "sql") -> DataFrame:
    """The eleven metrics per request day and app name (names filled from the
    dictionary; rows without an appid are left out)."""
    rows = log.select(request_day("requestdate").alias("day"), "appid", "appname", *METRIC_INPUTS)
    return _kpis_by_app_name(rows, app_dict, ("day",), rules)


def app_request_funnel(log: DataFrame, app_dict: DataFrame, rules: str = "first_match") -> DataFrame:
    """Original, valid and advertising request counts per app name.

    Under the default first-match rules the valid and advertising counters
    are always 0; ``rules='sql'`` gives the report's full funnel.
    """
    kpis = app_kpis(log, app_dict, rules)
    return kpis.select("appname", *COUNT_METRICS[:3])


def app_dict_coverage(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """App ids in the log that the dictionary lacks, with rows and named rows."""
    named = F.col("appname").isNotNull() & (F.col("appname") != "")
    logged = with_app_id(log.select("appid", "appname")).groupBy("appid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(named).cast("bigint").alias("n_named")
    )
    return logged.join(sized_side(app_dict.select("appid")), "appid", "left_anti")


def metric_list_text(keys: Column, metrics: tuple[str, ...] = ALL_METRICS) -> Column:
    """A text line ``(<keys>,List(m1, m2, ...))`` for a report row."""
    return F.concat(
        F.lit("("), keys, F.lit(",List("), F.concat_ws(", ", *[F.col(m).cast("string") for m in metrics]), F.lit("))")
    )
