"""Complete IP-geolocation jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.ip import ip_number, is_ipv4
from logscope.functions.metrics import metric_amounts
from logscope.functions.sketches import approx_distinct
from logscope.functions.text import field
from logscope.operators import address_blocks, geo, pages, sequences
from logscope.operators.frequency import top_n
from logscope.operators.partitions import sql_over_views as run_sql
from logscope.plans.common import materialize, report_db_url
from logscope.sinks import jdbc
from logscope.sources.dictionaries import access_log_hits, ip_rules_load as load_rules
from logscope.sources.tables import read_table


def ip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed IP range library."""
    return load_rules(read_table(spark, data_dir, "ip_rule_lines"))


def hits(spark: SparkSession, data_dir: str, with_day: bool = False) -> DataFrame:
    """Access-log hits: log_file, line_no, ip, ip_num (and day)."""
    lines = read_table(spark, data_dir, "access_log_lines")
    keep: tuple[str, ...] = ("log_file", "line_no")
    if with_day:
        lines = lines.withColumn("day", F.substring(field("value", "|", 0), 1, 10))
        keep = keep + ("day",)
    return access_log_hits(lines, keep)


def ip_rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IP range library into typed ranges."""
    return ip_rules(spark, data_dir)


def access_log_ip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line's client address and its IP number."""
    return hits(spark, data_dir)


def ip_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (access line, range holding its address) pair."""
    joined = geo.range_join(hits(spark, data_dir), ip_rules(spark, data_dir), "inner")
    return joined.select(
        "log_file", "line_no", "ip_num",
        F.col("rule_line_no").alias("rule_line_no"), F.col("rule_province").alias("province"),
        F.col("rule_city").alias("city"),
    )


def ip_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access line with the province of its one range (null if none),
    after checking that the ranges are disjoint."""
    return geo.range_lookup(hits(spark, data_dir), ip_rules(spark, data_dir)).select(
        "log_file", "line_no", "ip_num", "province"
    )


def lookup_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per province by range lookup, with a null province for misses."""
    looked_up = geo.range_lookup(hits(spark, data_dir).select("ip_num"), ip_rules(spark, data_dir))
    return looked_up.groupBy("province").agg(F.count(F.lit(1)).alias("pro_num"))


def ip_province_hits_lookup(spark: SparkSession, data_dir: str, db_url: str | None = None,
                            table: str = "PROVINCE_HITS") -> DataFrame:
    """Hits per province by range lookup, appended to a database table."""
    counts = materialize(lookup_province_counts(spark, data_dir))
    jdbc.jdbc_append(counts, report_db_url(spark, db_url), table)
    return counts


def joined_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per province (hits in no range are not counted)."""
    joined = geo.range_join(hits(spark, data_dir).select("ip_num"), ip_rules(spark, data_dir), "inner",
                            rule_cols=("province",))
    return joined.groupBy(F.col("rule_province").alias("province")).agg(F.count(F.lit(1)).alias("n"))


def ip_province_hits_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per province by range join, most hits first."""
    return joined_province_counts(spark, data_dir).orderBy(F.desc("n"), F.asc("province"))


def ip_city_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per province and city by range join."""
    joined = geo.range_join(hits(spark, data_dir).select("ip_num"), ip_rules(spark, data_dir), "inner",
                            rule_cols=("province", "city"))
    return joined.groupBy(F.col("rule_province").alias("province"), F.col("rule_city").alias("city")).agg(
        F.count(F.lit(1)).alias("n")
    )


def ip_province_hits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per request day and province by range join."""
    joined = geo.range_join(hits(spark, data_dir, with_day=True).select("day", "ip_num"), ip_rules(spark, data_dir),
                            "inner", rule_cols=("province",))
    return joined.groupBy("day", F.col("rule_province").alias("province")).agg(F.count(F.lit(1)).alias("n"))


def ip_unmatched_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines whose address lies in no range."""
    return geo.unmatched_hits(hits(spark, data_dir), ip_rules(spark, data_dir)).select(
        "log_file", "line_no", "ip", "ip_num"
    )


def ip_rules_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ranges that share an address, with the shared interval."""
    return geo.overlap_pairs(ip_rules(spark, data_dir))


def top_city_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each province, the city owning the most ranges."""
    return geo.top_city_per_province(ip_rules(spark, data_dir))


def ip_distinct_addresses_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct addresses per province by range lookup."""
    looked_up = geo.range_lookup(hits(spark, data_dir).select("ip_num"), ip_rules(spark, data_dir))
    return looked_up.groupBy("province").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip_num").alias("addresses")
    )


def approx_distinct_addresses_per_province(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct addresses per province (a HyperLogLog sketch each)."""
    looked_up = geo.range_lookup(hits(spark, data_dir).select("ip_num"), ip_rules(spark, data_dir))
    return looked_up.groupBy("province").agg(
        approx_distinct(F.col("ip_num"), lg_k).alias("approx_addresses")
    )


def top_client_addresses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most hits, with the province each falls in.

    Hits are counted per address first and only the ``k`` winners are looked
    up, so the range lookup touches ``k`` rows.
    """
    counts = hits(spark, data_dir).groupBy("ip_num").agg(F.count(F.lit(1)).alias("hits"))
    best = top_n(counts, "ip_num", k, count="hits")
    placed = geo.range_lookup(best, ip_rules(spark, data_dir))
    return placed.select("rank", "ip_num", "hits", "province")


DEFAULT_STATEMENT = """
WITH visited AS (
  SELECT r.province, COUNT(*) AS hits, COUNT(DISTINCT h.ip_num) AS addresses
  FROM access_hits h
  JOIN ip_rule_blocks r
    ON h.bucket = r.bucket AND h.ip_num BETWEEN r.start_num AND r.end_num
  GROUP BY r.province
), requested AS (
  SELECT provincename, COUNT(*) AS ad_requests FROM bid_log GROUP BY provincename
)
SELECT v.province, v.hits, v.addresses, COALESCE(q.ad_requests, 0) AS ad_requests
FROM visited v LEFT JOIN requested q ON v.province = q.provincename
"""


def sql_over_views(spark: SparkSession, data_dir: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Register the bid log, the range library and the access hits as views
    and run ``statement`` over them.

    Views: ``bid_log``, ``ip_rules``, ``ip_rule_blocks`` (ranges listed per
    address block, column ``bucket``) and ``access_hits`` (with ``bucket``).
    """
    rules = ip_rules(spark, data_dir)
    views = {
        "bid_log": read_table(spark, data_dir, "bid_log"),
        "ip_rules": rules,
        "ip_rule_blocks": geo.ranges_by_bucket(rules),
        "access_hits": hits(spark, data_dir).withColumn("bucket", F.shiftright("ip_num", geo.DEFAULT_BUCKET_BITS)),
    }
    return run_sql(spark, views, statement)


def bid_log_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged provinces against those the addresses lie in, with rows and spend.

    Rows are added up per address before the lookup.  Addresses that are not
    four numbers from 0 to 255 lie nowhere.
    """
    log = read_table(spark, data_dir, "bid_log")
    spend = F.sum(metric_amounts()["Expense"])
    per_address = log.groupBy(F.col("provincename").alias("logged_province"), "ip").agg(
        F.count(F.lit(1)).alias("n"), spend.alias("spend")
    )
    placed = per_address.withColumn("ip_num", F.when(is_ipv4("ip"), ip_number("ip")))
    located = geo.range_lookup(placed, ip_rules(spark, data_dir))
    return located.groupBy("logged_province", F.col("province").alias("located_province")).agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("Expense")
    )


def access_log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per client address: hits at most 30 minutes apart, with their pages."""
    return sequences.visits(page_hits(spark, data_dir))


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log hits with their time and page: log_file, line_no, time, page, ip and ip_num."""
    lines = read_table(spark, data_dir, "access_log_lines").select(
        "log_file", "line_no", "value", field("value", "|", 0).alias("time"), field("value", "|", 3).alias("page"))
    return access_log_hits(lines, ("log_file", "line_no", "time", "page"))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per day of their first visit that come back some days later."""
    return sequences.retention(page_hits(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ranked by how visitors move between them."""
    hits = page_hits(spark, data_dir)
    return pages.page_importance(sequences.timed_hits(hits), sequences.page_moves(hits))


def pages_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of pages that many clients have in common."""
    return pages.pages_seen_together(page_hits(spark, data_dir))


def province_address_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest list of address blocks (CIDR) per province."""
    return address_blocks.address_blocks(ip_rules(spark, data_dir))
