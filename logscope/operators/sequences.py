"""What comes before and after a row: as-of lookups, funnels, visits and moves.

A window over all rows of one user or address would sort a busy one in a
single task.  Rows are therefore taken hour by hour.  Each hour passes its
nearest value on to the others, which is one row per key and hour, so a key
that holds a third of the log is still spread over as many tasks as it has
hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def microseconds(at: Column) -> Column:
    """A time without zone as microseconds since 1970; every day has 24 hours."""
    minutes = (F.datediff(at, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(at)) * 60 + F.minute(at)
    return minutes * (60 * SECOND) + (F.extract(F.lit("SECOND"), at) * SECOND).cast("long")


def with_hour(rows: DataFrame, at: str = "at") -> DataFrame:
    """``rows`` with ``_hour``, the part of their key in which they are compared."""
    return rows.withColumn("_hour", F.floor(F.col(at) / HOUR))


def from_other_hours(rows: DataFrame, key: str, value: Column, later: bool) -> DataFrame:
    """``rows`` with ``_outside``: the smallest value of the key's later hours, or the greatest of its earlier ones."""
    pick, order = (F.min, F.desc("_hour")) if later else (F.max, F.asc("_hour"))
    others = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ends = (rows.groupBy(key, "_hour").agg(pick(value).alias("_end"))
            .select(key, "_hour", pick("_end").over(others).alias("_outside")))
    return rows.join(ends, [key, "_hour"], "left")


def nearest(rows: DataFrame, key: str, value: Column, name: str, later: bool, at: str = "at") -> DataFrame:
    """Add ``name``: the ``value`` of the key's next row strictly after each row, or of the last one before it.

    ``at`` is a whole number, and ``value`` orders as ``at`` does (a struct
    that begins with it, for instance); rows whose value is null are passed
    over.  Of several values at one time the smallest comes next, and the
    greatest came last.  Needs ``_hour``.
    """
    pick, order = (F.min, -F.col(at)) if later else (F.max, F.col(at))
    inside = Window.partitionBy(key, "_hour").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    joined = from_other_hours(rows, key, value, later)
    return joined.withColumn(name, F.coalesce(pick(value).over(inside), "_outside")).drop("_outside")


def ordered_funnel(events: DataFrame, within: int = DAY) -> DataFrame:
    """Each view with the user's next click, and the next purchase after that click.

    Both count if they lie at most ``within`` microseconds after the view.
    """
    steps = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                         & F.col("event_type").isin("view", "click", "purchase"))
    steps = with_hour(steps.select("event_id", "user_id", "event_type", "ts", microseconds(F.col("ts")).alias("at")))
    bought = F.when(F.col("event_type") == "purchase", F.struct("at", "ts"))
    steps = nearest(steps, "user_id", bought, "purchase", later=True)
    clicked = F.when(F.col("event_type") == "click", F.struct("at", "ts", "purchase"))
    views = nearest(steps, "user_id", clicked, "click", later=True).where("event_type = 'view'")
    last = F.col("at") + within
    return views.select(
        "event_id", "user_id", F.col("ts").alias("view_at"),
        F.when(F.col("click.at") <= last, F.col("click.ts")).alias("click_at"),
        F.when(F.col("click.purchase.at") <= last, F.col("click.purchase.ts")).alias("purchase_at"))


def last_click(events: DataFrame) -> DataFrame:
    """Each purchase with the user's latest click before it; ties go to the larger event_id, then props."""
    steps = with_hour(events.where(F.col("event_type").isin("click", "purchase"))
                      .withColumn("at", microseconds(F.col("ts"))))
    known = (F.col("event_type") == "click") & F.col("user_id").isNotNull() & F.col("at").isNotNull()
    click = F.when(known, F.struct("at", "event_id", "props", "ts"))
    purchases = nearest(steps, "user_id", click, "click", later=False).where("event_type = 'purchase'")
    return purchases.select(
        "event_id", "user_id", F.col("ts").alias("purchase_at"), "value", F.col("click.event_id").alias("click_id"),
        F.col("click.ts").alias("click_at"), F.col("click.props").alias("click_props"))


def timed_hits(hits: DataFrame) -> DataFrame:
    """Hits whose time is a valid ``yyyy-MM-dd HH:mm:ss``, with ``at`` in microseconds and ``_hour``."""
    time = F.col("time")
    written = time.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    valid = written & F.try_to_date(F.substring(time, 1, 10), "yyyy-MM-dd").isNotNull()
    timed = hits.withColumn("at", microseconds(F.when(valid, F.to_timestamp_ntz(time))))
    return with_hour(timed.where(F.col("at").isNotNull()))


def visits(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per address from hits (ip_num, time, page).

    A hit more than ``gap_minutes`` after the address's last one starts a new
    visit.  Hits whose time is not a valid ``yyyy-MM-dd HH:mm:ss`` are left
    out.  Times are taken as written, so every day has 24 hours.
    """
    timed = timed_hits(hits.select("ip_num", "time", "page"))
    timed = nearest(timed, "ip_num", F.col("at"), "_before", later=False)
    begins = F.when(F.coalesce(F.col("at") - F.col("_before") > gap_minutes * 60 * SECOND, F.lit(True)), F.col("at"))
    timed = nearest(timed.withColumn("_begins", begins), "ip_num", F.col("_begins"), "_began", later=False)
    return (timed.groupBy("ip_num", F.coalesce("_begins", "_began").alias("_visit"))
            .agg(F.min("time").alias("visit_start"), F.max("time").alias("visit_end"), F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("page").alias("pages"))
            .drop("_visit"))


def page_moves(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often visitors went straight from one page to another: source, target and n.

    Takes ip_num, time, page, log_file and line_no; hits at one time follow
    each other by log_file, then line_no.
    """
    timed = timed_hits(hits.select("ip_num", "time", "page", "log_file", "line_no"))
    hit = F.struct("at", "log_file", "line_no", "page")
    order = Window.partitionBy("ip_num", "_hour").orderBy("at", "log_file", "line_no")
    followed = (from_other_hours(timed, "ip_num", hit, later=False)
                .withColumn("_before", F.coalesce(F.lag(hit).over(order), "_outside")))
    moved = (F.col("at") - F.col("_before.at") <= gap_minutes * 60 * SECOND) & (F.col("_before.page") != F.col("page"))
    return (followed.where(moved).groupBy(F.col("_before.page").alias("source"), F.col("page").alias("target"))
            .agg(F.count(F.lit(1)).alias("n")))


def retention(hits: DataFrame) -> DataFrame:
    """Clients by the day of their first hit that are there again some days later.

    Takes ip_num and time.  Returns first_day, days_later, cohort_size (the
    clients of that first day) and clients (those with a hit on that day).
    """
    days = timed_hits(hits.select("ip_num", "time")).select("ip_num", F.substring("time", 1, 10).alias("day")).distinct()
    # A client has no more rows than the log has days.
    first = F.min("day").over(Window.partitionBy("ip_num"))
    counts = (days.withColumn("first_day", first)
              .groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("clients")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("clients"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_later", cohort.alias("cohort_size"), "clients")
