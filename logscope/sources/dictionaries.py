"""Reference data: the app dictionary, the IP range library and access logs.

The app dictionary holds ``appid:appname`` lines; the last line of an id
wins, even with an empty name.  The IP range library holds 15
``|``-separated fields per range, of which start, end, province and city
are used.  Access-log lines carry the client address in field 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.ip import ip_number
from logscope.functions.text import field, split_all

_DECIMAL = r"\A[+-]?[0-9]+\z"


def _fail_unless(cond: Column, message: Column) -> Column:
    """A filter predicate that is true where ``cond`` holds and fails the job elsewhere."""
    return F.when(cond, F.lit(True)).otherwise(F.raise_error(message))


def app_dict_entries(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Every dictionary line as (appid, appname, ``order``).

    Lines are split at every ':'; part 0 is the id and part 1 the name,
    further parts are ignored and nothing is trimmed.  A line without ':'
    fails the job.
    """
    checked = lines.where(
        _fail_unless(F.col("value").contains(":"), F.concat(F.lit("app dictionary line without ':': "), F.col("value")))
    )
    parts = split_all("value", ":")
    return checked.select(parts.getItem(0).alias("appid"), parts.getItem(1).alias("appname"), F.col(order))


def app_dict_load(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """One (appid, appname) per id; the line with the largest ``order`` wins.

    ``order`` is ``line_no`` for line tables, or the ``seq`` column of
    ``text_scan(..., with_order=True)`` for text files.
    """
    entries = app_dict_entries(lines, order)
    return entries.groupBy("appid").agg(F.max_by("appname", order).alias("appname"))


def app_dict_conflicts(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """App ids defined on two or more lines, with their names and the winner."""
    entries = app_dict_entries(lines, order)
    return (
        entries.groupBy("appid")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_set("appname")).alias("names"),
            F.max_by("appname", order).alias("winner"),
        )
        .where(F.col("n_lines") >= 2)
    )


def _decimal_long(text: Column, what: str) -> Column:
    value = F.when(text.rlike(_DECIMAL), text.try_cast("long"))
    return F.coalesce(value, F.raise_error(F.concat(F.lit(f"{what} is not a decimal number: '"), F.coalesce(text, F.lit("null")), F.lit("'"))))


def ip_rules_load(lines: DataFrame) -> DataFrame:
    """Typed IP ranges: line_no, start_num, end_num (both inclusive), province, city.

    A range with start_num > end_num is kept as written and covers no
    address; a bound that is not a decimal number fails the job.
    """
    parts = split_all("value", "|")
    split = lines.select("line_no", parts.alias("_p"))
    p = F.col("_p")
    return split.select(
        "line_no",
        _decimal_long(F.get(p, 2), "range start").alias("start_num"),
        _decimal_long(F.get(p, 3), "range end").alias("end_num"),
        F.get(p, 6).alias("province"),
        F.get(p, 7).alias("city"),
    )


def access_log_hits(lines: DataFrame, keep: tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    """Access-log hits: ``keep`` columns, ip (field 1) and its IP number."""
    ip = field("value", "|", 1)
    return lines.select(*keep, ip.alias("ip")).withColumn("ip_num", ip_number("ip"))
