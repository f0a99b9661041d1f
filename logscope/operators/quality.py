"""Data-quality checks on raw bid-log lines.

Each check is one pass over the lines with native expressions; the per-file
report is a single ``groupBy(log_file)`` whose partial aggregate makes it a
few rows per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.text import split_all
from logscope.operators.joins import sized_side
from logscope.schema import AD_LOG_FIELD_NAMES, AD_LOG_WIDTH
from logscope.session import shared_dir
from logscope.sources.bid_log import has_coerced_field, is_clean

_REQUESTDATE_POS = AD_LOG_FIELD_NAMES.index("requestdate")


def file_date(log_file: Column | str) -> Column:
    """The date in a file name ``adx_YYYYMMDD_<host>.log``; null if it has none."""
    name = F.col(log_file) if isinstance(log_file, str) else log_file
    digits = F.regexp_extract(name, r"^adx_([0-9]{8})_", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def leading_date(text: Column | str) -> Column:
    """The date a text begins with, as a valid ``yyyy-MM-dd``; null otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    head = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(head != "", F.try_to_date(head, "yyyy-MM-dd"))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.select("log_file", "line_no", "value", split_all("value", ",").alias("_f"))


def late_lines(lines: DataFrame) -> DataFrame:
    """Kept lines whose request date is before the date in their file's name.

    days_late counts whole days from the request date to the file date.
    """
    split = _with_fields(lines).where(F.size("_f") >= AD_LOG_WIDTH)
    dated = split.select(
        "log_file",
        "line_no",
        F.col("_f").getItem(_REQUESTDATE_POS).alias("requestdate"),
        file_date("log_file").alias("_file_day"),
    ).withColumn("_req_day", leading_date("requestdate"))
    late = dated.where(F.col("_req_day") < F.col("_file_day"))
    return late.select(
        "log_file", "line_no", "requestdate", F.datediff("_file_day", "_req_day").cast("int").alias("days_late")
    )


def load_quality(lines: DataFrame) -> DataFrame:
    """Per source file, what loading does with its lines.

    n_blank + n_short + n_kept = n_lines; n_kept_clean <= n_kept.
    """
    split = _with_fields(lines)
    fields = F.col("_f")
    kept = F.size(fields) >= AD_LOG_WIDTH
    blank = F.col("value") == ""
    request_day = leading_date(F.get(fields, _REQUESTDATE_POS))
    late = kept & F.coalesce(request_day < file_date("log_file"), F.lit(False))
    return split.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).cast("bigint").alias("n_blank"),
        F.count_if(~blank & ~kept).cast("bigint").alias("n_short"),
        F.count_if(kept).cast("bigint").alias("n_kept"),
        F.count_if(kept & is_clean("value")).cast("bigint").alias("n_kept_clean"),
        F.count_if(kept & has_coerced_field(fields)).cast("bigint").alias("n_coerced"),
        F.count_if(late).cast("bigint").alias("n_late"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty line texts held by two or more lines, across all files.

    copies counts the lines; first_file and first_line_no give the smallest
    (log_file, line_no) holding the text.  Lines are first counted by hash,
    so only those whose hash repeats are grouped by their text.
    """
    shared_dir(lines.sparkSession)
    hashed = lines.where(F.col("value") != "").select(
        "value", F.struct("log_file", "line_no").alias("_at"), F.xxhash64("value").alias("_hash")
    )
    # Kept, as it is measured before it is joined.
    repeated = (hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_hash")
                .checkpoint())
    non_empty = hashed.join(sized_side(repeated), "_hash", "left_semi")
    grouped = non_empty.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), F.min("_at").alias("_first"))
    return grouped.where(F.col("copies") >= 2).select(
        "value", "copies", F.col("_first.log_file").alias("first_file"), F.col("_first.line_no").alias("first_line_no")
    )
