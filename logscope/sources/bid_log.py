"""Raw bid-log lines: width checks, cleaning, lenient and strict parsing.

Two definitions of a usable line exist:

* kept — splitting at every comma gives at least 85 fields, trailing empty
  fields counted (the lenient parser's filter);
* clean — at least 85 fields remain after all trailing commas are removed
  (the map-only cleaning job's filter, which the strict loader reads).

The lenient parse types the first 85 fields of kept lines; a number that
does not parse becomes 0, extra fields are ignored and text is not trimmed.
Parsing is a single projection, so a report that needs two fields only
evaluates those two.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions import numbers
from logscope.functions.text import field_count, split_all, trimmed_field_count
from logscope.schema import AD_LOG_FIELD_NAMES, AD_LOG_WIDTH, STRICT_UNCHECKED, field_type, numeric_fields

_FIELDS = "_fields"


def is_kept(value: Column | str = "value", width: int = AD_LOG_WIDTH) -> Column:
    """True for lines with at least ``width`` comma-separated fields, trailing empties counted."""
    return field_count(value, ",") >= width


def is_clean(value: Column | str = "value", width: int = AD_LOG_WIDTH) -> Column:
    """True for lines with at least ``width`` fields after trailing commas are removed."""
    return trimmed_field_count(value, ",") >= width


def width_filter(lines: DataFrame, width: int = AD_LOG_WIDTH) -> DataFrame:
    """Keep lines with at least ``width`` fields, trailing empty fields counted."""
    return lines.where(is_kept("value", width))


def clean_lines(lines: DataFrame, width: int = AD_LOG_WIDTH) -> DataFrame:
    """Map-only cleaning: keep lines that still have ``width`` fields after
    trailing empty fields are dropped.  Rows pass through unchanged."""
    return lines.where(is_clean("value", width))


def _typed_field(fields: Column, pos: int) -> Column:
    raw = fields.getItem(pos)
    kind = field_type(pos)
    if kind == "int":
        return numbers.lenient_int(raw)
    if kind == "double":
        return numbers.lenient_double(raw)
    return raw


def parse_bid_log(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lenient parse of raw lines into the typed 85-column bid log.

    Lines with fewer than 85 fields are dropped; ``keep`` names columns of
    ``lines`` (such as ``log_file`` and ``line_no``) carried in front.
    """
    kept = width_filter(lines).select(*keep, split_all("value", ",").alias(_FIELDS))
    fields = F.col(_FIELDS)
    return kept.select(
        *keep,
        *[_typed_field(fields, pos).alias(name) for pos, name in enumerate(AD_LOG_FIELD_NAMES)],
    )


def raw_fields(lines: DataFrame, positions: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """Untyped fields at ``positions`` of kept lines, named as in the layout."""
    kept = width_filter(lines).select(*keep, split_all("value", ",").alias(_FIELDS))
    return kept.select(*keep, *[F.col(_FIELDS).getItem(p).alias(AD_LOG_FIELD_NAMES[p]) for p in positions])


def _checked_fields(skip: frozenset[str] = frozenset()) -> list[tuple[int, str, str]]:
    return [(pos, name, kind) for pos, name, kind in numeric_fields() if name not in skip]


def unparsable_fields(fields: Column, skip: frozenset[str] = frozenset()) -> Column:
    """Array of (field_pos, field_name, field_type, raw) for numeric fields
    whose text is not a number.

    One generated expression per field and ``array_compact`` to drop the
    fields that parse, so the check stays in compiled code and only failing
    fields are materialised.
    """
    entries = []
    for pos, name, kind in _checked_fields(skip):
        raw = F.get(fields, pos)
        entry = F.struct(
            F.lit(pos).alias("field_pos"), F.lit(name).alias("field_name"),
            F.lit(kind).alias("field_type"), raw.alias("raw"),
        )
        entries.append(F.when(~numbers.parses_as(raw, kind), entry))
    return F.array_compact(F.array(*entries))


def has_coerced_field(fields: Column) -> Column:
    """True when a non-empty numeric field of the line does not parse."""
    tests = []
    for pos, _, kind in _checked_fields():
        raw = F.get(fields, pos)
        tests.append((raw != "") & ~numbers.parses_as(raw, kind))
    return reduce(operator.or_, tests)


def split_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus the comma-split fields of ``value`` in ``_fields``."""
    return lines.select(*keep, "value", split_all("value", ",").alias(_FIELDS))


def parse_bid_log_strict(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Strict load of cleaned lines: a short line or a bad number fails the job.

    ``pw`` and ``ph`` are kept as text and not checked.  The whole row is
    validated in a filter, so the check runs even when later steps read only
    some columns.
    """
    split = split_fields(lines, keep)
    fields = F.col(_FIELDS)
    bad = unparsable_fields(fields, STRICT_UNCHECKED)
    message = F.concat(
        F.lit("strict load: bad field "),
        F.coalesce(F.get(bad, 0)["field_name"], F.lit("(line too short)")),
        F.lit(" in line: "),
        F.col("value"),
    )
    valid = split.where(
        F.when(is_clean("value") & (F.size(bad) == 0), F.lit(True)).otherwise(F.raise_error(message))
    )

    def typed(pos: int, name: str) -> Column:
        raw = fields.getItem(pos)
        kind = "string" if name in STRICT_UNCHECKED else field_type(pos)
        if kind == "int":
            return numbers.int_value(raw)
        if kind == "double":
            return numbers.double_value(raw)
        return raw

    return valid.select(*keep, *[typed(pos, name).alias(name) for pos, name in enumerate(AD_LOG_FIELD_NAMES)])


def strict_rejects(lines: DataFrame, keep: Sequence[str] = ("log_file", "line_no")) -> DataFrame:
    """Every field of the cleaned lines that would make the strict load fail.

    One row per (line, failing field): ``keep`` columns, field_pos,
    field_name and bad_value (the field text exactly).
    """
    split = split_fields(clean_lines(lines), keep)
    bad = split.select(*keep, F.explode(unparsable_fields(F.col(_FIELDS), STRICT_UNCHECKED)).alias("bad"))
    return bad.select(
        *keep,
        F.col("bad.field_pos").cast("int").alias("field_pos"),
        F.col("bad.field_name").alias("field_name"),
        F.col("bad.raw").alias("bad_value"),
    )


def coerced_fields(lines: DataFrame, keep: Sequence[str] = ("log_file", "line_no")) -> DataFrame:
    """Numeric fields of kept lines that the lenient parse turns into 0
    because their text is not a number (empty fields included)."""
    split = split_fields(width_filter(lines), keep)
    bad = split.select(*keep, F.explode(unparsable_fields(F.col(_FIELDS))).alias("bad"))
    return bad.select(
        *keep,
        F.col("bad.field_name").alias("field_name"),
        F.col("bad.field_type").alias("field_type"),
        F.col("bad.raw").alias("raw"),
    )
