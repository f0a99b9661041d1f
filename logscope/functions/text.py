"""Splitting text into fields and tokens, as column expressions.

Two split rules occur in the log jobs:

* ``split_all`` keeps every field, trailing empty ones included
  (``'a,b,,'`` has four fields, ``''`` has one).
* ``split_trimmed`` first drops all separators at the end of the text, the
  way a JVM ``String.split`` without a limit does: ``'a,b,,'`` gives
  ``['a', 'b']``, ``''`` gives ``['']`` and ``',,'`` gives ``[]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_all(text: Column | str, sep: str) -> Column:
    """Split at every occurrence of the single character ``sep``, keeping empty fields."""
    return F.split(_col(text), re.escape(sep), -1)


def field_count(text: Column | str, sep: str) -> Column:
    """Number of ``sep``-separated fields, trailing empty ones counted; '' has one field.

    Counted as separators plus one, without building the array of fields.
    """
    text = _col(text)
    return F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit(""))) + 1


def strip_trailing(text: Column | str, sep: str) -> Column:
    """``text`` without the run of ``sep`` characters at its very end."""
    return F.regexp_replace(_col(text), re.escape(sep) + r"+\z", "")


def split_trimmed(text: Column | str, sep: str) -> Column:
    """Split at every ``sep`` after removing all ``sep`` at the end.

    An empty text gives one empty token, a text of only separators gives no
    tokens, and leading or doubled separators give empty tokens.
    """
    text = _col(text)
    stripped = strip_trailing(text, sep)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def trimmed_field_count(text: Column | str, sep: str) -> Column:
    """Fields left after trailing separators are removed; '' and ',,' count 0."""
    stripped = strip_trailing(text, sep)
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, re.escape(sep), -1)))


def field(text: Column | str, sep: str, pos: int) -> Column:
    """Field ``pos`` (0-based) of ``text`` split at ``sep``; null when there are fewer fields."""
    return F.get(split_all(text, sep), pos)


def prefix_until(text: Column | str, sep: str) -> Column:
    """``text`` up to the first ``sep``, or all of it when ``sep`` does not occur."""
    return F.substring_index(_col(text), sep, 1)
