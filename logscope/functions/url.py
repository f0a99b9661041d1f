"""Course-page URL dimensions as column expressions.

A visit URL looks like ``scheme://<subject>.<domain>/<teacher>[...]``.
Splitting at every '/' puts the host in field 2 and the teacher in field 3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logscope.functions.text import field, prefix_until


def url_subject(url: Column | str) -> Column:
    """Host label up to its first '.'; null when the URL has no host field."""
    return prefix_until(field(url, "/", 2), ".")


def url_teacher(url: Column | str) -> Column:
    """The first path segment exactly as written (query strings included)."""
    return field(url, "/", 3)
