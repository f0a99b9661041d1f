"""Number parsing rules of the bid-log loaders, as column expressions.

An int field is an optional sign followed by ASCII digits, inside the 32-bit
range; anything else (spaces, ``'1.5'``, full-width digits, overflow, '') is
not an int.  A double field follows the JVM's decimal grammar: surrounding
control characters and spaces are ignored, exponents and a trailing
``d``/``f`` are allowed, ``NaN`` and ``Infinity`` are spelled exactly that
way, and ``inf`` or ``nan`` are not numbers.

The lenient parse turns text that is not a number into 0; the strict checks
report it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An int: optional sign and ASCII digits (the range is checked by the cast).
_INT_TEXT = r"\A[+-]?[0-9]+\z"
# A double in the JVM grammar: control characters and spaces around, optional
# sign, NaN or Infinity spelled exactly, decimal digits with optional exponent,
# or a hexadecimal significand with binary exponent; optional d/f suffix.
_DOUBLE_TEXT = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Text is matched against the grammar before it is cast: a cast that fails
# costs an exception inside Spark, which is far slower than the match, and
# the log has many empty and malformed numeric fields.


def int_value(text: Column | str) -> Column:
    """The int value of ``text``, or null when it is not a valid int."""
    text = _col(text)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def is_int_text(text: Column | str) -> Column:
    """True when ``text`` is a valid int; false for null."""
    return F.coalesce(int_value(text).isNotNull(), F.lit(False))


def double_value(text: Column | str) -> Column:
    """The double value of ``text``, or null when it is not a valid double."""
    text = _col(text)
    return F.when(text.rlike(_DOUBLE_TEXT), text.try_cast("double"))


def is_double_text(text: Column | str) -> Column:
    """True when ``text`` is a valid double; false for null."""
    return F.coalesce(double_value(text).isNotNull(), F.lit(False))


def lenient_int(text: Column | str) -> Column:
    """Int value, or 0 when the text is not a valid int."""
    return F.coalesce(int_value(text), F.lit(0))


def lenient_double(text: Column | str) -> Column:
    """Double value, or 0.0 when the text is not a valid double."""
    return F.coalesce(double_value(text), F.lit(0.0))


def parses_as(text: Column | str, kind: str) -> Column:
    """True when ``text`` is a valid value of ``kind`` ('int' or 'double')."""
    if kind == "int":
        return is_int_text(text)
    if kind == "double":
        return is_double_text(text)
    raise ValueError(f"not a numeric kind: {kind!r}")
