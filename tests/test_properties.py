"""Property tests: column expressions against plain-Python statements of the
same rules, over generated text (one Spark job per generated batch)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logscope.functions import numbers
from logscope.functions.ip import ip_number
from logscope.functions.text import field_count, split_trimmed, trimmed_field_count

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def jvm_split(text: str, sep: str) -> list[str]:
    """A JVM String.split without limit: trailing empty fields dropped, '' gives ['']."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


texts = st.lists(st.text(alphabet=st.sampled_from(["a", ",", " ", "é", "\n"]), max_size=12), min_size=1, max_size=40)


@SETTINGS
@given(texts)
def test_split_rules(spark, values):
    assert evaluate(spark, values, lambda c: split_trimmed(c, ",")) == [jvm_split(v, ",") for v in values]
    assert evaluate(spark, values, lambda c: field_count(c, ",")) == [len(v.split(",")) for v in values]
    trimmed = [0 if v.rstrip(",") == "" else len(v.rstrip(",").split(",")) for v in values]
    assert evaluate(spark, values, lambda c: trimmed_field_count(c, ",")) == trimmed


INT_RE = re.compile(r"[+-]?[0-9]+")


def python_int(text: str) -> int:
    if INT_RE.fullmatch(text):
        value = int(text)
        if -(2 ** 31) <= value < 2 ** 31:
            return value
    return 0


int_texts = st.lists(
    st.one_of(st.integers(-(2 ** 33), 2 ** 33).map(str), st.text(alphabet="+-0123456789 .x１", max_size=8)),
    min_size=1, max_size=40,
)


@SETTINGS
@given(int_texts)
def test_lenient_int_matches_the_grammar(spark, values):
    assert evaluate(spark, values, numbers.lenient_int) == [python_int(v) for v in values]


DOUBLE_RE = re.compile(
    r"[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)[\x00-\x20]*"
)


def python_double(text: str):
    if not DOUBLE_RE.fullmatch(text):
        return 0.0
    core = text.strip("".join(chr(i) for i in range(33)))
    core = core.rstrip("fFdD") if core[-1:] in "fFdD" and "NaN" not in core and "Infinity" not in core else core
    return float(core.replace("Infinity", "inf"))


double_texts = st.lists(
    st.one_of(st.floats(allow_nan=False).map(repr), st.text(alphabet="+-0123456789.eEdfINnatiy x", max_size=8)),
    min_size=1, max_size=40,
)


@SETTINGS
@given(double_texts)
def test_lenient_double_matches_the_grammar(spark, values):
    got = evaluate(spark, values, numbers.lenient_double)
    want = [python_double(v) for v in values]
    assert [g != g for g in got] == [w != w for w in want]
    assert [g for g in got if g == g] == [w for w in want if w == w]


def python_ip(text: str) -> int:
    total = 0
    for part in text.split("."):
        total = ((total << 8) | int(part)) & ((1 << 64) - 1)
    return total - (1 << 64) if total >= (1 << 63) else total


addresses = st.lists(
    st.lists(st.integers(0, 999), min_size=1, max_size=5).map(lambda ps: ".".join(str(p) for p in ps)),
    min_size=1, max_size=40,
)


@SETTINGS
@given(addresses)
def test_ip_number_folds_parts(spark, values):
    assert evaluate(spark, values, ip_number) == [python_ip(v) for v in values]
