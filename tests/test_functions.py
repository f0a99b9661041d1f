"""Column expressions: number parsing, splitting, IP numbers and URLs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logscope.functions import numbers
from logscope.functions.ip import ip_number
from logscope.functions.text import split_all, split_trimmed, trimmed_field_count
from logscope.functions.url import url_subject, url_teacher


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["+7", " 12", "1.5", "", "2147483648", "-2147483648", "０７", "12\n", "x", "007"]
    assert one_col(spark, values, numbers.lenient_int) == [7, 0, 0, 0, 0, -2147483648, 0, 0, 0, 7]


def test_lenient_double(spark):
    values = [" 12", "1e3", "1d", "inf", "NaN", "Infinity", "-Infinity", "nan", "INFINITY", "", "1.5f", "１２", ".5"]
    got = one_col(spark, values, numbers.lenient_double)
    assert got[:4] == [12.0, 1000.0, 1.0, 0.0]
    assert math.isnan(got[4])
    assert got[5:] == [math.inf, -math.inf, 0.0, 0.0, 0.0, 1.5, 0.0, 0.5]


def test_parse_checks(spark):
    df = spark.createDataFrame([("12", "int"), (" 12", "int"), (" 12", "double"), ("inf", "double")], "v string, k string")
    got = [r[0] for r in df.select(F.when(F.col("k") == "int", numbers.is_int_text("v"))
                                   .otherwise(numbers.is_double_text("v"))).collect()]
    assert got == [True, False, True, False]


def test_ip_number(spark):
    got = one_col(spark, ["0.0.1.0", "255.255.255.255", "1.2", "010.001.002.003", "10.1.2.3", "10.2.513"], ip_number)
    assert got == [256, 4294967295, 258, 167838211, 167838211, (10 << 16) | (2 << 8) | 513]


def test_ip_number_rejects_non_numbers(spark):
    with pytest.raises(Exception):
        one_col(spark, ["1.x.3.4"], ip_number)


def test_split_trimmed_tokens(spark):
    got = one_col(spark, ["a,b,,", ",a", "", ",,", "a,,b"], lambda c: split_trimmed(c, ","))
    assert got == [["a", "b"], ["", "a"], [""], [], ["a", "", "b"]]


def test_split_keeps_trailing_fields(spark):
    assert one_col(spark, ["a,b,,", ""], lambda c: F.size(split_all(c, ","))) == [4, 1]
    assert one_col(spark, ["a,b,,", "", ",,", "a,\n,"], lambda c: trimmed_field_count(c, ",")) == [2, 0, 0, 2]


def test_url_dimensions(spark):
    urls = ["http://java.learnhub.test/t05?from=mail", "https://Python.learnhub.test/t01/video/9", "http://nohost"]
    subjects = one_col(spark, urls, url_subject)
    teachers = one_col(spark, urls, url_teacher)
    assert subjects == ["java", "Python", "nohost"]
    assert teachers == ["t05?from=mail", "t01", None]


def test_long_zero_padded_ints_parse(spark):
    got = one_col(spark, ["00000000000042", "-000000000002147483648", "99999999999"], numbers.lenient_int)
    assert got == [42, -2147483648, 0]
