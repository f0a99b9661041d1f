"""Raw bid-log lines: width rules, lenient and strict parsing, quality checks.

Every line here is made up for the test: 85 comma-separated fields with a
few chosen values, the rest empty or zero.
"""

from __future__ import annotations

import pytest

from logscope.operators import quality
from logscope.plans import ads
from logscope.schema import AD_LOG_FIELD_NAMES, AD_LOG_WIDTH, field_type
from logscope.sources import bid_log

POS = {name: i for i, name in enumerate(AD_LOG_FIELD_NAMES)}


def make_line(width: int = AD_LOG_WIDTH, empty_tail: int = 0, **values: str) -> str:
    fields = []
    for pos in range(width):
        if pos >= width - empty_tail:
            fields.append("")
            continue
        name = AD_LOG_FIELD_NAMES[pos] if pos < AD_LOG_WIDTH else f"extra{pos}"
        default = "0" if pos < AD_LOG_WIDTH and field_type(pos) != "string" else "x"
        fields.append(values.get(name, default))
    return ",".join(fields)


def lines_df(spark, values, log_file="adx_20260303_h1.log"):
    return spark.createDataFrame([(log_file, i + 1, v) for i, v in enumerate(values)],
                                 "log_file string, line_no bigint, value string")


LINES = {
    "full": make_line(),
    "short": make_line(width=84),
    "long": make_line(width=86),
    "empty_tail": make_line(empty_tail=2),
    "bad_int": make_line(adorderid="x"),
}


@pytest.mark.parametrize("name, kept, clean", [
    ("full", True, True), ("short", False, False), ("long", True, True),
    ("empty_tail", True, False), ("bad_int", True, True),
])
def test_width_rules(spark, name, kept, clean):
    df = lines_df(spark, [LINES[name]])
    assert bid_log.width_filter(df).count() == int(kept)
    assert bid_log.clean_lines(df).count() == int(clean)


def test_lenient_parse(spark):
    df = lines_df(spark, [LINES["full"], LINES["short"], LINES["long"], LINES["empty_tail"], LINES["bad_int"], ""])
    parsed = bid_log.parse_bid_log(df, keep=("line_no",)).orderBy("line_no").collect()
    assert [r["line_no"] for r in parsed] == [1, 3, 4, 5]
    assert parsed[2]["mediatype"] == 0 and parsed[2]["channelid"] == ""
    assert parsed[3]["adorderid"] == 0
    assert len(parsed[0]) == AD_LOG_WIDTH + 1


def test_lenient_parse_values(spark):
    line = make_line(requestmode="+7", processnode=" 12", winprice="1d", adpayment="inf", rate="NaN",
                     provincename=" P ", bidprice="1e3", pw="2147483648")
    row = bid_log.parse_bid_log(lines_df(spark, [line])).first()
    assert (row["requestmode"], row["processnode"], row["pw"]) == (7, 0, 0)
    assert (row["winprice"], row["adpayment"], row["bidprice"]) == (1.0, 0.0, 1000.0)
    assert row["rate"] != row["rate"]
    assert row["provincename"] == " P "


def test_strict_parse_fails_on_bad_numbers_and_short_lines(spark):
    good = bid_log.parse_bid_log_strict(lines_df(spark, [LINES["full"], LINES["long"]]))
    assert good.count() == 2
    assert dict(good.dtypes)["pw"] == "string"
    for bad in (LINES["bad_int"], "only,three,fields"):
        with pytest.raises(Exception, match="strict load"):
            bid_log.parse_bid_log_strict(lines_df(spark, [bad])).select("sessionid").collect()


def test_strict_rejects_report_each_field(spark):
    line = make_line(adorderid="x", pw="bad", winprice="inf", rate=" 1.5", bidfloor="", iswin=" 1")
    rows = bid_log.strict_rejects(lines_df(spark, [line, LINES["full"], LINES["empty_tail"]])).collect()
    got = sorted((r["line_no"], r["field_pos"], r["field_name"], r["bad_value"]) for r in rows)
    assert got == [
        (1, POS["adorderid"], "adorderid", "x"),
        (1, POS["winprice"], "winprice", "inf"),
        (1, POS["iswin"], "iswin", " 1"),
        (1, POS["bidfloor"], "bidfloor", ""),
    ]


def test_coerced_fields_include_empty_ones(spark):
    line = make_line(adorderid="", pw="1.5", winprice="1e3")
    rows = bid_log.coerced_fields(lines_df(spark, [line, LINES["short"]])).collect()
    got = sorted((r["field_name"], r["field_type"], r["raw"]) for r in rows)
    assert got == [("adorderid", "int", ""), ("pw", "int", "1.5")]


def test_load_quality_laws(spark):
    values = [LINES["full"], LINES["short"], "", LINES["empty_tail"], make_line(adorderid="x"),
              make_line(adorderid=""), make_line(requestdate="2026-03-01 10:00:00"),
              make_line(requestdate="2026-02-30 10:00:00")]
    row = quality.load_quality(lines_df(spark, values)).first()
    assert (row["n_lines"], row["n_blank"], row["n_short"], row["n_kept"]) == (8, 1, 1, 6)
    assert row["n_kept_clean"] == 5
    assert row["n_coerced"] == 1
    assert row["n_late"] == 1


def test_late_lines(spark):
    values = [make_line(requestdate="2026-03-01 23:59:59"), make_line(requestdate="2026-03-03 00:00:00"),
              make_line(requestdate="2026-3-01"), make_line(requestdate="2026-02-28x")]
    rows = quality.late_lines(lines_df(spark, values)).orderBy("line_no").collect()
    assert [(r["line_no"], r["days_late"]) for r in rows] == [(1, 2), (4, 3)]
    assert rows[1]["requestdate"] == "2026-02-28x"


def test_duplicate_lines(spark):
    df = spark.createDataFrame(
        [("b.log", 1, "x"), ("a.log", 9, "x"), ("a.log", 10, "x"), ("a.log", 1, ""), ("b.log", 2, ""),
         ("a.log", 2, "y"), ("a.log", 3, "X")],
        "log_file string, line_no bigint, value string",
    )
    rows = [tuple(r) for r in quality.duplicate_lines(df).collect()]
    assert rows == [("x", 3, "a.log", 9)]


def test_raw_files_become_the_typed_table(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "a.log").write_text("\n".join([LINES["full"], LINES["short"]]))
    (logs / "b.log").write_text(make_line(provincename="P", appid="a1"))
    table = ads.bid_log_files_to_parquet(spark, str(logs), str(tmp_path / "bid_log.parquet"))
    assert sorted(r["provincename"] for r in table.collect()) == ["P", "x"]
    assert ads.region_kpis_daily(spark, str(tmp_path)).count() == 2


def test_older_names_of_the_longitude_are_read(spark, tmp_path):
    spark.createDataFrame([("1.5", "x")], "long1 string, appid string").write.parquet(str(tmp_path / "bid_log.parquet"))
    assert ads.bid_log(spark, str(tmp_path)).columns == ["longitude", "appid"]


def test_daily_report_is_kept_from_one_load_to_the_next(spark, tmp_path):
    bid_log.parse_bid_log(lines_df(spark, [make_line(requestdate="2026-03-01 10:00:00")])).write.parquet(
        str(tmp_path / "bid_log.parquet"))
    ads.region_kpis_daily_merge(spark, str(tmp_path))
    bid_log.parse_bid_log(lines_df(spark, [make_line(requestdate="2026-03-02 10:00:00")])).write.mode(
        "overwrite").parquet(str(tmp_path / "bid_log.parquet"))
    spark.catalog.clearCache()
    assert sorted(r["day"] for r in ads.region_kpis_daily_merge(spark, str(tmp_path)).collect()) == [
        "2026-03-01", "2026-03-02"]
