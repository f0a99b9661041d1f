"""JSON-lines records, tokens, keys, URLs and rankings on rows built here.

The profile lines are made up for the test, including the broken ones.
"""

from __future__ import annotations

from logscope.operators import frequency
from logscope.sources import json_lines

PROFILES = [
    '{"uid": 1, "name": "a", "age": 30, "addr": {"city": "x"}, "tags": ["t"]}',
    ' {"uid": 2, "name": "b", "age": "old", "score": 1.5}  ',
    '{"uid": 3, "age": null, "ok": true}',
    '{"uid": 4, "name": "cut", "addr": {"ci',
    "",
    "[1, 2]",
    '{"uid": 5} trailing',
    "not json",
]


def profile_lines(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(PROFILES)], "line_no bigint, value string")


def test_corrupt_lines(spark):
    got = sorted(r["line_no"] for r in json_lines.corrupt_lines(profile_lines(spark)).collect())
    assert got == [4, 5, 6, 7, 8]


def test_field_inventory(spark):
    rows = {r["field"]: (r["n_lines"], r["n_null"], r["kinds"]) for r in
            json_lines.field_inventory(profile_lines(spark)).collect()}
    assert rows == {
        "uid": (3, 0, ["number"]), "name": (2, 0, ["string"]), "age": (3, 1, ["number", "string"]),
        "addr": (1, 0, ["object"]), "tags": (1, 0, ["array"]), "score": (1, 0, ["number"]),
        "ok": (1, 0, ["boolean"]),
    }


def test_json_scan_infers_a_schema(spark):
    df = json_lines.json_scan(profile_lines(spark))
    assert df.count() == 3
    assert {"uid", "name", "age", "addr", "tags", "score", "ok"} <= set(df.columns)
    rows = {r["line_no"]: r for r in df.collect()}
    assert rows[1]["addr"]["city"] == "x" and rows[1]["tags"] == ["t"]


def token_lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_tokens_and_counts(spark):
    lines = token_lines(spark, ["a|x,b|y,", ",a|x", "", ",,", "a|x,,b|y"])
    exploded = sorted(tuple(r) for r in frequency.explode_tokens(lines).collect())
    assert exploded == [(1, 0, "a|x"), (1, 1, "b|y"), (2, 0, ""), (2, 1, "a|x"), (3, 0, ""),
                        (5, 0, "a|x"), (5, 1, ""), (5, 2, "b|y")]
    counts = dict(map(tuple, frequency.token_counts(lines).collect()))
    assert counts == {"a|x": 3, "b|y": 2, "": 3}


def test_heavy_hitters_are_exact(spark):
    values = ["hot"] * 50 + [f"t{i}" for i in range(950)]
    tokens = spark.createDataFrame([(v,) for v in values], "token string")
    got = dict(map(tuple, frequency.heavy_hitters(tokens, "token", 0.01).collect()))
    assert got == {"hot": 50}


def test_leading_key_counts(spark):
    lines = token_lines(spark, ["\tpay\t1", "k\tpay", "k", "", "k\t\t"])
    assert dict(map(tuple, frequency.leading_key_counts(lines).collect())) == {"": 2, "k": 3}


def test_teacher_rankings(spark):
    urls = (["http://java.h.test/t1"] * 3 + ["http://java.h.test/t2"] * 3 + ["http://java.h.test/t0"] * 1
            + ["https://java.h.test/t3?x=1"] * 3 + ["http://py.h.test/t1"] * 5 + ["http://Py.h.test/t9"])
    visits = token_lines(spark, urls)
    per_subject = sorted(tuple(r) for r in frequency.teacher_top3_per_subject(visits).collect())
    assert per_subject == [("Py", "t9", 1, 1), ("java", "t1", 3, 1), ("java", "t2", 3, 2),
                           ("java", "t3?x=1", 3, 3), ("py", "t1", 5, 1)]
    overall = [tuple(r) for r in frequency.teacher_top3_overall(visits).orderBy("rank").collect()]
    assert overall == [("t1", 8, 1), ("t2", 3, 2), ("t3?x=1", 3, 3)]


def test_json_files_scan_reads_json_lines(spark, tmp_path):
    path = tmp_path / "profiles.json"
    path.write_text("\n".join(PROFILES[:3]) + "\n", encoding="utf-8")
    df = json_lines.json_files_scan(spark, str(path))
    assert df.count() == 3
    assert {"uid", "name", "age"} <= set(df.columns)


def test_partition_transform_matches_column_expressions(spark):
    from logscope.operators.partitions import double_numeric_columns, partition_transform, tag_partitions

    df = spark.createDataFrame([(f"s{i}", float(i), i * 0.5) for i in range(50)], "sid string, a double, b double")

    def double(batch):
        out = batch.copy()
        out["a"] = out["a"] * 2
        out["b"] = out["b"] * 2
        return out

    by_python = sorted(map(tuple, partition_transform(df.repartition(3), double, df.schema).collect()))
    by_columns = sorted(map(tuple, double_numeric_columns(df, ["a", "b"]).collect()))
    assert by_python == by_columns
    tagged = tag_partitions(df.repartition(4, "sid")).collect()
    per_key = {}
    for r in tagged:
        per_key.setdefault(r["sid"], set()).add(r["partition_id"])
    assert all(len(v) == 1 for v in per_key.values())
    assert {r["partition_id"] for r in tagged} <= set(range(4))


def test_json_scan_keeps_keys_with_any_characters(spark):
    values = ['{"user-id": 1, "a b": "x", "n": {"in ner": 2}}', '{"user-id": 2}']
    df = json_lines.json_scan(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no bigint, value string"))
    rows = {r["line_no"]: r for r in df.collect()}
    assert set(df.columns) == {"line_no", "user-id", "a b", "n"}
    assert rows[0]["user-id"] == 1 and rows[0]["a b"] == "x" and rows[1]["a b"] is None


def test_heavy_hitters_with_a_tiny_share_count_exactly(spark):
    values = ["hot"] * 3 + [f"t{i}" for i in range(97)]
    tokens = spark.createDataFrame([(v,) for v in values], "token string")
    got = dict(map(tuple, frequency.heavy_hitters(tokens, "token", 0.00001).collect()))
    assert len(got) == 98 and got["hot"] == 3


def test_repeated_keys_are_valid_json(spark):
    values = ['{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 2}}', '{"a": 1', '{"a": 1} {"b": 2']
    got = sorted(r["line_no"] for r in json_lines.corrupt_lines(token_lines(spark, values)).collect())
    assert got == [3, 4]


def test_a_line_holds_exactly_one_object(spark):
    """Made-up records, most of them deliberately broken."""
    good = ['{"a":1}', ' {"a":1} ', '{"a":1,"a":2}', '{"a":{"b":1,"b":null}}', "{}"]
    bad = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', "{'a':1}", '{"a":"x\ty"}', '{"a":1},"b":2', "null", ""]
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_no bigint, value string")
    assert sorted(r["line_no"] for r in json_lines.corrupt_lines(lines).collect()) == [*range(len(good), len(good + bad))]
    assert json_lines.json_scan(lines).count() == len(good)
    assert {r["field"]: r["n_lines"] for r in json_lines.field_inventory(lines).collect()} == {"a": 4}
