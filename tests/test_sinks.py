"""Sinks: file layouts, read-back, JDBC on embedded Derby, key-value store, daily merge."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from logscope.plans.common import report_db_url
from logscope.session import shared_dir
from logscope.sinks import files, key_value, report_store
from tests import folder_store


def counts_df(spark):
    return spark.createDataFrame(
        [("P", "01", 3), ("P", "", 2), ("P", None, 1), ("Q", "x", 5), ("", "y", 4), (None, "z", 6)],
        "provincename string, cityname string, pccount bigint",
    )


def leaf_files(root):
    out = {}
    for dirpath, _, names in os.walk(root):
        data = [n for n in names if n.startswith("part-")]
        if data:
            out[os.path.relpath(dirpath, root)] = len(data)
    return out


def test_partitioned_parquet_layout_and_readback(spark, tmp_path):
    path = str(tmp_path / "counts")
    files.write_partitioned_parquet(counts_df(spark), path, ["provincename", "cityname"])
    layout = leaf_files(path)
    assert all(n == 1 for n in layout.values())
    assert "provincename=P/cityname=01" in layout
    back = files.read_partitioned_parquet(
        spark, path, "provincename string, cityname string, pccount bigint",
        where=F.col("provincename") == "P", restore_empty=["cityname"],
    )
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "provincename" in plan
    got = sorted(tuple(r) for r in back.select("provincename", "cityname", "pccount").collect())
    assert got == [("P", "", 1), ("P", "", 2), ("P", "01", 3)]


def test_file_per_key(spark, tmp_path):
    path = str(tmp_path / "per_key")
    df = counts_df(spark).where(F.col("provincename").isNotNull())
    line = files.pair_text(files.pair_text(F.col("provincename"), F.coalesce("cityname", F.lit(""))),
                           F.col("pccount").cast("string"))
    files.write_file_per_key(df.repartition(5), path, "provincename", line)
    layout = leaf_files(path)
    assert len(layout) == 3 and all(n == 1 for n in layout.values())
    lines = sorted(r["value"] for r in spark.read.text(os.path.join(path, "provincename=P")).collect())
    assert lines == ["((P,),1)", "((P,),2)", "((P,01),3)"]


def test_hash_buckets_keep_a_key_in_one_file(spark, tmp_path):
    path = str(tmp_path / "buckets")
    df = counts_df(spark).where(F.col("provincename").isNotNull())
    line = files.pair_text(F.col("provincename"), F.col("pccount").cast("string"))
    files.write_hash_buckets(df.repartition(4), path, "provincename", 3, line)
    back = files.read_text_lines(spark, path)
    per_key = back.select(F.regexp_extract("value", r"^\(([^,]*),", 1).alias("k"), "file").distinct()
    assert per_key.groupBy("k").count().where("count > 1").count() == 0
    assert len([n for n in os.listdir(path) if n.startswith("part-")]) <= 3


def test_sorted_text_is_in_order_across_files(spark, tmp_path):
    path = str(tmp_path / "sorted")
    df = spark.range(0, 500).select(F.format_string("k%03d", (F.col("id") * 7) % 500).alias("k"))
    files.write_sorted_text(df.repartition(6), path, F.col("k"), [F.col("k")])
    lines = []
    for name in sorted(n for n in os.listdir(path) if n.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    assert lines == sorted(lines) and len(lines) == 500


def test_key_value_publish_is_idempotent(spark, tmp_path):
    store = folder_store.DirectoryKeyValueStore(str(tmp_path / "kv"))
    store.set("other", "kept")
    pairs = spark.createDataFrame([("a", "x"), ("b", ""), (" a", "y"), ("k" * 5000, "long")], "appid string, appname string")
    cloudpickle.register_pickle_by_value(folder_store)
    for parts in (3, 1):
        key_value.publish_pairs(pairs.repartition(parts), "appid", "appname", lambda: store, batch_size=parts)
    assert dict(store.items()) == {"a": "x", "b": "", " a": "y", "k" * 5000: "long", "other": "kept"}


def test_published_table_keeps_the_last_value_of_each_key(spark, tmp_path):
    def publish(*rows):
        pairs = spark.createDataFrame(rows, "appid string, appname string")
        key_value.publish_table(pairs, "appid", "appname", str(tmp_path / "names"))
        return dict(map(tuple, key_value.read_pairs(spark, str(tmp_path / "names")).collect()))

    publish(("01", "old"), ("other", "kept"))
    first = publish(("01", "x"), ("b", ""), (" 01", "y"))
    assert first == publish(("01", "x"), ("b", ""), (" 01", "y")) == {"01": "x", "b": "", " 01": "y", "other": "kept"}


def daily_rows(spark, rows):
    return spark.createDataFrame(rows, "day string, provincename string, n bigint")


def test_daily_merge_replaces_only_loaded_days(spark, tmp_path):
    path = str(tmp_path / "daily")
    schema = daily_rows(spark, []).schema
    report_store.merge_days(daily_rows(spark, [("d1", "P", 1), ("d2", "P", 2), ("", "P", 7), (None, "P", 8)]), path)
    report_store.merge_days(daily_rows(spark, [("d2", "P", 20), ("d2", "Q", 3), ("d3", "P", 4)]), path)
    report_store.merge_days(daily_rows(spark, [("d2", "P", 20), ("d2", "Q", 3), ("d3", "P", 4)]), path)
    got = sorted(("~" if r["day"] is None else r["day"], r["provincename"], r["n"]) for r in report_store.read_days(spark, path, schema).collect())
    assert got == [("", "P", 7), ("d1", "P", 1), ("d2", "P", 20), ("d2", "Q", 3), ("d3", "P", 4), ("~", "P", 8)]


def test_one_hash_bucket_per_key(spark, tmp_path):
    path = str(tmp_path / "per_bucket")
    df = spark.createDataFrame(
        [(f"p{i % 7}", f"c{i}", i) for i in range(60)] + [("", "z", 1), (None, "n", 2)],
        "provincename string, cityname string, pccount bigint",
    )
    line = files.pair_text(files.as_text("provincename"), F.col("pccount").cast("string"))
    assert files.write_bucket_per_key(df.repartition(5), path, "provincename", line) == 9
    back = files.read_text_lines(spark, path)
    per_file = back.select(F.regexp_extract("value", r"^\(([^,]*),", 1).alias("k"), "file").distinct()
    assert per_file.count() == 9
    assert per_file.select("file").distinct().count() == 9
    assert len([n for n in os.listdir(path) if n.startswith("part-")]) == 9
    assert back.count() == 62


def test_local_defaults_are_refused_on_a_cluster():
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="db_url"):
        report_db_url(cluster, None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(cluster)
    assert report_db_url(cluster, "jdbc:some:db") == "jdbc:some:db"
