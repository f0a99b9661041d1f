"""IP range joins, lookups and overlap checks against brute force."""

from __future__ import annotations

import random

import pytest

from logscope.operators import geo
from tests.conftest import plan_text


def rules_df(spark, ranges):
    return spark.createDataFrame(
        [(i + 1, s, e, f"p{i % 3}", f"c{i}") for i, (s, e) in enumerate(ranges)],
        "line_no bigint, start_num bigint, end_num bigint, province string, city string",
    )


def hits_df(spark, nums):
    return spark.createDataFrame([("f", i + 1, n) for i, n in enumerate(nums)], "log_file string, line_no bigint, ip_num bigint")


def test_bounds_inclusive_and_misses(spark):
    rules = rules_df(spark, [(10, 20)])
    hits = hits_df(spark, [9, 10, 20, 21])
    joined = geo.range_join(hits, rules, "inner", bucket_bits=2)
    assert sorted(r["ip_num"] for r in joined.collect()) == [10, 20]
    looked = {r["ip_num"]: r["province"] for r in geo.range_lookup(hits, rules, bucket_bits=2).collect()}
    assert looked == {9: None, 10: "p0", 20: "p0", 21: None}
    assert sorted(r["ip_num"] for r in geo.unmatched_hits(hits, rules, bucket_bits=2).collect()) == [9, 21]


def test_overlaps_give_one_row_per_range_and_fail_lookup(spark):
    rules = rules_df(spark, [(10, 20), (15, 25)])
    hits = hits_df(spark, [17])
    assert geo.range_join(hits, rules, "inner", bucket_bits=2).count() == 2
    with pytest.raises(ValueError):
        geo.range_lookup(hits, rules, bucket_bits=2)
    pairs = [tuple(r) for r in geo.overlap_pairs(rules, bucket_bits=2).collect()]
    assert pairs == [(1, 2, 15, 20)]


def test_inverted_ranges_cover_nothing(spark):
    rules = rules_df(spark, [(30, 20), (40, 50)])
    hits = hits_df(spark, [25, 45])
    assert [r["ip_num"] for r in geo.range_join(hits, rules, "inner", bucket_bits=3).collect()] == [45]
    assert geo.overlap_pairs(rules, bucket_bits=3).count() == 0


def brute_join(ranges, nums):
    return sorted((i + 1, j + 1) for i, n in enumerate(nums) for j, (s, e) in enumerate(ranges) if s <= n <= e)


def brute_pairs(ranges):
    out = []
    for a, (sa, ea) in enumerate(ranges):
        for b, (sb, eb) in enumerate(ranges):
            if a < b and sa <= ea and sb <= eb and sa <= eb and sb <= ea:
                out.append((a + 1, b + 1, max(sa, sb), min(ea, eb)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_join_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    ranges = []
    for _ in range(40):
        s = rnd.randrange(0, 5000)
        ranges.append((s, s + rnd.choice([0, 1, 5, 50, 300, 2000, -3])))
    nums = [rnd.randrange(-10, 7000) for _ in range(300)] + [s for s, _ in ranges[:10]] + [e for _, e in ranges[:10]]
    rules, hits = rules_df(spark, ranges), hits_df(spark, nums)
    for bits in (0, 4, 8, 16):
        joined = geo.range_join(hits, rules, "inner", bucket_bits=bits)
        assert sorted((r["line_no"], r["rule_line_no"]) for r in joined.collect()) == brute_join(ranges, nums)
        pairs = sorted(tuple(r) for r in geo.overlap_pairs(rules, bucket_bits=bits).collect())
        assert pairs == brute_pairs(ranges)


def test_disjoint_library_passes_the_check(spark):
    ranges = [(i * 100, i * 100 + 99) for i in range(50)] + [(6000, 6000)]
    geo.check_disjoint(rules_df(spark, ranges), bucket_bits=6)


def test_join_plans_an_equi_join_not_a_nested_loop(spark):
    rules = rules_df(spark, [(10, 20), (30, 40)])
    hits = hits_df(spark, [15, 35])
    for how in ("inner", "left"):
        plan = plan_text(geo.range_join(hits, rules, how))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_top_city_per_province(spark):
    rules = spark.createDataFrame(
        [(1, 0, 1, "A", "x"), (2, 2, 3, "A", "y"), (3, 4, 5, "A", "y"), (4, 6, 7, "B", ""), (5, 8, 9, "B", "z")],
        "line_no bigint, start_num bigint, end_num bigint, province string, city string",
    )
    got = sorted(tuple(r) for r in geo.top_city_per_province(rules).collect())
    assert got == [("A", "y", 2), ("B", "", 1)]


def test_results_do_not_depend_on_partitioning(spark):
    rnd = random.Random(7)
    ranges = [(i * 1000, i * 1000 + rnd.randrange(0, 999)) for i in range(30)]
    nums = [rnd.randrange(0, 31000) for _ in range(500)]
    rules, hits = rules_df(spark, ranges), hits_df(spark, nums)
    base = sorted(tuple(r) for r in geo.range_join(hits, rules, bucket_bits=8).collect())
    again = sorted(tuple(r) for r in geo.range_join(hits.repartition(7), rules.repartition(3), bucket_bits=8).collect())
    assert base == again


def test_sized_broadcast_of_ranges(spark):
    rules = rules_df(spark, [(0, 10), (70000, 140000)])
    assert geo.broadcastable_ranges(rules, bucket_bits=16)
    assert not geo.broadcastable_ranges(rules, bucket_bits=16, max_rows=2)
    plan = plan_text(geo.range_join(hits_df(spark, [5]), rules, broadcast_rules=True))
    assert "BroadcastHashJoin" in plan


def test_shuffle_join_path_when_ranges_are_large(spark):
    rnd = random.Random(11)
    ranges = [(i * 1000, i * 1000 + rnd.randrange(0, 999)) for i in range(60)]
    nums = [rnd.randrange(0, 61000) for _ in range(400)] + [5000] * 200
    rules, hits = rules_df(spark, ranges), hits_df(spark, nums)
    joined = geo.range_join(hits, rules, "left", bucket_bits=8, broadcast_rules=False)
    plan = plan_text(joined)
    assert "NestedLoopJoin" not in plan
    dealt = geo.range_join(hits, rules, "left", bucket_bits=8, broadcast_rules=False, spread=3)
    assert dealt.columns == joined.columns
    for rows in (joined.collect(), dealt.collect()):
        got = sorted((r["line_no"], r["rule_line_no"]) for r in rows if r["rule_line_no"] is not None)
        assert got == brute_join(ranges, nums) and {r["line_no"] for r in rows} == set(range(1, len(nums) + 1))


def test_sized_side_switches_to_sort_merge(spark):
    from logscope.operators.joins import sized_side

    small = spark.range(0, 10).withColumnRenamed("id", "k")
    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(big.join(sized_side(small), "k"))
    assert "SortMergeJoin" in plan_text(big.join(sized_side(small, max_rows=5), "k"))
