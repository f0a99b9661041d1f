"""Near copies of documents and vectors against comparing everything with everything."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.llm import blocks, near_copies
from logscope.llm.near_copies import RUN, near_copy_groups, without_near_copies
from logscope.llm.near_vectors import closest_points, shortest_steps, vector_groups
from logscope.operators.components import connected_components
from tests.conftest import plan_text


def groups_of(ids, links):
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


@pytest.fixture(params=[1024, 8], ids=["whole buckets", "split buckets"])
def bucket_size(request, monkeypatch):
    monkeypatch.setattr(blocks.shared_keys, "__defaults__", (request.param,))


def alike(a, b):
    runs = [Counter(tuple(w[i:i + RUN]) for i in range(max(1, len(w) - RUN + 1))) for w in (a.split(), b.split())]
    return (runs[0] & runs[1]).total() / (runs[0] | runs[1]).total()


def test_documents(spark, bucket_size):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(40, 200))
        for _ in range(rng.choice([1, 2, 25])):
            edited = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
    texts += [texts[0], "two words", "two words", "", "", "?!"]
    links = [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i]) if a == b or a.strip("?!") and b.strip("?!") and alike(a, b) >= 0.8]
    expected = groups_of(range(len(texts)), links)
    rows = [*enumerate(texts), (900, None), (901, None), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int")
    got = {r["doc_id"]: r for r in near_copy_groups(docs).collect()}
    assert {i: got[i]["group_id"] for i in expected} == expected
    assert got[900]["kept"] and got[901]["kept"] and got[None]["kept"]
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len(set(expected.values())) + 3


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    link = near_copies._link

    def link_single_rows(batches):
        batches = list(batches)
        rows = [tuple(r[c] for c in ("key", "left", "right", "id", "runs")) for b in batches for r in b.to_pylist()]
        assert len(rows) == len(set(rows)), "a row is compared with itself"
        yield from link(iter(batches))

    monkeypatch.setattr(near_copies, "_link", link_single_rows)
    words = [f"w{i}" for i in range(60)]
    # Id 1 also has a second text, whose near copy is found as well, in a group of its own.
    rows = [(1, " ".join(words))] * 50 + [(2, " ".join(words[:-1])), (1, " ".join(words[::-1])), (3, " ".join(words[:0:-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copy_groups(docs).collect()
    assert len(got) == len(rows) and {r["group_id"] for r in got} == {1}
    assert sorted(map(tuple, without_near_copies(docs).collect())) == sorted({rows[0], rows[-2]})


def test_one_row_a_group_stays_and_no_text_is_lost(spark):
    words = [f"w{i}" for i in range(90)]
    a, b, c = " ".join(words), " ".join(words[::-1]), " ".join(words[::2])
    # Ids 1 and 2 each stand for two texts; a near copy of one must not remove the other.
    rows = [(1, a, "x"), (1, a, "x"), (2, a + " more", "x"), (2, b, "y"), (3, b, "y"), (1, c, "z"), (9, None, "n"), (None, a, "n")]
    left = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, digest string"))
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(
        map(str, [(1, a, "x"), (2, b, "y"), (1, c, "z"), (9, None, "n"), (None, a, "n")]))


def test_vectors(spark, bucket_size):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(12):
        center = rng.normal(size=24)
        rows += [(center + rng.normal(size=24) * rng.choice([0.02, 0.15])).tolist() for _ in range(rng.choice([1, 3, 30]))]
    rows += [rows[0], [2 * x for x in rows[0]]]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = [(int(a), int(b)) for a, b in np.argwhere(near) if a != b]
    expected = groups_of(range(len(rows)), links)
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] * 24, [math.inf] * 24, [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, n_links int")
    got = {r["vec_id"]: r for r in vector_groups(vectors).collect()}
    assert {i: got[i]["component_id"] for i in expected} == expected
    assert [got[i]["n_links"] for i in expected] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(rows), len(got)))


def test_a_very_common_direction_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "40",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"}
    before = {key: spark.conf.get(key) for key in settings}
    vectors = spark.range(0, 16_000, 1, 8).select(
        F.col("id").alias("vec_id"), F.when(F.col("id") % 2 == 0, F.array(*[F.lit(float(i)) for i in range(24)]))
        .otherwise(F.array(*[F.randn(i) for i in range(24)])).alias("embedding"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        groups = vector_groups(vectors)
        assert sum(r["n_links"] == 7999 for r in groups.collect()) == 8000
        assert "SortMergeJoin(skew=true)" in plan_text(groups)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_lattice_points_are_the_closest():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 8)) * 2
    points = closest_points(x)
    own = ((x - points) ** 2).sum(axis=1)
    others = (((x - points)[:, None, :] - shortest_steps()[None]) ** 2).sum(axis=2)
    assert (own[:, None] <= others + 1e-9).all() and own.max() <= 1 + 1e-9


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)] + [(5, 5), (400, 401)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups_of({x for link in links for x in link} - {5}, [x for x in links if x != (5, 5)])
    assert got == expected


def test_empty_tables(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
