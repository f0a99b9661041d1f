"""Winnowing against a plain window-by-window version, and the ring of documents."""

from __future__ import annotations

import hashlib
import random

from logscope.llm.fingerprints import (GRAM, SPAN, compare_with_next, fingerprint_documents,
                                       likeness, splice, winnow)
from logscope.llm.rolling import code_points, rolling_hashes


def test_rolling_hashes_depend_on_the_run_alone():
    text = "abcabcabc" * 3
    hashes = rolling_hashes(code_points(text), 5)
    assert len(hashes) == len(text) - 4
    for i in range(len(hashes)):
        assert hashes[i] == rolling_hashes(code_points(text[i:i + 5]), 5)[0]


def test_winnow_keeps_the_rightmost_minimum_of_each_window():
    rng = random.Random(3)
    for n in (0, 1, 5, GRAM, GRAM + 1, GRAM + SPAN - 1, 60, 400):
        text = "".join(rng.choices("ab", k=n))
        hashes = rolling_hashes(code_points(text), min(GRAM, max(n, 1))).tolist()
        span = min(SPAN, len(hashes))
        expected = set()
        for i in range(len(hashes) - span + 1 if hashes else 0):
            window = hashes[i:i + span]
            expected.add(max(i + j for j, h in enumerate(window) if h == min(window)))
        kept, positions = winnow(text)
        assert positions.tolist() == sorted(expected)
        assert kept.tolist() == [hashes[i] for i in sorted(expected)]


def test_a_shared_run_is_always_found():
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    for _ in range(200):
        run = "".join(rng.choices(letters, k=GRAM + SPAN - 1))
        a, b = ("".join(rng.choices(letters, k=rng.randint(0, 50))) + run
                + "".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(2))
        assert set(winnow(a)[0].tolist()) & set(winnow(b)[0].tolist())


def check_ring(rows, got):
    """rows in ring order; got: results by id."""
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        edited = splice(text, following)
        assert len(edited) <= len(text)
        r = got[i]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["near_next"] == likeness(winnow(text)[0], winnow(following)[0])
        assert r["near_edited"] == likeness(winnow(text)[0], winnow(edited)[0])


def test_ring_of_documents(spark):
    rng = random.Random(7)
    rows = [(i * i, "".join(rng.choices("abcdé 漢🙂", k=rng.randint(0, 200)))) for i in range(60)]
    rows += [(5000, None), (5001, "same text " * 9), (5002, "same text " * 9), (6000, "long " * 20_000)]
    docs = spark.createDataFrame([(a, b, "x", 1) for a, b in rows],
                                 "doc_id long, text string, slice string, follows int").repartition(5)
    result = compare_with_next(docs).collect()
    assert len(result) == len(rows)
    got = {r["doc_id"]: r for r in result}
    check_ring(rows, got)
    assert got[5001]["fingerprint"] == got[5002]["fingerprint"]
    assert got[5001]["near_next"] == 1.0


def test_ring_of_few_documents(spark):
    for rows in ([], [(3, "alone in the table")], [(3, "one of two"), (9, "the other of two")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        check_ring(rows, {r["doc_id"]: r for r in compare_with_next(docs).collect()})


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(None, "no id at all"), (1, "first"), (1, "first"), (1, "again"), (2, None)]
    result = compare_with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r["doc_id"]) for r in result) == ["1", "1", "1", "2", "None"]


def test_positions_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words to be fingerprinted"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in fingerprint_documents(docs).collect()}
    assert got[1]["positions"] == winnow("some words to be fingerprinted")[1].tolist()
    assert got[2]["hashes"] == []
