"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from logscope.llm.spelling import near_words, spelling_variants


def edits(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    """Every column of the result by comparing all pairs."""
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((x for x in words if edits(w, x)), key=lambda x: (-words[x], x)) for w in words}
    form = {w: x[0] if x and words[x[0]] >= 2 * words[w] else None for w, x in near.items()}
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return out


def invented(rng, letters="abcdé", low=4, high=8):
    return "".join(rng.choices(letters, k=rng.randint(low, high)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [invented(rng) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(30)]
    texts += [None, "", "÷×ÿÀ÷ " * 4, "Straße,STRAßE;straßen straßen " * 3, "漢字abcde " * 3, "a" * 30_000, ("b" * 300 + " ") * 3]
    # A chain of ever more frequent words, one edit apart.
    texts += [" ".join(["zzzzz"] * 3 + ["zzzzy"] * 7 + ["zzzyy"] * 15 + ["zzyyy"] * 33 + ["zyyyy"] * 70 + ["yyyyy"] * 150)]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(docs).collect()}
    assert got == plain_variants(texts)
    assert got["zzzzz"][:2] == ("zzzzy", "yyyyy")


@pytest.mark.parametrize("letters", ["abcdefghij", "ab"])
def test_many_small_cells_lose_no_pair(spark, letters):
    rng = random.Random(6)
    words = {invented(rng, letters, 5, 9): i for i in range(700)}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r["word"]: (r["n_near"], r["form"]) for r in near_words(rows, cell=8).collect()}
    near = {w: [x for x in words if edits(w, x)] for w in words}
    assert got == {w: (len(x), max(x, key=words.get)) for w, x in near.items() if x}


def test_empty_tables(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("one two",)], "text string")).count() == 0
