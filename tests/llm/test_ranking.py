"""Ranked search against scoring every document for every question."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from logscope.llm.ranking import Corpus, Search, rank_documents

DOCS = "doc_id long, text string, score int"
ITEMS = "item_id string, text string, rank int"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, items, best=10):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in held) + 1)))
              for _, text in items for t in terms(text)}
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 100 - 90 + (90 * c.total() * n_docs) // n_terms
            score = sum(weight[t] * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def test_ranking_equals_scoring_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "A1", "a1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 30, 200])))) for i in range(400)]
    docs += [(400 + i, "w50 w51, w52") for i in range(15)]  # ties
    docs += [(900, None), (901, ""), (902, "?!"), (None, "w50 w51"), (903, "w59 " * 50_000), (5, "w50"), (5, "w50")]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(40)]
    items += [("ties", "w52 W51 w50 w50"), ("none", None), ("unheard", "never said"), ("ties", "w52 w51 w50")]
    got = rank_documents(spark.createDataFrame([(*d, 1) for d in docs], DOCS).repartition(3),
                         spark.createDataFrame([(*q, 1) for q in items], ITEMS))
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items)


def test_batches_out_of_reach_are_not_scored():
    rng = np.random.default_rng(1)
    corpus = Corpus(3000, 60_000, np.full(300, 100))
    questions = [np.arange(i, i + 10) for i in range(0, 300, 10)]
    search = Search(questions, corpus, best=3)
    gains = np.where(rng.random((3000, 300)) < 0.03, rng.integers(1, 1000, (3000, 300)), 0)
    for start in range(0, 3000, 500):
        search.add(np.arange(start, start + 500), gains[start:start + 500])
    for i, asked in enumerate(questions):
        scores = gains[:, asked].sum(axis=1)
        order = np.lexsort((np.arange(3000), -scores))[:3]
        assert search.ids[i].tolist() == order.tolist() and search.scores[i].tolist() == scores[order].tolist()
    assert search.scored < 0.5 * 3000 * len(questions)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 0)], DOCS), spark.createDataFrame([("q", "a", 0)], ITEMS)
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0
