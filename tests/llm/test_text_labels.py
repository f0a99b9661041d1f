"""Licences against a plain word search, languages and quality against known answers."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np

from logscope.llm.languages import BUCKETS, LanguageModel, learn_languages, predict_languages, trigrams
from logscope.llm.licenses import BASE_PHRASES, evaluate, scan, scan_licenses, to_postfix
from logscope.llm.quality import RULES, estimate_labels, judge_quality, votes

WORDS = {"xx": "lorra mesta quen dovi palu reno".split(), "yy": "strog hjelk vurt brønk skag plim".split()}


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(places), min((i for i, _ in places), default=None),
            max((i for i, _ in places), default=None), ",".join(sorted({x for _, x in places})))


def test_base_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    pieces = ["CC", "by", "-", " ", "\n", "General", "PUBLIC", "license", "all rights reserved", "É", "漢", "cc by", "x1"]
    texts = [None, "", "cc by cc by", "CC-BY-NC 4.0", "occ by", "cc byé", "all  rights\nreserved.", "cc by " * 9000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][1:6]) == plain_scan(text or ""), text
        assert set(got[i]["base_labels"].split(",")) <= {*got[i]["labels"].split(","), ""}
        assert 0 <= got[i]["score"] <= 1


def test_licence_expressions():
    assert to_postfix("MIT OR GPL-2.0 AND (Apache-2.0 OR BSD)") == ["MIT", "GPL-2.0", "Apache-2.0", "BSD", "or", "and", "or"]
    assert evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl"}, 0.1)
    assert evaluate("MIT AND GPL-3.0-only") == ({"mit", "gpl"}, 0.7)
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0")[1] < 0.7
    assert evaluate("") == evaluate(") or and (") == (set(), 0.0)
    assert scan("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint all;")[5] == "apache,mit"


def test_expressions_end_where_the_line_or_the_next_tag_does():
    tag = "SPDX-License-Identifier:"
    assert scan(f"{tag} MIT\nGPL {tag} Apache-2.0 AND {tag} BSD-3-Clause {tag}")[5:] == ("apache,bsd,mit", 0.1)
    assert scan(f"{tag}{tag}\n{tag}")[5:] == ("", 0.0)


def test_many_tags_take_linear_time():
    begun = time.time()
    many = scan("/* SPDX-License-Identifier: MIT OR GPL-2.0-only */ " * 16_000)
    assert many[5:] == ("gpl,mit", 0.1)
    scan("SPDX-License-Identifier: " + " OR ".join(f"x{i}" for i in range(50_000)))
    assert time.time() - begun < 3


def test_licence_texts_without_a_name():
    texts = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and",
             "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided",
             "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"}
    for label, text in texts.items():
        assert scan(f"# {text} that ...")[1:] == (0, None, None, "", label, 0.1)


def sentence(rng, lang, n=40):
    return " ".join(rng.choices(WORDS[lang], k=n)).capitalize() + "."


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang) for i in range(60) for lang in WORDS]
    model = learn_languages(spark.createDataFrame([*rows, (0, "no label", None), (0, None, "xx")], "doc_id long, text string, lang string"))
    mixed = sentence(rng, "xx", 70) + " " + sentence(rng, "yy", 30)
    asked = [(1, sentence(rng, "xx")), (2, sentence(rng, "yy")), (3, mixed), (4, None), (5, "123 !!"), (6, sentence(rng, "yy") * 3000)]
    got = {r["doc_id"]: r for r in predict_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["xx", "yy", "xx", "und", "und", "yy"]
    shares = dict(got[3]["languages"])
    assert set(shares) == {"xx", "yy"} and 0.6 < shares["xx"] < 0.8
    assert len(got[1]["languages"]) == 1 and got[4]["score"] == 0


def test_votes_are_weighed_by_agreement():
    labels = estimate_labels({"+++": 900, "---": 60, "--+": 30, "++-": 10})
    assert labels["+++"] > 0.9 and labels["---"] < 0.1 and labels["--+"] < 0.5


def test_quality_on_held_out_kinds_of_junk(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9))) for _ in range(400)]
    good = [" ".join(rng.choices(words, k=rng.randint(20, 80))).capitalize() + "." for _ in range(400)]
    bad = ["BUY NOW!! " * rng.randint(5, 60) for _ in range(30)] + ["echo " * rng.randint(30, 90) for _ in range(30)]
    rows = list(enumerate([*good, *bad, None, "", "  "]))
    got = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] for i in range(len(good))) >= 0.98 * len(good)
    assert sum(got[i] for i in range(len(good), len(good) + len(bad))) <= 0.1 * len(bad)
    assert not any(got[i] for i in range(len(rows) - 3, len(rows)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert judge_quality(none).count() == 0
    assert predict_languages(none, learn_languages(none)).count() == 0


def test_word_length_says_nothing_without_spaces():
    at = list(RULES).index("length")
    for text in ("漢字仮名交じり文を書く。" * 30, "ภาษาไทยไม่มีช่องว่าง" * 20, "漢字 and 仮名交じり文" * 30):
        assert votes(text)[at] == "."
    assert votes("loremipsumdolor" * 30)[at] == "-" and votes("Some plain words to read, naïve or not.")[at] == "+"


def test_label_estimates_recover_known_rates():
    """Votes drawn from known rates; the estimate must do as well as the best guess that knows them."""
    rng = np.random.default_rng(2)
    good = rng.random(20_000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.7])
    says = np.where(rng.random((len(good), 4)) < right, good[:, None], ~good[:, None])
    casts = rng.random((len(good), 4)) < 0.8
    patterns = ["".join("." if not c else "+" if s else "-" for s, c in zip(*row)) for row in zip(says, casts)]
    labels = estimate_labels(Counter(patterns))
    weight = np.log(right / (1 - right))
    best = np.log(0.8 / 0.2) + (np.where(says, 1, -1) * casts) @ weight > 0
    found = np.array([labels[p] > 0.5 for p in patterns])
    assert (found == good).mean() > (best == good).mean() - 0.03


def test_language_sets_equal_a_search_of_all_sets():
    """The chosen set has the best penalised likelihood of all sets of languages."""
    rng = random.Random(3)
    letters = {"aa": "abcdefg", "bb": "defghij", "cc": "hijklmn", "dd": "mnopqra"}
    words = {k: ["".join(rng.choices(v, k=rng.randint(2, 7))) for _ in range(80)] for k, v in letters.items()}
    counts = np.full((BUCKETS, 4), 0.5)
    for k, lang in enumerate(words):
        np.add.at(counts[:, k], trigrams(" ".join(rng.choices(words[lang], k=20_000))), 1)
    likelihood = counts / counts.sum(axis=0)
    model = LanguageModel(list(words), likelihood, np.log(likelihood).mean(axis=0))
    for langs in (["aa"], ["bb", "cc"], ["aa", "cc", "dd"], ["dd", "aa"]):
        text = " ".join(w for lang in langs for w in rng.choices(words[lang], k=120))
        grams, times = np.unique(trigrams(text), return_counts=True)
        penalty = 0.5 * np.log(times.sum()) + 2.0
        sets = [s for n in (1, 2, 3, 4) for s in combinations(range(4), n)]
        best = max(sets, key=lambda s: model.fit(grams, times, list(s))[1] - penalty * len(s))
        assert {name for name, _ in model.mixture(text)[0]} == {model.names[k] for k in best} == set(langs)


def test_odd_texts_and_clashing_columns(spark):
    rows = [(1, "Some plain words to read. " * 60_000, "xx", 0.5, True), (2, None, None, None, None), (2, "", "yy", 0.1, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, kept boolean")
    assert {(r["doc_id"], r["kept"]) for r in judge_quality(docs).collect()} >= {(2, False)}
    found = predict_languages(docs.withColumn("lang_pred", docs.lang), learn_languages(docs)).collect()
    assert {(r["doc_id"], r["lang_pred"]) for r in found} == {(1, "xx"), (2, "und")}
