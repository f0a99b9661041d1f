"""Which documents the stages of the corpus pipeline keep."""

from __future__ import annotations

import random

from corpus_pipeline import keep_known_languages, run

# Words of languages made up for the test.
WORDS = {"xx": "lorra mesta quen dovi palu reno".split(), "yy": "strog hjelk vurt brønk skag plim".split(),
         "zz": "itzu awokke fyxi ubbaj eghod cumwi".split()}
SCHEMA = "doc_id long, text string, lang string"


def sentence(rng, lang, n=40):
    return " ".join(rng.choices(WORDS[lang], k=n)).capitalize() + "."


def kept(spark, rows):
    return {r["doc_id"] for r in keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}


def test_texts_in_unlearned_languages_go(spark):
    rng = random.Random(4)
    labelled = [(i, sentence(rng, lang, rng.choice([3, 40, 400])), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    known = [(100, sentence(rng, "xx"), None), (101, sentence(rng, "xx") + " " + sentence(rng, "yy"), None)]
    unknown = [(200, sentence(rng, "zz"), None), (201, sentence(rng, "zz", 4000), None), (202, "漢字仮名交じり文 " * 30, None),
               (203, "123 !!", None), (204, None, None)]
    assert kept(spark, labelled + known + unknown) == {i for i, _, _ in labelled + known}


def test_without_labels_texts_with_letters_stay(spark):
    assert kept(spark, [(1, "Some words.", None), (2, "漢字", None), (3, "123 !!", None), (4, "", None), (5, None, None)]) == {1, 2}


def test_the_whole_pipeline(spark, tmp_path):
    rng = random.Random(12)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(300)]
             for lang, letters in (("xx", "abdeilmnorst"), ("yy", "abfgkopruvyz"))}

    def text(lang, n=60):
        return " ".join(rng.choices(words[lang], k=n)).capitalize() + "."

    good = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    copies = [(200 + i, good[i][1].replace(".", " end."), "xx") for i in range(0, 10, 2)] + [good[3]] * 3
    # Rubbish made up for the test.
    bad = [(300 + i, "BUY NOW!! " * 30, "xx") for i in range(8)] + [(400, None, None), (401, "", "xx")]
    spark.createDataFrame([*good, *copies, *bad], SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} == {i for i, _, _ in good}
    first = [p["doc_id"] for p in pieces if p["start"] == 0]
    assert len(first) == len(set(first)) == len(good)
    for doc_id in first:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == own[0]["doc_tokens"]
