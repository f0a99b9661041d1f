"""Chunked encoding and token counts against the vocabulary's own library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logscope.llm.bpe import load, read_tokenizer
from logscope.llm.encoding import ChunkEncoder, chunk_ends, encode_documents
from logscope.llm.token_counts import TokenCounter, count_tokens, whole_tokens

SPEC = read_tokenizer("byte_bpe_50k.json")
SHARED = " ".join(f"shared passage {i} of several documents," for i in range(1200))
# Invented texts: odd spacing, scripts, special strings, no spaces, very long.
TEXTS = [None, "", " ", "a", "  two  spaces \n\n and\tlines \r\n end  ", "don't we'll THEY'RE 12345 x²",
         "stop<|endoftext|>go <|endoftext|>", "naïve café é Größe", "漢字かな交じり文 と 한국어",
         "🙂🙂 ​zero width ﻿", "x" * 40_000, " " * 5000 + "end", SHARED, "Intro. " + SHARED,
         SHARED[50:] + " tail", "\x00\x1c nul \x85", "꟎࢏ rare letters 1a"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(SPEC)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(12, SHARED, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, key string")


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoded_documents_match_the_library(docs, library):
    got = {r["doc_id"]: r for r in encode_documents(docs, SPEC).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = expected_ids(library, text)
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids, text
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_random_texts_join_exactly(library):
    rng = random.Random(5)
    encoder = ChunkEncoder(load(SPEC), cache_chars=20_000)
    counter = TokenCounter(load(SPEC), frozenset(whole_tokens(load(SPEC))))
    pieces = ["the", " the", " ", "\n", "  ", "'s", "é", " 12", "3", "!!", " ü", "ing", " un", "漢", "_", " _x"]
    odd = ["🙂", "™", "ไ", "ท", "ั", "字", "、", "。", "「", "'", "た", "ー", "한", "...", "t", "5"]
    for i in range(90):
        some = [pieces, pieces + odd, odd][i % 3]
        text = "".join(rng.choices(some, k=rng.randint(1, 6000 if i % 3 < 2 else 1500)))
        ids = expected_ids(library, text)
        assert encoder.encode(text).tolist() == ids
        assert counter.count(text) == len(ids)


def test_chunks_of_scripts_without_spaces_are_reused():
    rng = random.Random(7)
    for letters, mark in (("漢字仮名交文書本日月火水木金土", "。"), ("กขคงจฉชซญฎฏ", "ั")):
        passage = "".join(rng.choice(letters) + (mark if rng.random() < 0.1 else "") for _ in range(20_000))
        encoder = ChunkEncoder(load(SPEC))
        encoder.encode(passage)
        first = encoder.encoded
        encoder.encode("始" + passage)
        assert encoder.encoded - first <= 2 < encoder.reused
        assert any(found[0] >= 0 and len(found[2]) for found in encoder.known.values())


def test_only_stretches_with_odd_characters_are_encoded(monkeypatch):
    bpe = load(SPEC)
    counter = TokenCounter(bpe, frozenset(whole_tokens(bpe)))
    encoded = []
    encode = bpe.encode
    monkeypatch.setattr(bpe, "encode", lambda text: encoded.append(text) or encode(text))
    text = "the cat " * 1000 + "sat 🙂 down " + "on the mat " * 1000
    n = counter.count(text)
    assert encoded == [" sat 🙂"] and n == len(encode(text))


def test_shared_chunks_are_encoded_once():
    encoder = ChunkEncoder(load(SPEC))
    encoder.encode(SHARED)
    first = encoder.encoded
    encoder.encode("A new start. " + SHARED)
    assert first > 5
    assert encoder.encoded - first <= 2
    assert encoder.reused >= first - 2


def test_chunks_cover_the_text():
    for text in ("", "a", SHARED, "x" * 40_000):
        ends = chunk_ends(text)
        assert ends == sorted(set(ends))
        assert (ends[-1] if ends else 0) == len(text)


def test_token_counts_match_the_library(docs, library):
    got = {r["doc_id"]: r for r in count_tokens(docs, SPEC, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        n = len(expected_ids(library, text))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (
            n, len((text or "").encode()), n > 100), text


def test_whole_tokens_encode_alone_as_one_token(library):
    bpe = load(SPEC)
    whole = whole_tokens(bpe)
    assert {" the", "the", "ing"} <= whole
    assert all(len(expected_ids(library, t)) == 1 for t in random.Random(1).sample(sorted(whole), 500))
    counter = TokenCounter(bpe, frozenset(whole), max_known=3)
    text = "unfathomable qwrtz zzyxq the cat 98765"
    assert counter.count(text) == len(expected_ids(library, text))


def test_empty_table(docs):
    assert encode_documents(docs.limit(0), SPEC).count() == 0
    assert count_tokens(docs.limit(0), SPEC).count() == 0
