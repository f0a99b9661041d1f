"""Packing: every token once, little padding, and the cheapest cuts of a plain search."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from logscope.llm.bpe import load, read_tokenizer
from logscope.llm.packing import Packer, best_cuts, pack_documents, possible_cuts

SPEC = read_tokenizer("byte_bpe_50k.json")


def cost(at, penalty, cuts, size):
    total, last = 0.0, 0
    for j in cuts:
        assert at[j] - last <= size
        total += size - (at[j] - last) + penalty[j]
        last = at[j]
    assert at[-1] - last <= size
    return total


def cheapest(at, penalty, size):
    best = [(0.0, 0)]
    for here, extra in zip(at, penalty):
        best.append((min(c + size - (here - p) + extra for c, p in best if here - p <= size), here))
    return min(c for c, p in best if at[-1] - p <= size)


def test_cuts_are_the_cheapest():
    rng = random.Random(6)
    for _ in range(200):
        at = np.cumsum([rng.randint(1, 12) for _ in range(rng.randint(1, 40))]).tolist()
        penalty = [rng.choice([0.0, 1.0, 5.0]) for _ in at]
        assert cost(at, penalty, best_cuts(at, penalty, 16), 16) == cheapest(at, penalty, 16)


def test_sentences_are_cut_only_if_longer_than_a_sequence():
    bpe = load(SPEC)
    packer = Packer(bpe, size=256)
    ends = packer.ends_sentence
    ids = np.append(bpe.encode("Some words make a sentence. " * 60 + "no end " * 400 + ". " + "Short one. " * 9), 1)
    at, penalty = possible_cuts(ids, ends, 256)
    inside = [a for a, p in zip(at[:-1], penalty) if not ends[ids[a - 1]]]
    assert at[-1] == len(ids) and penalty[-1] == 0 and max(np.diff([0, *at])) <= 256
    assert len(inside) == 3 and np.diff(inside).tolist() == [256, 256]


def test_every_token_is_in_one_piece(spark):
    rng = random.Random(9)
    texts = [None, "", "no end of a sentence " * 3000, *(" ".join(rng.choices(["one.", "two", "three!", "\n", "é"], k=rng.randint(1, 900)))
                                                     for _ in range(150))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    pieces = pack_documents(docs, SPEC, size=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        ids = [*load(SPEC).encode(text or "").tolist(), 1]
        own = sorted(by_doc[i], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert all(p["doc_tokens"] == len(ids) and p["length"] * 4 == len(p["ids"]) for p in own)
    padding = total = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        length = 0
        for p in own:
            assert p["offset"] == length
            length += p["length"]
        assert length <= 256
        padding += 256 - length if length & (length - 1) else 0
        total += length
    assert padding < 0.03 * total


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), SPEC).count() == 0
