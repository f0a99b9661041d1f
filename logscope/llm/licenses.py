"""Licence notices and identifier tags in documents.

One Aho-Corasick pass over a text's words finds notice phrases and identifier
tags (``SPDX-License-Identifier:``).  The expression after a tag is parsed
with the shunting-yard method and weighed: ``and`` takes the stricter side,
``or`` the freer one, and an exception after ``with`` softens its licence.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.sources.tables import read_table

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices that only give a label.
NOTICES = {"mit license": "mit", "apache license": "apache", "bsd license": "bsd",
           "mozilla public license": "mpl", "lesser general public license": "lgpl",
           "affero general public license": "agpl", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
           "cc by sa": "cc-by-sa", "cc0": "cc0", "public domain": "public-domain",
           "creative commons attribution": "cc-by", "creative commons attribution sharealike": "cc-by-sa",
           "creative commons attribution share alike": "cc-by-sa",
           "creative commons attribution noncommercial": "cc-by-nc",
           "creative commons attribution non commercial": "cc-by-nc",
           "creative commons attribution noderivatives": "cc-by-nd",
           "eclipse public license": "epl", "boost software license": "bsl", "open font license": "ofl",
           "proprietary and confidential": "proprietary",
           # What the licences themselves say, for files that carry the text without its name.
           "permission is hereby granted free of charge to any person obtaining a copy": "mit",
           "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
           "permission to use copy modify and or distribute this software for any purpose": "isc",
           "permission to use copy modify and distribute this software for any purpose": "isc",
           "in no event will the authors be held liable for any damages arising from the use of this software": "zlib",
           "boost software license version 1 0": "bsl",
           "this source code form is subject to the terms of the mozilla public license": "mpl",
           "waived all copyright and related or neighboring rights": "cc0"}
TAG = "spdx license identifier"
# How much a label restricts reuse, from 0 (free) to 1 (none allowed).
STRICTNESS = {"cc0": 0.0, "public-domain": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1,
              "bsl": 0.1, "apache": 0.1, "cc-by": 0.2, "ofl": 0.3, "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5,
              "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.8, "cc-by-nc": 0.8, "proprietary": 1.0, "reserved": 1.0}
UNKNOWN = 0.5  # strictness of an identifier that is not listed
SOFTENED = 0.8  # what an exception leaves of its licence's strictness

# Words are runs of digits, letters and characters outside ASCII; A-Z is lower-cased.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_EXPRESSION = re.compile(r"[():]|[A-Za-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


@functools.lru_cache(maxsize=4096)
def label_of(identifier: str) -> str:
    """The label of a licence identifier: the longest known one it starts with."""
    name = identifier.lower()
    known = [x for x in STRICTNESS if name.startswith(x) and not "a" <= name[len(x):len(x) + 1] <= "z"]
    return max(known, key=len, default=name)


def to_postfix(expression: str) -> list[str]:
    """The operands and operators of a licence expression in postfix order.

    Reading stops where the text no longer continues an expression; missing
    operands and parentheses are passed over.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _EXPRESSION.findall(expression):
        word = token.lower()
        if word == "(":
            if not operand_next:
                break
            waiting.append(word)
        elif word == ")":
            if operand_next or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif word in _BINDS:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif operand_next and word != ":":
            out.append(token)
            operand_next = False
        else:
            break
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels of a licence expression and the strictness of its freest reading."""
    stack: list[tuple[set[str], float]] = []
    for token in to_postfix(expression):
        if token.lower() not in _BINDS:
            label = label_of(token)
            stack.append(({label}, STRICTNESS.get(label, UNKNOWN)))
        elif len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            if token.lower() == "with":
                stack.append((left[0], left[1] * SOFTENED))
            else:
                pick = max if token.lower() == "and" else min
                fewer, more = sorted((left[0], right[0]), key=len)
                more |= fewer
                stack.append((more, pick(left[1], right[1])))
    return stack[0] if stack else (set(), 0.0)


def tagged(raw: bytes, plain: bytes, tags: list[int]) -> Iterator[str]:
    """What follows each tag, up to the end of its line or the next tag; one pass over the text's words."""
    found = _WORD.finditer(plain) if tags else iter(())
    at, begin = 0, None
    for tag in [*tags, None]:
        first = next(islice(found, tag - at, None)) if tag is not None else None
        if begin is not None:
            end = first.start() if first else len(raw)
            line = raw.find(b"\n", begin, end)
            yield raw[begin:end if line < 0 else line].decode("utf-8", "replace").lstrip(" \t:")
        if first:
            begin, at = next(islice(found, 1, None)).end(), tag + 3


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, base places, first and last base word, base labels, all labels, strictness."""
    raw = text.encode("utf-8", "surrogatepass")
    plain = raw.translate(_TO_WORDS)
    words = plain.split()
    spaced = b" " + b" ".join(words) + b" "
    places = sorted((end + 1 - len(phrase) - 2, phrase)
                    for end, phrase in _automaton().iter(spaced.decode("latin-1")))
    base, labels, strictness = [], set(), 0.0
    word = seen = 0
    tags = []  # number of the first word of each tag
    for start, phrase in places:
        word += spaced.count(b" ", seen, start)
        seen = start
        if phrase == TAG:
            tags.append(word)
            continue
        if phrase in BASE_PHRASES:
            base.append((word, BASE_PHRASES[phrase]))
        label = BASE_PHRASES.get(phrase) or NOTICES[phrase]
        labels.add(label)
        strictness = max(strictness, STRICTNESS[label])
    for expression in tagged(raw, plain, tags):
        found, weight = evaluate(expression)
        labels |= found
        strictness = max(strictness, weight)
    return (len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
            ",".join(sorted({x for _, x in base})), ",".join(sorted(labels)), strictness)


def _scan_all(texts: pa.Array) -> pa.Array:
    columns = list(zip(*[scan(t.as_py() or "") for t in texts])) or [[]] * 7
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["n_words", "n_base", "first_word", "last_word",
                                             "base_labels", "labels", "score"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every text.

    Returns ``id_col``, n_words, n_base (places of base phrases), first_word
    and last_word (where the first and last of them start; null without any),
    base_labels and labels (distinct, sorted, joined by commas; empty without
    any) and score (strictness of the strictest notice, 0 without any).  A
    null text counts as empty.  Rows map one to one; other columns are
    ignored; an empty table gives an empty result.
    """
    kind = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
            "labels string, score double")
    return (docs.select(F.col(id_col), F.arrow_udf(_scan_all, kind)(text_col).alias("found"))
            .select(id_col, "found.*"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, labels and strictness of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
