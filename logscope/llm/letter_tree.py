"""K-d trees over how often words hold each letter.

Replacing a letter of a word raises one letter count by one and lowers another
by one; inserting a letter only raises one.  Words a single edit away so lie in
a small box around a word's counts, and a search passes over every subtree
whose own box is out of reach.

Words are rows of bytes, padded with zeros; rarer letters share a count, which
keeps the reach valid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

COLUMNS = 32
MOST = 127  # higher counts are taken for this one
LEAF = 96  # words of a leaf, about
# Letters a-z have columns of their own; all other bytes share the last six.
_COLUMN = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)], np.int64)


def letters_of(words: list[bytes]) -> np.ndarray:
    """Words of one length as rows of bytes."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each row holds each letter, as bytes."""
    n = len(letters)
    at = _COLUMN[letters] + np.arange(n)[:, None] * COLUMNS
    counts = np.bincount(at.ravel(), minlength=n * COLUMNS).reshape(n, COLUMNS)
    return np.minimum(counts, MOST).astype(np.int8)


@dataclass
class Node:
    """A box of letter counts; a leaf has rows, another node two parts split at a count of one letter."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    parts: tuple[Node, Node] | None = None
    letter: int = 0
    at_most: int = 0

    def leaves(self) -> Iterator[Node]:
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if node.parts:
                waiting += reversed(node.parts)
            else:
                yield node


def _split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that part the rows most evenly; none if all rows are alike."""
    best, found = 0, None
    for at_most in range(int(counts.max(initial=0))):
        below = (counts <= at_most).sum(axis=0)
        even = np.minimum(below, len(counts) - below)
        letter = int(even.argmax())
        if even[letter] > best:
            best, found = int(even[letter]), (letter, at_most)
    return found


def grow(counts: np.ndarray, leaf: int = LEAF, open_box: bool = False) -> Node:
    """The tree of some rows of letter counts.

    Boxes close tightly around the rows; with ``open_box`` they share out the
    whole space instead, so words that were not there also have a leaf.
    """
    def node(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Node:
        if not open_box and len(rows):
            low, high = counts[rows].min(axis=0), counts[rows].max(axis=0)
        return Node(low, high, rows)

    top = node(np.arange(len(counts)), np.zeros(COLUMNS, np.int8), np.full(COLUMNS, MOST, np.int8))
    waiting = [top]
    while waiting:
        here = waiting.pop()
        split = _split(counts[here.rows]) if len(here.rows) > leaf else None
        if split:
            here.letter, here.at_most = split
            below = counts[here.rows, here.letter] <= here.at_most
            high, low = here.high.copy(), here.low.copy()
            high[here.letter], low[here.letter] = here.at_most, here.at_most + 1
            here.parts = node(here.rows[below], here.low, high), node(here.rows[~below], low, here.high)
            here.rows = here.rows[:0]
            waiting += here.parts
    return top


def within_reach(top: Node, counts: np.ndarray, raised: int, lowered: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that may get there.

    A row gets into a box by at most ``raised`` steps up and ``lowered`` steps down.
    """
    waiting = [(top, np.arange(len(counts)))]
    while waiting:
        node, rows = waiting.pop()
        own = counts[rows]
        near = ((np.maximum(node.low - own, 0).sum(axis=1, dtype=np.int16) <= raised)
                & (np.maximum(own - node.high, 0).sum(axis=1, dtype=np.int16) <= lowered))
        rows = rows[near]
        if len(rows):
            if node.parts:
                waiting += [(part, rows) for part in node.parts]
            else:
                yield node, rows


def signatures(letters: np.ndarray) -> np.ndarray:
    """64 bits a row, of which no more differ between two rows than letters do, whatever their order."""
    ordered = np.sort(letters, axis=1).astype(np.int64)
    place = np.broadcast_to(np.arange(letters.shape[1]), letters.shape)
    begins = np.ones(letters.shape, bool)
    begins[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    occurrence = place - np.maximum.accumulate(np.where(begins, place, 0), axis=1)
    bits = ((ordered * 7 + occurrence * 29) % 64).astype(np.uint64)
    return np.bitwise_xor.reduce(np.uint64(1) << bits, axis=1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become those of ``b`` by one replaced or one inserted letter."""
    size = a.shape[1]
    if size == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    # Up to the inserted letter the rows agree from the left, after it from the right.
    left, right = a != b[:, :size], a != b[:, 1:]
    agree = np.where(left.any(axis=1), left.argmax(axis=1), size)
    differ = np.where(right.any(axis=1), size - right[:, ::-1].argmax(axis=1), 0)
    return differ <= agree


def near_pairs(top: Node, points: np.ndarray, point_bits: np.ndarray,
               queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and ``points`` that are one edit apart.

    Points are as long as the queries, or longer by one letter.
    """
    longer = points.shape[1] - queries.shape[1]
    bits = signatures(queries)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for leaf, rows in within_reach(top, letter_counts(queries), 1, 1 - longer):
        alike = np.bitwise_count(bits[rows][:, None] ^ point_bits[leaf.rows][None, :]) <= 2 - longer
        q, p = np.nonzero(alike)
        q, p = rows[q], leaf.rows[p]
        near = one_edit(queries[q], points[p])
        found.append((q[near], p[near]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))
