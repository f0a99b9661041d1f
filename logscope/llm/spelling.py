"""Spelling variants: rare words that are one letter away from a common one.

The space of letter counts is shared out among the tasks by a k-d tree for
each word length, planned on a sample.  A word goes to the cell of its own
counts, and as a question to every cell of its length and the next that one
edit may reach.  There a tree of the cell's words finds those with fitting
letters, whose order is then checked.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.letter_tree import (Node, grow, letter_counts, letters_of, near_pairs, signatures,
                                      within_reach)
from logscope.session import shared_dir

LEAST_LETTERS = 5
LEAST_TIMES = 3
TIMES_MORE = 2  # a word's form is at least so many times as frequent
CELL = 8192  # words of a cell, about
SAMPLE = 50_000  # words, about, that plan the cells
MAX_COUNTED = 500_000  # distinct words that a task counts before it passes them on
QUESTIONS = 16_384  # words that are looked up together

# Words are runs of a-z, A-Z and U+00C0 to U+00FF, which are single bytes in Latin-1; A-Z is lower-cased.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text in Latin-1."""
    return text.encode("latin-1", "replace").translate(_TO_WORDS).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        found = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= LEAST_LETTERS]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                           pa.array([n for _, n in found], pa.int64())], names=["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py() or ""))
            if len(counts) > MAX_COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def common_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of at least five letters that occur three times or more in all texts: word and n."""
    return (docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES))


def plan_cells(words: DataFrame, cell: int = CELL, sample: int = SAMPLE) -> dict[int, Node]:
    """For each word length the tree whose leaves are cells; a leaf's row is its number."""
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.char_length("word").alias("size")).count().collect()}
    share = min(1.0, sample / max(sum(sizes.values()), 1))
    drawn = defaultdict(list)
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share * (1 << 30)).select("word").collect():
        drawn[len(row["word"])].append(row["word"].encode("latin-1"))
    plan, number = {}, 0
    for size, n in sorted(sizes.items()):
        known = drawn[size] if n > cell else []
        counts = letter_counts(letters_of(known)) if known else np.zeros((0, 32), np.int8)
        plan[size] = grow(counts, max(int(cell * share), 1), open_box=True)
        for leaf in plan[size].leaves():
            leaf.rows = np.array([number])
            number += 1
    return plan


def place(words: DataFrame, plan: dict[int, Node], questions: bool) -> DataFrame:
    """Words with the cell of their own counts, or with every cell where words one edit away may be."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size = defaultdict(list)
            for i, word in enumerate(batch.column(0).to_pylist()):
                by_size[len(word)].append((i, word.encode("latin-1")))
            row, cell = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for size, some in by_size.items():
                at = np.array([i for i, _ in some])
                counts = letter_counts(letters_of([w for _, w in some]))
                reaches = [(size, 1, 1), (size + 1, 1, 0)] if questions else [(size, 0, 0)]
                for other, raised, lowered in reaches:
                    if other in plan:
                        for leaf, rows in within_reach(plan[other], counts, raised, lowered):
                            row.append(at[rows])
                            cell.append(np.full(len(rows), leaf.rows[0]))
            row, cell = np.concatenate(row), np.concatenate(cell)
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), *(c.take(pa.array(row)) for c in batch.columns)],
                                             names=["cell", "word", "n"])

    return words.select("word", "n").mapInArrow(cells, "cell long, word string, n long")


def _ranks(words: list[bytes]) -> np.ndarray:
    """The place of each word in code-point order."""
    ranks = np.empty(len(words), np.int64)
    ranks[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    return ranks


class Cell:
    """The words of a cell, ready to be searched."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        self.words, self.n, self.ranks = words, n, _ranks(words)
        self.letters = letters_of(words)
        self.bits = signatures(self.letters)
        self.tree = grow(letter_counts(self.letters))

    def answers(self, words: list[bytes], n: np.ndarray) -> Iterator[pa.RecordBatch]:
        """What this cell adds to the near words of its own and the given words, all of one length."""
        q, p = near_pairs(self.tree, self.letters, self.bits, letters_of(words))
        yield _best(words, q, self.words, self.n, self.ranks, p)
        if len(words[0]) < self.letters.shape[1]:  # words of one length ask about each other
            yield _best(self.words, p, words, n, _ranks(words), q)


def _best(words: list[bytes], of: np.ndarray, others: list[bytes], n: np.ndarray, ranks: np.ndarray,
          near: np.ndarray) -> pa.RecordBatch:
    """For each word the number of its near ones and the most frequent of them."""
    order = np.lexsort((ranks[near], -n[near], of))
    of, near = of[order], near[order]
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else of
    best = near[first]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[i].decode("latin-1") for i in of[first]], pa.string()),
         pa.array(np.diff(np.append(first, len(of))), pa.int64()), pa.array(n[best], pa.int64()),
         pa.array([others[i].decode("latin-1") for i in best], pa.string())],
        names=["word", "near", "form_n", "form"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words from rows sorted by cell and part, a cell's own words before the questions to it."""
    here, cell = None, None
    words: list[bytes] = []
    counts: list[int] = []
    asked: dict[int, list[tuple[bytes, int]]] = defaultdict(list)

    def answer(least: int) -> Iterator[pa.RecordBatch]:
        for size in [s for s, some in asked.items() if len(some) >= least]:
            some = asked.pop(size)
            yield from cell.answers([w for w, _ in some], np.array([n for _, n in some]))

    for batch in batches:
        for number, part, question, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (number, part) != here:
                yield from answer(1)
                here, cell, words, counts = (number, part), None, [], []
            if not question:
                words.append(word.encode("latin-1"))
                counts.append(n)
            elif words:
                cell = cell or Cell(words, np.array(counts))
                some = asked[len(word)]
                some.append((word.encode("latin-1"), n))
                if len(some) >= QUESTIONS:
                    yield from answer(QUESTIONS)
    yield from answer(1)


def near_words(words: DataFrame, cell: int = CELL) -> DataFrame:
    """Words with others one edit away: word, n_near, and the most frequent of them as form and form_n.

    Takes distinct words with their n.  Ties go to the first form in code-point order.
    """
    plan = plan_cells(words, cell)
    own, asked = place(words, plan, questions=False), place(words, plan, questions=True)
    # Words with the very same letters share a cell however many they are: such cells are dealt into parts.
    large = {r["cell"]: -(-r["count"] // cell) for r in
             own.groupBy("cell").count().where(F.col("count") > 2 * cell).collect()}
    parts = F.lit(1)
    for number, n in large.items():
        parts = F.when(F.col("cell") == number, n).otherwise(parts)
    own = own.withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int")).withColumn("question", F.lit(False))
    asked = (asked.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("question", F.lit(True)))
    found = (own.unionByName(asked).repartition("cell", "part").sortWithinPartitions("cell", "part", "question")
             .select("cell", "part", "question", "word", "n")
             .mapInArrow(_search, "word string, near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where each word ends that follows its form, the form's form and so on: word and root.

    Takes word and form, neither null.  Every round doubles the steps taken.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = (reached.join(onward, "root", "left")
                  .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
                  .checkpoint())
        reached = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The words of all texts with the common words that they may be misspellings of.

    Returns word, form (the most frequent word that differs by one inserted,
    deleted or replaced letter, if it is at least twice as frequent; else
    null), root (the last form in turn; the word itself without one), n,
    n_near (words one edit away) and form_n.  Null texts hold no words,
    repeated rows count each time, other columns are ignored, and an empty
    table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    words = common_words(docs, text_col).checkpoint()
    near = near_words(words).checkpoint()
    chosen = (words.join(near, "word", "left")
              .withColumn("chosen", F.coalesce(F.col("form_n") >= TIMES_MORE * F.col("n"), F.lit(False)))
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(F.col("chosen"), F.col("form")).alias("form"),
                      F.when(F.col("chosen"), F.col("form_n")).alias("form_n")).checkpoint())
    return (chosen.join(last_forms(chosen.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
