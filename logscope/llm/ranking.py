"""Ranked search of many questions at once, by two trees of coordinate maxima.

A document is what each term would add to a question's score.  Documents and
questions are each halved again and again into a tree; a node of documents
keeps the most that any of them gives for each term, a node of questions the
terms that any of them asks for.  Together they bound the score of every pair
below.  Where the bound falls short of the weakest kth score among the node's
questions, the whole batch is passed over, and nothing is lost.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.session import shared_dir
from logscope.sources.tables import read_table

BEST = 10
QUESTION_BYTES = 4 << 20  # text of questions, about, that is searched for in one pass
CELLS = 1 << 22  # documents x terms that a task scores together
DOCUMENT_LEAF, QUESTION_LEAF = 16, 8

# Terms are runs of digits, letters and characters outside ASCII; A-Z is lower-cased.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_TERMS).split()


@dataclass
class Corpus:
    """What the score needs to know of all documents: how many hold a term, and all their terms."""

    documents: int
    terms: int
    holding: np.ndarray  # documents with each term of the questions

    @functools.cached_property
    def weights(self) -> np.ndarray:
        """How much each term says about a document, in thousandths."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1)))
                         for n in self.holding.tolist()], np.int64)

    def gains(self, length: int, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each of its terms adds to the score of a document with ``length`` terms."""
        m = 10 + 90 * length * self.documents // self.terms
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * m))


@dataclass
class Node:
    """Some rows of a matrix and the greatest value in each column."""

    rows: np.ndarray
    most: np.ndarray
    parts: list[Node] = field(default_factory=list)


def halve(matrix: np.ndarray, leaf: int) -> Node:
    """The tree of a matrix's rows; each node is parted by the column that about half of its rows fill."""
    top = Node(np.arange(len(matrix)), matrix.max(axis=0, initial=0))
    waiting = [top]
    while waiting:
        node = waiting.pop()
        if len(node.rows) <= leaf:
            continue
        filled = matrix[node.rows] > 0
        column = np.abs(2 * filled.sum(axis=0) - len(node.rows)).argmin() if filled.shape[1] else 0
        side = filled[:, column] if filled.shape[1] else np.zeros(len(filled), bool)
        if side.all() or not side.any():
            side = np.arange(len(side)) < len(side) // 2
        node.parts = [Node(rows, matrix[rows].max(axis=0)) for rows in (node.rows[side], node.rows[~side])]
        waiting += node.parts
    return top


class Search:
    """Keeps the best documents of each question."""

    def __init__(self, questions: list[np.ndarray], corpus: Corpus, best: int = BEST):
        self.questions, self.corpus, self.best = questions, corpus, best
        asks = np.zeros((len(questions), len(corpus.holding)), np.int8)
        for i, terms in enumerate(questions):
            asks[i, terms] = 1
        self.tree = halve(asks, QUESTION_LEAF)
        self.asked = {id(node): np.flatnonzero(node.most) for node in self._nodes()}
        # The best so far: scores fall, equal ones by rising id; a missing one scores 0.
        self.scores = np.zeros((len(questions), best), np.int64)
        self.ids = np.full((len(questions), best), np.iinfo(np.int64).max)
        self.scored = 0  # pairs whose score was computed

    def _nodes(self) -> Iterator[Node]:
        waiting = [self.tree]
        while waiting:
            node = waiting.pop()
            waiting += node.parts
            yield node

    def add(self, ids: np.ndarray, gains: np.ndarray) -> None:
        """Rank more documents, given the gains of their terms (documents x terms)."""
        waiting = [(halve(gains, DOCUMENT_LEAF), self.tree)]
        while waiting:
            documents, questions = waiting.pop()
            # A pair that only ties with the kth score may still win by its id.
            bound = int(documents.most[self.asked[id(questions)]].sum())
            if bound == 0 or bound < int(self.scores[questions.rows, -1].min()):
                continue
            if questions.parts:
                waiting += [(documents, part) for part in questions.parts]
            elif documents.parts:
                waiting += [(part, questions) for part in documents.parts]
            else:
                for i in questions.rows.tolist():
                    if int(documents.most[self.questions[i]].sum()) >= max(int(self.scores[i, -1]), 1):
                        self._score(i, ids[documents.rows], gains[documents.rows])

    def _score(self, i: int, ids: np.ndarray, gains: np.ndarray) -> None:
        scores = gains[:, self.questions[i]].sum(axis=1)
        self.scored += len(scores)
        better = scores >= max(int(self.scores[i, -1]), 1)
        if better.any():
            scores = np.append(self.scores[i], scores[better])
            ids = np.append(self.ids[i], ids[better])
            order = np.lexsort((ids, -scores))[:self.best]
            self.scores[i], self.ids[i] = scores[order], ids[order]


def _count_terms(batches: Iterator[pa.RecordBatch], places: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length of each document with its terms among the asked ones, and how often they stand."""
    for batch in batches:
        ids, lengths, terms, times = [], [], [], []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = terms_of(text.as_py())
            if words:
                found = Counter(filter(places.__contains__, words))
                ids.append(id_)
                lengths.append(len(words))
                terms.append([places[w] for w in found])
                times.append(list(found.values()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
             pa.array(times, pa.list_(pa.int32()))], names=["id", "length", "terms", "times"])


def _search(batches: Iterator[pa.RecordBatch], numbers: np.ndarray, questions: list[np.ndarray], corpus: Corpus,
            best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each question."""
    search = Search(questions, corpus, best)
    together = max(CELLS // max(len(corpus.holding), 1), DOCUMENT_LEAF)
    for batch in batches:
        for start in range(0, batch.num_rows, together):
            some = batch.slice(start, together)
            gains = np.zeros((some.num_rows, len(corpus.holding)), np.int64)
            for i, (length, terms, times) in enumerate(zip(*some.columns[1:])):
                at = terms.values.to_numpy()
                gains[i, at] = corpus.gains(length.as_py(), at, times.values.to_numpy().astype(np.int64))
            search.add(some.column(0).to_numpy(), gains)
    question, place = np.nonzero(search.scores)
    yield pa.RecordBatch.from_arrays([pa.array(numbers[question]), pa.array(search.ids[question, place]),
                                      pa.array(search.scores[question, place])], names=["number", "doc_id", "score"])


def _rank_block(docs: DataFrame, asked: list[tuple[int, str | None]], best: int) -> DataFrame:
    """The best documents for a block of questions: number, rank, doc_id and score."""
    words = [dict.fromkeys(terms_of(text)) for _, text in asked]
    places = {w: i for i, w in enumerate(dict.fromkeys(w for some in words for w in some))}
    counted = docs.mapInArrow(functools.partial(_count_terms, places=places),
                              "id long, length long, terms array<int>, times array<int>").checkpoint()
    documents, terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(places), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    questions = [np.array([places[w] for w in some], np.int64) for some in words]
    found = counted.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(
        functools.partial(_search, numbers=np.array([number for number, _ in asked]), questions=questions,
                          corpus=Corpus(documents, terms, holding), best=best),
        "number long, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("number", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, questions: DataFrame, best: int = BEST, id_col: str = "doc_id",
                   text_col: str = "text", question_id_col: str = "item_id",
                   question_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for each question.

    Returns ``question_id_col``, rank (from 1), doc_id and score.  Only scores
    above 0 count, so a question without terms, or whose terms no document
    holds, has no row; equal scores go by doc_id.  Null texts hold no terms;
    documents with a null id count as part of the corpus but are not ranked.
    Repeated documents each have a rank, repeated questions are answered each.
    Other columns are ignored; empty tables give an empty result.

    Questions are taken in blocks of bounded size, each of which reads all
    documents once.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = questions.select(F.monotonically_increasing_id().alias("number"), F.col(question_id_col).alias("id"),
                             F.col(question_text_col).alias("text")).checkpoint()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUESTION_BYTES)
    answers = asked.sparkSession.createDataFrame([], "number long, rank int, doc_id long, score long")
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "text").collect()
        if some:
            answers = answers.unionByName(_rank_block(docs, [tuple(r) for r in some], best))
    return (answers.join(asked.select("number", F.col("id").alias(question_id_col)), "number")
            .select(question_id_col, "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
