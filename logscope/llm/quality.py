"""Document quality from weak labels.

Several simple rules vote on each document or abstain.  Nobody labels
anything: expectation-maximisation estimates from the agreement of the votes
how reliable each rule is, which gives every pattern of votes a probability of
being a good document.  These probabilities train a linear scorer on hashed
traits of the text's form, which then judges every document, also those on
which the rules disagree or abstain.
"""

from __future__ import annotations

import functools
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.rolling import code_points, rolling_hashes
from logscope.sources.tables import read_table

GOOD, BAD, ABSTAIN = "+", "-", "."
FEATURES = 1 << 13  # hashed traits
TRAINING_DOCUMENTS = 20_000  # about so many, drawn at random, train the scorer
MISLED = 20  # a rule finds fault with bad documents so many times as often as with good ones, at least
ROUNDS = 50  # of expectation-maximisation
EPOCHS = 150  # of gradient descent
KEEP = 0.2  # least score of a document to keep

# Classes of characters; other ones stand for themselves.
LOWER, UPPER, DIGIT, SPACE = 1, 2, 3, 4
SYMBOLS = "#$%&*+<=>@\\^_`{|}~"
# Where scripts without spaces between words begin and end: Thai to Burmese, Khmer, Japanese and Chinese.
UNSPACED = np.array([0xE00, 0x10A0, 0x1780, 0x1800, 0x3040, 0x3130, 0x3400, 0xA000, 0x20000, 0x32000])
NO_LENGTH = 15.0  # a length of words that speaks neither for nor against a text


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    found = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            found[i] = UPPER if c.isupper() else LOWER
        elif c.isdigit():
            found[i] = DIGIT
        elif c.isspace():
            found[i] = SPACE
    return found


def _vote(value: float, good: tuple[float, float], bad: tuple[float, float]) -> str:
    """Good or bad if the value lies in that range, bounds included."""
    return GOOD if good[0] <= value <= good[1] else BAD if bad[0] <= value <= bad[1] else ABSTAIN


def measures(text: str) -> dict[str, float]:
    """What the rules look at, each as a share of the text's words or characters."""
    words = text.split()
    n = max(len(words), 1)
    codes = code_points(text)
    kinds = np.bincount(np.minimum(_classes()[codes], 5), minlength=6)
    letters = max(int(kinds[LOWER] + kinds[UPPER]), 1)
    counts = Counter(words)
    length = len(text) / n
    if codes.max(initial=0) >= UNSPACED[0] and (np.searchsorted(UNSPACED, codes, "right") % 2).sum() > letters / 2:
        length = NO_LENGTH
    return {
        "symbols": sum(map(text.count, SYMBOLS)) / max(len(text), 1),
        "capitals": int(kinds[UPPER]) / letters,
        "echoes": sum(map(str.__eq__, words, words[1:])) / n,
        "commonest": max(counts.values(), default=0) / n if n >= 20 else 0.0,
        "shouts": text.count("!!") / n,
        "length": length,
        "letters": letters / max(len(text), 1),
    }


RULES = {  # measure: the range that speaks for a good document, and that for a bad one
    "symbols": ((0, 0.01), (0.04, 1)),
    "capitals": ((0, 0.15), (0.3, 1)),
    "echoes": ((0, 0.03), (0.1, 1)),
    "commonest": ((0, 0.12), (0.2, 1)),
    "shouts": ((0, 0.005), (0.05, 9)),
    "length": ((3.5, 12), (25, 1e12)),
    "letters": ((0.7, 1), (0, 0.45)),
}


def votes(text: str) -> str:
    """One sign for each rule, in their order; a text without words gets only bad ones."""
    if not text.strip():
        return BAD * len(RULES)
    found = measures(text)
    return "".join(_vote(found[name], *ranges) for name, ranges in RULES.items())


def traits(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed traits of a text's form and their weights (of length one together).

    Traits are runs of three neighbouring character classes, repeats left out,
    and the coarse size of each measure.
    """
    classes = _classes()[code_points(f" {text} ")]
    classes = classes[np.append(True, classes[1:] != classes[:-1])]
    shapes = rolling_hashes(classes, min(3, len(classes))) % np.uint64(FEATURES)
    found, times = np.unique(shapes, return_counts=True)
    weights = np.sqrt(times / max(times.sum(), 1))
    sizes = np.array([(i, int(np.log2(v + 1e-3) * 2) + 64) for i, v in enumerate(measures(text).values())])
    coarse = rolling_hashes(sizes.ravel(), 2)[::2] % np.uint64(FEATURES)
    where = np.concatenate([found, coarse]).astype(np.int32)
    weights = np.concatenate([weights, np.full(len(coarse), 0.3)])
    return where, weights / np.sqrt(weights @ weights)


def estimate_labels(patterns: dict[str, int]) -> dict[str, float]:
    """The probability of a good document for each pattern of votes, given how often each occurs."""
    if not patterns:
        return {}
    names = sorted(patterns)
    n = np.array([patterns[p] for p in names], float)
    cast = np.array([[[v == s for s in (GOOD, BAD, ABSTAIN)] for v in p] for p in names], float)
    lead = cast[:, :, 0].sum(axis=1) - 3 * cast[:, :, 1].sum(axis=1)
    good = 1 / (1 + np.exp(-lead))  # to begin with, most votes are right, and a bad one weighs three
    for _ in range(ROUNDS):
        logs = []
        for share in (good, 1 - good):
            rates = np.einsum("p,prs->rs", n * share, cast) + 0.1
            rates /= rates.sum(axis=1, keepdims=True)
            if logs:  # of bad documents; a rule that speaks against few of them still speaks against them
                rates[:, 1] = np.maximum(rates[:, 1], np.minimum(MISLED * accepted[:, 1], 0.5))
            accepted = rates
            logs.append(np.einsum("prs,rs->p", cast, np.log(rates)) + np.log((n @ share + 1) / (n.sum() + 2)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(names, good.tolist()))


@dataclass
class Scorer:
    """A logistic scorer over hashed traits."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability that a text is good; 0 for one without words."""
        if not (text or "").strip():
            return 0.0
        where, weights = traits(text)
        return float(1 / (1 + np.exp(-(self.weights[where] @ weights + self.bias))))


def fit_scorer(examples: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> Scorer:
    """Logistic regression on soft labels; both classes weigh the same."""
    weights, bias = np.zeros(FEATURES), 0.0
    if not examples:
        return Scorer(weights, bias)
    row = np.repeat(np.arange(len(examples)), [len(w) for w, _ in examples])
    where = np.concatenate([w for w, _ in examples])
    value = np.concatenate([v for _, v in examples])
    share = min(max(good.mean(), 1e-3), 1 - 1e-3)
    balance = (good / share + (1 - good) / (1 - share)) / (2 * len(good))
    squares, bias_squares = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(EPOCHS):
        guess = 1 / (1 + np.exp(-(np.bincount(row, value * weights[where], len(good)) + bias)))
        error = (guess - good) * balance
        slope = np.bincount(where, value * error[row], FEATURES) + 1e-5 * weights
        squares += slope ** 2
        bias_squares += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= 0.5 * error.sum() / np.sqrt(bias_squares)
    return Scorer(weights, bias)


def _votes(texts: pa.Array) -> pa.Array:
    return pa.array([votes(t.as_py() or "") for t in texts], pa.string())


def _traits(texts: pa.Array) -> pa.Array:
    found = [traits(t.as_py() or "") for t in texts]
    return pa.StructArray.from_arrays(
        [pa.array([w for w, _ in found], pa.list_(pa.int32())),
         pa.array([v for _, v in found], pa.list_(pa.float64()))], names=["at", "weight"])


def learn_quality(docs: DataFrame, text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> Scorer:
    """A scorer learned from the rules' votes on all texts.

    The votes of all documents are counted by pattern, of which there are at
    most 3 to the number of rules.  About ``documents`` of them, drawn by the
    hash of their text, train the scorer; those are all that leaves the tasks.
    """
    text = F.col(text_col)
    pattern = F.arrow_udf(_votes, "string")(text)
    patterns = {r["votes"]: r["count"] for r in docs.select(pattern.alias("votes")).groupBy("votes").count().collect()}
    labels = estimate_labels(patterns)
    share = min(1.0, documents / max(sum(patterns.values()), 1))
    drawn = (docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < share * (1 << 30)).select(text.alias("text"))
             .dropDuplicates(["text"])
             .select(F.arrow_udf(_votes, "string")("text").alias("votes"),
                     F.arrow_udf(_traits, "at array<int>, weight array<double>")("text").alias("traits"))
             .select("votes", "traits.*").toArrow())
    examples = [(np.asarray(a.values), np.asarray(w.values)) for a, w in zip(drawn.column("at"), drawn.column("weight"))]
    return fit_scorer(examples, np.array([labels.get(v, 0.5) for v in drawn.column("votes").to_pylist()]))


def quality_score(scorer: Scorer, text: Column | str) -> Column:
    """The scorer's probability that a text is good."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.score(t.as_py()) for t in texts], pa.float64())

    return F.arrow_udf(score, "double")(text)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every document: ``id_col``, score (0 to 1) and kept.

    A null text and one without words have score 0 and are not kept.  Rows map
    one to one; equal texts get equal scores; other columns are ignored; an
    empty table gives an empty result.
    """
    return (docs.select(F.col(id_col), quality_score(learn_quality(docs, text_col), F.col(text_col)).alias("score"))
            .withColumn("kept", F.col("score") >= KEEP))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document and whether to keep it."""
    return judge_quality(read_table(spark, data_dir, "documents"))
