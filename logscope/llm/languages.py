"""Languages of documents, as mixtures.

Letter trigrams are counted per language over all labelled texts.  For each
document, expectation-maximisation estimates in what proportions the
languages produced its trigrams.  A further language is accepted only if it
raises the likelihood by more than a penalty that grows with the log of the
text's length, so stray words of another language do not make a mixture.

The proportions only compare the languages with each other.  Whether a text is
in any of them is told by how likely its trigrams are, measured against the
labelled texts of the languages found.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.rolling import code_points, rolling_hashes
from logscope.sources.tables import read_table

BUCKETS = 1 << 15  # trigram hashes are folded to so many
STEPS = 15  # of expectation-maximisation
UNDETERMINED = "und"
MISFIT = 1.0  # log-likelihood a trigram that a text may lack against labelled ones
SHORT_MISFIT = 10.0  # and what it may lack besides, over the root of its trigrams
GAP = 32  # stands for whatever is between two words


@functools.cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a gap if it is none."""
    found = np.full(0x110000, GAP, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            found[i] = ord(c.lower()[0])
    return found


def trigrams(text: str | None) -> np.ndarray:
    """The folded trigram hashes of a text's letters; none if it has no letter."""
    codes = _letters()[code_points(f" {text or ''} ")]
    gaps = codes == GAP
    codes = codes[np.append(True, ~(gaps[1:] & gaps[:-1]))]  # one gap between words
    if len(codes) < 3:
        return np.empty(0, np.int64)
    return (rolling_hashes(codes, 3) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Trigram probabilities (buckets x languages) and the mean log-likelihood of labelled trigrams."""

    names: list[str]
    likelihood: np.ndarray
    typical: np.ndarray

    def fit(self, grams: np.ndarray, counts: np.ndarray, chosen: list[int]) -> tuple[np.ndarray, float]:
        """Proportions of the ``chosen`` languages and the log-likelihood they reach."""
        p = self.likelihood[grams][:, chosen]
        share = np.full(len(chosen), 1 / len(chosen))
        if len(chosen) > 1:
            weight = counts / counts.sum()
            for _ in range(STEPS):
                before, share = share, share * ((weight / (p @ share)) @ p)
                if abs(share - before).max() < 1e-3:
                    break
        return share, float(counts @ np.log(p @ share))

    def mixture(self, text: str | None) -> tuple[list[tuple[str, float]], float, bool]:
        """Languages of a text with their proportions, largest first, the score of the first, and if they fit."""
        all_grams = trigrams(text)
        if not len(all_grams) or not self.names:
            return [], 0.0, False
        grams, counts = np.unique(all_grams, return_counts=True)
        everyone = list(range(len(self.names)))
        share, best = self.fit(grams, counts, everyone)
        alone = counts @ np.log(self.likelihood[grams])
        first = int(np.argmax(alone))
        penalty = 0.5 * np.log(len(all_grams)) + 2.0
        chosen, shares, reached = [first], np.ones(1), float(alone[first])
        # No set can beat the likelihood of all languages together.
        order = [k for k in np.argsort(-share) if k != first]
        while order and best - reached > penalty:
            more = [*chosen, int(order.pop(0))]
            more_shares, more_reached = self.fit(grams, counts, more)
            if more_reached - reached <= penalty:
                break
            chosen, shares, reached = more, more_shares, more_reached
        ranked = sorted(zip(shares.tolist(), chosen), key=lambda x: (-x[0], self.names[x[1]]))
        certain = 1.0 if len(chosen) > 1 else 1 / float(np.exp(np.minimum(alone - alone[first], 0)).sum())
        expected = shares @ (self.typical[chosen] + np.log(np.maximum(shares, 1e-9)))
        misfit = expected - reached / len(all_grams)
        known = bool(misfit <= MISFIT + SHORT_MISFIT / np.sqrt(len(all_grams)))
        return [(self.names[k], s) for s, k in ranked], min(1.0, ranked[0][0] * certain), known


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if name not in counts:
                counts[name] = np.zeros(BUCKETS, np.int64)
            counts[name] += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
    for name, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(n[seen])],
            names=["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Trigram probabilities per language from every labelled text.

    Rows without a label are left out.  The counts are added up by the
    cluster; what comes back is at most ``BUCKETS`` numbers a language,
    however many texts there are.
    """
    rows = (labelled.where(F.col(lang_col).isNotNull())
            .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .mapInArrow(_count_trigrams, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs = rows.column("lang").to_pylist()
    names = sorted(set(langs))
    counts = np.full((BUCKETS, len(names)), 0.5)
    place = {name: k for k, name in enumerate(names)}
    np.add.at(counts, (rows.column("bucket").to_numpy(), [place[x] for x in langs]), rows.column("n").to_numpy())
    total = counts.sum(axis=0)
    # Each trigram is judged by the others, or few texts would seem to fit better than any new one.
    seen = counts - 0.5
    typical = (seen * np.log(np.maximum(seen - 0.5, 0.5) / total)).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
    return LanguageModel(names, counts / total, typical)


def language_mixture(model: LanguageModel, text: Column | str) -> Column:
    """Struct of lang_pred, score, languages (name and proportion) and known of a text column.

    known tells if the text is in the languages found, and not in one that the model lacks.
    """
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.mixture(t.as_py()) for t in texts]
        mixtures = [[{"lang": name, "share": share} for name, share in mix] for mix, _, _ in found]
        return pa.StructArray.from_arrays(
            [pa.array([mix[0][0] if mix else UNDETERMINED for mix, _, _ in found], pa.string()),
             pa.array([score for _, score, _ in found], pa.float64()),
             pa.array(mixtures, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
             pa.array([known for _, _, known in found], pa.bool_())],
            names=["lang_pred", "score", "languages", "known"])

    return F.arrow_udf(predict, "lang_pred string, score double, "
                                "languages array<struct<lang: string, share: double>>, known boolean")(text)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The languages of every text: ``id_col``, lang_pred, score and languages.

    lang_pred has the largest proportion (ties: first by name) and score says
    how sure that is; a null text or one without letters is ``und`` with
    score 0.  Rows map one to one; other columns are ignored.
    """
    return (docs.select(F.col(id_col), language_mixture(model, F.col(text_col)).alias("found"))
            .select(id_col, "found.lang_pred", "found.score", "found.languages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    Documents whose id has a CRC-32 divisible by five are held out: their
    labels are not used, so comparing lang_pred with them measures accuracy.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
