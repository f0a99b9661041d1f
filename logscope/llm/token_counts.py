"""Token counts without encoding: most words are single tokens.

For a byte-pair vocabulary it can be proved ahead of the job which vocabulary
strings encode, standing alone, as one token: each is encoded once and kept if
a single id comes back.  A text is then split by the vocabulary's split rule;
pieces among the proven strings count one each, and only the rest is merged.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.bpe import SPLIT_PATTERN, ByteBpe, load, read_tokenizer
from logscope.sources.tables import read_table

split = regex.compile(SPLIT_PATTERN).findall
# Characters whose class (letter, number, space) is the same in every Unicode
# version the libraries use; stretches with others are encoded.
unsettled = regex.compile(r"[^\u0000-՗؀-ۿऀ-௿‐-⁞₠-₿"
                        r"　-龥가-힣]+")
# Before such a space a text may be parted: no token reaches across.
SAFE_CUT = regex.compile(r" (?=[a-zA-Z0-9])")
MAX_KNOWN = 500_000  # merged pieces whose counts a task keeps


def whole_tokens(bpe: ByteBpe) -> set[str]:
    """The vocabulary strings that the split rule keeps whole and that encode as one token."""
    proven = set()
    for token in bpe.ranks:
        try:
            text = token.decode("utf-8")
        except UnicodeDecodeError:
            continue  # part of a character: never a piece of a text
        if split(text) == [text] and len(bpe.encode(text)) == 1:
            proven.add(text)
    return proven


class TokenCounter:
    """Counts the tokens of texts from proven whole tokens and merged pieces."""

    def __init__(self, bpe: ByteBpe, whole: frozenset[str], max_known: int = MAX_KNOWN):
        self.bpe, self.max_known = bpe, max_known
        self.whole = dict.fromkeys(whole, 1)
        self.merged: dict[str, int] = {}

    def merge(self, piece: str) -> int:
        n = self.merged.get(piece)
        if n is None:
            if len(self.merged) >= self.max_known:
                self.merged.clear()
            n = self.merged[piece] = len(self.bpe.encode(piece))
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.bpe.special):
            return len(self.bpe.encode(text))
        total = done = 0
        for odd in unsettled.finditer(text):
            if odd.start() < done:
                continue
            # From the last place to part the text before the odd characters to the next one after them.
            begin = text.rfind(" ", done, odd.start())
            while begin > done and not SAFE_CUT.match(text, begin):
                begin = text.rfind(" ", done, begin)
            begin = max(begin, done)
            after = SAFE_CUT.search(text, odd.end())
            end = after.start() if after else len(text)
            total += self.count_settled(text[done:begin]) + len(self.bpe.encode(text[begin:end]))
            done = end
        return total + self.count_settled(text[done:] if done else text)

    def count_settled(self, text: str) -> int:
        """Tokens of a text without odd characters."""
        pieces = split(text)
        ones = list(map(self.whole.get, pieces))
        if None not in ones:
            return len(pieces)
        rest = Counter(p for p, one in zip(pieces, ones) if one is None)
        return len(pieces) - rest.total() + sum(n * self.merge(p) for p, n in rest.items())


def _count_batches(batches: Iterator[pa.Array], spec: str, whole: frozenset[str]) -> Iterator[pa.Array]:
    counter = TokenCounter(load(spec), whole)
    for batch in batches:
        yield pa.array([counter.count(t.as_py() or "") for t in batch], pa.int64())


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Returns ``id_col``, n_bytes, n_tokens and over_limit.  A null text counts
    as empty (0 and 0).  Every row gives one row, repeated ones too; a null id
    stays null, other columns are ignored, an empty table gives an empty result.
    """
    whole = frozenset(whole_tokens(load(tokenizer)))

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _count_batches(texts, tokenizer, whole)

    n_tokens = F.arrow_udf(count, "long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                        n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50,257-token byte-level vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"))
