"""From raw documents to training sequences, stage by stage.

Every stage takes the documents its predecessor kept.  They are written as
Parquet in the shared folder between stages, so a lost executor never sends
the job back further than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.bpe import read_tokenizer
from logscope.llm.languages import language_mixture, learn_languages
from logscope.llm.near_copies import without_near_copies
from logscope.llm.packing import pack_documents
from logscope.llm.quality import KEEP, learn_quality, quality_score
from logscope.session import fresh_dir
from logscope.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.3  # least certain share of a document's main language


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer, learned from these documents, does not reject."""
    return docs.where(quality_score(learn_quality(docs), F.col("text")) >= KEEP)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a main language among those the corpus is labelled with.

    If nothing is labelled, no language is unknown: whatever has a letter stays.
    """
    model = learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_mixture(model, F.col("text"))
    return docs.where(found["known"] & (found["score"] >= MIN_LANGUAGE_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return pack_documents(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
