"""Turns raw documents into packed training sequences, one stage at a time.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps,
with all their columns; the last returns the packed sequences. Between stages
the documents are written to shared storage, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import decontamination, near_duplicates, packing, quality, repeated_words
from riverbed.llm.batches import settled

#: Documents scoring lower are rejected; clean but very short texts score from about 0.25.
LEAST_QUALITY = 0.2


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that a classifier learnt from the labels finds to be junk."""
    labelled = spark.read.parquet(f"{root}/documents.parquet")
    model = quality.learn_quality(labelled, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.keep_good(docs, model, LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs, words_each=5, threshold="0.8")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes passages of 50 or more words out of all documents but the first that has them.

    Other documents stay as they are; one without any word left is dropped.
    """
    found = repeated_words.remove_repeated_words(docs, window=50).where("_n_removed = 0 or _n_removed < _n_words")
    text = F.when(F.col("_n_removed") > 0, F.col("_kept")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that repeat ten consecutive words of a benchmark item."""
    return decontamination.without_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, root)
        if name != STAGES[-1][0]:
            docs = settled(docs)
    return docs
