"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes all documents that the one before it kept.  The first four
return documents with their own columns; the last returns where each
document's tokens go in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradewatch.llm import exact_dedup, mixing, outliers, packing, simhash
from tradewatch.llm.queries import SOURCE_WEIGHTS
from tradewatch.llm.rows import keep_rows
from tradewatch.operators.joins import materialize


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, mostly repeated, or outliers among their peers."""
    judged = outliers.judge_quality(docs).filter("kept")
    return keep_rows(docs, judged, copies=True)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return keep_rows(docs, exact_dedup.find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return keep_rows(docs, simhash.near_duplicates(docs, shingle_words=3, max_bits=2).filter("kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target shares."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 2,048."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", reject_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
