"""Corpus operators applied to whole tables, with production settings.

Each function takes a session and the folder holding the tables, and returns
one row per document or page (per piece for packing) with the decision taken.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm import (exact_dedup, host_reputation, language_model, manifest, mixing, outliers, packing, pieces,
                            secret_scan, sharding, simhash, spelling, toxicity)
from tradewatch.llm.rows import id_bucket, text_bytes, word_count
from tradewatch.operators.joins import materialize

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))
TOXIC_FROM = 0.3
BASE_SECRETS = ("assign", "access", "hex")
UPPER, LOWER = (bytes(range(a, a + 26)).decode() for a in b"Aa")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def reject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return outliers.judge_quality(read_corpus_table(spark, data_dir, "documents")).drop("row_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle_words=3, max_bits=2).drop("row_hash", "kept")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents over 40 shards whose counts differ by at most one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text = text_bytes()
    sized = docs.select("doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(materialize(sized), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.find_exact_duplicates(docs).drop("row_hash")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mixing.mix_sources(sized, SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_corpus_table(spark, data_dir, "documents"), packing.default_tokenizer())


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return host_reputation.judge_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones; a quarter of the ids is held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    held_out = id_bucket("doc_id", 4) == 2
    labelled = docs.filter(~held_out).select("doc_id", text_bytes().alias("text")).join(labels, "doc_id")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds and where all spans are."""
    found = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_SECRETS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 10) == 0
    model = language_model.train(docs.filter(~held_out).select(text_bytes().alias("text")))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest, checked after a fifth of the texts lost their capitals."""
    docs = read_corpus_table(spark, data_dir, "documents")
    found = F.when(id_bucket("doc_id", 5) == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    return manifest.verify_documents(docs, found)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of six letters or more with their more frequent spelling; one in 199 is misspelt on purpose."""
    docs = read_corpus_table(spark, data_dir, "documents")
    words = spelling.count_words(docs, min_length=6, min_count=5, misspell=spelling.drop_characters(199))
    return spelling.group_variants(words)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text they decode to."""
    model = pieces.default_model()
    encoded = pieces.encode_pieces(read_corpus_table(spark, data_dir, "documents"), model)
    listed = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return pieces.decode_pieces(listed, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
