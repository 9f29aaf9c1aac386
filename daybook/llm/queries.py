"""The corpus jobs over a folder that holds each table as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (byte_bpe, embedding_dedup, filter_audit, jaccard, language_model, line_dedup, mixing, packing,
                         quality, source_divergence, toxicity)
from daybook.llm.tables import attach, written
from daybook.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and the line-based quality verdict of every document."""
    docs = read_table(spark, folder, "documents")
    model = quality.learn_lines(docs, read_table(spark, folder, "labels"))
    return quality.judge(docs.select("doc_id", "text"), model).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with a checksum of them."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights 5, 2, 1 takes.

    Fragments of under 300 characters are half as likely as other documents.
    """
    docs = read_table(spark, folder, "documents")
    whole = F.when(F.length("text") < 300, 0.5).otherwise(1.0)
    return mixing.mix(docs, preference=whole).drop("source", "copies")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: each one's component, number of links and whether it stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return jaccard.similar(docs).drop("text")


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability by a model that a seventh of the documents never enter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = language_model.learn(docs.where(~held_out))
    return language_model.score(docs.withColumn("held_out", held_out), model).drop("text").withColumn(
        "train_tokens", F.lit(model.tokens).cast("long"))


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, earlier ones."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near duplicates: their number, their component and which one stays."""
    found = embedding_dedup.near_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned without the labels of a held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    model = toxicity.learn(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level tokens, as their number and digest, and the digest of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    split = F.size("starts") - F.size(F.array_distinct("starts"))
    slim = tokens.select("doc_id", F.size("starts").cast("long").alias("n_tokens"), "ids", split.alias("n_inside"))
    return byte_bpe.decode(slim, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_inside")


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary is from the other sources of its language, and the terms it overuses."""
    return source_divergence.divergence(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order, and the labelled documents lost by it."""
    rows, failing = filter_audit.text_failures(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = attach(rows, labels, ["doc_id"]).select("row", F.coalesce("source", F.lit("")).alias("part"), "good", "toxic")
    return filter_audit.interactions(written(rows, "filter-parts"), failing, ("good", "toxic"))
