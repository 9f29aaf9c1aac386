"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and works on all documents that the stage before it
kept. ``run`` writes each stage's result to the shared folder and starts the next from there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import jaccard, line_dedup, mixing, packing, quality
from daybook.llm.tables import attach, written
from daybook.tables import read_table


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Have Spark pass rows to Python by size, since 10,000 texts at once can fill an executor's memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
    return docs


def apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``; names of its own can't clash with those that ``work`` adds."""
    plain = [c if c in ("doc_id", "text", "source") else f"given_{i}" for i, c in enumerate(docs.columns)]
    return work(in_small_batches(docs).toDF(*plain)).select(plain).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are mostly content."""
    model = quality.learn_lines(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return apart(docs, lambda given: quality.judge(given, model).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines of earlier ones; those left without any word go."""
    left = apart(docs, lambda given: line_dedup.dedup_lines(given).where(F.col("text").rlike(mixing.WORD)))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return apart(docs, lambda given: jaccard.similar(given).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    drawn = mixing.mix(docs).where("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return apart(docs, lambda given: attach(given, drawn, ["doc_id", "source"], "inner").withColumn("copy", each))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents and their places in training sequences."""
    return packing.pack(in_small_batches(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
