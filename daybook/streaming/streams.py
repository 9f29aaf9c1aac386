"""Structured Streaming jobs: file-stream ingestion and the keep-latest transaction table.

Both run with ``trigger(availableNow=True)``: they drain what is available in bounded
micro-batches and stop, and a restart from the checkpoint resumes after the last
committed batch. Each batch is written with ``foreachBatch`` by the same batch code the
daily jobs use, so a replayed batch after a failure is harmless: ingestion skips files
the ledger already holds, and the upsert keeps the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.operators import snapshots as S
from daybook.plans.ingest import Warehouse, ingest
from daybook.session import small_tasks
from daybook.sources import store

MAX_FILES_PER_BATCH = 50
LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def landing_file_stream(spark: SparkSession, landing_dir: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream of files, oldest first, at most ``max_files`` per batch."""
    return (spark.readStream.format("binaryFile").option("maxFilesPerTrigger", max_files)
            .load(landing_dir)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def listing_stream(spark: SparkSession, listing_dir: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """A folder of file-listing tables (one Parquet file per delivered file) as a stream."""
    return (spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", max_files)
            .parquet(listing_dir))


def stream_ingest(files: DataFrame, holiday_rows: DataFrame, ledger_history: DataFrame | None,
                  warehouse: Warehouse, run_id: str, checkpoint_dir: str) -> None:
    """Run the bronze load over a stream of landing files until it is drained."""
    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest(batch, holiday_rows, ledger_history, warehouse, run_id)

    query = (files.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def bronze_stream(spark: SparkSession, bronze_dir: str, schema: StructType, max_files: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(bronze_dir)


def transactions_dedup_stream(rows: DataFrame, table_path: str, checkpoint_dir: str,
                              today: str = S.TODAY) -> None:
    """Keep the typed, deduplicated transaction table current as bronze rows stream in."""
    typed = rows.select(*[e.alias(n) for n, e in S.transactions_columns(today)], S.INGESTED, S.DAY,
                        "__source_file")

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        with small_tasks(batch.sparkSession):     # a batch is merged with all stored rows of the dates it touches
            store.upsert_latest(batch, table_path, S.TRANSACTION_KEY, "process_date")

    query = (typed.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_transactions_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored keep-latest table with the snapshot's columns."""
    columns = [n for n, _ in S.transactions_columns()] + [S.INGESTED, S.DAY]
    return store.read_table(spark, table_path).select(*columns)
