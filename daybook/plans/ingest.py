"""Loading landing files into bronze, once each, with a ledger and lineage.

A run: discover files -> keep the pending ones (identity not in the ledger) -> scan and
check them -> append accepted records to ``bronze/<feed>`` partitioned by as-of date ->
append lineage rows -> append ledger rows. Rejected files get no ledger row and stay
pending for the next run.

Commit protocol: every row a run writes carries the run's load time in
``__ingested_at``, and the ledger row of its file records the same instant in
``loaded_at_utc``. Readers keep only bronze rows whose (file, load time) the ledger
names, so a run stopped between the data and the ledger write leaves nothing visible,
and its rerun loads the files again under a new load time.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.landing import LandingScan, pending, scan_landing
from daybook.session import materialize, new_work_dir
from daybook.sources import store
from daybook.sources.feeds import FEEDS
from daybook.sources.landing import file_name
from daybook.tables import read_table

LEDGER_COLUMNS = ["source_name", "raw_file_metadata_signature", "spec_hash", "raw_file_path", "data_as_of_date",
                  "rows_loaded", "run_id", "loaded_at_utc"]
LINEAGE_COLUMNS = ["source_name", "raw_file_metadata_signature", "spec_hash", "target_table_fqn", "run_id",
                   "loaded_at_utc"]
PARALLEL_FEEDS = 4


@dataclass
class Warehouse:
    """Folder layout of the loaded tables."""
    root: str

    def bronze(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger/loaded_files"

    @property
    def runs(self) -> str:
        return f"{self.root}/ledger/runs"

    @property
    def lineage(self) -> str:
        return f"{self.root}/ledger/loaded_file_targets"


@dataclass
class IngestResult:
    ledger_rows: DataFrame
    lineage_rows: DataFrame
    rejected: DataFrame
    loaded_at: dt.datetime
    discovered: DataFrame
    plan: DataFrame


def full_ledger(spark: SparkSession, history: DataFrame | None, warehouse: Warehouse) -> DataFrame:
    """Earlier ledger rows (given history) plus the rows this warehouse has committed."""
    parts = []
    if history is not None:
        parts.append(history.select(*LEDGER_COLUMNS))
    if store.path_exists(spark, warehouse.ledger):
        parts.append(store.read_table(spark, warehouse.ledger).select(*LEDGER_COLUMNS))
    if not parts:
        return spark.createDataFrame([], "source_name string, raw_file_metadata_signature string, spec_hash string, "
                                         "raw_file_path string, data_as_of_date date, rows_loaded bigint, "
                                         "run_id string, loaded_at_utc timestamp_ntz")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plan_load(scan_result: LandingScan, ledger: DataFrame, spec_hashes: DataFrame | None = None) -> DataFrame:
    """Pending (file, feed) pairs with their contract outcome and record count."""
    pend = pending(scan_result.discovered, ledger, spec_hashes)
    rejected = scan_result.rejected.select("path", "source_name", "reason")
    checked = pend.join(rejected, ["path", "source_name"], "left")
    counts = (scan_result.records().groupBy("path", "source_name").agg(F.count(F.lit(1)).alias("records")))
    return (checked.join(counts, ["path", "source_name"], "left")
            .withColumn("records", F.coalesce(F.col("records"), F.lit(0)).cast("bigint")))


def ingest(landing: DataFrame, holiday_rows: DataFrame, ledger_history: DataFrame | None, warehouse: Warehouse,
           run_id: str, spec_hashes: DataFrame | None = None, loaded_at: dt.datetime | None = None,
           stop_before_ledger: bool = False) -> IngestResult:
    """Load every pending, accepted landing file once; returns the new ledger rows."""
    spark = landing.sparkSession
    loaded_at = loaded_at or _now()
    ledger = full_ledger(spark, ledger_history, warehouse)
    scanned = scan_landing(landing, holiday_rows)
    plan = plan_load(scanned, ledger, spec_hashes)
    plan = store_plan(plan)
    accepted = plan.filter(F.col("reason").isNull())
    load_ts = F.lit(loaded_at).cast("timestamp_ntz")

    feeds = [r["source_name"] for r in accepted.select("source_name").distinct().orderBy("source_name").collect()]

    def load_feed(feed: str) -> None:
        paths = accepted.filter(F.col("source_name") == feed).select("path", "data_as_of_date")
        columns = _feed_columns(scanned, paths, feed)
        held = (store.read_table(spark, warehouse.bronze(feed)).columns
                if store.path_exists(spark, warehouse.bronze(feed)) else [])
        columns = stored_names(columns, held)
        wide = (scanned.feed_table(feed, columns).drop("data_as_of_date", "delivered_at")
                .join(paths, "path"))
        rows = wide.select(*[F.col("`" + c.replace("`", "``") + "`") for c in columns.values()],
                           file_name(F.col("path")).alias("__source_file"),
                           load_ts.cast("timestamp").alias("__ingested_at"),
                           F.col("data_as_of_date").alias("__data_as_of_date"))
        store.append(rows, warehouse.bronze(feed), ["__data_as_of_date"], evolve=True)

    # Each feed's append is an independent Spark job; submitting them together lets the
    # scheduler run them side by side. All appends finish before any ledger row is written.
    with ThreadPoolExecutor(max_workers=max(1, min(len(feeds), PARALLEL_FEEDS))) as pool:
        for done in [pool.submit(load_feed, feed) for feed in feeds]:
            done.result()

    ledger_rows = accepted.select(
        "source_name", "raw_file_metadata_signature", "spec_hash", F.col("path").alias("raw_file_path"),
        "data_as_of_date", F.col("records").alias("rows_loaded"), F.lit(run_id).alias("run_id"),
        load_ts.alias("loaded_at_utc"))
    lineage_rows = accepted.select(
        "source_name", "raw_file_metadata_signature", "spec_hash",
        F.concat(F.lit("bronze."), F.col("source_name")).alias("target_table_fqn"), F.lit(run_id).alias("run_id"),
        load_ts.alias("loaded_at_utc"))
    # The ledger comes last: a run stopped before it is loaded again with its lineage.
    store.append(lineage_rows, warehouse.lineage)
    if not stop_before_ledger:
        store.append(ledger_rows, warehouse.ledger)
    rejected = plan.filter(F.col("reason").isNotNull()).select("path", "source_name", "reason")
    return IngestResult(ledger_rows, lineage_rows, rejected, loaded_at, scanned.discovered, plan)


RUN_COUNTS = ("discovered", "processed", "committed")
RUNS = ("run_id string, status string, started_at timestamp_ntz, ended_at timestamp_ntz, error string, "
        "found_sources array<string>, " + ", ".join(f"number_of_files_{c} bigint" for c in RUN_COUNTS))


def ingest_logged(landing: DataFrame, holiday_rows: DataFrame, ledger_history: DataFrame | None, warehouse: Warehouse,
                  run_id: str) -> IngestResult:
    """``ingest`` with a stored record of the run, kept whatever becomes of it.

    The record is written as RUNNING before anything is read, and again as COMPLETED or FAILED
    at the end; ``recorded_runs`` takes the newest state.
    """
    spark, started = landing.sparkSession, _now()

    def record(status: str, error: str | None = None, facts: tuple = (None,) * 4) -> None:
        row = (run_id, status, started, None if status == "RUNNING" else _now(), error, *facts)
        store.append(spark.createDataFrame([row], RUNS), warehouse.runs)

    record("RUNNING")
    try:
        done = ingest(landing, holiday_rows, ledger_history, warehouse, run_id)
        found = done.discovered.agg(F.array_sort(F.collect_set("source_name")), F.count(F.lit(1))).first()
        counts = done.plan.agg(F.count(F.lit(1)), F.count_if(F.col("reason").isNull())).first()
    except Exception as problem:
        record("FAILED", str(problem)[:2000])
        raise
    record("COMPLETED", facts=(*found, *counts))
    return done


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def recorded_runs(spark: SparkSession, warehouse: Warehouse, earlier: DataFrame) -> DataFrame:
    """One row per run: those of the warehouse, and others known only from the ``earlier`` ledger.

    Of the latter only the committed files are known. Lists are distinct and ascending.
    """
    newest = F.struct("started_at", F.col("status") != "RUNNING", "ended_at")
    states = store.read_table(spark, warehouse.runs)
    own = states.groupBy("run_id").agg(F.max_by(F.struct(*states.columns[1:]), newest).alias("s")).select("run_id", "s.*")
    others = (earlier.distinct().join(own, "run_id", "left_anti").groupBy("run_id").agg(
        F.array_sort(F.collect_set("source_name")).alias("found_sources"),
        F.count(F.lit(1)).alias("number_of_files_committed")).withColumn("status", F.lit("COMPLETED")))
    expected = F.array(*map(F.lit, sorted(FEEDS)))
    found = F.coalesce("found_sources", F.array().cast("array<string>"))
    return own.unionByName(others, allowMissingColumns=True).select(
        "run_id", "status", expected.alias("expected_sources"), found.alias("found_sources"),
        F.array_except(expected, found).alias("missing_sources"), *(f"number_of_files_{c}" for c in RUN_COUNTS),
        "started_at", "ended_at", "error")


def store_plan(plan: DataFrame) -> DataFrame:
    """Pin the run's plan (pending files, outcomes, counts) so every write sees the same files."""
    return materialize(plan)


def _feed_columns(scanned: LandingScan, paths: DataFrame, feed: str) -> list[str]:
    """Spec columns, then unknown headers in first-seen order (only distinct names reach the driver)."""
    spec = FEEDS[feed].column_names
    seen = (scanned.mapping.filter(F.col("source_name") == feed).join(paths.select("path"), "path", "left_semi")
            .groupBy("column_name").agg(F.min(F.struct("path", "position")).alias("first"))
            .orderBy("first.path", "first.position").select("column_name").collect())
    extra = [r[0] for r in seen if r[0] not in spec]
    return spec + extra


def stored_names(columns: list[str], held: list[str]) -> dict[str, str]:
    """The bronze column of each header column, given those that the table ``held`` already.

    Spark does not tell ``Rate`` from ``rate``, so a spelling that differs only in case from an
    earlier one is stored as ``Rate (2)``, in this run and in later ones.
    """
    spellings = {c.lower(): c for c in held}
    names = {}
    for column in columns:
        name, n = column, 1
        while spellings.setdefault(name.lower(), name) != name:
            n += 1
            name = f"{column} ({n})"
        names[column] = name
    return names


def committed_lineage(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Lineage rows of the loads that the ledger records."""
    load = ["source_name", "raw_file_metadata_signature", "spec_hash", "run_id", "loaded_at_utc"]
    ledger = store.read_table(spark, warehouse.ledger).select(*load)
    return store.read_table(spark, warehouse.lineage).join(ledger, load, "left_semi")


def committed_bronze(spark: SparkSession, warehouse: Warehouse, feed: str) -> DataFrame:
    """Bronze rows whose load the ledger records; rows of unfinished runs stay invisible."""
    rows = store.read_table(spark, warehouse.bronze(feed))
    ledger = store.read_table(spark, warehouse.ledger).filter(F.col("source_name") == feed).select(
        file_name(F.col("raw_file_path")).alias("__source_file"),
        F.col("loaded_at_utc").cast("timestamp").alias("__ingested_at"))
    return rows.join(ledger.distinct(), ["__source_file", "__ingested_at"], "left_semi")


def run_summary(scan_result: LandingScan, ledger: DataFrame, spec_hashes: DataFrame | None = None) -> DataFrame:
    """Per feed (all sixteen): files found, pending, rejected, loaded; rows; missing; as-of dates."""
    spark = scan_result.discovered.sparkSession
    plan = plan_load(scan_result, ledger, spec_hashes)
    found = scan_result.discovered.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("files_found"),
        F.array_sort(F.collect_set(F.col("data_as_of_date").cast("string"))).alias("as_of_dates"))
    outcome = plan.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("files_pending"),
        F.count_if(F.col("reason").isNotNull()).alias("files_rejected"),
        F.count_if(F.col("reason").isNull()).alias("files_loaded"),
        F.sum(F.when(F.col("reason").isNull(), F.col("records")).otherwise(0)).alias("rows_loaded"))
    feeds = spark.createDataFrame([(name,) for name in FEEDS], "source_name string")
    zero = F.lit(0).cast("bigint")
    return (feeds.join(found, "source_name", "left").join(outcome, "source_name", "left")
            .select("source_name",
                    F.coalesce("files_found", zero).alias("files_found"),
                    F.coalesce("files_pending", zero).alias("files_pending"),
                    F.coalesce("files_rejected", zero).alias("files_rejected"),
                    F.coalesce("files_loaded", zero).alias("files_loaded"),
                    F.coalesce(F.col("rows_loaded").cast("bigint"), zero).alias("rows_loaded"),
                    (F.coalesce("files_found", zero) == 0).alias("is_missing"),
                    F.coalesce("as_of_dates", F.array().cast("array<string>")).alias("as_of_dates")))


DEFAULT_RUN_ID = "run_local"
RESULT_COLUMNS = LEDGER_COLUMNS[:-1]


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "landing_files"), read_table(spark, folder, "holiday_rows"),
            read_table(spark, folder, "load_ledger"))


def feed_ingest_run(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Load the folder's landing files into a fresh warehouse; the new ledger rows, read back."""
    landing, holidays, ledger = _inputs(spark, folder)
    warehouse = Warehouse(new_work_dir(spark, "warehouse"))
    ingest(landing, holidays, ledger, warehouse, run_id)
    return store.read_table(spark, warehouse.ledger).filter(F.col("run_id") == run_id).select(*RESULT_COLUMNS)


def load_lineage(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    landing, holidays, ledger = _inputs(spark, folder)
    warehouse = Warehouse(new_work_dir(spark, "warehouse"))
    ingest(landing, holidays, ledger, warehouse, run_id)
    return committed_lineage(spark, warehouse).filter(F.col("run_id") == run_id).select(
        *LINEAGE_COLUMNS[:-1])


def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    landing, holidays, ledger = _inputs(spark, folder)
    return run_summary(scan_landing(landing, holidays), ledger)


def ingest_run_log(spark: SparkSession, folder: str, run_id: str = "current") -> DataFrame:
    """The stored record of an ingestion run over the folder's landing files, beside those of earlier runs."""
    landing, holidays, ledger = _inputs(spark, folder)
    warehouse = Warehouse(new_work_dir(spark, "warehouse"))
    ingest_logged(landing, holidays, ledger, warehouse, run_id)
    return recorded_runs(spark, warehouse, ledger).drop("started_at", "ended_at", "error")
