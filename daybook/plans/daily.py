"""One business day end to end.

1. Load new landing files into bronze (ledger and lineage included). The later steps read
   the given tables together with what has been loaded. Loaded rows with a cell that their
   snapshot could not type are set aside in a quarantine table of their feed, with the reasons.
   Each run leaves a record of itself. KYC and restriction files are merged into stored daily
   tables, which outlast the files.
2. Rebuild the day's snapshots, replacing that day in each stored table; files that came late
   for earlier days replace those days alone. Transactions that came late are merged into their
   own process dates, and counted in the report; trades are replaced for every process date that
   the delivered files report. Then merge the day into the type 2 histories of
   accounts and clients.
3. Rebuild cancellation pairs and key statuses in full, check the foreign keys of the days that
   changed, run the audit gate, and only then
   write the reconciliation tables and the effective-transactions table. A failing
   blocking audit stops the run here; the report names it.
4. Overwrite the data-quality violations table for the latest delivered day.

Returns one row per step and table with the number of rows written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import audits as A
from daybook.operators import rules as V
from daybook.operators import snapshots as S
from daybook.plans import audits as audit_jobs
from daybook.plans import ingest as I
from daybook.plans import quality as Q
from daybook.plans import reconciliation as rec
from daybook.plans.delivered import STORED_SNAPSHOTS, store_delivered
from daybook.plans.maintenance import BACKFILL_JOBS, store_history, store_reported_trades, store_snapshot
from daybook.session import materialize, new_work_dir
from daybook.sources import store
from daybook.sources.feeds import FEEDS
from daybook.tables import BRONZE_TABLES, Tables, feed_of

PARALLEL_STEPS = 4


def loaded_rows(spark: SparkSession, warehouse: I.Warehouse, table: str, today: str) -> DataFrame:
    """The committed rows of a bronze table, with the reasons in ``errors`` why they could not be typed.

    Columns that no loaded file has had so far are NULL.
    """
    rows = I.committed_bronze(spark, warehouse, feed_of(table))
    known = {c.lower() for c in rows.columns}
    for column in FEEDS[feed_of(table)].column_names:
        if column.lower() not in known:
            rows = rows.withColumn(column, F.lit(None).cast("string"))
    return rows.withColumn("errors", S.unread_cells(table, today))


def with_loaded(spark: SparkSession, folder: str | Tables, warehouse: I.Warehouse, today: str = S.TODAY) -> Tables:
    """The given tables with the committed rows of ``warehouse`` added to their bronze tables.

    Rows with a cell that does not cast stay out, since strict typing would stop at them.
    """
    added = dict(folder.added) if isinstance(folder, Tables) else {}
    for table in BRONZE_TABLES:
        feed = feed_of(table)
        if store.path_exists(spark, warehouse.bronze(feed)):
            added[table] = loaded_rows(spark, warehouse, table, today).filter("size(errors) = 0").drop("errors")
    return Tables(folder.folder if isinstance(folder, Tables) else folder, added)


def late_days(spark: SparkSession, warehouse: I.Warehouse, loaded_at: dt.datetime, day: str) -> dict[str, list[str]]:
    """By snapshot: the days before ``day`` for which the load at ``loaded_at`` brought late or corrected files."""
    if not store.path_exists(spark, warehouse.ledger):
        return {}
    loaded = store.read_table(spark, warehouse.ledger).filter(
        (F.col("loaded_at_utc") == F.lit(loaded_at).cast("timestamp_ntz")) & (F.col("data_as_of_date") < F.lit(str(day)).cast("date")))
    found: dict[str, list[str]] = {}
    for feed, late in loaded.select("source_name", F.col("data_as_of_date").cast("string")).distinct().collect():
        found.setdefault(f"{feed}_snapshot", []).append(late)
    return found


def snapshot_step(spark: SparkSession, folder: str | Tables, warehouse: I.Warehouse, name: str, day: str,
                  late: list[str], today: str) -> list[tuple[str, str, int]]:
    """Store one snapshot for ``day`` and the ``late`` days; returns its lines of the report."""
    path, report = f"{warehouse.root}/silver/{name}", []
    for earlier in late if name != "trades_snapshot" else []:
        report.append(("late delivery", name, store_snapshot(spark, folder, name, path, earlier, earlier, today).count()))
    out = store_snapshot(spark, folder, name, path, day, day, today)
    report.append(("snapshot", name, out.count()))
    if name == "trades_snapshot":
        rows = store_reported_trades(spark, folder, path, [str(day), *late], today)
        other = ~F.col("process_date").eqNullSafe(F.lit(str(day)).cast("date"))
        report.append(("late delivery", name, rows.filter(other).count()))
    if name == "transactions_snapshot":
        report.append(("snapshot", "late_transactions", S.late_transactions(out, day, day).count()))
    return report


def history_step(spark: SparkSession, folder: str | Tables, warehouse: I.Warehouse, name: str, key: str, day: str,
                 late: list[str], today: str) -> list[tuple[str, str, int]]:
    """Bring the type 2 history of one snapshot up to ``day``; returns its line of the report."""
    path = f"{warehouse.root}/silver/{name.removesuffix('s_snapshot')}_history"
    store_history(spark, BACKFILL_JOBS[name][0](spark, folder, today=today), key, path, day, late)
    return [("history", path.rsplit("/", 1)[1], store.read_table(spark, path).count())]


def run_day(spark: SparkSession, folder: str | Tables, warehouse_root: str, day: str | None = None,
            run_id: str = "daily", today: str = S.TODAY) -> list[tuple[str, str, int]]:
    wh = I.Warehouse(warehouse_root)
    report: list[tuple[str, str, int]] = []

    landing, holidays, ledger = I._inputs(spark, folder)
    loaded = I.ingest_logged(landing, holidays, ledger, wh, run_id)
    report.append(("ingest", "loaded_files", store.read_table(spark, wh.ledger)
                   .filter(F.col("loaded_at_utc") == F.lit(loaded.loaded_at).cast("timestamp_ntz")).count()))

    for table in BRONZE_TABLES:
        feed = feed_of(table)
        if store.path_exists(spark, wh.bronze(feed)):
            unread = materialize(loaded_rows(spark, wh, table, today).filter("size(errors) > 0"))
            if not unread.isEmpty() or store.path_exists(spark, f"{wh.root}/quarantine/{feed}"):
                store.overwrite(unread, f"{wh.root}/quarantine/{feed}")
            report.append(("quarantine", feed, unread.count()))
    folder = with_loaded(spark, folder, wh, today)
    kept = f"{wh.root}/silver"
    if all(store.path_exists(spark, f"{kept}/{name}") for name in STORED_SNAPSHOTS):
        landing = landing.join(loaded.ledger_rows.select(F.col("raw_file_path").alias("path")), "path", "left_semi")
    store_delivered(landing, holidays, kept, today)
    day = day or Q.latest_delivered_day(spark, folder)
    late = late_days(spark, wh, loaded.loaded_at, day)

    # The transactions, the histories and the day's snapshots are built from the bronze tables alone, each into
    # tables of its own. Submitted together, one's last tasks don't leave the cluster idle.
    with ThreadPoolExecutor(PARALLEL_STEPS) as pool:
        reconciled = pool.submit(rec.reconcile, spark, folder, today=today)
        histories = [pool.submit(history_step, spark, folder, wh, name, key, day, late.get(name, []), today)
                     for name, key in (("accounts_snapshot", "account_number"), ("clients_snapshot", "client_code"))]
        snapshots = [pool.submit(snapshot_step, spark, folder, wh, name, day, late.get(name, []), today)
                     for name in BACKFILL_JOBS]
        for step in snapshots + histories:
            report += step.result()
        r = reconciled.result()

    delivered = {str(day)}.union(*late.values())
    fk = audit_jobs.store_foreign_key_audit(spark, folder, f"{wh.root}/validations/foreign_keys", delivered, kept, today,
                                            {"transactions": r.enriched})
    outcomes = audit_jobs.audit_outcomes(spark, folder, r, fk)
    try:
        A.enforce(outcomes)
    except A.AuditFailure:
        for row in outcomes.filter(F.col("outcome") == "FAIL").collect():
            report.append(("audit", f"blocked by {row['audit_name']}", int(row["violations"])))
        return report
    store.overwrite(r.pairs, f"{wh.root}/silver/transaction_cancellation_pairs")
    store.overwrite(r.keys, f"{wh.root}/silver/transaction_cancellation_keys")
    store.overwrite(r.effective, f"{wh.root}/gold/transactions_effective", ["process_date"])
    for table in ("transaction_cancellation_pairs", "transaction_cancellation_keys"):
        report.append(("reconcile", table, store.read_table(spark, f"{wh.root}/silver/{table}").count()))
    report.append(("audit", "audit_outcomes", outcomes.count()))

    s = Q.latest_snapshots(spark, folder, today)
    violations = V.data_quality_report(s["accounts"], s["clients"], s["parties"], s["addresses"], today)
    store.overwrite(violations, f"{wh.root}/validations/client_data_quality_validations")
    report.append(("quality", "client_data_quality_validations",
                   store.read_table(spark, f"{wh.root}/validations/client_data_quality_validations").count()))
    return report


def daily_run(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    rows = run_day(spark, folder, new_work_dir(spark, "daily"), day)
    return spark.createDataFrame(rows, "step string, table_name string, rows bigint")
