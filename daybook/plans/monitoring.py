"""Reports on deliveries, loads, column shapes, ties and changes over a folder of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import monitoring as M
from daybook.operators import reconcile as R
from daybook.operators import snapshots as S
from daybook.operators.calendar import market_holidays
from daybook.plans import reconciliation, snapshots
from daybook.sources.feeds import FEEDS
from daybook.sources.landing import file_name, matching_feeds
from daybook.tables import BRONZE_TABLES, feed_of, read_table

# Per snapshot: its bronze table, typed columns, key, and the part of the key that is its day.
SNAPSHOTS = {
    "clients_snapshot": ("bronze_clients", S.clients_columns, ["client_code", S.DAY], S.DAY),
    "accounts_snapshot": ("bronze_accounts", S.accounts_columns, ["account_number", S.DAY], S.DAY),
    "addresses_snapshot": ("bronze_addresses", S.addresses_columns,
                           ["client_code", "account_number", "sequence_number", S.DAY], S.DAY),
    "associated_parties_snapshot": ("bronze_parties", S.associated_parties_columns,
                                    ["client_code", "sequence_number", S.DAY], S.DAY),
    "securities_snapshot": ("bronze_securities", S.securities_columns, ["cusip", S.DAY], S.DAY),
    "positions_snapshot": ("bronze_positions", S.positions_columns, ["account_number", "cusip", S.DAY], S.DAY),
    "trades_snapshot": ("bronze_trades", S.trades_columns, ["trade_number", "process_date"], "process_date"),
    "transactions_snapshot": ("bronze_transactions", S.transactions_columns, S.TRANSACTION_KEY, "process_date"),
}


def _bronze_by_feed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {feed_of(table): read_table(spark, folder, table) for table in BRONZE_TABLES}


def ledger_bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lost, repeated and unrecorded loads: the ledger's row counts beside those in bronze."""
    return M.ledger_reconciliation(read_table(spark, folder, "load_ledger"), _bronze_by_feed(spark, folder))


def feed_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Business days on which a feed sent no file, and days on which it sent several."""
    landed = read_table(spark, folder, "landing_files").select(file_name(F.col("path")).alias("file_name"))
    landed = landed.select(F.explode(matching_feeds(F.col("file_name"))).alias("source_name"), "file_name")
    recorded = read_table(spark, folder, "load_ledger").select("source_name", file_name(F.col("raw_file_path")).alias("file_name"))
    loaded = M.loaded_files(_bronze_by_feed(spark, folder)).select("source_name", "file_name")
    return M.delivery_gaps(landed.union(recorded).union(loaded), market_holidays(read_table(spark, folder, "holiday_rows")),
                           list(FEEDS))


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered column per day: how many values it has, how many differ and how long they are."""
    return reduce(DataFrame.unionByName, [M.column_profile(read_table(spark, folder, t), t) for t in BRONZE_TABLES])


def snapshot_key_conflicts(spark: SparkSession, folder: str, today: str = S.TODAY) -> DataFrame:
    """Keys for which the row that a snapshot keeps is arbitrary, as its newest rows disagree."""
    return reduce(DataFrame.unionByName, [
        M.key_conflicts(read_table(spark, folder, table), name, columns(today), keys, day)
        for name, (table, columns, keys, day) in SNAPSHOTS.items()])


def entity_change_log(spark: SparkSession, folder: str, today: str = S.TODAY) -> DataFrame:
    """Clients and accounts that came, went or changed between snapshot days, with old and new values."""
    return M.change_log(snapshots.clients_snapshot(spark, folder, today=today), "client", "client_code").unionByName(
        M.change_log(snapshots.accounts_snapshot(spark, folder, today=today), "account", "account_number"))


def client_monthly_activity(spark: SparkSession, folder: str, today: str = S.TODAY) -> DataFrame:
    """Each client's monthly cash movements, without what the reconciliation shows to be cancelled."""
    found = reconciliation.reconcile(spark, folder, today=today)
    # Equal movements share a row_id; one pair row for each keeps every transaction single.
    effective = R.transactions_effective(found.enriched, found.pairs.dropDuplicates([R.KEY, "row_id"]), found.keys,
                                         found.heavy)
    return M.monthly_activity(effective, snapshots.accounts_snapshot(spark, folder, today=today))
