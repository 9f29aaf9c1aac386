"""Data-quality jobs: scope and rules over the latest delivered day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import rules as V
from daybook.operators import snapshots as S
from daybook.session import materialize
from daybook.tables import read_table


def latest_delivered_day(spark: SparkSession, folder: str) -> str | None:
    """Newest as-of day of the account feed: one scalar, answered from Parquet statistics."""
    row = read_table(spark, folder, "bronze_accounts").agg(F.max(S.DAY).alias("d")).first()
    return None if row is None or row["d"] is None else str(row["d"])


def latest_snapshots(spark: SparkSession, folder: str, today: str = S.TODAY) -> dict[str, DataFrame]:
    """The four snapshots restricted to the latest day, so each scan reads one day.

    One day of each entity is small next to the history; it is materialized once and
    shared by the scope and all four rule sets.
    """
    day = latest_delivered_day(spark, folder)
    return {
        "accounts": materialize(S.accounts_snapshot(read_table(spark, folder, "bronze_accounts"), day, day, today)),
        "clients": materialize(S.clients_snapshot(read_table(spark, folder, "bronze_clients"), day, day, today)),
        "parties": materialize(S.associated_parties_snapshot(read_table(spark, folder, "bronze_parties"), day, day,
                                                             today)),
        "addresses": materialize(S.addresses_snapshot(read_table(spark, folder, "bronze_addresses"), day, day,
                                                      today)),
    }


def quality_scope(spark: SparkSession, folder: str) -> DataFrame:
    s = latest_snapshots(spark, folder)
    return V.quality_scope(s["accounts"], s["clients"])


def account_rules(spark: SparkSession, folder: str, today: str = V.TODAY) -> DataFrame:
    s = latest_snapshots(spark, folder, today)
    return V.account_rules(s["accounts"], s["clients"], today)


def client_rules(spark: SparkSession, folder: str, today: str = V.TODAY) -> DataFrame:
    s = latest_snapshots(spark, folder, today)
    return V.client_rules(s["accounts"], s["clients"], s["parties"], today)


def party_rules(spark: SparkSession, folder: str, today: str = V.TODAY) -> DataFrame:
    s = latest_snapshots(spark, folder, today)
    return V.party_rules(s["accounts"], s["clients"], s["parties"])


def address_rules(spark: SparkSession, folder: str, today: str = V.TODAY) -> DataFrame:
    s = latest_snapshots(spark, folder, today)
    return V.address_rules(s["accounts"], s["clients"], s["addresses"])


def client_data_quality_report(spark: SparkSession, folder: str, today: str = V.TODAY) -> DataFrame:
    s = latest_snapshots(spark, folder, today)
    return V.data_quality_report(s["accounts"], s["clients"], s["parties"], s["addresses"], today)


def transaction_rules(spark: SparkSession, folder: str, today: str = V.TODAY) -> DataFrame:
    """The transaction rules; of accounts and clients only the latest process date is read."""
    bronze = read_table(spark, folder, "bronze_transactions")
    process_date = dict(S.transactions_columns(today))["process_date"]
    day = str(bronze.agg(F.max(process_date)).first()[0] or today)
    accounts = S.accounts_snapshot(read_table(spark, folder, "bronze_accounts"), day, day, today)
    clients = S.clients_snapshot(read_table(spark, folder, "bronze_clients"), day, day, today)
    return V.transaction_rules(S.transactions_snapshot(bronze, today=today), accounts, clients, today)
