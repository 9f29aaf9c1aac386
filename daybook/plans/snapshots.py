"""Snapshot jobs over a folder of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import snapshots as S
from daybook.tables import read_table


def clients_snapshot(spark: SparkSession, folder: str, start_ds=None, end_ds=None, today=S.TODAY) -> DataFrame:
    return S.clients_snapshot(read_table(spark, folder, "bronze_clients"), start_ds, end_ds, today)


def accounts_snapshot(spark: SparkSession, folder: str, start_ds=None, end_ds=None, today=S.TODAY) -> DataFrame:
    return S.accounts_snapshot(read_table(spark, folder, "bronze_accounts"), start_ds, end_ds, today)


def addresses_snapshot(spark: SparkSession, folder: str, start_ds=None, end_ds=None, today=S.TODAY) -> DataFrame:
    return S.addresses_snapshot(read_table(spark, folder, "bronze_addresses"), start_ds, end_ds, today)


def associated_parties_snapshot(spark: SparkSession, folder: str, start_ds=None, end_ds=None,
                                today=S.TODAY) -> DataFrame:
    return S.associated_parties_snapshot(read_table(spark, folder, "bronze_parties"), start_ds, end_ds, today)


def securities_snapshot(spark: SparkSession, folder: str, start_ds=None, end_ds=None, today=S.TODAY) -> DataFrame:
    return S.securities_snapshot(read_table(spark, folder, "bronze_securities"), start_ds, end_ds, today)


def positions_snapshot(spark: SparkSession, folder: str, start_ds=None, end_ds=None, today=S.TODAY) -> DataFrame:
    return S.positions_snapshot(read_table(spark, folder, "bronze_positions"), start_ds, end_ds, today)


def trades_snapshot(spark: SparkSession, folder: str, start_ds=None, end_ds=None, today=S.TODAY) -> DataFrame:
    return S.trades_snapshot(read_table(spark, folder, "bronze_trades"), start_ds, end_ds, today)


def transactions_snapshot(spark: SparkSession, folder: str, start_ds=None, end_ds=None, today=S.TODAY) -> DataFrame:
    return S.transactions_snapshot(read_table(spark, folder, "bronze_transactions"), start_ds, end_ds, today)
