"""History jobs: SCD2 builds, point-in-time reads and the as-of foreign-key audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import history as H
from daybook.plans import snapshots as P

AS_OF_START = "2026-01-16"
AS_OF_END = "2026-02-26"


def account_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return H.scd2_history(P.accounts_snapshot(spark, folder), "account_number")


def client_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return H.scd2_history(P.clients_snapshot(spark, folder), "client_code")


def accounts_as_of(spark: SparkSession, folder: str, start_ds: str = AS_OF_START,
                   end_ds: str = AS_OF_END) -> DataFrame:
    return H.accounts_as_of(account_history_scd2(spark, folder), start_ds, end_ds)


def scd_foreign_key_audit(spark: SparkSession, folder: str, start_ds: str = AS_OF_START,
                          end_ds: str = AS_OF_END) -> DataFrame:
    return H.scd_foreign_key_audit(account_history_scd2(spark, folder), client_history_scd2(spark, folder),
                                   start_ds, end_ds)
