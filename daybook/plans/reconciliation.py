"""Reconciliation jobs over a folder of tables: typed transactions -> pairs -> statuses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import reconcile as R
from daybook.operators import snapshots as S
from daybook.operators.skew import heavy_keys
from daybook.session import materialize
from daybook.tables import read_table

LATE_START = "2026-02-17"
LATE_END = "2026-02-26"


@dataclass
class Reconciliation:
    enriched: DataFrame
    pairs: DataFrame
    keys: DataFrame
    heavy: list[str]

    @property
    def effective(self) -> DataFrame:
        return R.transactions_effective(self.enriched, self.pairs, self.keys, self.heavy)


def transactions_snapshot(spark: SparkSession, folder: str, start_ds: str | None = None,
                          end_ds: str | None = None, today: str = S.TODAY) -> DataFrame:
    return S.transactions_snapshot(read_table(spark, folder, "bronze_transactions"), start_ds, end_ds, today)


def transactions_enriched(spark: SparkSession, folder: str, today: str = S.TODAY) -> DataFrame:
    return R.enrich(transactions_snapshot(spark, folder, today=today))


def reconcile(spark: SparkSession, folder: str, start_date: str = R.START_DATE, today: str = S.TODAY,
              reuse: bool = True) -> Reconciliation:
    """Enriched transactions computed once, then pairs and key statuses rebuilt in full.

    Without ``reuse`` nothing is computed yet, so no keys are known to be heavy.
    """
    enriched = transactions_enriched(spark, folder, today)
    if reuse:
        enriched = materialize(enriched)
    heavy = heavy_keys(enriched, R.KEY) if reuse else []
    pairs = R.cancellation_pairs(enriched, heavy)
    if reuse:
        pairs = materialize(pairs)
    keys = R.cancellation_key_status(enriched, pairs, start_date, heavy)
    return Reconciliation(enriched, pairs, keys, heavy)


def cancellation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile(spark, folder).pairs


def cancellation_key_status(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile(spark, folder).keys


def transactions_effective(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile(spark, folder).effective


def cancellation_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.status_summary(reconcile(spark, folder).effective)


def late_transaction_report(spark: SparkSession, folder: str, start_ds: str = LATE_START,
                            end_ds: str = LATE_END, today: str = S.TODAY) -> DataFrame:
    snap = transactions_snapshot(spark, folder, start_ds, end_ds, today)
    return S.late_transactions(snap, start_ds, end_ds)


def pair_net_zero_audit(spark: SparkSession, folder: str) -> DataFrame:
    rec = reconcile(spark, folder)
    return R.pair_net_zero_audit(rec.pairs, rec.enriched)


def cancellations_pairable_audit(spark: SparkSession, folder: str, start_date: str = R.START_DATE) -> DataFrame:
    rec = reconcile(spark, folder, start_date)
    return R.cancellations_pairable_audit(rec.enriched, rec.pairs, start_date, rec.heavy)


def reconciliation_unique_audit(spark: SparkSession, folder: str) -> DataFrame:
    rec = reconcile(spark, folder)
    return R.reconciliation_unique_audit(rec.keys, rec.pairs)


def enriched_not_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.enriched_not_null_audit(transactions_enriched(spark, folder))
