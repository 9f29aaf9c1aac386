"""Audit jobs: same-day foreign keys across every snapshot, and the daily audit gate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import audits as A
from daybook.operators import delivered as D
from daybook.operators import reconcile as R
from daybook.operators import snapshots as S
from daybook.plans import delivered as dlv
from daybook.plans import reconciliation as rec
from daybook.plans import snapshots as snap
from daybook.plans.landing import scan
from daybook.session import materialize, small_tasks
from daybook.sources import store
from daybook.tables import Tables, read_table

# The columns each snapshot contributes to the checks (as child or parent).
_AUDIT_COLUMNS = {
    "accounts": ["account_number", "client_code"],
    "clients": ["client_code"],
    "addresses": ["client_code", "account_number"],
    "associated_parties": ["client_code"],
    "kyc": ["client_code"],
    "positions": ["account_number", "cusip"],
    "securities": ["cusip"],
    "restrictions": ["client_code", "account_number"],
    "trades": ["account_number", "other_side_account_number", "cusip", "process_date"],
    "transactions": ["account_number", "cusip", "process_date"],
}


PARENTS = {"accounts", "clients", "securities"}
CHILD_DAYS = {fk.child: fk.child_day for fk in A.SNAPSHOT_FOREIGN_KEYS}
STORED_AUDIT = "check_name string, key_value string, child_rows bigint, day date"


def audit_tables(spark: SparkSession, folder: str | Tables, stored: str | None = None,
                 days: Iterable[dt.date] | None = None,
                 known: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Key columns of every snapshot over all days, or over ``days`` and the rows without a day.

    Parent tables, read by several checks, are materialized once; each child is read by
    its own checks only. KYC and restrictions come from the stored tables under ``stored``, or
    from the landing files if it is not given. Snapshots of all days that are computed already
    can be given as ``known``, by name.
    """
    if stored is None:
        delivered = scan(spark, folder, ["kyc_information", "restrictions"])
    builders = {
        "accounts": snap.accounts_snapshot, "clients": snap.clients_snapshot,
        "addresses": snap.addresses_snapshot, "associated_parties": snap.associated_parties_snapshot,
        "kyc": lambda s, f: (dlv.stored_snapshot(s, stored, "kyc_snapshot") if stored else
                             D.kyc_snapshot(delivered.feed_table("kyc_information"))),
        "positions": snap.positions_snapshot, "securities": snap.securities_snapshot,
        "restrictions": lambda s, f: (dlv.stored_snapshot(s, stored, "restrictions_snapshot") if stored else
                                      D.restrictions_snapshot(delivered.feed_table("restrictions"))),
        "trades": snap.trades_snapshot, "transactions": snap.transactions_snapshot,
    }
    tables, known = {}, known or {}
    for name, build in builders.items():
        cols = list(dict.fromkeys(_AUDIT_COLUMNS[name] + [A.DAY]))
        keys = (known[name] if name in known else build(spark, folder)).select(*cols)
        if days is not None:
            day = F.col(CHILD_DAYS.get(name, A.DAY))
            keys = keys.filter(day.isin(list(days)) | day.isNull())
        tables[name] = materialize(keys) if name in PARENTS else keys
    return tables


def snapshot_foreign_key_audit(spark: SparkSession, folder: str | Tables) -> DataFrame:
    with small_tasks(spark):
        return materialize(A.snapshot_foreign_key_audit(audit_tables(spark, folder)))


def touched_days(spark: SparkSession, folder: str | Tables, delivered: Iterable[str], today: str = S.TODAY) -> set[dt.date]:
    """The as-of days ``delivered`` and all process dates that their trade and transaction files report."""
    delivered = {str(d) for d in delivered}
    found = {dt.date.fromisoformat(d) for d in delivered}
    for table, columns in (("bronze_trades", S.trades_columns), ("bronze_transactions", S.transactions_columns)):
        rows = read_table(spark, folder, table).filter(F.col(A.DAY).isin([dt.date.fromisoformat(d) for d in delivered]))
        found |= {r[0] for r in rows.select(dict(columns(today))["process_date"]).distinct().collect()}
    return found - {None}


def store_foreign_key_audit(spark: SparkSession, folder: str | Tables, path: str, delivered: Iterable[str],
                            stored: str | None = None, today: str = S.TODAY,
                            known: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Bring the stored violations of the same-day foreign keys up to date; returns those of all days.

    A check compares rows of one day only, so a day's result holds until a child or a parent of
    that day changes. ``delivered`` names the as-of days that got new files since the last call:
    they, and the process dates in their files, are checked again and replace their partitions.
    The first call checks every day. For ``stored`` and ``known`` see ``audit_tables``.
    """
    with small_tasks(spark):
        if not store.path_exists(spark, path):
            store.overwrite(A.snapshot_foreign_key_audit(audit_tables(spark, folder, stored, known=known)), path, ["day"])
        else:
            days = sorted(touched_days(spark, folder, delivered, today))
            found = A.snapshot_foreign_key_audit(audit_tables(spark, folder, stored, days, known))
            store.replace_partitions(found, path, "day", [*map(str, days), None])
    return spark.read.schema(STORED_AUDIT).parquet(path).select("check_name", "day", "key_value", "child_rows")


def audit_outcomes(spark: SparkSession, folder: str | Tables, reconciliation: rec.Reconciliation | None = None,
                   fk: DataFrame | None = None) -> DataFrame:
    """Every audit of a daily run with its violation count and outcome; ``fk`` are known foreign-key violations."""
    fk = fk or A.snapshot_foreign_key_audit(audit_tables(spark, folder))
    sums = {r["check_name"]: int(r["v"]) for r in
            fk.groupBy("check_name").agg(F.sum("child_rows").alias("v")).collect()}
    results = [A.AuditResult(c.check_name, False, sums.get(c.check_name, 0)) for c in A.SNAPSHOT_FOREIGN_KEYS]
    r = reconciliation or rec.reconcile(spark, folder)
    unique = {row["check_name"]: int(row["n"]) for row in
              R.reconciliation_unique_audit(r.keys, r.pairs).groupBy("check_name").count()
              .withColumnRenamed("count", "n").collect()}
    results += [
        A.AuditResult("enriched_not_null_audit", True, A.violation_count(R.enriched_not_null_audit(r.enriched))),
        A.AuditResult("keys_cancel_match_key", True, unique.get("keys_cancel_match_key", 0)),
        A.AuditResult("pairs_key_row_id", True, unique.get("pairs_key_row_id", 0)),
        A.AuditResult("pair_net_zero_audit", True, A.violation_count(R.pair_net_zero_audit(r.pairs, r.enriched))),
        A.AuditResult("cancellations_pairable_audit", False,
                      A.violation_count(R.cancellations_pairable_audit(r.enriched, r.pairs))),
    ]
    return A.gate(spark, results)


def snapshot_audit_gate(spark: SparkSession, folder: str | Tables) -> DataFrame:
    with small_tasks(spark):
        return audit_outcomes(spark, folder)


def crs_party_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Self-certification records whose (client, party sequence) has no associated party that day."""
    crs = dlv.crs_records_snapshot(spark, folder)
    parties = snap.associated_parties_snapshot(spark, folder).select("client_code", "sequence_number", A.DAY)
    return A.composite_fk_same_day(crs, parties, ["client_code", "associated_party_sequence_number"],
                                   ["client_code", "sequence_number"], "crs_records.associated_party")
