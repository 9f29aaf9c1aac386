"""The daily run over a new landing file, and the foreign-key checks on small made-up tables."""

import datetime as dt
import tempfile
from pathlib import Path
from daybook.plans import audits, daily
from daybook.plans.ingest import Warehouse

DAY, NEXT = dt.date(2026, 2, 26), dt.date(2026, 2, 27)


def test_audits_run_in_tasks_of_bounded_input(spark, monkeypatch):
    keys, seen = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"), []
    before = [spark.conf.get(k) for k in keys]

    def found(*_):
        seen.append([spark.conf.get(k) for k in keys])
        return spark.range(1)

    monkeypatch.setattr(audits, "audit_tables", lambda *_: {})
    monkeypatch.setattr(audits.A, "snapshot_foreign_key_audit", found)
    monkeypatch.setattr(audits, "audit_outcomes", found)
    audits.snapshot_foreign_key_audit(spark, "")
    audits.snapshot_audit_gate(spark, "")
    assert seen == [["32m", "16m"]] * 2 and [spark.conf.get(k) for k in keys] == before


TRANSACTION = {"account_number": "001-TEST-A", "process_date": "02/26/26", "trade_date": "02/26/26",
               "settlement_date": "02/27/26", "currency": "C", "transaction_code": "BUY-Buy", "cusip": "NEWCUSIP1",
               "transaction_cancelled": "N", "quantity": "10-", "cash_amount": "5.00", "cost": "5.00",
               "journal_reference_number": "MADE-UP-1"}


def stored_files(root, table, layer="silver"):
    """The data files of a stored table by partition, with the times at which they were written."""
    return {(p.parent.name, p.name): p.stat().st_mtime_ns for p in Path(root, layer, table).glob("*/*.parquet")}
