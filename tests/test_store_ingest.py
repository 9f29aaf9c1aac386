"""Table writes and the ingestion commit protocol."""

import datetime as dt
import tempfile

import pytest
from daybook.operators.history import scd2_history
from daybook.plans import ingest as I
from daybook.plans.snapshots import accounts_snapshot, transactions_snapshot
from daybook.sources.feeds import FEEDS
from daybook.tables import read_table


def d(s):
    return dt.date.fromisoformat(s)


def test_headers_that_differ_only_in_case_get_their_own_columns():
    first = I.stored_names(["rate", "Rate", "RATE", "note"], [])
    assert first == {"rate": "rate", "Rate": "Rate (2)", "RATE": "RATE (3)", "note": "note"}
    assert I.stored_names(["rate", "RATE", "Rate", "note"], list(first.values())) == first


def test_every_run_leaves_a_record(spark, small):
    landing, holidays, ledger = I._inputs(spark, small)
    warehouse = I.Warehouse(tempfile.mkdtemp(prefix="daybook-runs-"))
    with pytest.raises(Exception):
        I.ingest_logged(landing.drop("content"), holidays, ledger, warehouse, "broken")
    feeds = [r[0] for r in ledger.select("run_id").distinct().collect()]
    I.ingest_logged(landing.limit(0), holidays, ledger, warehouse, "nothing new")
    runs = {r["run_id"]: r for r in I.recorded_runs(spark, warehouse, ledger).collect()}
    assert set(runs) == {"broken", "nothing new", *feeds}
    assert runs["broken"]["status"] == "FAILED" and "content" in runs["broken"]["error"]
    quiet = runs["nothing new"]
    assert (quiet["status"], quiet["found_sources"], quiet["number_of_files_committed"]) == ("COMPLETED", [], 0)
    assert quiet["missing_sources"] == quiet["expected_sources"] == sorted(FEEDS)
    files = {(r["run_id"], *r) for r in ledger.collect()}
    for run_id in feeds:
        rows = [r for r in files if r[0] == run_id]
        assert runs[run_id]["number_of_files_committed"] == len(rows)
