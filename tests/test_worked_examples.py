"""Jobs on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from landing_rows import LISTING, landing_file
from pyspark.sql import functions as F
from daybook.operators import reconcile as R
from daybook.operators import snapshots as S
from daybook.plans import quality
from daybook.plans.landing import scan_landing, schema_evolution
from daybook.plans.reconciliation import transactions_snapshot
from daybook.plans.snapshots import accounts_snapshot, clients_snapshot
from daybook.sources.feeds import FEEDS

DAY = dt.date(2026, 2, 26)
NO_HOLIDAYS = "source_file string, holiday string, region_code string, holiday_type string"


def scan(spark, files, feeds):
    return scan_landing(spark.createDataFrame(files, LISTING), spark.createDataFrame([], NO_HOLIDAYS), feeds, reuse=False)


def test_positions_keep_the_newest_row_with_signed_quantities(spark):
    names = FEEDS["positions"].column_names
    base = {"account_number": " 012-0000001-a", "cusip": "abc ", "current_quantity": "1,200.5-", "pending_quantity": "3",
            "cost": "10.00CR", "memo_quantity": "0."}
    rows = [(base, 1), (base | {"current_quantity": "7", "cost": "2.5"}, 2), (base | {"cusip": "XYZ", "cost": None}, 1)]
    bronze = spark.createDataFrame(
        [(*[values.get(c) for c in names], "f.txt", dt.datetime(2026, 2, 27, hour), DAY) for values, hour in rows],
        ", ".join([*[f"`{c}` string" for c in names], "__source_file string", "__ingested_at timestamp", f"{S.DAY} date"]))
    got = {r["cusip"]: r for r in S.positions_snapshot(bronze).collect()}
    assert set(got) == {"ABC", "XYZ"} and {r["account_number"] for r in got.values()} == {"0120000001A"}
    assert (got["ABC"]["current_quantity"], got["ABC"]["cost"], got["ABC"]["pending_quantity"]) == (7, Decimal("-2.5"), 3)
    assert (got["XYZ"]["current_quantity"], got["XYZ"]["cost"], got["XYZ"]["memo_quantity"]) == (Decimal("-1200.5"), None, 0)


def test_schemas_grow_by_the_new_headers_of_accepted_files(spark):
    def with_columns(file, *headers):
        path, time, _, body = file
        head, record = bytes(body).decode("latin-1").splitlines()
        body = "".join(f"{line}{extra}\n" for line, extra in (
            (head, "".join(f'\t"{h}"' for h in headers)), (record, '\t"x"' * len(headers)))).encode("latin-1")
        return path, time, len(body), bytearray(body)

    rates = [landing_file("exchange_rates", {}, f"26022700{i}") for i in range(4)]
    files = [rates[0], with_columns(rates[1], "Venue", "Note"), with_columns(rates[2], "Note", "Desk"),
             (*rates[3][:2], 8, bytearray(b'"Other"\n'))]
    found = schema_evolution(scan(spark, files, ["exchange_rates"])).orderBy("ordinal").collect()
    names = list(FEEDS["exchange_rates"].column_names)
    assert [r["ordinal"] for r in found] == list(range(1, len(names) + 4))
    assert [r["column_name"] for r in found] == [*names, "Venue", "Note", "Desk"]
    assert [r["first_path"] for r in found][-3:] == [files[1][0], files[1][0], files[2][0]]


def test_missing_fields_of_the_match_key_are_named(spark):
    columns = [*R.REQUIRED_ENRICHED, "journal_reference_number", "process_date"]
    rows = [["x"] * 9, ["x", None, "x", None, *["x"] * 5], [None, *["x"] * 7, None]]
    enriched = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    got = sorted(r["null_columns"] for r in R.enriched_not_null_audit(enriched).collect())
    assert got == [["account_number"], ["transaction_code", "settlement_date"]]


def test_transaction_rules_equal_plain_python(spark, small):
    current = [r for r in transactions_snapshot(spark, small).collect() if r["process_date"] and r["process_date"].year >= 2026]
    day = max(r["process_date"] for r in current)
    on_day = F.col(S.DAY) == F.lit(day)
    clients = {r["client_code"] for r in clients_snapshot(spark, small).filter(on_day).collect()}
    accounts = {r["account_number"] for r in accounts_snapshot(spark, small).filter(on_day).collect() if r["client_code"] in clients}
    want = sorted(str(r["journal_reference_number"]) for r in current if r["currency"] == "USD" and r["account_number"] in accounts)
    got = quality.transaction_rules(spark, small).collect()
    assert sorted(str(r["entity_id"]) for r in got) == want
    assert {(r["rule_group"], r["rule_id"], r["severity"]) for r in got} <= {
        ("TRANSACTION_VALIDATION", "DISCRETIONARY_FLAG_001", "ERROR")}
