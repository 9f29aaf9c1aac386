"""Reports on deliveries, loads and changes, on small made-up tables and against plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from daybook.operators import monitoring as M
from daybook.operators import snapshots as S
from daybook.plans import monitoring as P
from daybook.plans import reconciliation, snapshots


def d(s):
    return dt.date.fromisoformat(s)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


def test_ledger_beside_bronze(spark):
    ledger = spark.createDataFrame(
        [("a", "/x/f1.txt", 2, "s1"), ("a", "/x/f1.txt", 2, "s1"), ("a", "/y/f2.txt", 1, "s1"), ("a", "/y/f2.txt", 2, "s2"),
         ("a", "/x/lost.txt", 5, "s1"), ("a", "/x/empty.txt", 0, "s1"), ("a", "/x/few.txt", 3, "s1"), ("other", "/x/f1.txt", 9, "s1")],
        "source_name string, raw_file_path string, rows_loaded bigint, raw_file_metadata_signature string")
    files = ["f1.txt"] * 2 + ["f2.txt"] * 4 + ["few.txt"] + ["new.txt"]
    bronze = {"a": spark.createDataFrame([(f,) for f in files], "__source_file string")}
    assert rows(M.ledger_reconciliation(ledger, bronze)) == [
        ("a", "empty.txt", 0, 0, "MATCH"), ("a", "f1.txt", 2, 2, "MATCH"), ("a", "f2.txt", 3, 4, "TOO_MANY"),
        ("a", "few.txt", 3, 1, "TOO_FEW"), ("a", "lost.txt", 5, 0, "NOT_IN_BRONZE"), ("a", "new.txt", 0, 1, "NOT_IN_LEDGER")]


def test_delivery_gaps_skip_closed_days(spark):
    # 2 January 2026 is a Friday; Monday the 5th is a holiday here.
    files = spark.createDataFrame([("a", "t_260102.txt"), ("a", "t_260102.txt"), ("a", "t_2601021.txt"), ("b", "t_260106.txt"),
                                   ("a", "t_269999.txt"), ("unknown", "t_250101.txt")], "source_name string, file_name string")
    holidays = spark.createDataFrame([(d("2026-01-05"),)], "holiday_date date")
    assert rows(M.delivery_gaps(files, holidays, ["a", "b"])) == [
        ("a", d("2026-01-02"), "DUPLICATE", ["t_260102.txt", "t_2601021.txt"]),
        ("a", d("2026-01-06"), "MISSING", []), ("b", d("2026-01-02"), "MISSING", [])]


def test_column_profile_tells_when_a_column_stops(spark):
    day1, day2 = d("2026-01-01"), d("2026-01-05")
    table = spark.createDataFrame([("é", None, day1), ("É ", "1", day1), ("é", " ", day2), ("x", None, day2), (None, None, None)],
                                  f"a string, b string, {S.DAY} date").withColumn("__source_file", F.lit("f"))
    assert rows(M.column_profile(table, "t")) == [
        ("t", "a", None, 1, 1, 0, 0, None, None, False), ("t", "a", day1, 2, 0, 0, 2, 1, 2, False),
        ("t", "a", day2, 2, 0, 0, 2, 1, 1, False), ("t", "b", None, 1, 1, 0, 0, None, None, False),
        ("t", "b", day1, 2, 1, 0, 1, 1, 1, False), ("t", "b", day2, 2, 1, 1, 1, 1, 1, True)]


def test_key_conflicts_name_the_differing_columns(spark):
    day, early, late = d("2026-01-01"), dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3)
    table = spark.createDataFrame(
        [("1", "x", None, day, early), ("1", "y", None, day, late), ("01", None, "x", day, late), ("1", "x", None, day, late),
         ("2", "x", "x", day, late), ("2", "x", "x", day, late), ("3", "x", "x", day, early), ("3", "y", "x", day, late),
         (None, "p", None, day, late), (None, None, "p", day, late)],
        f"k string, v string, w string, {S.DAY} date, {S.INGESTED} timestamp").withColumn("__source_file", F.lit("f"))
    columns = [("k", F.col("k").cast("int")), ("v", F.col("v")), ("w", F.col("w"))]
    assert rows(M.key_conflicts(table, "t", columns, ["k", S.DAY], S.DAY)) == [
        ("t", day, "1", 3, ["k", "v", "w"]), ("t", day, "<null>", 2, ["v", "w"])]


def test_change_log(spark):
    days = [d("2026-01-01"), d("2026-01-02"), d("2026-01-05")]
    table = spark.createDataFrame(
        [("a", "x", True, Decimal(1), days[0]), ("a", "x", None, Decimal(2), days[1]), ("a", "X", None, Decimal(3), days[2]),
         ("b", "x", True, None, days[0]), ("b", "y", True, None, days[2]), ("c", "x", True, None, days[1]),
         (None, "n", True, None, days[0]), (None, "n", True, None, days[1]), (None, "n", True, None, days[2]), ("z", "z", True, None, None)],
        f"k string, v string, flag boolean, amount decimal(18,3), {S.DAY} date")
    assert rows(M.change_log(table, "thing", "k")) == sorted([
        (days[1], "thing", "a", "CHANGED", "flag", "true", None), (days[2], "thing", "a", "CHANGED", "v", "x", "X"),
        (days[1], "thing", "b", "REMOVED", None, None, None), (days[2], "thing", "b", "ADDED", None, None, None),
        (days[1], "thing", "c", "ADDED", None, None, None), (days[2], "thing", "c", "REMOVED", None, None, None)], key=repr)


def test_monthly_activity_equals_plain_python(spark, odd):
    accounts = defaultdict(dict)
    for r in snapshots.accounts_snapshot(spark, odd).select("account_number", S.DAY, "client_code").collect():
        if r[1] is not None:
            accounts[r[0]][r[1]] = r[2]
    found = reconciliation.reconcile(spark, odd)
    paired = {(r[0], r[1]) for r in found.pairs.select("cancel_match_key", "row_id").collect()}
    whole = {r[0] for r in found.keys.filter("cancellation_recon_status = 'RECONCILED_ALL_CANCELLED'").select("cancel_match_key").collect()}
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    total = 0
    for r in found.enriched.collect():
        owner, day = None, r["process_date"]
        if day is not None and r["account_number"] is not None:
            known = [x for x in accounts[r["account_number"]] if x <= day]
            owner = accounts[r["account_number"]][max(known)] if known else None
        sums = want[owner, day and day.replace(day=1), r["currency"]]
        cancelled = bool(r["is_cancelled"]) or (r["cancel_match_key"], r["row_id"]) in paired or r["cancel_match_key"] in whole
        sums[cancelled] += 1
        cash = r["cash_amount"] or Decimal(0)
        if not cancelled:
            sums[2 if cash > 0 else 3] += cash
        total += 1
    got = P.client_monthly_activity(spark, odd).collect()
    assert total == sum(r["transaction_count"] + r["cancelled_count"] for r in got) > 0
    assert {tuple(r[:3]): list(r[3:7]) for r in got} == dict(want)
    assert all(r["net_cash"] == r["cash_in"] + r["cash_out"] for r in got)
