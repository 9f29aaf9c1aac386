"""Business calendar and SCD2 history on small built inputs, plus checks on the given tables."""

import datetime as dt
from random import Random

from pyspark.sql import functions as F

from daybook.operators import calendar as K
from daybook.operators import history as H
from daybook.plans import calendar as KP
from daybook.plans import history as HP
from daybook.plans import snapshots as SP


def d(s):
    return dt.date.fromisoformat(s)


def test_holidays_need_both_markets_in_newest_file(spark):
    rows = [("H_251201.txt", "02/16/26", "USA", "B"), ("H_251201.txt", "02/16/26", "CAN", "B"),
            ("H_260105.txt", "02/16/26", "USA", "B"), ("H_260105.txt", "02/16/26", "CAN", "B"),
            ("H_260105.txt", "02/19/26", "CAN", "B"), ("H_260105.txt", "02/19/26", "USA", "N"),
            ("H_260105.txt", "01/01/70", "USA", "B"), ("H_260105.txt", "01/01/70", "CAN", "B"),
            ("H_260105.txt", "13/45/26", "USA", "B"), ("H_260105.txt", None, "CAN", "B"),
            ("H_260105.txt", "03/03/26", " USA", "B"), ("H_260105.txt", "03/03/26", "CAN", "B")]
    df = spark.createDataFrame(rows, "source_file string, holiday string, region_code string, holiday_type string")
    got = sorted(r[0] for r in K.market_holidays(df).collect())
    assert got == [d("1970-01-01"), d("2026-02-16")]


def test_documented_calendar_example(spark):
    holidays = spark.createDataFrame([(d("2026-02-16"),)], "holiday_date date")
    cal = K.business_day_calendar(K.literal_bounds(spark, "2026-01-20", "2026-02-28"), holidays)
    prev = {r["day"]: r["previous_business_day"] for r in cal.collect()}
    assert prev[d("2026-02-14")] == d("2026-02-13")
    assert prev[d("2026-02-17")] == d("2026-02-13")
    assert prev[d("2026-02-20")] == d("2026-02-19")
    mapping = {r["__data_snapshot_date"]: r for r in K.as_of_date_map(cal).collect()}
    assert mapping[d("2026-02-14")]["data_as_of_date"] is None
    assert mapping[d("2026-02-14")]["reason_kind"] == "NO_EXTRACT"
    assert (mapping[d("2026-02-17")]["data_as_of_date"], mapping[d("2026-02-17")]["lag_days"],
            mapping[d("2026-02-17")]["reason_kind"]) == (d("2026-02-13"), 4, "DELAYED")
    assert "2026-02-16 (both markets closed)" in mapping[d("2026-02-17")]["reason"]
    assert (mapping[d("2026-02-20")]["data_as_of_date"], mapping[d("2026-02-20")]["reason_kind"]) == \
        (d("2026-02-19"), "NORMAL")
    assert mapping[d("2026-01-20")]["reason_kind"] == "NO_PRIOR_DAY"
    assert K.calendar_mapping_audit(K.as_of_date_map(cal), cal).count() == 0
    assert K.calendar_monotonic_audit(K.as_of_date_map(cal)).count() == 0


def test_previous_business_day_matches_day_by_day_walk(spark, small):
    holidays = {r[0] for r in KP.market_holidays(spark, small).collect()}
    cal = KP.business_day_calendar(spark, small).collect()

    def walk(day):
        candidate = day - dt.timedelta(days=1)
        for _ in range(31):
            if candidate.weekday() < 5 and candidate not in holidays:
                return candidate
            candidate -= dt.timedelta(days=1)
        return day - dt.timedelta(days=1)

    assert len(cal) > 100
    for r in cal:
        assert r["previous_business_day"] == walk(r["day"])
        assert r["is_business_day"] == (r["day"].weekday() < 5 and r["day"] not in holidays)


def test_scd2_documented_example(spark):
    rows = [("k", "A", d("2026-01-01")), ("k", "A", d("2026-01-02")), ("k", "B", d("2026-01-03")),
            ("k", "B", d("2026-01-05")), ("other", "X", d("2026-01-04")),
            (None, "N", d("2026-01-01")), (None, "N", d("2026-01-02"))]
    snap = spark.createDataFrame(rows, "key string, value string, __data_as_of_date date").withColumn(
        "__ingested_at", F.current_timestamp())
    hist = H.scd2_history(snap, "key")
    got = sorted((r["key"] or "", r["value"], r["valid_from"], r["valid_to"]) for r in hist.collect())
    assert got == [("", "N", d("2026-01-01"), d("2026-01-03")),
                   ("k", "A", d("2026-01-01"), d("2026-01-03")),
                   ("k", "B", d("2026-01-03"), d("2026-01-04")),
                   ("k", "B", d("2026-01-05"), None),
                   ("other", "X", d("2026-01-04"), d("2026-01-05"))]


def test_scd2_daily_merge_equals_rebuild_and_reads_back(spark, small):
    snap = SP.accounts_snapshot(spark, small)
    days = sorted(r[0] for r in snap.select("__data_as_of_date").distinct().collect())
    last = days[-1]
    before = H.scd2_history(snap.filter(F.col("__data_as_of_date") < F.lit(last)), "account_number")
    merged = H.scd2_merge(before, snap.filter(F.col("__data_as_of_date") == F.lit(last)), "account_number", str(last))
    full = H.scd2_history(snap, "account_number")
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    as_of = H.accounts_as_of(full, str(days[0]), str(last))
    for day in (days[0], days[len(days) // 2], last):
        a = as_of.filter(F.col("day") == F.lit(day)).select("account_number", "scd_hash")
        cols = [c for c in snap.columns if c not in H.SYSTEM_COLUMNS]
        b = snap.filter(F.col("__data_as_of_date") == F.lit(day)).select("account_number",
                                                                          H.scd_hash(cols).alias("scd_hash"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def random_snapshots(rng, keys, days):
    """Made-up rows (key, value, day): keys come, go, return and change."""
    return [(k, rng.choice("AAB"), day) for day in days for k in keys if rng.random() < 0.7]


SNAPSHOT = "key string, value string, __data_as_of_date date"


def test_corrected_days_are_spliced_into_a_history(spark):
    days = [d("2026-01-01") + dt.timedelta(days=i) for i in (0, 1, 4, 5, 6, 9)]
    for seed in range(4):
        rng = Random(seed)
        rows = random_snapshots(rng, [*"abcdefgh", None], days)
        corrected = rng.sample(days, 2)
        first_known = [r for r in rows if seed % 2 or r[2] != corrected[0]]     # half of the time, one day is new
        again = [r if rng.random() < 0.7 else (r[0], "C", r[2]) for r in rows if r[2] in corrected and rng.random() < 0.8]
        stored = H.scd2_history(spark.createDataFrame(first_known, SNAPSHOT), "key").cache()
        now = spark.createDataFrame([r for r in rows if r[2] not in corrected] + again, SNAPSHOT)
        changed, versions = H.scd2_splice(stored, now, "key", corrected, H.snapshot_dates(spark.createDataFrame(
            [(None, None, day) for day in {r[2] for r in first_known} | {r[2] for r in again}], SNAPSHOT)))
        keys = {r[0] for r in changed.collect()}
        got = [r for r in stored.collect() if r["key"] not in keys] + versions.collect()
        assert sorted(map(str, got)) == sorted(map(str, H.scd2_history(now, "key").collect()))
        assert {r["key"] for r in versions.collect()} <= keys


def days_without_client(accounts, clients, start, end):
    """Day by day, the account versions (number, client, from, to) in effect without a client version (code, from, to)."""
    def on(day, since, until):
        return since <= day and (until is None or day < until)

    stretches = {}
    for code, since, until in clients:
        stretches.setdefault(code, []).append((since, until))
    return sorted((day, number, code, since) for day in (start + dt.timedelta(days=i) for i in range((end - start).days + 1))
                  for number, code, since, until in accounts if code is not None and on(day, since, until)
                  and not any(on(day, a, b) for a, b in stretches.get(code, [])))


def test_scd_audit_equals_a_check_of_every_day(spark):
    def versions(rng, keys):
        found = []
        for k in keys:
            starts = sorted(rng.sample(range(30), rng.randint(0, 6)))
            for a, b in zip(starts, [*starts[1:], None]):
                end = b if b is None or rng.random() < 0.5 else rng.randint(a + 1, b)
                found.append((k, day0 + dt.timedelta(days=a), None if end is None else day0 + dt.timedelta(days=end)))
        return found

    day0, rng = d("2026-01-01"), Random(3)
    clients = versions(rng, [*"abcdef", None])
    accounts = [(f"{k}{n}", k, a, b) for n in range(4) for k, a, b in versions(rng, [*"abcdefg", None])]
    start, end = day0 + dt.timedelta(days=5), day0 + dt.timedelta(days=33)
    want = days_without_client(accounts, clients, start, end)
    audit = H.scd_foreign_key_audit(
        spark.createDataFrame(accounts, "account_number string, client_code string, valid_from date, valid_to date"),
        spark.createDataFrame(clients, "client_code string, valid_from date, valid_to date"), str(start), str(end))
    got = sorted((r["__audit_ds"], r["account_number"], r["client_code"], r["valid_from"]) for r in audit.collect())
    assert got == want and len(want) > 50


def test_scd_audit_of_the_given_tables(spark, small):
    accounts, clients = HP.account_history_scd2(spark, small).collect(), {}
    for r in HP.client_history_scd2(spark, small).collect():
        clients.setdefault(r["client_code"], []).append(r)
    want = days_without_client([(r["account_number"], r["client_code"], r["valid_from"], r["valid_to"]) for r in accounts],
                               [(c, r["valid_from"], r["valid_to"]) for c, rows in clients.items() for r in rows],
                               d(HP.AS_OF_START), d(HP.AS_OF_END))
    got = HP.scd_foreign_key_audit(spark, small).collect()
    assert want and sorted((r["__audit_ds"], r["account_number"], r["client_code"], r["valid_from"]) for r in got) == want
