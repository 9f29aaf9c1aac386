"""Cancellation pairing and statuses: the documented cases, and a brute-force cross-check."""

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from daybook.operators import reconcile as R
from daybook.operators import snapshots as S
from daybook.operators.ranking import row_number_within
from daybook.operators.skew import heavy_keys, spread_join
from daybook.plans import reconciliation as P
from daybook.tables import read_table

SNAPSHOT_SCHEMA = (
    "cusip string, account_number string, process_date date, sequencer int, time_sequencer int, currency string, "
    "cash_amount decimal(18,3), exchange_rate decimal(18,3), ia_code string, description string, "
    "journal_reference_number string, quantity decimal(18,3), settlement_date date, trade_date date, "
    "is_cancelled boolean, cost decimal(18,3), transaction_code string, transaction_code_label string, "
    "__ingested_at timestamp, __data_as_of_date date")
IN = dt.date(2026, 2, 20)
PRE = dt.date(2026, 1, 5)


def tx(account, sign, cancelled, trade_date, seq, zero=False):
    q = Decimal("0") if zero else Decimal(10 * sign)
    cash = Decimal("0") if zero else Decimal(-100 * sign)
    code = "BUY" if sign > 0 else "XBY"
    return (f"C{account}", f"ACC{account}", trade_date, seq, seq, "CAD", cash, Decimal(1), "IA1", None,
            f"J{account}-{seq}", q, trade_date + dt.timedelta(days=1), trade_date, cancelled, Decimal(0), code, "L",
            dt.datetime(2026, 2, 21), trade_date)


CASES = {
    # account: (rows as (sign, cancelled), trade date, expected status, expected effective flags by seq)
    1: ([(1, False), (-1, True)], IN, "PAIRED_OK", [True, True]),
    2: ([(1, True), (-1, True)], IN, "RECONCILED_ALL_CANCELLED", [True, True]),
    3: ([(1, False), (1, False), (-1, True)], IN, "PAIRED_OK", [True, False, True]),
    4: ([(1, False), (1, False), (-1, True), (-1, False)], IN, "PAIRED_OK", [True, True, True, True]),
    5: ([(-1, True)], IN, "PAIRING_INCOMPLETE", [True]),
    7: ([(1, False), (-1, True)], PRE, "PAIRED_OK_PRE_CUTOVER", [True, True]),
    8: ([(-1, True)], PRE, "ORPHAN_PRE_CUTOVER", [True]),
    9: ([(1, False), (-1, False)], IN, None, [False, False]),
}


def test_documented_cases(spark):
    rows = []
    for account, (legs, day, _, _) in CASES.items():
        rows += [tx(account, sign, cancelled, day, i + 1) for i, (sign, cancelled) in enumerate(legs)]
    rows.append(tx(6, 1, True, IN, 1, zero=True))
    enriched = R.enrich(spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    pairs = R.cancellation_pairs(enriched)
    keys = R.cancellation_key_status(enriched, pairs)
    effective = R.transactions_effective(enriched, pairs, keys).collect()
    by_account = {}
    for r in effective:
        by_account.setdefault(r["account_number"], []).append(r)
    for account, (_, _, status, flags) in CASES.items():
        got = sorted(by_account[f"ACC{account}"], key=lambda r: r["sequencer"])
        assert {r["cancellation_recon_status"] for r in got} == {status}, account
        assert [r["is_cancelled_effective"] for r in got] == flags, account
    zero = by_account["ACC6"]
    assert zero[0]["cancellation_recon_status"] == "RECONCILED_ALL_CANCELLED"
    assert zero[0]["is_cancelled_effective"] is True
    notes = {r["cancellation_recon_status"]: r["cancellation_note"] for r in keys.collect()}
    assert all(notes[s] == R.STATUS_NOTES[s] for s in notes)
    assert R.pair_net_zero_audit(pairs, enriched).count() == 0
    assert R.reconciliation_unique_audit(keys, pairs).count() == 0
    pairable = {r["cancel_match_key"] for r in R.cancellations_pairable_audit(enriched, pairs).collect()}
    assert pairable == {r["cancel_match_key"] for r in by_account["ACC5"]}


def _md5(*values):
    return hashlib.md5("|".join(values).encode("utf-8")).hexdigest()


def brute_force_pairs(rows):
    """Pairs computed row by row in Python from the enriched rows."""
    cancelled_keys = {r["cancel_match_key"] for r in rows if r["is_cancelled"]}
    groups = {}
    for r in rows:
        if r["cancel_match_key"] not in cancelled_keys:
            continue
        side = 0
        for measure in ("quantity", "cash_amount", "cost"):
            v = r[measure] or 0
            if v != 0:
                side = 1 if v > 0 else -1
                break
        if side:
            groups.setdefault((r["cancel_match_key"], side), []).append(r)
    out = set()
    for (key, side), members in groups.items():
        if side != 1:
            continue
        def order(r):
            return (0 if r["is_cancelled"] else 1, (r["description"] or "").encode("utf-8"),
                    (r["time_sequencer"] is None, r["time_sequencer"] or 0), r["row_id"])
        pos = sorted(members, key=order)
        neg = sorted(groups.get((key, -1), []), key=order)
        for p, n in zip(pos, neg):
            pid = _md5(key, p["row_id"], n["row_id"])
            out.add((key, p["row_id"], pid))
            out.add((key, n["row_id"], pid))
    return out


def test_pairs_match_brute_force(spark, small):
    enriched = P.transactions_enriched(spark, small)
    rows = enriched.collect()
    expected = brute_force_pairs(rows)
    got = {(r["cancel_match_key"], r["row_id"], r["pair_id"]) for r in R.cancellation_pairs(enriched).collect()}
    assert got == expected
    assert len(expected) > 0


def brute_force_statuses(rows, paired, start=dt.date(2026, 2, 17)):
    """The status of each key that has a cancelled row, worked out key by key in Python."""
    groups = {}
    for r in rows:
        groups.setdefault(r["cancel_match_key"], []).append(r)
    statuses = {}
    for key, members in groups.items():
        cancelled = [r for r in members if r["is_cancelled"]]
        if not cancelled:
            continue
        complete = all((key, r["row_id"]) in paired for r in cancelled)
        amounts = [[r[c] for r in members if r[c] is not None] for c in ("quantity", "cash_amount", "cost")]
        if min(r["trade_date"] for r in members if r["trade_date"]) < start:
            statuses[key] = "PAIRED_OK_PRE_CUTOVER" if complete else "ORPHAN_PRE_CUTOVER"
        elif len(cancelled) == len(members) and all(a and sum(a) == 0 for a in amounts):
            statuses[key] = "RECONCILED_ALL_CANCELLED"
        else:
            statuses[key] = "PAIRED_OK" if complete else "PAIRING_INCOMPLETE"
    return statuses


def test_statuses_and_flags_match_brute_force(spark, small):
    rec = P.reconcile(spark, small)
    rows = rec.enriched.collect()
    paired = {(key, row_id) for key, row_id, _ in brute_force_pairs(rows)}
    statuses = brute_force_statuses(rows, paired)
    assert len(set(statuses.values())) > 1
    assert {r["cancel_match_key"]: r["cancellation_recon_status"] for r in rec.keys.collect()} == statuses
    want = sorted((r["row_id"], statuses.get(r["cancel_match_key"]) or "",
                   bool(r["is_cancelled"]) or (r["cancel_match_key"], r["row_id"]) in paired
                   or statuses.get(r["cancel_match_key"]) == "RECONCILED_ALL_CANCELLED") for r in rows)
    got = sorted((r["row_id"], r["cancellation_recon_status"] or "", r["is_cancelled_effective"])
                 for r in rec.effective.collect())
    assert got == want


def test_snapshot_keeps_the_newest_row_of_each_key(spark, small):
    typed = S.transactions_typed(read_table(spark, small, "bronze_transactions"))
    newest = {}
    for r in typed.collect():
        key = tuple(r[c] for c in S.TRANSACTION_KEY)
        newest[key] = max(newest.get(key, (r["__ingested_at"], r["__source_file"])),
                          (r["__ingested_at"], r["__source_file"]))
    got = P.transactions_snapshot(spark, small).collect()
    assert len(got) == len(newest)
    assert {tuple(r[c] for c in S.TRANSACTION_KEY): r["__ingested_at"] for r in got} == {
        key: loaded for key, (loaded, _) in newest.items()}


def test_a_hot_key_is_ranked_by_many_tasks(spark):
    spark = spark.newSession()  # small data would otherwise be put together in one task
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = spark.range(0, 40000, numPartitions=8).select(
        F.when(F.col("id") % 5 < 4, 0).otherwise(F.col("id")).alias("g"), F.col("id").alias("o"))
    ranked = row_number_within(rows, ["g"], [F.col("o").asc()], "n").withColumn("task", F.spark_partition_id())
    hot = ranked.filter("g = 0")
    assert hot.select("n").distinct().count() == 32000 == hot.agg(F.max("n")).first()[0]
    assert hot.groupBy("task").count().agg(F.max("count")).first()[0] < 32000 * 0.7


def test_a_key_with_most_rows_is_joined_by_many_tasks(spark):
    legs = [tx(1, 1 if i % 3 else -1, i % 5 == 0, IN, i) for i in range(2000)]
    rows = legs + [tx(a, s, a % 2 == 0, IN, k) for a in range(2, 252) for k, s in enumerate((1, -1))]
    enriched = R.enrich(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).cache()
    hot = enriched.filter("account_number = 'ACC1'").first()[R.KEY]
    heavy = heavy_keys(enriched, R.KEY)
    assert heavy == [hot] and heavy_keys(enriched.limit(0), R.KEY) == []

    results = []
    for keys in ([], heavy):
        pairs = R.cancellation_pairs(enriched, keys).cache()
        statuses = R.cancellation_key_status(enriched, pairs, heavy=keys)
        effective = R.transactions_effective(enriched, pairs, statuses, keys)
        audit = R.cancellations_pairable_audit(enriched, pairs, heavy=keys)
        results.append([sorted(map(str, df.collect())) for df in (pairs, statuses, effective, audit)])
    assert results[0] == results[1] and len(results[0][2]) == 2500

    apart = spark.newSession()  # small data would otherwise be broadcast or put together in one task
    apart.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    apart.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left = apart.range(20000).select(F.when(F.col("id") % 5 < 4, "a").otherwise(F.col("id").cast("string")).alias("k"), "id")
    right = left.select("k").distinct().withColumn("v", F.length("k"))
    for how in ("left", "left_semi", "inner"):
        joined = spread_join(left, right, "k", how, heavy_keys(left, "k"), F.col("id"))
        tasks = joined.filter("k = 'a'").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 16000 and max(r["count"] for r in tasks) < 16000 / 3
        assert joined.count() == 20000


def test_match_key_text_encoding(spark):
    row = tx(1, -1, True, IN, 1)
    enriched = R.enrich(spark.createDataFrame([row], SNAPSHOT_SCHEMA)).collect()[0]
    expected = _md5("ACC1", "C1", "2026-02-21", "CAD", "10.000", "100.000", "0.000", "BUY")
    assert enriched["cancel_match_key"] == expected


def test_summary_counts_every_row(spark, small):
    rec = P.reconcile(spark, small)
    summary = R.status_summary(rec.effective).agg(F.sum("row_count")).first()[0]
    assert summary == rec.enriched.count()


def test_results_do_not_depend_on_partitioning(spark, small):
    def run():
        rec = P.reconcile(spark, small)
        pairs = {tuple(r) for r in rec.pairs.collect()}
        flags = sorted((r["row_id"], r["is_cancelled_effective"], r["cancellation_recon_status"] or "")
                       for r in rec.effective.collect())
        return pairs, flags

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
