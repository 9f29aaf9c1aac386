"""Cancellation reconciliation: which transactions are really cancelled.

A cancelled buy or sell comes back as a reversal with opposite signs. Rows that could
reverse each other share a sign-blind *match key*; within a key, the n-th positive row
pairs with the n-th negative row. Each key then gets a status, and every transaction an
effective cancelled flag.

Plan shape: the key filter is a semi-join; the ranking within (key, side) is a global
sort (``ranking.row_number_within``), so even a key holding a large share of all rows is
ranked by many tasks; pairing is an equi-join on (key, rank), whose hash spreads a hot
key by rank; key statistics are partial (map-side) aggregations. Joins on the key alone take
the keys that hold a large share of the rows as ``heavy`` and spread these by row
(``skew.spread_join``); the results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.fingerprints import md5_of
from daybook.operators.ranking import row_number_within
from daybook.operators.skew import spread_join

START_DATE = "2026-02-17"
KEY = "cancel_match_key"

# Reconciliation statuses and their fixed notes, in the order they are tested.
STATUS_NOTES = {
    "PAIRED_OK_PRE_CUTOVER": "Pre-cutover trade date, but a matching reversal was found in the available "
                             "warehouse data.",
    "ORPHAN_PRE_CUTOVER": "Pre-cutover trade date; a matching reversal was not found in warehouse history.",
    "RECONCILED_ALL_CANCELLED": "All rows in this group are cancelled and the group nets to zero; treat all "
                                "as cancelled.",
    "PAIRED_OK": "Cancelled rows were successfully paired with exact reversals.",
    "PAIRING_INCOMPLETE": "Some cancelled rows could not be deterministically paired to exact reversals; "
                          "investigate missing/duplicate legs or key collisions.",
}

# Reversal codes and the original codes they undo.
CODE_FAMILIES = {"BUY": "BUY", "XBY": "BUY", "SEL": "SEL", "XSL": "SEL"}

ROW_ID_FIELDS = ("process_date", "time_sequencer", "account_number", "cusip", "trade_date", "settlement_date",
                 "currency", "transaction_code", "quantity", "cash_amount", "cost", "journal_reference_number",
                 "description")


def _code_family():
    code = F.col("transaction_code")
    expr = None
    for source, family in CODE_FAMILIES.items():
        expr = F.when(code == source, F.lit(family)) if expr is None else expr.when(code == source, F.lit(family))
    return expr.otherwise(code)


def enrich(snapshot: DataFrame, row_id_fields=ROW_ID_FIELDS) -> DataFrame:
    """Add ``cancel_match_key`` (sign-blind, trade date left out) and ``row_id`` (row fingerprint)."""
    match_key = md5_of([F.col("account_number"), F.col("cusip"), F.col("settlement_date"), F.col("currency"),
                        F.abs("quantity"), F.abs("cash_amount"), F.abs("cost"), _code_family()])
    return snapshot.withColumns({KEY: match_key, "row_id": md5_of([F.col(c) for c in row_id_fields])})


def cancelled_keys(enriched: DataFrame) -> DataFrame:
    """Distinct match keys with at least one cancelled row."""
    return enriched.filter(F.col("is_cancelled")).select(KEY).distinct()


def of_cancelled_keys(enriched: DataFrame, heavy: Sequence[str] = ()) -> DataFrame:
    """The rows whose match key has a cancelled row."""
    return spread_join(enriched, cancelled_keys(enriched), KEY, "left_semi", heavy, F.col("row_id"))


def _side():
    def sign(c):
        return F.signum(F.col(c)).cast("int")
    q, cash, cost = (F.coalesce(F.col(c), F.lit(0)) for c in ("quantity", "cash_amount", "cost"))
    return (F.when(q != 0, sign("quantity")).when(cash != 0, sign("cash_amount"))
            .when(cost != 0, sign("cost")).otherwise(F.lit(0)))


def cancellation_pairs(enriched: DataFrame, heavy: Sequence[str] = ()) -> DataFrame:
    """Both legs of every pair: (cancel_match_key, row_id, pair_id).

    Within keys that have a cancellation, rows are split by side and ranked: cancelled
    first, then description (NULL as ''), time_sequencer (NULLs last), row_id. The
    positive row of rank n pairs with the negative row of rank n.
    """
    candidates = (of_cancelled_keys(enriched, heavy)
                  .select(KEY, "row_id", "is_cancelled", "description", "time_sequencer",
                          _side().alias("side"))
                  .filter(F.col("side") != 0))
    candidates = candidates.withColumns({
        "__cancel_first": F.when(F.col("is_cancelled"), 0).otherwise(1),
        "__description": F.coalesce(F.col("description"), F.lit(""))})
    order = [F.col("__cancel_first").asc(), F.col("__description").asc(),
             F.col("time_sequencer").asc_nulls_last(), F.col("row_id").asc()]
    ranked = row_number_within(candidates, [KEY, "side"], order, "match_rank").select(
        KEY, "side", "row_id", "match_rank")
    pos = ranked.filter(F.col("side") == 1).select(KEY, "match_rank", F.col("row_id").alias("pos_id"))
    neg = ranked.filter(F.col("side") == -1).select(KEY, "match_rank", F.col("row_id").alias("neg_id"))
    paired = pos.join(neg, [KEY, "match_rank"], "inner")
    return paired.select(
        KEY,
        F.explode(F.array("pos_id", "neg_id")).alias("row_id"),
        md5_of([F.col(KEY), F.col("pos_id"), F.col("neg_id")]).alias("pair_id"))


def key_statistics(enriched: DataFrame, pairs: DataFrame, heavy: Sequence[str] = ()) -> DataFrame:
    """Per key with a cancelled row: earliest trade date, row counts, paired cancelled rows and net amounts."""
    bucket = of_cancelled_keys(enriched, heavy).groupBy(KEY).agg(
        F.min("trade_date").alias("min_trade_date"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(F.col("is_cancelled"), F.lit(False))).alias("cancelled_rows"),
        F.sum("quantity").alias("net_quantity"),
        F.sum("cash_amount").alias("net_cash"),
        F.sum("cost").alias("net_cost"))
    paired = (enriched.filter(F.col("is_cancelled")).select(KEY, "row_id")
              .join(pairs.select(KEY, "row_id"), [KEY, "row_id"], "inner")
              .groupBy(KEY).agg(F.count(F.lit(1)).alias("paired_cancelled_rows")))
    return (bucket.join(paired, KEY, "left")
            .withColumn("paired_cancelled_rows", F.coalesce(F.col("paired_cancelled_rows"), F.lit(0)))
            .withColumn("nets_to_zero_all_cancelled",
                        (F.col("cancelled_rows") == F.col("total_rows"))
                        & F.coalesce((F.col("net_quantity") == 0) & (F.col("net_cash") == 0)
                                     & (F.col("net_cost") == 0), F.lit(False))))


def cancellation_key_status(enriched: DataFrame, pairs: DataFrame, start_date: str = START_DATE,
                            heavy: Sequence[str] = ()) -> DataFrame:
    """One status and note per key that has a cancelled row."""
    stats = key_statistics(enriched, pairs, heavy)
    start = F.lit(start_date).cast("date")
    pre = F.col("min_trade_date") < start
    all_paired = F.col("paired_cancelled_rows") == F.col("cancelled_rows")
    status = (F.when(pre & all_paired, "PAIRED_OK_PRE_CUTOVER")
              .when(pre, "ORPHAN_PRE_CUTOVER")
              .when(F.col("nets_to_zero_all_cancelled"), "RECONCILED_ALL_CANCELLED")
              .when(all_paired, "PAIRED_OK")
              .otherwise("PAIRING_INCOMPLETE"))
    note = None
    for name, text in STATUS_NOTES.items():
        cond = F.col("cancellation_recon_status") == name
        note = F.when(cond, F.lit(text)) if note is None else note.when(cond, F.lit(text))
    return (stats.select(KEY, (F.col("min_trade_date") >= start).alias("is_in_coverage"),
                         status.alias("cancellation_recon_status"))
            .withColumn("cancellation_note", note))


def transactions_effective(enriched: DataFrame, pairs: DataFrame, keys: DataFrame,
                           heavy: Sequence[str] = ()) -> DataFrame:
    """Every transaction with its key's status and ``is_cancelled_effective`` (never NULL)."""
    in_pair = pairs.select(KEY, "row_id", F.lit(True).alias("__in_pair"))
    joined = spread_join(enriched.join(in_pair, [KEY, "row_id"], "left"),
                         keys.select(KEY, "cancellation_recon_status", "cancellation_note"), KEY, "left", heavy,
                         F.col("row_id"))
    effective = (F.coalesce(F.col("is_cancelled"), F.lit(False))
                 | F.coalesce(F.col("__in_pair"), F.lit(False))
                 | F.coalesce(F.col("cancellation_recon_status") == "RECONCILED_ALL_CANCELLED", F.lit(False)))
    return joined.withColumn("is_cancelled_effective", effective).select(
        *enriched.columns, "cancellation_recon_status", "cancellation_note", "is_cancelled_effective")


def status_summary(effective: DataFrame) -> DataFrame:
    """Row counts and net cash per (status, effective flag)."""
    return effective.groupBy("cancellation_recon_status", "is_cancelled_effective").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("cash_amount").cast("decimal(28,3)").alias("net_cash"))


# ---- audits ------------------------------------------------------------------------------

REQUIRED_ENRICHED = ("account_number", "transaction_code", "trade_date", "settlement_date", "currency", KEY,
                     "row_id")


def enriched_not_null_audit(enriched: DataFrame, required=REQUIRED_ENRICHED) -> DataFrame:
    """Rows missing a field the match key or pairing needs, naming the missing fields."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                       lambda x: x.isNotNull())
    any_null = None
    for c in required:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return enriched.filter(any_null).select("row_id", "journal_reference_number", "process_date",
                                            missing.alias("null_columns"))


def reconciliation_unique_audit(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Repeated keys of the keys table and repeated (key, row_id) of the pairs table."""
    dup_keys = (keys.groupBy(KEY).count().filter(F.col("count") > 1)
                .select(F.lit("keys_cancel_match_key").alias("check_name"), F.col(KEY).alias("key_value"),
                        F.col("count").alias("n")))
    dup_pairs = (pairs.groupBy(KEY, "row_id").count().filter(F.col("count") > 1)
                 .select(F.lit("pairs_key_row_id").alias("check_name"),
                         F.concat_ws("|", KEY, "row_id").alias("key_value"), F.col("count").alias("n")))
    return dup_keys.unionByName(dup_pairs)


def pair_net_zero_audit(pairs: DataFrame, enriched: DataFrame) -> DataFrame:
    """Pairs that are not exactly two rows netting to zero in quantity, cash and cost."""
    legs = enriched.select(KEY, "row_id", "quantity", "cash_amount", "cost", F.lit(1).alias("__leg"))
    per_pair = (pairs.join(legs, [KEY, "row_id"], "left").groupBy("pair_id").agg(
        F.count("__leg").alias("rows_joined"),
        F.sum("quantity").cast("decimal(28,3)").alias("net_quantity"),
        F.sum("cash_amount").cast("decimal(28,3)").alias("net_cash"),
        F.sum("cost").cast("decimal(28,3)").alias("net_cost")))
    bad = ((F.col("rows_joined") != 2)
           | (F.coalesce(F.col("net_quantity"), F.lit(0)) != 0)
           | (F.coalesce(F.col("net_cash"), F.lit(0)) != 0)
           | (F.coalesce(F.col("net_cost"), F.lit(0)) != 0))
    return per_pair.filter(bad)


def cancellations_pairable_audit(enriched: DataFrame, pairs: DataFrame, start_date: str = START_DATE,
                                 heavy: Sequence[str] = ()) -> DataFrame:
    """In-coverage keys with unpaired cancelled rows, unless all are cancelled and net to zero."""
    stats = key_statistics(enriched, pairs, heavy)
    in_coverage = F.col("min_trade_date") >= F.lit(start_date).cast("date")
    return stats.filter(in_coverage & (F.col("paired_cancelled_rows") < F.col("cancelled_rows"))
                        & ~F.col("nets_to_zero_all_cancelled")).select(
        KEY, "total_rows", "cancelled_rows", F.col("paired_cancelled_rows").cast("bigint"))
