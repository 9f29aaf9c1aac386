"""Watching the data itself: deliveries, loads, column shapes, ties and changes between days.

Every report reads whole tables. Rows are reduced by aggregations that combine before the
shuffle, so a day, file or value that holds much of a table is counted by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.calendar import days_between, file_date, flag_days
from daybook.operators.history import snapshot_dates
from daybook.operators.snapshots import DAY, INGESTED


def loaded_files(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """(source_name, file_name, rows) of every file in the bronze tables, given by feed."""
    parts = [table.groupBy(F.col("__source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(feed).alias("source_name"), "file_name", "rows") for feed, table in bronze.items()]
    return reduce(DataFrame.unionByName, parts)


def ledger_reconciliation(ledger: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per file: the rows that the load ledger records and those in bronze, and how they compare.

    Exact repeats of a ledger row count once; loads of one file under different identities add up.
    """
    recorded = (ledger.filter(F.col("source_name").isin(*bronze)).distinct()
                .groupBy("source_name", F.substring_index("raw_file_path", "/", -1).alias("file_name"))
                .agg(F.sum("rows_loaded").alias("recorded")))
    both = recorded.join(loaded_files(bronze), ["source_name", "file_name"], "full")
    held = F.coalesce("rows", F.lit(0))
    status = (F.when(F.col("recorded").isNull(), "NOT_IN_LEDGER").when(held == F.col("recorded"), "MATCH")
              .when(held == 0, "NOT_IN_BRONZE").when(held < F.col("recorded"), "TOO_FEW").otherwise("TOO_MANY"))
    return both.select("source_name", "file_name", F.coalesce("recorded", F.lit(0)).alias("ledger_rows"),
                       held.alias("bronze_rows"), status.alias("status"))


def delivery_gaps(files: DataFrame, holidays: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Business days without a file of a feed, and days with several.

    ``files`` (source_name, file_name) may repeat. The days run from the first to the last
    file date of all feeds; files without a valid date are left out.
    """
    dated = (files.filter(F.col("source_name").isin(*feeds))
             .select("source_name", "file_name", file_date(F.col("file_name")).alias("delivery_date"))
             .filter("delivery_date is not null").distinct())
    delivered = dated.groupBy("source_name", "delivery_date").agg(
        F.array_sort(F.collect_list("file_name")).alias("file_names"))
    days = days_between(dated.agg(F.min("delivery_date").alias("from_date"), F.max("delivery_date").alias("to_date")))
    expected = flag_days(days, holidays).filter("is_business_day").select(
        F.explode(F.array(*map(F.lit, feeds))).alias("source_name"), F.col("day").alias("delivery_date"))
    missing = expected.join(delivered, ["source_name", "delivery_date"], "left_anti").select(
        "source_name", "delivery_date", F.lit("MISSING").alias("status"), F.array().cast("array<string>").alias("file_names"))
    return missing.unionByName(delivered.filter(F.size("file_names") > 1).withColumn("status", F.lit("DUPLICATE")))


def column_profile(bronze: DataFrame, table_name: str) -> DataFrame:
    """Per delivered column and day: rows, missing and distinct values, text lengths.

    ``stopped_arriving`` marks a column without any value on a day though the table's day before had some.
    """
    columns = [c for c in bronze.columns if not c.startswith("__")]
    cells = bronze.select(DAY, *[F.col(f"`{c}`").cast("string").alias(c) for c in columns]).unpivot(
        DAY, columns, "column_name", "value")
    # Equal values are combined first, which makes the distinct count exact without a second shuffle of cells.
    values = cells.groupBy("column_name", DAY, "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.trim("value") == ""
    zero = F.lit(0)
    profile = values.groupBy("column_name", DAY).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(zero)).alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(zero)).alias("blank_count"), F.count("value").alias("distinct_count"),
        F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"))
    nothing = F.col("null_count") + F.col("blank_count") == F.col("row_count")
    before = F.lag(nothing).over(Window.partitionBy("column_name", F.col(DAY).isNull()).orderBy(DAY))
    return profile.select(F.lit(table_name).alias("table_name"), "*",
                          (nothing & ~F.coalesce(before, F.lit(True))).alias("stopped_arriving"))


def _row_hash(columns: Sequence[Column]) -> Column:
    """A 64-bit hash that tells NULL from a value and one column's value from another's."""
    return F.xxhash64(*[part for c in columns for part in (c, c.isNull())])


def key_conflicts(bronze: DataFrame, table_name: str, columns: Sequence[tuple[str, Column]], keys: Sequence[str],
                  day_column: str) -> DataFrame:
    """Snapshot keys whose newest delivered rows differ once typed, with the delivered columns that differ.

    ``columns`` are the snapshot's typed columns and ``keys`` the columns it keeps one row of.
    The tables are first reduced to keys and hashes; only rows of tied keys are read in full.
    """
    typed = dict(columns) | {DAY: F.col(DAY)}
    named = [(f"_key{i}", typed[k]) for i, k in enumerate(keys)]
    names = [n for n, _ in named]
    slim = bronze.select(*[e.alias(n) for n, e in named], INGESTED, _row_hash(list(typed.values())).alias("row_hash"))
    loads = slim.groupBy(*names, INGESTED).agg(
        F.count(F.lit(1)).alias("tied_rows"), F.min("row_hash").alias("low"), F.max("row_hash").alias("high"))
    newest = loads.groupBy(*names).agg(F.max(F.struct(INGESTED, "tied_rows", "low", "high")).alias("newest"))
    tied = newest.filter("newest.low <> newest.high").select(
        *[F.col(n).alias(f"tied{n}") for n in names], F.col(f"newest.{INGESTED}").alias("tied_at"), "newest.tied_rows")

    delivered = sorted(c for c in bronze.columns if c not in ("__source_file", INGESTED))
    rows = bronze.select("*", *[e.alias(n) for n, e in named])
    same = reduce(and_, [F.col(n).eqNullSafe(F.col(f"tied{n}")) for n in names]) & (F.col(INGESTED) == F.col("tied_at"))
    hashes = {c: _row_hash([F.col(f"`{c}`")]) for c in delivered}
    differs = F.array(*[F.when(F.min(h) != F.max(h), F.lit(c)) for c, h in hashes.items()])
    found = rows.join(tied, same).groupBy(*names, "tied_rows").agg(differs.alias("differing"))
    parts = [F.coalesce(F.col(n).cast("string"), F.lit("<null>")) for n, k in zip(names, keys) if k != day_column]
    return found.select(F.lit(table_name).alias("table_name"), F.col(names[list(keys).index(day_column)]).alias("day"),
                        F.concat_ws("|", *parts).alias("key_value"), "tied_rows",
                        F.filter("differing", lambda c: c.isNotNull()).alias("differing_columns"))


def change_log(snapshot: DataFrame, entity_type: str, key: str) -> DataFrame:
    """Entities added, removed or changed (column by column) from one snapshot day to the next.

    Decimal amounts move daily and are not compared. Each entity's days are ordered once; its
    work is bounded by the number of days.
    """
    compared = [f.name for f in snapshot.schema.fields
                if f.name not in (key, INGESTED, DAY) and not f.dataType.typeName().startswith("decimal")]
    dates = snapshot_dates(snapshot)
    last = F.max("snapshot_number").over(Window.partitionBy(F.lit(0)))
    dates = dates.select(F.col("snapshot_date").alias(DAY), "snapshot_number", "next_snapshot_date", last.alias("last_number"))
    rows = snapshot.select(key, DAY, F.struct(*[F.col(c).cast("string").alias(c) for c in compared]).alias("now")).join(
        F.broadcast(dates), DAY)       # one row a day
    days = Window.partitionBy(key).orderBy("snapshot_number")
    number = F.col("snapshot_number")
    rows = rows.withColumns({"before": F.lag("now").over(days), "was": F.lag(number).over(days),
                             "comes": F.lead(number).over(days)})
    follows = F.coalesce(F.col("was") == number - 1, F.lit(False))
    goes = F.coalesce(F.col("comes") != number + 1, F.lit(True)) & (number < F.col("last_number"))

    def event(day: Column, kind: str, column: str | None = None) -> Column:
        old, new = (F.col(f"before.{column}"), F.col(f"now.{column}")) if column else (F.lit(None), F.lit(None))
        return F.struct(day.alias("day"), F.lit(kind).alias("change_type"), F.lit(column).cast("string").alias("column_name"),
                        old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    events = F.array(
        F.when(~follows & (number > 1), event(F.col(DAY), "ADDED")),
        F.when(goes, event(F.col("next_snapshot_date"), "REMOVED")),
        *[F.when(follows & ~F.col(f"before.{c}").eqNullSafe(F.col(f"now.{c}")), event(F.col(DAY), "CHANGED", c))
          for c in compared])
    return rows.select(F.col(key).cast("string").alias("entity_id"),
                       F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).select(
        "e.day", F.lit(entity_type).alias("entity_type"), "entity_id", "e.change_type", "e.column_name", "e.old_value",
        "e.new_value")


def monthly_activity(effective: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cash in and out per client, month and currency, without cancelled transactions.

    A transaction belongs to the client that its account had on the latest snapshot day up to
    its process date. Movements are summed per account and day before accounts are looked up,
    so an account with a large share of all transactions stays small there.
    """
    cash = F.when(~F.col("is_cancelled_effective"), F.coalesce("cash_amount", F.lit(0))).otherwise(F.lit(0))
    daily = effective.groupBy("account_number", F.col("process_date").alias("day"), "currency").agg(
        F.count_if(~F.col("is_cancelled_effective")).alias("kept"), F.count_if("is_cancelled_effective").alias("cancelled"),
        F.sum(F.greatest(cash, F.lit(0))).alias("cash_in"), F.sum(F.least(cash, F.lit(0))).alias("cash_out"))
    owners = accounts.filter(F.col(DAY).isNotNull()).select("account_number", F.col(DAY).alias("day"),
                                                            F.struct("client_code").alias("owner"))
    both = daily.unionByName(owners, allowMissingColumns=True)
    so_far = Window.partitionBy("account_number").orderBy("day", F.col("owner").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    owner = F.when(F.col("account_number").isNotNull() & F.col("day").isNotNull(), F.last("owner", ignorenulls=True).over(so_far))
    owned = both.withColumn("client_code", owner["client_code"]).filter("owner is null")
    money = "decimal(28,3)"
    return owned.groupBy("client_code", F.trunc("day", "month").alias("month"), "currency").agg(
        F.sum("kept").alias("transaction_count"), F.sum("cancelled").alias("cancelled_count"),
        F.sum("cash_in").cast(money).alias("cash_in"), F.sum("cash_out").cast(money).alias("cash_out"),
        (F.sum("cash_in") + F.sum("cash_out")).cast(money).alias("net_cash"))
