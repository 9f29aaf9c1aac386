"""Type 2 history of snapshot tables, and reading it as of a day.

A version is a stretch of consecutive snapshot dates on which a key is present with an
unchanged row hash. The one-pass build numbers the distinct snapshot dates, compares
each row with the key's previous row (``lag`` over the key's days), and keeps the first row
of each version, with the date of its last. Windows are partitioned by key, so a key's work is
bounded by the number of snapshot dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "__data_as_of_date"
SYSTEM_COLUMNS = ("__ingested_at", DAY)
NULL_SENTINEL = "\u2400"  # SYMBOL FOR NULL: no Latin-1 feed text can contain it


def scd_hash(columns: Sequence[str]) -> Column:
    """MD5 of the columns' text joined by '|', NULL replaced by a fixed sentinel."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_SENTINEL))
                                    for c in columns]))


def snapshot_dates(snapshot: DataFrame) -> DataFrame:
    """Distinct snapshot dates numbered 1.. with the following date.

    One row per day of data, so its size is bounded by the calendar, never by the data
    volume; joins to it are broadcast.
    """
    dates = snapshot.select(F.col(DAY).alias("snapshot_date")).filter(F.col("snapshot_date").isNotNull()).distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select("snapshot_date", F.row_number().over(w).alias("snapshot_number"),
                        F.lead("snapshot_date").over(w).alias("next_snapshot_date"))


def scd2_history(snapshot: DataFrame, key: str, excluded: Sequence[str] = SYSTEM_COLUMNS,
                 dates: DataFrame | None = None) -> DataFrame:
    """One row per version: the snapshot columns, ``scd_hash``, ``valid_from`` and ``valid_to``.

    ``dates`` are the numbered snapshot dates, by default those of ``snapshot``.
    """
    value_columns = [c for c in snapshot.columns if c not in excluded]
    dates = snapshot_dates(snapshot) if dates is None else dates
    rows = (snapshot.filter(F.col(DAY).isNotNull())
            .select(*[F.col(f"`{c}`") for c in value_columns], scd_hash(value_columns).alias("scd_hash"),
                    F.col(DAY).alias("snapshot_date"))
            .join(F.broadcast(dates.select("snapshot_date", "snapshot_number")), "snapshot_date"))
    by_key = Window.partitionBy(key).orderBy("snapshot_number")
    prev_number = F.lag("snapshot_number").over(by_key)
    prev_hash = F.lag("scd_hash").over(by_key)
    starts = (prev_number.isNull() | (prev_number != F.col("snapshot_number") - 1)
              | (prev_hash != F.col("scd_hash")))
    flagged = rows.withColumn("__starts", starts)
    edges = (flagged.withColumn("__ends", F.coalesce(F.lead("__starts").over(by_key), F.lit(True)))
             .filter("__starts OR __ends"))
    # After a first row that is not also the last one, the next edge is the version's last row.
    last = F.when(F.col("__ends"), F.col("snapshot_number")).otherwise(F.lead("snapshot_number").over(by_key))
    versions = edges.withColumn("last_number", last).filter("__starts")
    following = dates.select(F.col("snapshot_number").alias("last_number"),
                             F.col("next_snapshot_date").alias("valid_to"))
    return (versions.join(F.broadcast(following), "last_number", "left")
            .select(*[F.col(f"`{c}`") for c in value_columns], "scd_hash",
                    F.col("snapshot_date").alias("valid_from"), "valid_to"))


def scd2_merge(history: DataFrame, day_snapshot: DataFrame, key: str, day: str,
               excluded: Sequence[str] = SYSTEM_COLUMNS) -> DataFrame:
    """Merge one new snapshot date into a history built from earlier dates.

    Open versions whose key is missing or whose hash changed close on ``day``; changed and
    new keys open a version from ``day``. Closed versions pass through untouched.
    """
    value_columns = [c for c in day_snapshot.columns if c not in excluded]
    day_lit = F.lit(day).cast("date")
    incoming = day_snapshot.select(*[F.col(f"`{c}`") for c in value_columns],
                                   scd_hash(value_columns).alias("scd_hash"))
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    matched = open_.alias("h").join(incoming.select(F.col(key).alias("__k"), F.col("scd_hash").alias("__h")),
                                    F.col(f"h.{key}").eqNullSafe(F.col("__k")), "left")
    kept = matched.withColumn(
        "valid_to", F.when(F.col("__h").isNotNull() & (F.col("__h") == F.col("h.scd_hash")), F.lit(None).cast("date"))
        .otherwise(day_lit)).select(*history.columns)
    unchanged = open_.select(key, "scd_hash")
    opened = (incoming.join(unchanged, incoming[key].eqNullSafe(unchanged[key]) &
                            (incoming["scd_hash"] == unchanged["scd_hash"]), "left_anti")
              .withColumn("valid_from", day_lit).withColumn("valid_to", F.lit(None).cast("date"))
              .select(*history.columns))
    return closed.unionByName(kept).unionByName(opened)


def in_effect(day: Column) -> Column:
    """Whether a version is in effect on ``day``."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))


def scd2_splice(history: DataFrame, snapshot: DataFrame, key: str, days: Sequence[str], dates: DataFrame,
                excluded: Sequence[str] = SYSTEM_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Correct a history for snapshot days that were delivered again, late or for the first time.

    ``snapshot`` holds all rows of ``days`` as they are now, and ``dates`` all numbered snapshot
    dates, these included. Only keys whose row on one of the days differs from the version in
    effect there change. Returns these keys and all their versions; the versions of all other
    keys stand as they are, so that together they equal a history built anew.
    """
    value_columns = [c for c in snapshot.columns if c not in excluded]
    corrected = [F.lit(str(d)).cast("date") for d in days]
    now = snapshot.filter(F.col(DAY).isin(corrected)).select(
        F.col(DAY).alias("snapshot_date"), *[F.col(f"`{c}`") for c in value_columns], scd_hash(value_columns).alias("scd_hash"))
    before = history.select(key, "scd_hash", F.explode(F.filter(F.array(*corrected), in_effect)).alias("snapshot_date"))
    # A key whose rows on the days are the same before and now has equal counts of each row on both sides.
    sides = before.withColumn("n", F.lit(1)).unionByName(now.select(key, "scd_hash", "snapshot_date", F.lit(-1).alias("n")))
    changed = sides.groupBy(key, "scd_hash", "snapshot_date").agg(F.sum("n").alias("n")).filter("n <> 0").select(
        F.col(key).alias("__changed")).distinct()

    def of_changed(rows: DataFrame) -> DataFrame:
        return rows.join(changed, F.col(key).eqNullSafe(F.col("__changed")), "left_semi")

    kept = (of_changed(history).join(F.broadcast(dates.agg(F.collect_list("snapshot_date").alias("all_dates"))))
            .withColumn(DAY, F.explode(F.filter("all_dates", lambda d: in_effect(d) & ~d.isin(corrected))))
            .select(DAY, *[F.col(f"`{c}`") for c in value_columns]))
    rows = kept.unionByName(of_changed(now).withColumnRenamed("snapshot_date", DAY).drop("scd_hash"))
    return changed.withColumnRenamed("__changed", key), scd2_history(rows, key, excluded, dates)


def versions_on_days(history: DataFrame, start_ds: str, end_ds: str) -> DataFrame:
    """One row per (day, version) in effect, for every calendar day of [start_ds, end_ds].

    Each version expands to exactly the days it covers inside the range, so the work is
    proportional to the output; no range join is needed.
    """
    start, end = F.lit(start_ds).cast("date"), F.lit(end_ds).cast("date")
    first = F.greatest(F.col("valid_from"), start)
    last = F.least(F.coalesce(F.date_sub("valid_to", 1), end), end)
    return (history.filter(first <= last)
            .withColumn("day", F.explode(F.sequence(first, last))))


def accounts_as_of(history: DataFrame, start_ds: str, end_ds: str) -> DataFrame:
    return versions_on_days(history, start_ds, end_ds).select(
        "day", "account_number", "client_code", "status", "scd_hash", "valid_from", "valid_to")


def midnight_utc(day: Column) -> Column:
    """The instant a day starts in UTC, whatever the session time zone."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0),
                            F.lit("UTC"))


def uncovered(history: DataFrame, key: str, start_ds: str, end_ds: str) -> DataFrame:
    """Per key, the stretches of [start_ds, end_ds] in which no version is in effect, as ``gaps``.

    ``gaps`` is an array of (since, until), ``until`` being the first day after the stretch. A
    key has at most one version per snapshot date, so its array stays short.
    """
    start, after = F.lit(start_ds).cast("date"), F.date_add(F.lit(end_ds).cast("date"), 1)
    versions = history.filter(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct(F.col("valid_from").alias("since"), F.coalesce("valid_to", after).alias("until")))).alias("versions"))
    none = F.array().cast("array<struct<since:date,until:date>>")

    def gap(since: Column, until: Column) -> Column:
        return F.when(since < until, F.array(F.struct(since.alias("since"), until.alias("until")))).otherwise(none)

    def step(seen: Column, version: Column) -> Column:
        return F.struct(F.greatest(seen["day"], version["until"]).alias("day"),
                        F.concat(seen["gaps"], gap(seen["day"], F.least(version["since"], after))).alias("gaps"))

    return versions.select(key, F.aggregate(
        "versions", F.struct(start.alias("day"), none.alias("gaps")), step,
        lambda seen: F.concat(seen["gaps"], gap(seen["day"], after))).alias("gaps"))


def scd_foreign_key_audit(accounts_history: DataFrame, clients_history: DataFrame, start_ds: str,
                          end_ds: str) -> DataFrame:
    """Per day, account versions in effect whose client has no version in effect.

    Stretches of validity are compared, not days: what a client's versions leave uncovered is
    cut to each of its accounts' versions, and only the days left over become rows.
    """
    start, after = F.lit(start_ds).cast("date"), F.date_add(F.lit(end_ds).cast("date"), 1)
    accounts = accounts_history.filter(F.col("client_code").isNotNull()).select(
        "account_number", "client_code", "valid_from", F.greatest("valid_from", start).alias("since"),
        F.least(F.coalesce("valid_to", after), after).alias("until")).filter("since < until")
    whole = F.array(F.struct(start.alias("since"), after.alias("until")))
    open_days = (accounts.join(uncovered(clients_history, "client_code", start_ds, end_ds), "client_code", "left")
                 .select("account_number", "client_code", "valid_from", "since", "until",
                         F.explode(F.coalesce("gaps", whole)).alias("gap"))
                 .withColumns({"since": F.greatest("since", "gap.since"), "until": F.least("until", "gap.until")})
                 .filter("since < until")
                 .withColumn("day", F.explode(F.sequence("since", F.date_sub("until", 1)))))
    return open_days.select(F.col("day").alias("__audit_ds"), midnight_utc(F.col("day")).alias("__audit_as_of_ts"),
                            "account_number", "client_code", "valid_from")
