"""Business calendar: market holidays, business days and the delivery-to-as-of map.

Calendars are day-sized tables: their row count is the number of days in a range, so
they stay small whatever the data volume. Facts meet them through equi-joins on a
date column, which adaptive execution turns into broadcast joins at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAD_DAYS = 60
LOOKBACK_DAYS = 31
MAX_LAG_DAYS = 14
FILE_DATE_PATTERN = r"^.*_(\d{6})\d*\.txt$"


def two_digit_year_date(text: Column, pattern: str = "M/d/yy") -> Column:
    """Parse a date with a two-digit year: 69-99 are 19yy, 00-68 are 20yy; bad text is NULL."""
    parsed = F.try_to_date(text, pattern)
    return F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)


def file_date_digits(name: Column) -> Column:
    """The six date digits of a file name ``<prefix>_YYMMDD[digits].txt`` (NULL if absent)."""
    return F.nullif(F.regexp_extract(name, FILE_DATE_PATTERN, 1), F.lit(""))


def file_date(name: Column) -> Column:
    """The file date (20yy), NULL when the name has no date or the digits are not a date."""
    return F.try_to_date(F.concat(F.lit("20"), file_date_digits(name)), "yyyyMMdd")


def source_file_date(source_file: Column) -> Column:
    """File date of a loaded file name: the six digits after the last '_' as yymmdd."""
    digits = F.substring(F.substring_index(source_file, "_", -1), 1, 6)
    return F.try_to_date(F.concat(F.lit("20"), digits), "yyyyMMdd")


def market_holidays(holiday_rows: DataFrame) -> DataFrame:
    """Dates on which both the US and Canadian markets are fully closed (type B).

    Only the newest reference file (by name) counts; region and type must match exactly.
    """
    newest = holiday_rows.agg(F.max("source_file").alias("source_file"))
    counted = (holiday_rows.join(newest, "source_file", "left_semi")
               .filter(F.col("region_code").isin("USA", "CAN") & (F.col("holiday_type") == "B"))
               .select(two_digit_year_date(F.col("holiday")).alias("holiday_date"), "region_code")
               .filter(F.col("holiday_date").isNotNull()))
    return (counted.groupBy("holiday_date").agg(F.count_distinct("region_code").alias("regions"))
            .filter(F.col("regions") == 2).select("holiday_date"))


def days_between(bounds: DataFrame, start: str = "from_date", end: str = "to_date") -> DataFrame:
    """One row per calendar day of the inclusive range in the one-row ``bounds``."""
    return bounds.select(F.explode(F.sequence(F.col(start), F.col(end))).alias("day"))


def flag_days(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add is_weekend, is_holiday and is_business_day to a column ``day``."""
    marked = holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("is_holiday"))
    return (days.join(marked, "day", "left")
            .select("day",
                    (F.weekday("day") >= 5).alias("is_weekend"),
                    F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"))
            .withColumn("is_business_day", ~F.col("is_weekend") & ~F.col("is_holiday")))


def previous_business_days(days: DataFrame, holidays: DataFrame, day_col: str = "day",
                           lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """For each distinct ``day_col``: the latest business day strictly before it.

    Looks back ``lookback`` days; if none is open, the day before. Every day expands to
    its candidate days, which an anti-join against holidays and a max per day reduce:
    a parallel plan with no ordered window.
    """
    distinct_days = days.select(F.col(day_col).alias("day")).filter(F.col("day").isNotNull()).distinct()
    candidates = distinct_days.select(
        "day", F.explode(F.sequence(F.date_sub("day", lookback), F.date_sub("day", 1))).alias("candidate"))
    open_candidates = (candidates.filter(F.weekday("candidate") < 5)
                       .join(holidays.select(F.col("holiday_date").alias("candidate")), "candidate", "left_anti"))
    latest = open_candidates.groupBy("day").agg(F.max("candidate").alias("previous_business_day"))
    return (distinct_days.join(latest, "day", "left")
            .select(F.col("day").alias(day_col),
                    F.coalesce(F.col("previous_business_day"), F.date_sub("day", 1)).alias("previous_business_day")))


def delivery_bounds(bronze: DataFrame, pad_days: int = PAD_DAYS) -> DataFrame:
    """One row: earliest and latest file dates of a bronze table's files, widened by ``pad_days``."""
    dates = bronze.select(source_file_date(F.col("__source_file")).alias("d"))
    return dates.agg(F.date_sub(F.min("d"), pad_days).alias("from_date"),
                     F.date_add(F.max("d"), pad_days).alias("to_date"))


def literal_bounds(spark, from_date: str, to_date: str) -> DataFrame:
    return spark.range(1).select(F.lit(from_date).cast("date").alias("from_date"),
                                 F.lit(to_date).cast("date").alias("to_date"))


def business_day_calendar(bounds: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per day of the range with weekend, holiday and business-day flags."""
    days = flag_days(days_between(bounds), holidays)
    previous = previous_business_days(days, holidays)
    return days.join(previous, "day", "left").select(
        "day", "is_weekend", "is_holiday", "is_business_day", "previous_business_day")


def _closure_cause(is_weekend: Column, is_holiday: Column) -> Column:
    return (F.when(is_weekend & is_holiday, "weekend and both markets closed")
            .when(is_weekend, "weekend").when(is_holiday, "both markets closed"))


REASON_KINDS = {
    "NO_EXTRACT": "nothing is delivered",
    "NO_PRIOR_DAY": "the first delivery of this calendar describes no known day",
    "NORMAL": "the delivery is on time",
    "DELAYED": "the delivery comes after closed days",
}


def as_of_date_map(calendar: DataFrame) -> DataFrame:
    """Map each delivery day to the business day its extract describes.

    Closed days map to NULL, as does the first extract day of the range. The calendar
    is day-sized, so the ordered window here runs over a few hundred rows.
    """
    ordered = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior_open = F.max(F.when(F.col("is_business_day"), F.col("day"))).over(ordered)
    mapped = calendar.select(
        "day", "is_weekend", "is_holiday", "is_business_day",
        F.when(F.col("is_business_day"), prior_open).alias("data_as_of_date"))
    mapped = mapped.withColumn("lag_days", F.datediff("day", "data_as_of_date").cast("int"))

    delayed = mapped.filter(F.col("lag_days") > 1)
    skipped = (delayed.select("day", F.explode(F.sequence(F.date_add("data_as_of_date", 1),
                                                          F.date_sub("day", 1))).alias("skipped"))
               .join(calendar.select(F.col("day").alias("skipped"), "is_weekend", "is_holiday"), "skipped")
               .filter(F.col("is_weekend") | F.col("is_holiday"))
               .select("day", F.struct("skipped", _closure_cause(F.col("is_weekend"), F.col("is_holiday"))
                                       .alias("cause")).alias("s"))
               .groupBy("day")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list("s")),
                                             lambda s: F.concat(s["skipped"].cast("string"), F.lit(" ("),
                                                                s["cause"], F.lit(")"))), ", ").alias("skipped")))

    kind = (F.when(~F.col("is_business_day"), "NO_EXTRACT")
            .when(F.col("data_as_of_date").isNull(), "NO_PRIOR_DAY")
            .when(F.col("lag_days") == 1, "NORMAL").otherwise("DELAYED"))
    meaning = F.create_map(*[F.lit(x) for pair in REASON_KINDS.items() for x in pair])
    # Parts that do not apply are NULL and drop out of the sentence.
    closed = _closure_cause(F.col("is_weekend"), F.col("is_holiday"))
    reason = F.concat_ws(
        ", ", F.concat(F.col("day").cast("string"), F.lit(": "), F.element_at(meaning, kind)),
        F.concat(F.lit("closed for "), closed),
        F.concat(F.lit("as of "), F.col("data_as_of_date").cast("string")),
        F.concat(F.lit("lag in days "), F.col("lag_days").cast("string")),
        F.concat(F.lit("closed in between "), F.col("skipped")))
    return (mapped.join(skipped, "day", "left")
            .select(F.col("day").alias("__data_snapshot_date"), "data_as_of_date", "lag_days",
                    kind.alias("reason_kind"), reason.alias("reason"))
            .orderBy("__data_snapshot_date"))


def calendar_mapping_audit(mapping: DataFrame, calendar: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Closed days with an as-of date, open days without one, wrong direction, lag out of range."""
    whole_range = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flags = calendar.select(
        F.col("day").alias("__data_snapshot_date"), "is_business_day",
        F.min(F.when(F.col("is_business_day"), F.col("day"))).over(whole_range).alias("first_open"))
    joined = mapping.join(flags, "__data_snapshot_date")
    day, as_of, lag = F.col("__data_snapshot_date"), F.col("data_as_of_date"), F.col("lag_days")
    checks = F.array(
        F.when(~F.col("is_business_day") & as_of.isNotNull(), F.lit("CLOSED_DAY_HAS_AS_OF")),
        F.when(F.col("is_business_day") & as_of.isNull() & (day != F.col("first_open")),
               F.lit("OPEN_DAY_MISSING_AS_OF")),
        F.when(as_of >= day, F.lit("AS_OF_NOT_BEFORE_DELIVERY")),
        F.when((lag < 1) | (lag > max_lag_days), F.lit("LAG_OUT_OF_RANGE")))
    return (joined.select(F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check_name"),
                          "__data_snapshot_date", "data_as_of_date", "lag_days"))


def calendar_monotonic_audit(mapping: DataFrame) -> DataFrame:
    """Days whose as-of date is below that of the nearest earlier mapped day."""
    mapped = mapping.filter(F.col("data_as_of_date").isNotNull())
    w = Window.orderBy("__data_snapshot_date")
    return (mapped.select("__data_snapshot_date", "data_as_of_date",
                          F.lag("data_as_of_date").over(w).alias("previous_as_of_date"))
            .filter(F.col("data_as_of_date") < F.col("previous_as_of_date")))


def delivery_date_coverage_audit(feeds: dict[str, DataFrame], mapping: DataFrame) -> DataFrame:
    """Delivery dates of the loaded feeds that the as-of map does not cover."""
    dated = None
    for name, bronze in feeds.items():
        part = (bronze.select(source_file_date(F.col("__source_file")).alias("delivery_date"))
                .filter(F.col("delivery_date").isNotNull()).distinct()
                .withColumn("feed", F.lit(name)))
        dated = part if dated is None else dated.unionByName(part)
    covered = mapping.select(F.col("__data_snapshot_date").alias("delivery_date"))
    return (dated.join(covered, "delivery_date", "left_anti")
            .groupBy("delivery_date").agg(F.array_sort(F.collect_set("feed")).alias("feeds")))
