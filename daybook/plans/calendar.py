"""Calendar jobs: holidays from the reference file, business days and the as-of map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import calendar as K
from daybook.tables import read_table


def market_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return K.market_holidays(read_table(spark, folder, "holiday_rows"))


def business_day_calendar(spark: SparkSession, folder: str, from_date: str | None = None,
                          to_date: str | None = None) -> DataFrame:
    """Calendar over the given range, or the transaction files' dates widened by 60 days."""
    holidays = market_holidays(spark, folder)
    if from_date is None or to_date is None:
        bounds = K.delivery_bounds(read_table(spark, folder, "bronze_transactions"))
    else:
        bounds = K.literal_bounds(spark, from_date, to_date)
    return K.business_day_calendar(bounds, holidays)


def as_of_date_map(spark: SparkSession, folder: str) -> DataFrame:
    return K.as_of_date_map(business_day_calendar(spark, folder))


def calendar_mapping_audit(spark: SparkSession, folder: str, max_lag_days: int = K.MAX_LAG_DAYS) -> DataFrame:
    calendar = business_day_calendar(spark, folder)
    return K.calendar_mapping_audit(K.as_of_date_map(calendar), calendar, max_lag_days)


def calendar_monotonic_audit(spark: SparkSession, folder: str) -> DataFrame:
    return K.calendar_monotonic_audit(as_of_date_map(spark, folder))


def delivery_date_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    feeds = {name: read_table(spark, folder, name)
             for name in ("bronze_transactions", "bronze_accounts", "bronze_clients")}
    return K.delivery_date_coverage_audit(feeds, as_of_date_map(spark, folder))
