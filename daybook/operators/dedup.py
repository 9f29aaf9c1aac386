"""Keeping the newest delivered row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first() -> list[Column]:
    """Newest delivery first; among equal load times, the later file name."""
    return [F.col("__ingested_at").desc(), F.col("__source_file").desc()]


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``keys`` (NULL keys group together): the first row by ``order``.

    ``row_number() == 1`` is planned as a window group limit: Spark keeps the top row of
    each key inside every map task before the shuffle, so a key with many copies sends
    at most one row per task across the network. Rows tied on every ordering column may
    win either way; the order uses only load time and file name so that a query reading
    a few columns of a snapshot still prunes the rest.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or newest_first()))
    return (df.withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1)
              .drop("__rank"))


def date_range_filter(df: DataFrame, column: str, start_ds: str | None, end_ds: str | None) -> DataFrame:
    """Rows whose ``column`` lies in the inclusive range; a missing bound is open."""
    if start_ds is not None:
        df = df.filter(F.col(column) >= F.lit(str(start_ds)).cast("date"))
    if end_ds is not None:
        df = df.filter(F.col(column) <= F.lit(str(end_ds)).cast("date"))
    return df
