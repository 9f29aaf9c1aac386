"""Joins that keep the rows of a heavy key spread over many tasks.

A join sends all rows of a key to one task. ``heavy_keys`` finds the few keys that hold a
large share of a table in one pass with a sketch of fixed size; ``spread_join`` then gives
their rows a salt and repeats the other side's single row for each salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 0.01
SALTS = 64


def heavy_keys(rows: DataFrame, key: str, share: float = SHARE) -> list:
    """The keys, at most ``1 / share``, that hold more than about ``share`` of the rows; never null."""
    most = int(1 / share)
    top = F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(100 * most))
    found = rows.agg(top.alias("top"), F.count(F.lit(1)).alias("total")).first()
    return [x["item"] for x in found["top"] if x["count"] > share * found["total"]]


def spread_join(rows: DataFrame, table: DataFrame, key: str, how: str, heavy: Sequence, by: Column,
                salts: int = SALTS) -> DataFrame:
    """``rows.join(table, key, how)`` where ``table`` has one row per key.

    Rows of a key in ``heavy`` are dealt out by ``by``, any column that varies among them. The
    result does not depend on ``heavy``.
    """
    if not heavy:
        return rows.join(table, key, how)
    is_heavy = F.col(key).isin(list(heavy))
    salted = rows.withColumn("__salt", F.when(is_heavy, F.pmod(F.xxhash64(by), F.lit(salts)).cast("int")).otherwise(0))
    repeated = table.withColumn("__salt", F.explode(
        F.when(is_heavy, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return salted.join(repeated, [key, "__salt"], how).drop("__salt")
