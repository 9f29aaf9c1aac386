"""Written intermediate tables of the corpus jobs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.session import new_work_dir


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from the files, whatever executors are lost, and Spark knows
    the table's size, so it broadcasts it in a join only if it is small.
    """
    path = f"{new_work_dir(table.sparkSession, name)}"
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def attach(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``right`` to ``left`` on equal keys, where null equals null; keys stay once."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    equal = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return left.join(right, equal, how).drop(*(f"_{k}" for k in keys))


def widened(schema: StructType, columns: str) -> StructType:
    """A schema with more columns at its end, given as in ``CREATE TABLE``."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])
