"""Reading the input tables of a folder (one Parquet dataset per table)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BRONZE_TABLES = (
    "bronze_transactions", "bronze_accounts", "bronze_clients", "bronze_parties",
    "bronze_addresses", "bronze_positions", "bronze_securities", "bronze_trades",
)


def feed_of(table: str) -> str:
    """The feed that fills a bronze table."""
    return "associated_parties" if table == "bronze_parties" else table.removeprefix("bronze_")


@dataclass(frozen=True)
class Tables:
    """A folder of tables and, by table name, rows that have come since. Jobs take it in place of a folder."""
    folder: str
    added: Mapping[str, DataFrame]


def read_table(spark: SparkSession, folder: str | Tables, name: str) -> DataFrame:
    """Read table ``name`` stored under ``folder`` as ``<name>.parquet``, with its added rows if there are any."""
    if isinstance(folder, str):
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    held = read_table(spark, folder.folder, name)
    if name not in folder.added:
        return held
    rows = folder.added[name]
    known = {c.lower() for c in rows.columns}
    return held.unionByName(rows.select(*[
        (F.col(f.name) if f.name.lower() in known else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in held.schema.fields]))
