"""Row numbers within groups that do not put a whole group into one task.

``row_number() over (partition by g order by o)`` sends every row of a group to one task.
Here the rows are sorted globally instead: the sort's range partitioning splits a large
group across many tasks. Each row's global position is its partition's offset (a table
with one row per partition) plus its index inside the partition; a group's first position
comes from a ``min`` per group, combined map-side; the rank is the difference plus one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import materialize


def row_number_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      name: str = "row_number") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order``, like a ranking window."""
    ordered = (df.orderBy(*[F.col(c).asc() for c in group_cols], *order)
               .select("*", F.spark_partition_id().alias("__part"),
                       F.monotonically_increasing_id().alias("__id")))
    ordered = materialize(ordered)
    per_part = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"), F.min("__id").alias("__first_id"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("__part", "__first_id",
                              F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    positioned = (ordered.join(F.broadcast(offsets), "__part")
                  .withColumn("__pos", F.col("__offset") + F.col("__id") - F.col("__first_id")))
    touched = positioned.groupBy(*group_cols, "__part").agg(F.min("__pos").alias("__first"))
    starts = touched.select(*group_cols, "__part",
                            F.min("__first").over(Window.partitionBy(*group_cols)).alias("__start"))
    return (positioned.join(starts, [*group_cols, "__part"])
            .withColumn(name, (F.col("__pos") - F.col("__start") + 1).cast("int"))
            .drop("__part", "__id", "__first_id", "__offset", "__pos", "__start"))
