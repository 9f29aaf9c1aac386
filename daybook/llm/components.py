"""Connected components of a table of links, and the blocks in which a group is compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it is connected to.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest neighbour. Links and nodes stay in tables; a
    few rounds suffice even for long chains.
    """
    links = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))
                      ).alias("x")).select("x.*").where("a <> b").distinct()
        links = written(small, "links")
        before, state = state, links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())


def in_blocks(rows: DataFrame, group: list[str], node: str, block: int) -> DataFrame:
    """Give the rows of each group to pairs of blocks of about ``block`` rows.

    Adds ``left`` and ``right``, the numbers of two blocks of the group, and ``side``, the
    row's own block. Every two rows of a group meet in exactly one pair if their blocks
    differ, and in (own, own) otherwise, so that no task holds a whole group.
    """
    sizes = written(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).where("size > 1").withColumn(
        "blocks", F.ceil(F.col("size") / block).cast("int")).drop("size"), "group-sizes")
    side = F.pmod(F.xxhash64(node, F.lit(7)), F.col("blocks")).cast("int")
    return rows.join(sizes, group).withColumn("side", side).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"left": F.least("side", "other"), "right": F.greatest("side", "other")}).drop("other", "blocks")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal (non-null) keys in sorted batches, one table a run."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a square table of links, the number of the first row each row is connected to."""
    root = np.arange(len(linked))
    for i in range(len(linked)):
        if root[i] == i:
            reached, edge = np.zeros(len(linked), bool), np.array([i])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(linked[edge].any(0) & ~reached)
            root[reached] = i
    return root


def linked_rows(members: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """For every row with a link: row_id, n_links, component_id and kept.

    ``members`` (row_id, id, class_id) says which class of equal rows each row is in, or
    none; ``classes`` (node, copies) how many rows a class has; ``found`` (node, links,
    root) the links that a comparison found for a class, and a class it is connected to.
    """
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "node", "left").join(roots, "node", "left").select(
        F.col("node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root")).where("n_links > 0")
    known = written(members.join(classes, "class_id"), "linked-rows")
    first = known.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_id")).alias("first")).select(
        "root", F.col("first.id").alias("component_id"), F.col("first.row_id").alias("first_row"))
    return known.join(first, "root").select(
        "row_id", "n_links", "component_id", (F.col("row_id") == F.col("first_row")).alias("kept"))
