"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the mix's words by its weight. A document is then expected a
certain number of times: the whole part of that number is taken for certain, the rest is
its inclusion probability p. Each document draws u in (0, 1) and is ranked by
(u / (1 - u)) / (p / (1 - p)); the first documents by rank whose words fill the source's
remaining target enter once more. All of it is DataFrame work over slim rows; the texts are
read once, for their sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.tables import attach, written

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
CELLS = 4096       # rank cells of one of the two steps that find where a source's target ends


def filled(rows: DataFrame, by: list[str], limit: Column, weight: Column, total: Column, name: str) -> DataFrame:
    """Share ``total`` by ``weight`` with no row above ``limit``; the excess goes to the others.

    Rows of one group of ``by`` share one total. The rows that reach their limit are those
    with the least limit per weight, so one pass in that order finds the level per weight
    at which the others stand.
    """
    order = Window.partitionBy(*by or [F.lit(0)]).orderBy(limit / weight)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy(*by or [F.lit(0)])
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(weight).over(after)
    return rows.withColumn("_level", level).withColumn(
        "_level", F.max(F.when(F.col("_level") * weight <= limit, F.col("_level"))).over(everyone)).withColumn(
        name, F.when(F.col("_level").isNull(), limit).otherwise(F.least(limit, F.col("_level") * weight))).drop("_level")


def cycle_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (F.pmod(place, F.lit(len(weights))) + 1).cast("int")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, preference: Column | None = None,
        max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored, a null
    source is a source of its own and a null text has no words. ``preference`` (0 to 1,
    default 1) makes documents of a source less likely than others; it is rounded to
    hundredths, and documents without it are never taken. No source gets more than
    ``max_copies`` times its words and no document enters more often. Returns doc_id,
    source, size, source_size, target, copies and taken = copies * size. Each source's taken
    words miss its target by at most about half a document. The draw depends on the rows
    alone, so reruns agree; equal rows may be taken differently, in any order.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    liking = F.lit(1.0) if preference is None else F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), preference)), 2)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12)
    rows = written(docs.select("doc_id", "source", size.alias("size"), liking.alias("liking"),
                               ((draw + 0.5) / 2.0 ** 52).alias("u")), "mix-sizes")

    kinds = rows.groupBy("source", "liking").agg(F.sum("size").alias("words"))
    sources = cycle_weights(kinds.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sum(F.when(F.col("liking") > 0, F.col("words")).otherwise(0)).alias("usable")), weights)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(float(share))
    sources = filled(sources.withColumn("_total", total), [], F.col("usable") * float(max_copies), F.col("weight"),
                     F.col("_total"), "target").drop("_total", "weight", "usable")
    kinds = attach(kinds, sources, ["source"]).where("words > 0 and liking > 0")
    words = F.col("words").cast("double")
    kinds = filled(kinds, ["source"], words * max_copies, words * F.col("liking"), F.col("target"), "expected")
    times = F.round(F.col("expected") / words, 9)
    kinds = written(kinds.select("source", "liking", F.floor(times).alias("whole"), (times - F.floor(times)).alias("p"),
                                 "words"), "mix-kinds")
    rest = kinds.groupBy("source").agg(F.sum(F.col("whole") * F.col("words")).alias("certain"))
    sources = written(attach(sources, rest, ["source"]).withColumn(
        "rest", F.col("target") - F.coalesce("certain", F.lit(0))), "mix-sources")

    odds = F.col("u") / (1 - F.col("u")) * (1 - F.col("p")) / F.col("p")
    rank = F.when(F.col("p") > 0, odds / (1 + odds))         # in (0, 1), in the order of the odds
    ranked = attach(rows, kinds, ["source", "liking"]).select(
        "doc_id", "source", "size", F.coalesce("whole", F.lit(0)).alias("whole"), rank.alias("rank"))
    cell = F.floor(F.col("rank") * CELLS)
    fine = F.floor((F.col("rank") * CELLS - cell) * CELLS)
    ranked = ranked.withColumns({"cell": cell, "fine": fine})

    # Where a source's remaining words end: first the cell, then the fine cell inside it.
    ends = sources
    for step, inside in (("cell", []), ("fine", ["cell"])):
        picked = ranked.where("rank is not null")
        if inside:
            picked = attach(picked, ends.select("source", F.col("end_cell").alias("cell")), ["source", "cell"], "inner")
        sums = picked.groupBy("source", step).agg(F.sum("size").alias("here"))
        before = F.sum("here").over(Window.partitionBy("source").orderBy(step)) - F.col("here")
        sums = sums.withColumn("before", before)
        found = attach(sums, ends, ["source"]).where("before < rest").groupBy("source").agg(
            F.max(F.struct(step, "before")).alias("end"))
        keep = ["source_size", "target", *(["end_cell"] if inside else [])]
        ends = written(attach(ends, found, ["source"]).select(
            "source", *keep, (F.col("rest") - F.coalesce("end.before", F.lit(0))).alias("rest"),
            F.coalesce(f"end.{step}", F.lit(-1)).alias(f"end_{step}")), f"mix-{step}")

    placed = attach(ranked, ends, ["source"])
    first = (F.col("cell") < F.col("end_cell")) | (F.col("cell") == F.col("end_cell")) & (F.col("fine") < F.col("end_fine"))
    last = (F.col("cell") == F.col("end_cell")) & (F.col("fine") == F.col("end_fine"))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    # The few documents of the last fine cell are taken one by one, to the nearest document.
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size") / 2
    open_cell = placed.where(last).select(*columns, (F.col("whole") + F.when(so_far <= F.col("rest"), 1).otherwise(0)).alias("copies"))
    others = placed.where(~F.coalesce(last, F.lit(False))).select(
        *columns, (F.col("whole") + F.when(first, 1).otherwise(0)).alias("copies"))
    return others.unionByName(open_cell).withColumn("taken", F.col("copies") * F.col("size"))
