"""What each filter of a chain removes, for every order of the chain.

Each filter has a stored table with the ids of the rows that fail it. A filter removes a row
if none of the filters before it did, whatever their order; so the sets of earlier filters
matter, of which there are far fewer than orders. Every failing id asks each set that could
come before its filter: an anti-join with the other failures leaves what the filter removes
itself, a semi-join what it finds already removed. Joins go by id, so no key gathers many
rows; only counts leave them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.tables import attach, written
from daybook.session import save_once

WORD = r"([^\x20\x09-\x0D]+)"


def text_failures(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Numbered rows (row, doc_id, source) and, for each text filter, the rows that fail it.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 2 % of the
    characters are capitals A to Z. D: holds one of ``#$%&*|``. E: a row with a smaller doc_id
    has the same text; no doc_id counts as the largest, and rows of one doc_id don't fail each
    other. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(1))
    rows = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.sha2(text, 256).alias("digest"),
        (F.size(words) < 200).alias("A"), (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text)).alias("C"),
        text.rlike(r"[#$%&*|]").alias("D")), "filter-rows")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    failing = {name: rows.where(name).select("row") for name in "ABCD"}
    failing["E"] = attach(rows, first, ["digest", "doc_id"], "left_anti").select("row")
    return rows.select("row", "doc_id", "source"), failing


def interactions(rows: DataFrame, failing: Mapping[str, DataFrame], losses: tuple[str, ...] = ()) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``rows`` needs ``row`` (unique), ``part`` (not null) and a boolean column for each name in
    ``losses``, where null counts as false. ``failing`` has for each filter, named by one
    letter, the ``row`` of every row that fails it. All orders are listed, so a handful of
    filters is the most that is sensible.

    Returns part, filter_order, step (from 1), and as whole numbers: kept (rows left after the
    step), removed (by it), redundant (failing its filter, removed earlier), unique_fails
    (failing its filter alone), ``<loss>_lost`` (removed rows that the loss column marks) and
    shapley (removed, summed over all orders). Parts without a failure are listed with zeros.
    """
    letters = sorted(failing)
    marked = rows.select("row", "part", *(F.coalesce(c, F.lit(False)).cast("long").alias(c) for c in losses))
    ids = save_once(reduce(DataFrame.unionByName, (
        marked.join(failing[x], "row", "left_semi").withColumn("filter", F.lit(x)) for x in letters)), "filter")
    sets = F.array(*(F.lit("".join(s)) for n in range(len(letters)) for s in combinations(letters, n)))
    # Dealt out by row before each id is repeated for every set, so that the joins need no larger shuffle.
    asked = ids.repartition("row").withColumn("earlier", F.explode(sets)).where(~F.col("earlier").contains(F.col("filter")))
    others = ids.select(F.col("row").alias("other"), F.col("filter").alias("by"))
    caught = (F.col("row") == F.col("other")) & F.col("earlier").contains(F.col("by"))
    removed = asked.join(others, caught, "left_anti").withColumn("removed", F.lit(1))
    redundant = asked.join(others, caught, "left_semi").withColumn("redundant", F.lit(1))
    key = ["part", "filter", "earlier"]
    counts = removed.unionByName(redundant, allowMissingColumns=True).groupBy(key).agg(
        F.sum("removed").alias("removed"), F.sum("redundant").alias("redundant"),
        *(F.sum(F.when(F.col("removed") == 1, F.col(c))).alias(f"{c}_lost") for c in losses))

    orders = F.array(*(F.lit("".join(p)) for p in permutations(letters)))
    steps = (rows.groupBy("part").agg(F.count("*").alias("total")).withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.length("filter_order")))))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    steps = steps.withColumns({"filter": F.substring("filter_order", F.col("step"), F.lit(1)),
                               "earlier": F.array_join(F.array_sort(F.split(before, "")), "")})
    table = attach(steps, counts, key).fillna(0, ["removed", "redundant", *(f"{c}_lost" for c in losses)])
    by_filter = Window.partitionBy("part", "filter")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    alone = F.when(F.length("earlier") == len(letters) - 1, F.col("removed"))
    return table.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        "redundant", F.max(alone).over(by_filter).alias("unique_fails"), *(f"{c}_lost" for c in losses),
        F.sum("removed").over(by_filter).alias("shapley"))
