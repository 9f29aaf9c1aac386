"""How the vocabulary of each source differs from the other sources of its language.

Texts are counted in the workers, a bounded number of terms at a time. The vocabulary of a
language is then reordered so that terms with equal counts lie together; terms with the same
counts in every source are a single row. Read in this order, a source's counts are a column
of few runs. A pair of columns is compared where either of them starts a run, and each
difference counts as often as the run has terms. Columns are cut into blocks of rows, so that
no task holds a whole vocabulary. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.tables import written
from daybook.llm.words import slices
from daybook.operators.ranking import row_number_within

TERM = re.compile(rb"[a-z\x80-\xff]+")     # in UTF-8 bytes after lower-casing A to Z
SCALE = 10 ** 9                            # shares are counted in billionths
HELD_TERMS = 300_000                       # distinct terms that a worker counts before it passes them on
BLOCK_ROWS = 16_384


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term by lang and source."""

    def passed_on(counted: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, spread) in counted.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()),
                "term": pa.array(n, pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                "docs": pa.array(map(spread.__getitem__, n), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = defaultdict(lambda: (Counter(), Counter()))
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                found = Counter(m[0] for m in TERM.finditer(text.lower()))
                n, spread = counted[lang, source]
                n.update(found)
                spread.update(found.keys())
            if sum(len(n) for n, _ in counted.values()) > HELD_TERMS:
                yield from passed_on(counted)
                counted.clear()
        yield from passed_on(counted)

    partial = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both this sum and the later one over all sources of a term.
    return partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, size: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / size), exact for any counts."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"),
                           size.cast("decimal(20,0)")) + 1


def compare_columns(block: pd.DataFrame) -> pd.DataFrame:
    """The differences between all pairs of columns over one block of rows.

    ``block`` has a row for each count above 0 (source, place, n, terms) and, without a place,
    one for each source, whose n is what its shares are divided by.
    """
    entries, sources = block[block["place"] >= 0], block[block["place"] < 0].sort_values("source")
    terms = np.zeros(int(entries["place"].max()) + 1 if len(entries) else 0, np.int64)
    terms[entries["place"]] = entries["terms"]
    before = np.append(0, np.cumsum(terms))
    counts = dict(iter(entries.groupby("source")))
    columns = []
    for source, size in zip(sources["source"], sources["n"]):
        column = np.zeros(len(terms), np.int64)
        if source in counts:
            column[counts[source]["place"]] = counts[source]["n"]
        starts = np.flatnonzero(np.diff(column, prepend=-1))
        shares = 1 + SCALE * (column[starts].astype(object) + 2) // int(size) if len(starts) else starts
        columns.append((source, starts, shares.astype(np.int64)))
    found = []
    for (a, a_starts, a_shares), (b, b_starts, b_shares) in combinations(columns, 2):
        starts = np.union1d(a_starts, b_starts)
        p = a_shares[np.searchsorted(a_starts, starts, "right") - 1]
        q = b_shares[np.searchsorted(b_starts, starts, "right") - 1]
        length = np.diff(before[np.append(starts, len(terms))])
        value = int(((p - q) ** 2 // (p + q) * length).sum())
        found += (a, b, value), (b, a, value)
    result = pd.DataFrame(found, columns=["source", "item", "value"])
    result.insert(0, "lang", block["lang"].iloc[0])
    return result


def divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Each source's distance from the others of its language, and the terms it overuses.

    ``docs`` needs text, lang and source; null reads as ''. Terms are runs of letters A to Z,
    lower-cased, and characters beyond ASCII. A language's vocabulary is the terms in at least
    ``min_docs`` of its documents. With a term's share p in one source and q in another or in
    the whole language, in billionths and smoothed by two occurrences, the difference is
    floor((p - q)^2 / (p + q)).

    Returns lang, source, part, item, value and rank. Part ``pair`` has a row for every other
    source with the sum over the vocabulary (0 if there is none); part ``term`` has up to
    ``top_terms`` terms that the source uses more than its language does. Ranks start at 1 with
    the highest value; equal values follow the item's bytes. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    vocabulary = written(count_terms(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"),
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts")).where(F.col("docs") >= min_docs),
        "vocabulary")
    langs = vocabulary.groupBy("lang").agg(F.sum("n").alias("words"), F.count("*").alias("terms"))
    used = vocabulary.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("used"))
    sources = written(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
                      .join(langs, "lang", "left").select(
        "lang", "source", (F.coalesce("used", F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))).alias("size"),
        (F.col("words") + 2 * F.col("terms")).alias("lang_size")), "source-sizes")

    p, q = share(F.col("here"), F.col("size")), share(F.col("n"), F.col("lang_size"))
    overused = (vocabulary.select("lang", "term", "n", F.inline("counts").alias("source", "here"))
                .join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"),
                                                          p.alias("p"), q.alias("q")).where("p > q")
                .select("lang", "source", F.lit("term").alias("part"), "item",
                        F.expr("(p - q) * (p - q) div (p + q)").alias("value")))

    alike = vocabulary.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    placed = row_number_within(alike, ["lang"], [F.col("counts")], "row").withColumn("row", F.col("row") - 1)
    placed = written(placed.select("lang", "counts", "terms", F.floor(F.col("row") / BLOCK_ROWS).alias("block"),
                                   (F.col("row") % BLOCK_ROWS).alias("place")), "vocabulary-rows")
    blocks = placed.groupBy("lang").agg(F.max("block").alias("last"))
    columns = sources.join(blocks, "lang", "left").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("last", F.lit(0)))).alias("block"), "source",
        F.lit(-1).cast("long").alias("place"), F.col("size").alias("n"), F.lit(0).cast("long").alias("terms"))
    entries = placed.select("lang", "block", "place", "terms", F.inline("counts"))
    pairs = (columns.unionByName(entries).groupBy("lang", "block").applyInPandas(
        compare_columns, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).unionByName(
        overused.withColumn("rank", rank).where(F.col("rank") <= top_terms))
