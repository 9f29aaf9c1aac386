"""Self-join of documents on the Jaccard similarity of their five-word windows.

Candidates come from a MinHash LSH forest. Each tree labels a document with a sequence of
minimum hashes, so that the sorted labels form a prefix trie: similar documents share a
prefix in some tree. Matching starts from full labels and is shortened until the chance
that a pair at the threshold matches in some tree reaches the target recall. All documents
that candidates connect are then compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import components, in_blocks, linked_rows, local_roots, runs
from daybook.llm.tables import written
from daybook.llm.words import LOWER, Texts, mix, slices, span_hashes, windows

WINDOW = 5
TREES = 20
LABEL = 8              # minimum hashes in a full label
BLOCK = 400            # documents on one side of a comparison
COLUMNS = 2048         # windows compared at once

_codes = mix(np.arange(1, 2 * TREES * LABEL + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
FACTORS = (_codes[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
TERMS = (_codes[1::2] >> np.uint64(32)).astype(np.uint32)


def prefix_length(threshold: float, recall: float, trees: int = TREES, label: int = LABEL) -> int:
    """Shorten the matched prefix from the full label until the target recall is reached."""
    length = label
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def window_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words (shorter texts: of all their words), by text."""
    start, end, text = texts.spans()
    words = span_hashes(texts.data, start, end, LOWER)
    grams, at = windows(words, text, n)
    size = np.bincount(text, minlength=texts.n)
    short = np.flatnonzero((size > 0) & (size < n))
    if len(short):
        first = np.cumsum(size) - size
        whole = np.array([mix(np.cumsum(words[first[i]:first[i] + size[i]] * np.arange(
            3, 2 * size[i] + 3, 2, dtype=np.uint64), dtype=np.uint64)[-1:])[0] for i in short], np.uint64)
        grams, owner = np.concatenate((grams, whole)), np.concatenate((text[at], short))
        order = np.argsort(owner, kind="stable")
        return grams[order], owner[order]
    return grams, text[at]


def _labelled(n: int, length: int):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, owner = window_sets(Texts(batch.column("text")), n)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            keys = np.zeros((len(first), TREES), np.uint64)
            class_id = np.zeros(batch.num_rows, np.int64)
            if len(first):
                # The class is a sum over the distinct windows: equal sets, equal classes.
                scrambled = mix(grams ^ mix(owner.astype(np.uint64)))
                order = np.argsort(scrambled)
                new = np.ones(len(order), bool)
                new[1:] = scrambled[order[1:]] != scrambled[order[:-1]]
                once = np.zeros(len(order), np.uint64)
                once[order[new]] = mix(grams[order[new]] + np.uint64(1))
                class_id[owner[first]] = mix(np.add.reduceat(once, first)).view(np.int64)
                low = (grams >> np.uint64(32)).astype(np.uint32)
                for tree in range(TREES):
                    prefix = np.full(len(first), tree + 1, np.uint64)
                    for k in range(tree * LABEL, tree * LABEL + length):
                        prefix = mix(prefix * np.uint64(31) + np.minimum.reduceat(low * FACTORS[k] + TERMS[k], first))
                    keys[:, tree] = prefix
            labels = [None] * batch.num_rows
            for i, row in zip(owner[first].tolist(), keys.view(np.int64)):
                labels[i] = row
            known = pa.array([x is None for x in labels])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), pa.array(class_id, mask=np.array(known)), pa.array(labels, pa.list_(pa.int64()))],
                ["row_id", "class_id", "labels"])
    return label


def _sets(n: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, owner = window_sets(Texts(batch.column("text")), n)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "copies", "crowd")),
                                              pa.array(sets, pa.binary())], ["node", "copies", "crowd", "windows"])
    return measure


def overlaps(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many windows each set of ``one`` shares with each of ``two``."""
    common = np.intersect1d(np.concatenate(one), np.concatenate(two))
    shared = np.zeros((len(one), len(two)), np.float32)

    def table(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(columns)), np.float32)
        for i, values in enumerate(sets):
            values = values[np.searchsorted(values, columns[0]):np.searchsorted(values, columns[-1], "right")]
            at = np.searchsorted(columns, values)
            out[i, at[columns[at] == values]] = 1
        return out

    for k in range(0, len(common), COLUMNS):
        columns = common[k:k + COLUMNS]
        left = table(one, columns)
        shared += left @ (left if one is two else table(two, columns)).T
    return shared


def _compared(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["crowd", "left", "right"]):
            node, copies, side = (rows.column(c).to_numpy() for c in ("node", "copies", "side"))
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("windows")]
            size = np.array([len(x) for x in sets], np.float32)
            one = np.flatnonzero(side == rows.column("left")[0].as_py())
            two = np.flatnonzero(side == rows.column("right")[0].as_py())
            if not len(one) or not len(two):
                continue
            left = [sets[i] for i in one]
            same = one[0] == two[0]
            shared = overlaps(left, left if same else [sets[i] for i in two])
            linked = shared >= threshold * (size[one][:, None] + size[two] - shared) - 1e-4
            if same:
                np.fill_diagonal(linked, False)
            links = np.zeros(len(node), np.int64)
            links[one] = linked @ copies[two]
            if not same:
                links[two] = linked.T @ copies[one]
            square = np.zeros((len(node), len(node)), bool)
            square[np.ix_(one, two)] = linked
            root = node[local_roots(square | square.T)]
            found = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (node, links, root)], ["node", "links", "root"])
    return compare


def similar(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99, n: int = WINDOW) -> DataFrame:
    """``docs`` with near-duplicate columns: component_id, n_links and kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are kept, and one named like a
    result column is replaced. Words are compared in lower case. Documents link if their
    sets of ``n``-word windows have a Jaccard similarity of at least ``threshold``; a
    shorter text is one window, and a text without words (or null) links with nothing.
    ``n_links`` counts the linked documents, copies included. ``component_id`` is the
    smallest doc_id reachable by links, and exactly one document of each component is
    ``kept``: that with the smallest doc_id (null last), any one among repeated ids.
    Equal sets are compared once, and groups of any size in blocks, so none is capped.
    """
    docs = docs.drop("component_id", "n_links", "kept", "row_id")
    rows = written(docs.withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")
    length = prefix_length(threshold, recall)
    labelled = written(rows.select("row_id", "text").mapInArrow(
        _labelled(n, length), "row_id long, class_id long, labels array<long>"), "forest-labels")
    classes = written(labelled.where("class_id is not null").groupBy("class_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_id", "labels")).alias("first")).select(
        F.col("class_id").alias("node"), "copies", "first.row_id", "first.labels"), "forest-classes")

    leaves = written(classes.select("node", F.posexplode("labels").alias("tree", "prefix")).select(
        "node", F.xxhash64("tree", "prefix").alias("leaf")), "forest-leaves")
    shared = leaves.groupBy("leaf").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("size")).where("size > 1")
    crowds = written(components(leaves.join(shared.drop("size"), "leaf").where("node <> head").select(
        F.col("node").alias("a"), F.col("head").alias("b"))).withColumnRenamed("root", "crowd"), "forest-crowds")

    members = crowds.join(classes.drop("labels"), "node")
    sets = written(rows.select("row_id", "text").join(members, "row_id").mapInArrow(
        _sets(n), "node long, copies long, crowd long, windows binary"), "forest-sets")
    keys = ["crowd", "left", "right"]
    found = written(in_blocks(sets, ["crowd"], "node", BLOCK).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _compared(threshold), "node long, links long, root long"), "similar-pairs")
    members = labelled.drop("labels").join(rows.select("row_id", F.col("doc_id").alias("id")), "row_id")
    linked = linked_rows(members, classes.select("node", "copies"), found)
    return rows.join(linked, "row_id", "left").withColumns({
        "component_id": F.when(F.col("kept").isNull(), F.col("doc_id")).otherwise(F.col("component_id")),
        "n_links": F.coalesce("n_links", F.lit(0)), "kept": F.coalesce("kept", F.lit(True))}).drop("row_id")
