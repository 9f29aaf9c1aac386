"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection. Vectors
that share a leaf of any tree are compared: first as one byte for each component, then, where
these leave open on which side of the threshold a pair lies, exactly. So a tree costs little
more than a byte for each component on disk. Trees are fitted on a sample, but every vector is
put into every tree; there are as many trees as it takes to find the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import in_blocks, linked_rows, local_roots, runs
from daybook.llm.tables import written

RECALL = 0.99          # share of the pairs right at the threshold that shall meet in a leaf
MOST_TREES = 16        # rather than plant more, let the leaves be larger
LEAF = 16_000          # vectors that a leaf should hold
SAMPLE = 40_000        # vectors on which splits are fitted
LEAST = 32             # sampled vectors that a split's own median needs
STRIP = 256            # vectors that are compared with a leaf at once
BLOCK = 50_000         # vectors of a leaf that one task compares, fewer if they are long
HELD = 1 << 25         # components that these may have


@dataclass(frozen=True)
class Tree:
    """Directions of all levels, and each level's split points by node.

    A level below those that the sample can split has the split points of the node's
    ancestor at ``levels[k]``, so the tree's size does not grow with the data.
    """

    directions: np.ndarray
    levels: list[int]
    splits: list[np.ndarray]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at, path = vectors @ self.directions, np.zeros(len(vectors), np.int64)
        for k, (level, splits) in enumerate(zip(self.levels, self.splits)):
            path = 2 * path + (at[:, k] > splits[path >> (k - level)])
        return path


def grow(sample: np.ndarray, depth: int, seed: int, threshold: float) -> tuple[Tree, np.ndarray]:
    """Fit one tree of ``depth`` levels on sampled unit vectors.

    Also returns, for each of them, how likely a vector at a cosine of ``threshold`` is in its leaf.
    """
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1], depth))
    directions /= np.linalg.norm(directions, axis=0) + 1e-30
    at, step = sample @ directions, np.sqrt((2 - 2 * threshold) / sample.shape[1]) + 1e-30
    path, levels, splits, deepest, together = np.zeros(len(sample), np.int64), [], [], 0, np.ones(len(sample))
    for k in range(depth):
        if len(sample) >= LEAST << k:
            deepest = k
        group = path >> (k - deepest)
        order = np.lexsort((at[:, k], group))
        cuts = np.searchsorted(group[order], np.arange((1 << deepest) + 1))
        middle = np.minimum((cuts[:-1] + cuts[1:]) // 2, len(sample) - 1)
        found = np.where(np.diff(cuts) > 0, at[order[middle], k], np.median(at[:, k]))
        levels.append(deepest)
        splits.append(found)
        path = 2 * path + (at[:, k] > found[group])
        # The projected distance to a near vector is about normal; this is close to its distribution function.
        together /= 1 + np.exp(-1.702 * np.minimum(np.abs(at[:, k] - found[group]) / step, 100))
    return Tree(directions, levels, splits), together


def plant(sample: np.ndarray, depth: int, threshold: float) -> list[Tree]:
    """As many trees of at most ``depth`` levels as find ``RECALL`` of the pairs at the threshold."""
    for levels in range(depth, 0, -1):
        forest, missed = [], np.ones(len(sample))
        while len(forest) < MOST_TREES:
            tree, together = grow(sample, levels, len(forest), threshold)
            forest.append(tree)
            missed *= 1 - together
            if missed.mean() <= 1 - RECALL:
                return forest
    return [grow(sample, 0, 0, threshold)[0]]


def unit(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length in double precision from lists of one length."""
    out = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    out = out / np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _bytes(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a table."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def _rows(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _placed(forest: list[Tree]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, 2048):
                batch = whole.slice(a, 2048)
                if not batch.num_rows:
                    continue
                vectors = unit(batch.column("vector"))
                rough = np.rint(vectors * (127 / np.abs(vectors).max(1, keepdims=True))).astype(np.int8)
                leaves = np.stack([tree.leaves(vectors) for tree in forest], 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), _bytes(rough), _bytes(leaves)],
                                                 ["node", "copies", "rough", "leaves"])
    return place


def _in_trees(trees: int):
    """One row for each tree and vector, with the vector's leaf there."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = _rows(batch.column("leaves"), np.int32)
            for k in range(trees if batch.num_rows else 0):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves[:, k].astype(np.int64) * trees + k)],
                                                 [*batch.schema.names, "leaf"])
    return expand


def _new(close: np.ndarray, one: dict, two: dict, tree: int, same: bool) -> np.ndarray:
    """Of the pairs ``close``, those that met in no earlier tree; within one block, each pair once."""
    if same:
        close = close & (one["node"][:, None] < two["node"])
    for k in range(tree):
        close = close & (one["leaves"][:, k, None] != two["leaves"][:, k])
    return close


def _links(close: np.ndarray, one: dict, two: dict) -> pa.RecordBatch:
    """Number of links, and a vector it is connected to, of every vector that ``close`` links."""
    a, b = close.any(1), close.any(0)
    close = close[a][:, b].astype(np.float32)
    root = one["node"][a][local_roots(close @ close.T > 0)]
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((one["node"][a], two["node"][b]))),
        pa.array(np.concatenate((close @ two["copies"][b].astype(float), one["copies"][a].astype(float) @ close)).astype(np.int64)),
        pa.array(np.concatenate((root, root[close.argmax(0)] if len(root) else root)))], ["node", "links", "root"])


def _taken(rows: dict, which: np.ndarray | slice) -> dict:
    return {name: column[which] for name, column in rows.items()}


FOUND = "node long, links long, root long"
OPEN = "part string, side int, tree int, copies long, leaves binary"


def _compared(threshold: float, trees: int):
    """Links between the vectors of a leaf, and those vectors whose links need the exact ones.

    The latter come as the two sides of a ``part``: all pairs between its sides are left to ``_settled``.
    """
    schema = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64()), ("part", pa.string()),
                        ("side", pa.int32()), ("tree", pa.int32()), ("copies", pa.int64()), ("leaves", pa.binary())])

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(f.name) if f.name in batch.schema.names else
                                           pa.nulls(batch.num_rows, f.type) for f in schema], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["leaf", "left", "right"]):
            leaf, left, right = (table.column(c)[0].as_py() for c in ("leaf", "left", "right"))
            rough = _rows(table.column("rough"), np.int8).astype(np.float32)
            length = np.linalg.norm(rough, axis=1, keepdims=True)
            rows = {"node": table.column("node").to_numpy(), "copies": table.column("copies").to_numpy(),
                    "leaves": _rows(table.column("leaves"), np.int32), "rough": rough / length}
            # Rounding moves a component by a half at most, which bounds the angle to the exact vector.
            turn = 2 * np.arcsin(min(1, 0.5 * rough.shape[1] ** 0.5 / length.min()))
            angle = np.arccos(threshold)
            low, high = np.cos(min(np.pi, angle + turn)) - 1e-5, np.cos(max(0, angle - turn)) + 1e-5
            side, order = table.column("side").to_numpy(), np.argsort(rows["node"])
            one, two = (_taken(rows, order[side[order] == x]) for x in (left, right))
            for a in range(0, len(one["node"]), STRIP):
                strip, others = _taken(one, slice(a, a + STRIP)), _taken(two, slice(a if left == right else 0, None))
                near = strip["rough"] @ others["rough"].T
                close = near >= low
                b, c = close.any(1), close.any(0)
                strip, others, near = _taken(strip, b), _taken(others, c), near[b][:, c]
                close = _new(close[b][:, c], strip, others, leaf % trees, left == right)
                unsure = close & (near < high)
                b, c = unsure.any(1), unsure.any(0)
                sure = close & ~(b[:, None] & c)
                if sure.any():
                    yield whole(_links(sure, strip, others))
                for k, (x, which) in enumerate(((strip, b), (others, c))):
                    x = _taken(x, which)
                    if len(x["node"]):
                        yield whole(pa.RecordBatch.from_pydict({
                            "node": x["node"], "copies": x["copies"], "leaves": _bytes(x["leaves"]),
                            "part": [f"{rough.shape[1]} {leaf} {left} {right} {a}"] * len(x["node"]),
                            "side": np.full(len(x["node"]), k + 2 * (left == right), np.int32),
                            "tree": np.full(len(x["node"]), leaf % trees, np.int32)}))
    return compare


def _settled(threshold: float):
    """Links between the two sides of each part, from the exact vectors."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["part"]):
            rows = {"node": table.column("node").to_numpy(), "copies": table.column("copies").to_numpy(),
                    "leaves": _rows(table.column("leaves"), np.int32), "vector": unit(table.column("vector").combine_chunks())}
            side = table.column("side").to_numpy()
            one, two = (_taken(rows, side % 2 == x) for x in (0, 1))
            close = _new(one["vector"] @ two["vector"].T >= threshold, one, two, table.column("tree")[0].as_py(), side[0] > 1)
            if close.any():
                yield _links(close, one, two)
    return settle


def near_vectors(table: DataFrame, threshold: float = 0.9, leaf: int = LEAF) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table`` (vec_id, embedding).

    Vectors link at a cosine of at least ``threshold``. ``n_links`` counts the others
    linked to a vector, ``component_id`` is the smallest vec_id reachable by links, and one
    vector of each component is ``kept``. Vectors that are null, empty or zero, or hold
    nulls, NaN or infinity, link with nothing; vectors link only with others of their
    length. Equal vectors are compared once. Up to ``leaf`` vectors are all compared with each
    other. Other columns are ignored.
    """
    single = table.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    vectors = table.select("vec_id", F.when(sound, vector).alias("vector")).withColumn(
        "class_id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    rows = written(vectors.select(F.monotonically_increasing_id().alias("row_id"), "vec_id", "class_id",
                                  F.size("vector").alias("size")), "numbered-vectors")
    vectors = vectors.where("class_id is not null").select(F.col("class_id").alias("node"), "vector")
    classes = written(rows.where("class_id is not null").groupBy(F.col("class_id").alias("node")).agg(
        F.count(F.lit(1)).alias("copies"), F.first("size").alias("size")), "distinct-vectors")
    found = None
    for size, count in sorted(map(tuple, classes.groupBy("size").count().collect())):
        same = vectors.where(F.size("vector") == size)
        fitted = same.join(classes.where(F.col("size") == size).orderBy("node").limit(SAMPLE).select("node"), "node")
        sample = unit(pa.array([r["vector"] for r in fitted.dropDuplicates(["node"]).select("vector").toLocalIterator()]))
        forest = plant(sample, max(0, int(np.ceil(np.log2(count / leaf)))), threshold)
        places = written(same.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).mapInArrow(
            _placed(forest), "node long, copies long, rough binary, leaves binary"), "vector-leaves")
        keys = ["leaf", "left", "right"]
        dealt = in_blocks(places.mapInArrow(_in_trees(len(forest)), "node long, copies long, rough binary, leaves binary, leaf long"),
                          ["leaf"], "node", min(BLOCK, max(1, HELD // size)))
        pairs = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
            _compared(threshold, len(forest)), f"{FOUND}, {OPEN}")
        found = pairs if found is None else found.union(pairs)
    if found is None:
        found = table.sparkSession.createDataFrame([], f"{FOUND}, {OPEN}")
    found = written(found, "near-vectors")
    unsure = found.where("part is not null").drop("links", "root")
    exact = vectors.join(unsure.select("node").distinct(), "node").dropDuplicates(["node"])
    settled = written(unsure.join(exact, "node").repartition("part").sortWithinPartitions("part").mapInArrow(
        _settled(threshold), FOUND), "settled-vectors")
    linked = linked_rows(rows.select("row_id", F.col("vec_id").alias("id"), "class_id"), classes.select("node", "copies"),
                         found.where("part is null").select("node", "links", "root").union(settled))
    return rows.select("row_id", "vec_id").join(linked, "row_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("kept").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("kept", F.lit(True)).alias("kept"))
