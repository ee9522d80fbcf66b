"""Compress vectors to a few bytes each: one codebook entry for each of their parts.

Vectors become integers, so every result is exact and the same on any cluster. The codebooks
are learnt by Lloyd's algorithm over two trees: one over the parts of a block of vectors, one
over the entries. Both are walked down together. Bounds on the distance between two boxes drop pairs
of nodes; where one entry is left for a node, its cached sum is added as a whole, and only the
points of other leaves are measured one by one.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logsift.session import checkpointed, fresh_dir

SCALE = 1024
BLOCK_ROWS = 4096
LEAF_POINTS = 32
#: Labels holding at least this share of the vectors get their totals by broadcast: at most 1,000.
COMMON_LABEL = 0.001


def largest(dims: int) -> int:
    """The greatest component for which squared distances between parts of ``dims`` components fit 64 bits."""
    return int((2**60 / dims) ** 0.5) // 4


class Tree:
    """A balanced tree of boxes over integer points; each level halves every node at the median of its widest side."""

    def __init__(self, points: np.ndarray, depth: int, order: np.ndarray | None = None):
        self.depth, self.order = depth, order
        if order is None:
            self.order = np.arange(len(points))
            for level in range(depth):
                first = self.firsts(len(points), level)
                node = np.repeat(np.arange(1 << level), np.diff(first, append=len(points)))
                at = points[self.order]
                wide = np.argmax(np.maximum.reduceat(at, first) - np.minimum.reduceat(at, first), axis=1)
                self.order = self.order[np.lexsort((at[np.arange(len(at)), wide[node]], node))]
            points = points[self.order]
        self.points = points

    @staticmethod
    def firsts(count: int, level: int) -> np.ndarray:
        """Where each node of a level starts among the ordered points."""
        return np.arange(1 << level) * count >> level

    @cached_property
    def boxes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The least and greatest corner of each node, by level."""
        first = self.firsts(len(self.points), self.depth)
        levels = [(np.minimum.reduceat(self.points, first), np.maximum.reduceat(self.points, first))]
        while len(levels) <= self.depth:
            low, high = levels[-1]
            levels.append((np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
        return levels[::-1]

    @cached_property
    def sums(self) -> np.ndarray:
        """Running sums of the ordered points: a node's sum is the difference of two."""
        return np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])


def entry_tree(entries: np.ndarray) -> Tree:
    """A tree with one codebook entry in each leaf; leaves without one hold a point that is never nearest."""
    depth = max(len(entries) - 1, 0).bit_length()
    spare = np.full(((1 << depth) - len(entries), entries.shape[1]), 4 * largest(entries.shape[1]))
    return Tree(np.concatenate([entries, spare]), depth)


def nearest(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each ordered point (ties: the lowest number), and the count and sum of points by entry."""
    count = len(parts.points)
    chosen = np.zeros(count, np.int64)
    sizes = np.zeros(len(entries.points), np.int64)
    sums = np.zeros(entries.points.shape, np.int64)
    node = entry = np.zeros(1, np.int64)
    level = under = 0
    while True:
        low, high = (box[node] for box in parts.boxes[level])
        least, most = (box[entry] for box in entries.boxes[under])
        gap = np.maximum(np.maximum(least - high, low - most), 0)
        reach = np.maximum(high - least, most - low)
        near, far = np.einsum("ij,ij->i", gap, gap), np.einsum("ij,ij->i", reach, reach)
        start = np.flatnonzero(np.diff(node, prepend=-1))
        pairs = np.diff(start, append=len(node))
        keep = near <= np.repeat(np.minimum.reduceat(far, start), pairs)
        node, entry = node[keep], entry[keep]
        if under == entries.depth:
            start = np.flatnonzero(np.diff(node, prepend=-1))
            single = np.diff(start, append=len(node)) == 1
            edges = np.append(Tree.firsts(count, level), count)
            for n, e in zip(node[start[single]].tolist(), entries.order[entry[start[single]]].tolist()):
                chosen[edges[n] : edges[n + 1]] = e
                sizes[e] += edges[n + 1] - edges[n]
                sums[e] += parts.sums[edges[n + 1]] - parts.sums[edges[n]]
            open_ = np.repeat(~single, np.diff(start, append=len(node)))
            node, entry = node[open_], entry[open_]
            if level == parts.depth or not len(node):
                break
        down, across = level < parts.depth, under < entries.depth
        node = np.repeat(node, 1 + across)
        entry = (2 * entry[:, None] + np.arange(2)).ravel() if across else entry
        if down:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([entry, entry])
            order = np.argsort(node, kind="stable")
            node, entry = node[order], entry[order]
        level, under = level + down, under + across
    if len(node):
        edges = np.append(Tree.firsts(count, level), count)
        start = np.flatnonzero(np.diff(node, prepend=-1))
        for n, some in zip(node[start].tolist(), np.split(entry, start[1:])):
            some = some[np.argsort(entries.order[some])]
            points, rivals = parts.points[edges[n] : edges[n + 1]], entries.points[some]
            # The point's own square is the same for all entries.
            best = np.argmin((rivals * rivals).sum(axis=1) - 2 * (points @ rivals.T), axis=1)
            won = entries.order[some[best]]
            chosen[edges[n] : edges[n + 1]] = won
            np.add.at(sizes, won, 1)
            np.add.at(sums, won, points)
    return chosen, sizes, sums


def usable_vectors(vectors: DataFrame, parts: int, id_column: str, vector: str, label: str) -> tuple[DataFrame, int]:
    """Rows that can be compressed as ``id, vector, label``, and the number of components of a part."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    finite = lambda most: F.forall("vector", lambda x: x.isNotNull() & (F.abs(x * SCALE) < most))
    whole = rows.where(finite(float("inf")) & (F.size("vector") > 0) & (F.size("vector") % parts == 0))
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dims = usual["size"] // parts if usual else 1
    return rows.where((F.size("vector") == dims * parts) & finite(largest(dims))), dims


def part_trees(rows: DataFrame, parts: int, dims: int) -> DataFrame:
    """Blocks of vectors with a tree over each part position, written to the shared folder."""

    def build(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                values = block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, parts, dims)
                points = np.floor(values * SCALE).astype(np.int64)
                depth = (len(points) // LEAF_POINTS).bit_length()
                trees = [Tree(points[:, part], depth) for part in range(parts)]
                held = {
                    "ids": [block.column("id").to_pylist()],
                    "labels": [block.column("label").to_pylist()],
                    "orders": [[tree.order.astype(np.int32).tobytes() for tree in trees]],
                    "points": [[tree.points.astype(np.int32).tobytes() for tree in trees]],
                }
                yield pa.RecordBatch.from_pydict(held, pa.schema([(name, types[name]) for name in held]))

    kind = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}
    arrow = rows.select("id", "label").limit(0).toArrow().schema
    binary = pa.list_(pa.binary())
    types = {"ids": pa.list_(arrow.field("id").type), "labels": pa.list_(arrow.field("label").type), "orders": binary, "points": binary}
    schema = f"ids array<{kind['id']}>, labels array<{kind['label']}>, orders array<binary>, points array<binary>"
    folder = fresh_dir(rows.sparkSession, "part-trees")
    rows.mapInArrow(build, schema).write.parquet(folder)
    return rows.sparkSession.read.schema(schema).parquet(folder)


def stored_trees(batch: pa.RecordBatch, dims: int):
    """Each block's row number and its trees, one for each part position."""
    for row in range(batch.num_rows):
        trees = []
        for order, points in zip(batch.column("orders")[row].as_py(), batch.column("points")[row].as_py()):
            order = np.frombuffer(order, np.int32)
            points = np.frombuffer(points, np.int32).reshape(-1, dims).astype(np.int64)
            trees.append(Tree(points, (len(points) // LEAF_POINTS).bit_length(), order))
        yield row, trees


def improved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry moved to the floored mean of its parts."""
    parts, size, dims = codebooks.shape

    def total(batches):
        sums = np.zeros((parts, 1 << max(size - 1, 0).bit_length(), dims + 1), np.int64)
        entries = [entry_tree(book) for book in codebooks]
        for batch in batches:
            for _, block in stored_trees(batch, dims):
                for part in range(parts):
                    _, counts, of = nearest(block[part], entries[part])
                    sums[part, :, 0] += counts
                    sums[part, :, 1:] += of
        flat = sums[:, :size].reshape(-1)
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat[place])], ["place", "total"])

    # One row for each number in the codebooks, however many vectors there are.
    found = trees.select("orders", "points").mapInArrow(total, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * size * (dims + 1), np.int64)
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(parts, size, dims + 1)
    used = sums[:, :, :1] > 0
    return np.where(used, sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1), codebooks)


def learn_codebooks(rows: DataFrame, trees: DataFrame, parts: int, dims: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) that start from the vectors with the smallest ids."""
    first = rows.orderBy("id", "vector").select("vector").limit(entries).toArrow()["vector"].to_pylist()
    codebooks = np.floor(np.array(first, float).reshape(-1, parts, dims) * SCALE).astype(np.int64).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        codebooks = improved(trees, codebooks)
    return codebooks


def encoded(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id, label, code`` (an entry number for each part) and ``error``, the squared distance to the coded vector."""
    dims = codebooks.shape[2]

    def assign(batches):
        entries = [entry_tree(book) for book in codebooks]
        for batch in batches:
            for row, block in stored_trees(batch, dims):
                codes = np.zeros((len(block[0].points), len(block)), np.int32)
                error = np.zeros(len(codes), np.int64)
                for part, tree in enumerate(block):
                    chosen, _, _ = nearest(tree, entries[part])
                    codes[tree.order, part] = chosen
                    error[tree.order] += ((tree.points - codebooks[part][chosen]) ** 2).sum(axis=1)
                code = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * len(block), codes.reshape(-1))
                known = [batch.column(name).slice(row, 1).flatten() for name in ("ids", "labels")]
                yield pa.RecordBatch.from_arrays([*known, code, pa.array(error)], ["id", "label", "code", "error"])

    kind = {name: trees.schema[name].dataType.elementType.simpleString() for name in ("ids", "labels")}
    return trees.mapInArrow(assign, f"id {kind['ids']}, label {kind['labels']}, code array<int>, error long")


def with_label_error(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the errors of all vectors with the same label (nulls together) summed up."""
    codes = checkpointed(codes)
    totals = checkpointed(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")))
    every = totals.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(totals.where(F.col("n") >= COMMON_LABEL * every).select(F.col("label").alias("of"), "label_error"))
    others = totals.where(F.col("n") < COMMON_LABEL * every).select(F.col("label").alias("of"), "label_error")
    same = F.col("label").eqNullSafe(F.col("of"))
    return codes.join(common, same).unionByName(codes.join(common, same, "left_anti").join(others, same)).drop("of")


def compressed_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Codes of all vectors: ``vec_id, label, code, error, label_error, codebooks_sha256``.

    ``code`` lists an entry number for each part, ``error`` is in units of 1/1024 squared, and the
    digest is over all entries' components. Left out are vectors that are null or empty, hold null or non-finite
    components or such whose squared distances need more than 64 bits (beyond 65,536 for parts of 16
    components), or have another length than most vectors. Repeated rows count and come back each. Of equal
    ids the lesser vector comes first into the codebooks; fewer vectors than ``entries`` make smaller ones. An empty
    table gives an empty result. Further columns are ignored.
    """
    rows, dims = usable_vectors(vectors, parts, id_column, vector, label)
    trees = part_trees(rows, parts, dims)
    codebooks = learn_codebooks(rows, trees, parts, dims, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    coded = with_label_error(encoded(trees, codebooks))
    return coded.select(F.col("id").alias("vec_id"), "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
