"""Approximate k nearest neighbours of every row: a random-projection forest.

Exact all-rows search compares every pair, which does not scale. Instead
each of ``trees`` trees splits the rows recursively at the median of a
random projection until nodes hold fewer than ``2 * leaf_size`` rows; rows
that share a leaf are close along many random directions, so a row's true
neighbours share a leaf with it in most trees. Candidates from all trees
are scored with exact Euclidean distances and the k best are kept.

Whole vectors are by far the most data, so they are not moved for every tree:
``SHARED`` trees have their first splits in common, and where these end, at
nodes of a few hundred to two thousand rows, all rows of a node are compared. That covers
whatever leaves the trees would have below, for one move of the vectors.

Everything is a Spark plan:

* tree building works on a ``sketch`` of each vector (its product with a
  fixed Gaussian matrix, a random-projection sketch that keeps projections
  onto random directions exact in distribution), so the per-level tables
  are small; a node's direction is a ±1 combination of sketch coordinates
  drawn from a hash of (tree, node), computed inline with no join;
* each level is one aggregate (count and approximate median per node, with
  a partial aggregation before the shuffle) joined back to the rows, then a
  checkpoint that cuts the lineage;
* median ties are split by a hash of the row key, so repeated vectors and
  a class holding a large share of the rows still split evenly;
* nodes are bounded by construction (below ``2 * LEAVES * leaf_size`` rows), and
  each is searched with NumPy, some rows at a time, inside
  ``applyInPandas``; no group of unbounded size is ever gathered.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pomona.operators.images import ship_library
from pomona.session import reliable_checkpoint

NEIGHBOUR_SCHEMA = "path string, neighbour_path string, distance double"
SHARED = 4
LEAVES = 16
ROWS_AT_ONCE = 128


def sketch_matrix(dim: int, width: int, seed: int) -> np.ndarray:
    """A dim x width Gaussian matrix; model-sized, shipped as a literal."""
    return np.random.default_rng(seed).standard_normal((dim, width))


class SketchMap:
    """``mapInArrow`` function: key, vector -> key, sketch = vector x matrix,
    one matrix product per Arrow batch."""

    def __init__(self, key: str, vector: str, matrix: np.ndarray):
        self.key, self.vector, self.matrix = key, vector, matrix

    def __call__(self, batches):
        import pyarrow as pa
        width = self.matrix.shape[1]
        for batch in batches:
            vectors = batch.column(self.vector)
            flat = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
            x = flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))
            y = (x @ self.matrix).ravel() if len(vectors) else np.zeros(0)
            offsets = pa.array(np.arange(0, len(vectors) * width + 1, width, dtype=np.int32))
            sketch = pa.ListArray.from_arrays(offsets, pa.array(y, type=pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(self.key), sketch],
                                             names=[self.key, "sketch"])


def with_sketch(rows: DataFrame, key: str, vector: str, matrix: np.ndarray) -> DataFrame:
    """key, sketch for rows whose vectors all have ``matrix.shape[0]`` values."""
    schema = f"`{key}` string, sketch array<double>"
    return rows.select(key, vector).mapInArrow(SketchMap(key, vector, matrix), schema)


def _projection(width: int, seed: int):
    """Projection of ``sketch`` onto the ±1 direction of the row's (tree, node)."""
    def sign(j):
        h = F.xxhash64(F.lit(seed), F.col("tree"), F.col("node"), j)
        return F.when(F.pmod(h, F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    return F.aggregate(F.sequence(F.lit(0), F.lit(width - 1)), F.lit(0.0),
                       lambda acc, j: acc + F.col("sketch")[j] * sign(j))


def forest_leaves(rows: DataFrame, key: str, trees: int, leaf_size: int, width: int,
                  seed: int) -> DataFrame:
    """(tree, node, key) for every row and tree: the leaf holding the row.

    ``rows`` has ``key`` and ``sketch``. Node ids are heap-numbered (root 1,
    children 2n and 2n+1). The medians, one per node, are broadcast, so that
    the sketches stay where they are.
    """
    n = rows.count()
    levels = max(0, math.floor(math.log2(max(n, 1) / leaf_size)))
    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    state = reliable_checkpoint(rows.select(tree_ids, F.lit(1).cast("bigint").alias("node"),
                                            key, "sketch"))
    for level in range(levels):
        projected = state.withColumn("_p", _projection(width, seed))
        medians = (projected.groupBy("tree", "node")
                   .agg(F.count("*").alias("_n"),
                        F.percentile_approx("_p", 0.5, 10000).alias("_median"))
                   .where(F.col("_n") >= 2 * leaf_size)
                   .select("tree", "node", "_median"))
        tie_right = F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit(level)), F.lit(2)) == 1
        right = (F.col("_p") > F.col("_median")) | \
            ((F.col("_p") == F.col("_median")) & tie_right)
        child = F.when(F.col("_median").isNull(), F.col("node")) \
            .otherwise(F.col("node") * 2 + right.cast("bigint"))
        state = reliable_checkpoint(
            projected.join(F.broadcast(medians), ["tree", "node"], "left")
            .select("tree", child.alias("node"), key, "sketch"))
    return state.select("tree", "node", key)


class LeafSearch:
    """``applyInPandas`` function: exact k nearest rows within one node, ties by smaller key."""

    def __init__(self, k: int, key: str, vector: str):
        self.k, self.key, self.vector = k, key, vector

    def __call__(self, leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values(self.key)
        keys = leaf[self.key].to_numpy()
        x = np.stack(leaf[self.vector].to_numpy()).astype(np.float64)
        b = len(keys)
        if b < 2:
            return pd.DataFrame({"path": [], "neighbour_path": [], "distance": []})
        sq = np.einsum("ij,ij->i", x, x)
        # the fast distance form is inexact: what it cannot tell apart counts as equal
        unit = max(sq.max(), np.finfo(float).tiny) * 1e-12
        take = min(self.k, b - 1)
        # A few spare candidates absorb rounding in the fast distance form.
        spare = min(b - 1, take + 4)
        parts = []
        for at in range(0, b, ROWS_AT_ONCE):
            some = x[at:at + ROWS_AT_ONCE]
            here = np.arange(len(some))
            d2 = sq[at:at + len(some), None] + sq - 2.0 * (some @ x.T)
            near = np.rint(d2.clip(min=0) / unit) * b + np.arange(b)
            near[here, at + here] = np.inf
            cols = np.sort(np.argpartition(near, spare - 1, axis=1)[:, :spare], axis=1)
            exact = np.sqrt(((some[:, None] - x[cols]) ** 2).sum(axis=2))
            best = np.argsort(exact, axis=1, kind="stable")[:, :take]
            parts.append(pd.DataFrame({
                "path": np.repeat(keys[at:at + len(some)], take),
                "neighbour_path": keys[np.take_along_axis(cols, best, axis=1).ravel()],
                "distance": np.take_along_axis(exact, best, axis=1).ravel()}))
        return pd.concat(parts)


def leaf_search(k: int, key: str, vector: str):
    """One-argument function for ``applyInPandas`` (which inspects arity)."""
    search = LeafSearch(k, key, vector)

    def run(leaf: pd.DataFrame) -> pd.DataFrame:
        return search(leaf)
    return run


def approx_nearest_neighbours(rows: DataFrame, k: int = 10, key: str = "path",
                              vector: str = "features", trees: int = 32,
                              leaf_size: int = 64, sketch_width: int = 32,
                              seed: int = 42) -> DataFrame:
    """Up to k approximate nearest other rows of every row:
    path, rank, neighbour_path, distance (exact Euclidean, double).

    Ranks ascend by distance, ties by smaller neighbour key. ``leaf_size``
    must exceed k so that every row has k candidates in each tree.
    """
    if leaf_size <= k:
        raise ValueError("leaf_size must be larger than k")
    ship_library(rows.sparkSession)
    vectors = reliable_checkpoint(rows.select(F.col(key), F.col(vector)))
    dim_row = vectors.select(F.size(vector).alias("d")).where("d is not null").first()
    if dim_row is None:
        return rows.sparkSession.createDataFrame(
            [], "path string, rank int, neighbour_path string, distance double")
    matrix = sketch_matrix(dim_row.d, sketch_width, seed)
    sketched = with_sketch(vectors, key, vector, matrix)
    leaves = forest_leaves(sketched, key, math.ceil(trees / SHARED), LEAVES * leaf_size, sketch_width, seed)
    members = leaves.join(vectors, key)
    found = (members.groupBy("tree", "node")
             .applyInPandas(leaf_search(k, key, vector), NEIGHBOUR_SCHEMA))
    # dealt by row once, for both the aggregate and the ranks
    unique = found.repartition("path").groupBy("path", "neighbour_path").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("path").orderBy("distance", "neighbour_path")
    return (unique.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("path", F.col("rank").cast("int").alias("rank"), "neighbour_path",
                    "distance"))
