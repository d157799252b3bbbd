"""Approximate nearest neighbours by largest inner product, with multiprobe
p-stable hashing.

Vectors get one more component that puts them all on one sphere, where the
largest inner product is the smallest distance. Each hash table cuts Gaussian
projections into cells. A query visits the cells around its own in the order of
the estimated chance that they hold a neighbour, until the chances add up to the
wanted recall; candidates of all tables are ranked by their exact inner products.
The chances depend on how near the last neighbour is: first a common estimate,
then each query's own last result, until the cells visited suffice for that.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators.images import ship_library
from pomona.session import reliable_checkpoint
from pomona.sources.tables import read_table

TABLES = 2
RECALL = 0.97
BUCKET_ROWS = 256
SHARD_ROWS = 8192
SAMPLE_ROWS = 2048
CELL = 1.2
#: In place of a cosine: visit all cells, for queries that find too few rows otherwise.
EVERYWHERE = -1.0


@dataclass(frozen=True)
class HashIndex:
    """Projections (tables x functions x dimensions), cell offsets, the radius of
    the sphere and the cosine expected between a query and its last neighbour."""

    axes: np.ndarray
    shifts: np.ndarray
    radius: float
    cosine: float
    recall: float

    def project(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Projections of the vectors once on the unit sphere."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = vectors / (length if queries else self.radius)
        extra = np.zeros_like(length) if queries else np.sqrt(np.maximum(0, 1 - (length / self.radius) ** 2))
        return np.einsum("nd,tfd->ntf", np.hstack([unit, extra]), self.axes)

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        """One number per table for the cells of its functions."""
        code = np.zeros(cells.shape[:-1], dtype=np.int64)
        for i in range(cells.shape[-1]):
            code = code * 64 + np.clip(cells[..., i], -32, 31).astype(np.int64) + 32
        return code

    def probes(self, places: np.ndarray, shifts: np.ndarray, cosines: list[float]) -> list[tuple[int, ...]]:
        """Cells to visit in one table for the last of the cosines, most promising
        first, without those visited for the cosines before."""
        enough = 1 - (1 - self.recall) ** (1 / len(self.axes))
        visited, new = set(), []
        for cosine in cosines:
            spread = math.sqrt(max(1e-6, 1 - cosine ** 2))
            ranked = []
            for place, shift in zip(places * cosine, shifts):
                low = math.floor((place - 4 * spread) / CELL + shift)
                cells = np.arange(low, math.floor((place + 4 * spread) / CELL + shift) + 1)
                edges = [math.erf(((c - shift) * CELL - place) / spread / math.sqrt(2)) / 2 for c in [*cells, cells[-1] + 1]]
                ranked.append(sorted(zip(np.diff(edges).tolist(), cells.tolist()), reverse=True))
            chances = [{cell: chance for chance, cell in r} for r in ranked]
            total = sum(math.prod(c.get(x, 0.0) for c, x in zip(chances, cell)) for cell in visited)
            first = (0,) * len(ranked)
            heap = [(-math.prod(r[0][0] for r in ranked), first, 0)]
            new = []
            while heap and total < enough:
                chance, steps, moved = heapq.heappop(heap)
                cell = tuple(ranked[i][s][1] for i, s in enumerate(steps))
                if cell not in visited:
                    total -= chance
                    new.append(cell)
                for i in range(moved, len(steps)):
                    if steps[i] + 1 < len(ranked[i]):
                        ratio = ranked[i][steps[i] + 1][0] / max(ranked[i][steps[i]][0], 1e-300)
                        heapq.heappush(heap, (chance * ratio, (*steps[:i], steps[i] + 1, *steps[i + 1:]), i))
            visited.update(new)
        return new


def _usable(vector: Column, width: int) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == width) & ~bad & F.exists(vector, lambda x: x != 0)


def fit_index(vectors: DataFrame, neighbours: int, tables: int = TABLES, recall: float = RECALL) -> HashIndex:
    """Choose projections for (``id``, ``vector``) rows.

    The number of functions follows the number of rows, so that a bucket holds
    about BUCKET_ROWS. How near the last neighbour lies is estimated on at most
    SAMPLE_ROWS vectors.
    """
    n, radius = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()
    sample = np.array([r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
                       .select("vector").collect()], dtype=np.float64)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    near = np.sort(unit[:256] @ (sample / radius).T, axis=1)[:, ::-1]
    rank = min(near.shape[1] - 1, 1 + math.ceil(neighbours * near.shape[1] / n))
    functions = max(1, math.ceil(math.log(max(1, n / BUCKET_ROWS), 4)))
    rng = np.random.default_rng(5)
    return HashIndex(rng.standard_normal((tables, functions, sample.shape[1] + 1)), rng.random((tables, functions)),
                     radius, float(np.clip(np.quantile(near[:, rank], 0.25), 0.0, 0.999)), recall)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hash_rows(index: HashIndex, queries: bool):
    def rows(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            places = index.project(_matrix(batch.column("vector")), queries)
            owner, table, bucket = [], [], []
            for t, shifts in enumerate(index.shifts):
                if queries:
                    found = [index.buckets(np.array(index.probes(p, shifts, c), dtype=np.int64).reshape(-1, len(shifts)))
                             for p, c in zip(places[:, t], batch.column("tried").to_pylist())]
                else:
                    found = index.buckets(np.floor(places[:, t] / CELL + shifts))[:, None]
                sizes = [len(f) for f in found]
                owner.append(np.repeat(np.arange(len(sizes)), sizes))
                table.append(np.full(sum(sizes), t))
                bucket.append(np.concatenate(found))
            took = batch.select(["id"] if queries else ["id", "vector"]).take(pa.array(np.concatenate(owner)))
            yield pa.RecordBatch.from_arrays(
                [*took.columns, pa.array(np.concatenate(table), pa.int32()), pa.array(np.concatenate(bucket))],
                names=[*took.schema.names, "table", "bucket"])
    return rows


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, allowed: np.ndarray, ids: np.ndarray,
                     vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products of each query among its allowed rows, ties
    to the smaller id: query id, id and exact score."""
    rough = np.where(allowed & (query_ids[:, None] != ids), queries @ vectors.T, -np.inf)
    edge = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
    slack = 1e-12 * np.abs(rough, where=np.isfinite(rough), out=np.zeros_like(rough)).max(axis=1)
    q, row = np.nonzero((rough >= (edge - slack)[:, None]) & np.isfinite(rough))
    exact = np.concatenate([(queries[q[a:a + 65536]] * vectors[row[a:a + 65536]]).sum(axis=1)
                            for a in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[row], -exact, q))
    q, row, exact = q[order], row[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    best = place < k
    return query_ids[q[best]], ids[row[best]], exact[best]


def _search(k: int):
    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not asked.num_rows or not stored.num_rows:
            none = pa.array([], pa.int64())
            return pa.table({"query_id": none, "vec": none, "score": pa.array([], pa.float64())})
        buckets, where = np.unique(stored.column("bucket").to_numpy(), return_inverse=True)
        visits = asked.column("buckets").combine_chunks()
        owner = np.repeat(np.arange(asked.num_rows), np.diff(visits.offsets.to_numpy()))
        wanted = visits.flatten().to_numpy()
        at = np.minimum(np.searchsorted(buckets, wanted), len(buckets) - 1)
        hit = buckets[at] == wanted
        allowed = np.zeros((asked.num_rows, len(buckets)), dtype=bool)
        allowed[owner[hit], at[hit]] = True
        queries, ids = _matrix(asked.column("vector")), asked.column("id").to_numpy()
        vectors, rows = _matrix(stored.column("vector")), stored.column("id").to_numpy()
        parts = [nearest_in_block(ids[a:a + 512], queries[a:a + 512], allowed[a:a + 512][:, where], rows, vectors, k)
                 for a in range(0, len(ids), 512)]
        query, found, score = (np.concatenate(x) for x in zip(*parts))
        return pa.table({"query_id": query, "vec": found, "score": score})
    return search


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", tables: int = TABLES, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score`` of each query's k nearest.

    ``queries`` selects the query rows; every other usable row is a candidate.
    Null and zero vectors, vectors with null or non-finite components and those
    that differ from the most common length take no part. Keys must be whole
    numbers; rows that share a key count once per distinct vector.
    """
    ship_library(vectors.sparkSession)
    shape = [("query_id", "long"), ("rank", "int"), (key, "long"), ("score", "double")]
    width = vectors.where(F.size(vector) > 0).agg(F.mode(F.size(vector))).first()[0]
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                          queries.alias("asked")).where(_usable(F.col("vector"), width or 0) & F.col("id").isNotNull())
    n, asked_n = rows.agg(F.count("*"), F.count_if("asked")).first()
    if not asked_n:
        return vectors.sparkSession.createDataFrame([], ", ".join(map(" ".join, shape)))
    index = fit_index(rows, k, tables, recall)
    kind = rows.schema["vector"].dataType.simpleString()
    hashed = rows.mapInArrow(_hash_rows(index, False), f"id long, vector {kind}, table int, bucket long")
    shards, slices = math.ceil(n / SHARD_ROWS), math.ceil(asked_n / SHARD_ROWS)
    parts = reliable_checkpoint(hashed.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / SHARD_ROWS * 4).cast("int").alias("parts")))

    def shard(part: Column) -> Column:
        return F.pmod(F.xxhash64("table", "bucket") + part, F.lit(shards)).cast("int")

    group = ["table", "shard", "slice"]

    def visit(asked: DataFrame) -> DataFrame:
        """The k best rows of the cells that each query visits next."""
        everywhere = F.element_at("tried", -1) == EVERYWHERE
        cells = (asked.where(~everywhere).mapInArrow(_hash_rows(index, True), "id long, table int, bucket long")
                 .join(parts, ["table", "bucket"]).select("id", "table", "bucket", "parts"))
        lost = asked.where(everywhere).select("id")
        if not lost.isEmpty():
            cells = cells.union(lost.crossJoin(F.broadcast(parts.where("table = 0"))))
        cells = reliable_checkpoint(cells)
        visits = (cells.withColumn("shard", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), shard)))
                  .groupBy("id", "table", "shard").agg(F.collect_set("bucket").alias("buckets"))
                  .join(asked.select("id", "vector"), "id").withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int")))
        stored = (hashed.join(cells.select("table", "bucket", "parts").distinct(), ["table", "bucket"])
                  .withColumn("shard", shard(F.pmod(F.xxhash64("id"), "parts")))
                  .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
        found = (visits.groupBy(*group).cogroup(stored.groupBy(*group))
                 .applyInArrow(_search(k), "query_id long, vec long, score double"))
        return found.groupBy(F.col("query_id").alias("id")).agg(
            F.collect_set(F.struct((-F.col("score")).alias("less"), "vec")).alias("more"))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    last, full = F.element_at("tried", -1), F.size("best") >= k
    own = F.greatest(F.lit(-0.999), F.least(F.lit(0.999), -F.get("best", F.lit(k - 1))["less"] / (length * index.radius)))
    following = F.when(full, own).when(last > 0, 0.0).otherwise(EVERYWHERE)
    asked = rows.where("asked").select("id", "vector", F.array(F.lit(index.cosine)).alias("tried"),
                                       F.expr("cast(array() as array<struct<less: double, vec: bigint>>)").alias("best"))
    finished = []
    while True:
        merged = F.slice(F.sort_array(F.array_union("best", F.coalesce("more", F.array()))), 1, k)
        state = reliable_checkpoint(
            asked.join(visit(asked), "id", "left").withColumn("before", F.get("best", F.lit(k - 1))["less"])
            .withColumn("best", merged).drop("more")
            .withColumn("open", (last != EVERYWHERE) & (~full | ~F.get("best", F.lit(k - 1))["less"].eqNullSafe(F.col("before")))))
        finished.append(state.where("not open").select("id", "best"))
        asked = state.where("open").select("id", "vector", F.array_append("tried", following).alias("tried"), "best")
        if asked.isEmpty():
            break
    best = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("best")))), 1, k)
    return (reduce(DataFrame.union, finished).groupBy(F.col("id").alias("query_id")).agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.vec").alias(key),
                    (-F.col("hit.less")).alias("score")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
