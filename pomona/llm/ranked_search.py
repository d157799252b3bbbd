"""Ranked lexical search over a whole corpus with a K2-treap.

Terms are the rows and documents the columns of a grid whose cells hold the impact
of a term on a document's score. A K2-treap keeps the grid as a compressed quadtree:
each node knows which of its four quarters are filled and the largest impact in it.
A query follows the rows of all its terms at once. The sum of their maxima bounds the
score of a range of documents, ranges with the highest bound are split first, and
ranges that can't reach the best results so far are never opened.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.llm.text_kernels import batch_slices, hash_words
from pomona.operators.images import ship_library
from pomona.session import reliable_checkpoint
from pomona.sources.tables import read_table

TOP = 50
#: Queries answered in one pass over the documents, whose terms every task holds.
ITEMS_AT_ONCE = 2000
#: Document ranges split at once.
RANGES_AT_ONCE = 256
#: Bytes of term numbers in one grid.
GRID_BYTES = 8 << 20

_FILLED = np.array([bin(i).count("1") for i in range(16)], dtype=np.int64)


class Treap(NamedTuple):
    """Nodes of all levels, root first: filled quarters, first child, largest impact.

    The last node stands for empty parts of the grid.
    """

    height: int
    quarters: np.ndarray
    first: np.ndarray
    top: np.ndarray


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of 32-bit numbers."""
    v = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = (v | v << np.uint64(shift)) & np.uint64(mask)
    return v


def build_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
    """The treap of at least one filled cell; no cell may occur twice."""
    height = max(1, int(max(rows.max(), columns.max())).bit_length())
    cells = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(cells)
    cells, top = cells[order], impacts[order]
    levels = [(np.zeros(len(top), np.uint8), np.zeros(len(top), np.int64), top)]
    for _ in range(height):
        parents, start = np.unique(cells >> np.uint64(2), return_index=True)
        quarters = np.bitwise_or.reduceat(np.left_shift(1, (cells & np.uint64(3)).astype(np.int64)), start)
        top = np.maximum.reduceat(top, start)
        levels.append((quarters.astype(np.uint8), start, top))
        cells = parents
    levels.reverse()
    ends = np.cumsum([len(level[2]) for level in levels])
    first = [level[1] + end for level, end in zip(levels, ends)]
    return Treap(height, np.concatenate([level[0] for level in levels] + [np.zeros(1, np.uint8)]),
                 np.concatenate([*first, np.zeros(1, np.int64)]),
                 np.concatenate([level[2] for level in levels] + [np.zeros(1, np.int64)]))


def best_columns(treap: Treap, rows: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns and sums of impacts over ``rows`` that may be among the ``k`` largest.

    ``known`` holds sums found elsewhere that compete with them. All columns whose sum is
    above zero and not below the k-th largest are returned, and a few others.
    """
    empty = len(treap.top) - 1
    best = np.sort(known)[::-1][:k]
    columns, sums = [], []
    root = np.zeros((1, len(rows)), dtype=np.int64)
    bound = treap.top[root].sum(axis=1)
    heap, made = [(-int(bound[0]), 0, 0, np.zeros(1, np.int64), bound, root)], 0
    while heap:
        least = max(1, int(best[k - 1])) if len(best) >= k else 1
        highest, _, level, ranges, bound, nodes = heapq.heappop(heap)
        if -highest < least:
            break
        alive = np.flatnonzero(bound >= least)
        if len(alive) > RANGES_AT_ONCE:
            alive = alive[np.argsort(-bound[alive], kind="stable")]
            rest = alive[RANGES_AT_ONCE:]
            made += 1
            heapq.heappush(heap, (-int(bound[rest[0]]), made, level, ranges[rest], bound[rest], nodes[rest]))
            alive = alive[:RANGES_AT_ONCE]
        ranges, nodes = ranges[alive], nodes[alive]
        quarters, first = treap.quarters[nodes], treap.first[nodes]
        lower = (rows >> (treap.height - 1 - level) & 1) * 2
        halves = []
        for side in (0, 1):
            quarter = lower + side
            filled = quarters >> quarter & 1
            child = np.where(filled, first + _FILLED[quarters & (1 << quarter) - 1], empty)
            halves.append((ranges * 2 + side, treap.top[child].sum(axis=1), child))
        ranges, bound, nodes = (np.concatenate(pair) for pair in zip(*halves))
        alive = np.flatnonzero(bound >= least)
        if not len(alive):
            continue
        if level + 1 == treap.height:
            columns.append(ranges[alive])
            sums.append(bound[alive])
            best = np.sort(np.concatenate([best, bound[alive]]))[::-1][:k]
        else:
            made += 1
            heapq.heappush(heap, (-int(bound.max()), made, level + 1, ranges[alive], bound[alive], nodes[alive]))
    none = np.empty(0, np.int64)
    return np.concatenate([none, *columns]), np.concatenate([none, *sums])


def _term_counts(terms: np.ndarray, numbers: np.ndarray) -> Callable:
    """Per document with words: their number, and the query terms among them with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch_slices(batch, "text"):
                hashes, sizes = hash_words(part.column("text").to_pylist(), ascii_case=True)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                document = np.repeat(np.arange(len(sizes)), sizes)[known]
                cells, n = np.unique(document * len(terms) + numbers[place[known]], return_counts=True)
                cuts = np.searchsorted(cells, np.arange(1, len(sizes)) * len(terms))
                rows = np.split((cells % len(terms)).astype(np.int32), cuts)
                counts = np.split(n.astype(np.int32), cuts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes.astype(np.int64)), pa.array([r.tobytes() for r in rows], pa.binary()),
                     pa.array([c.tobytes() for c in counts], pa.binary())],
                    ["id", "words", "terms", "counts"]).filter(pa.array(sizes > 0))
    return count


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32).astype(np.int64)


def _document_frequencies(n_terms: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch.column("terms")), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])
    return count


def _search(items: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> Callable:
    """The best ``k`` documents of a task's part of the corpus for every item, grid by grid."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for batch in batches:
            for part in batch_slices(batch, "terms", GRID_BYTES):
                ids = part.column("id").to_numpy()
                rows, counts = _numbers(part.column("terms")), _numbers(part.column("counts"))
                sizes = np.array([len(t) // 4 for t in part.column("terms").to_pylist()])
                length = 50 + 50 * part.column("words").to_numpy() * documents // words
                column = np.repeat(np.arange(len(ids)), sizes)
                impacts = weights[rows] * (10**9 * counts // (1000 * counts + 20 * length[column]))
                filled = np.flatnonzero(impacts)
                if not len(filled):
                    continue
                rows, column, impacts = rows[filled], column[filled], impacts[filled]
                # documents with the same telling term lie side by side, so that ranges have tight bounds
                telling = np.zeros(len(ids), dtype=np.int64)
                order = np.argsort(impacts, kind="stable")
                telling[column[order]] = rows[order] + 1
                layout = np.argsort(telling, kind="stable")
                place = np.empty_like(layout)
                place[layout] = np.arange(len(layout))
                treap = build_treap(rows, place[column], impacts)
                for i, terms in enumerate(items):
                    if len(terms):
                        columns, scores = best_columns(treap, terms, k, best[i][1])
                        found = np.concatenate([best[i][0], ids[layout[columns]]])
                        scores = np.concatenate([best[i][1], scores])
                        first = np.lexsort((found, -scores))[:k]
                        best[i] = found[first], scores[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), [len(b[0]) for b in best])),
             pa.array(np.concatenate([b[0] for b in best])), pa.array(np.concatenate([b[1] for b in best]))],
            ["item", "document", "score"])
    return search


def _rank_block(documents: DataFrame, block: list, k: int) -> DataFrame:
    """The best documents for a bounded list of (id, text) queries."""
    spark = documents.sparkSession
    hashes, sizes = hash_words([text for _, text in block], ascii_case=True)
    terms, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(np.argsort(first))  # terms of one item get neighbouring rows
    items = [np.unique(order[part]) for part in np.split(numbers, np.cumsum(sizes)[:-1])]
    schema = "item_id long, rank int, document long, score long"
    if not len(terms):
        return spark.createDataFrame([], schema)

    counted = reliable_checkpoint(documents.mapInArrow(
        _term_counts(terms, order), "id long, words long, terms binary, counts binary"))
    n, words = counted.agg(F.count("*"), F.sum("words")).first()
    frequency = np.zeros(len(terms), dtype=np.int64)
    for row in (counted.select("terms").mapInArrow(_document_frequencies(len(terms)), "term long, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):
        frequency[row.term] = row.documents
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in frequency.tolist()])
    found = counted.where("id is not null").mapInArrow(
        _search(items, weights, n, words or 1, k), "item long, document long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "document"))
    names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], "item long, item_id long")
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item")
            .select("item_id", "rank", "document", "score"))


def rank_documents(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", k: int = TOP) -> DataFrame:
    """``item_key``, ``rank`` from 1, ``key`` and ``score`` of the ``k`` best documents of each item.

    Terms are runs of digits, ASCII letters and all other characters beyond ASCII; only A to Z
    are lower-cased. A term's weight falls with the documents holding it, its impact rises with
    its count in the document and falls with the document's length. Equal scores go by key.

    Null and empty texts have no terms, and items without terms have no rows. Documents with a
    null key count in the statistics but are not returned. Repeated documents each have a rank;
    repeated items count once. Items are read to the driver in blocks of a fixed size, with one
    pass over the documents each.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    queries = (items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text"))
               .distinct().toLocalIterator())
    blocks = []
    while block := [(q.id, q.text) for q in islice(queries, ITEMS_AT_ONCE)]:
        blocks.append(_rank_block(rows, block, k))
    found = blocks[0] if blocks else _rank_block(rows, [(None, None)], k)
    for other in blocks[1:]:
        found = found.unionByName(other)
    return found.select(F.col("item_id").alias(item_key), "rank", F.col("document").alias(key), "score")


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for every benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
