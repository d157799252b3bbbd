"""Severity grades of abusive texts by cumulative-link ordinal regression.

A text's features are its distinct words and word beginnings (so that inflected
forms of a term share evidence). One weight vector serves all grades; ordered
thresholds split its score into grades, and the output is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.text_kernels import batch_slices, hash_words
from pomona.operators.images import ship_library
from pomona.session import reliable_checkpoint
from pomona.sources.tables import read_table

FEATURE_BITS = 22
PREFIXES = (4, 5, 6)
SAMPLE_PER_CLASS = 4000
MIN_TEXTS = 4


@dataclass(frozen=True)
class SeverityModel:
    """Weights of hashed features (sorted) and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, score: np.ndarray) -> np.ndarray:
        """Probability that a text's grade lies above each threshold."""
        return 1.0 / (1.0 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def _features(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of every word and word beginning."""
    words, counts, heads = hash_words(texts, PREFIXES)
    row = np.repeat(np.arange(len(texts)), counts)
    codes = np.concatenate([words, *heads]) >> np.uint64(64 - FEATURE_BITS)
    return np.tile(row, 1 + len(PREFIXES)), codes.astype(np.int64)


def _distinct(rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((rows << FEATURE_BITS) | codes)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _sample_features(batches):
    for batch in batches:
        for part in batch_slices(batch, "text"):
            rows, codes = _distinct(*_features(part.column("text").to_pylist()))
            cuts = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("flag"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(codes, pa.int64()))],
                names=["flag", "features"])


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int,
                steps: int = 400, rate: float = 0.1, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of a proportional-odds model.

    ``rows`` and ``columns`` are the positions of the ones in a sparse binary
    matrix with ``width`` columns. Thresholds stay ordered because each is the
    one before plus the exponential of a free parameter.
    """
    top = int(grades.max(initial=0))
    params = np.concatenate([np.zeros(width), [1.0], np.zeros(max(0, top - 1))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    share = 1.0 / max(1, len(grades))
    for step in range(1, steps + 1):
        weights, free = params[:width], params[width:]
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        score = np.bincount(rows, weights[columns], minlength=len(grades))
        edges = np.concatenate([[-40.0], thresholds, [40.0]])
        below = 1 / (1 + np.exp(-np.clip(edges[grades + 1] - score, -40, 40)))
        under = 1 / (1 + np.exp(-np.clip(edges[grades] - score, -40, 40)))
        chance = np.maximum(below - under, 1e-12)
        slope_b, slope_u = below * (1 - below) / chance, under * (1 - under) / chance
        by_score = (slope_b - slope_u) * share
        by_edge = (np.bincount(grades, slope_u * share, minlength=top + 1)[1:]
                   - np.bincount(grades, slope_b * share, minlength=top + 1)[:top])
        tail = np.cumsum(by_edge[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(columns, by_score[rows], minlength=width) + ridge * weights,
            tail[:1], tail[1:] * np.exp(free[1:])])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        params = params - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    free = params[width:]
    return params[:width], np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def _only(features: np.ndarray):
    """Keep the given features of every row of a sample."""
    def keep(batches):
        for batch in batches:
            lists = batch.column("features")
            codes = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            used = np.isin(codes, features)
            cuts = np.searchsorted(row[used], np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("flag"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(codes[used]))],
                names=["flag", "features"])
    return keep


def fit_severity_model(labelled: DataFrame, text: str = "text", flag: str = "toxic") -> SeverityModel:
    """Fit on texts flagged 1 (abusive) or 0.

    The caller bounds the number of rows (see ``labelled_sample``). Features are
    counted on the executors; only those that tell flagged texts from others reach
    Spark's driver. Grade 0 is an unflagged text; flagged texts are graded 1 or 2 by
    whether they use more distinct abusive terms than the median flagged text.
    Without flagged texts the model finds nothing abusive.
    """
    ship_library(labelled.sparkSession)
    shape = "flag int, features array<long>"
    sample = reliable_checkpoint(
        labelled.where(F.col(flag).isNotNull() & F.col(text).isNotNull())
        .select(F.col(flag).cast("int").alias("flag"), F.col(text).alias("text")).mapInArrow(_sample_features, shape))
    totals = {r["flag"]: r["count"] for r in sample.groupBy("flag").count().collect()}
    counts = (sample.select("flag", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("flag").alias("abusive"), F.count_if(F.col("flag") == 0).alias("clean"))
              .where((F.col("abusive") >= MIN_TEXTS) & (F.col("abusive") > F.col("clean"))).toPandas())
    if not totals.get(1) or not len(counts):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([20.0, 40.0]))
    abusive, clean = counts["abusive"].to_numpy(float), counts["clean"].to_numpy(float)
    odds = np.log((abusive + 0.5) / (totals[1] + 1)) - np.log((clean + 0.5) / (totals.get(0, 0) + 1))
    sure = np.sqrt(1 / (abusive + 0.5) + 1 / (clean + 0.5))
    known = np.sort(counts["feature"].to_numpy()[(odds > 1.28 * sure) & (odds > 2.0)])
    used = sample.mapInArrow(_only(known), shape).toArrow()
    flags, lists = used.column("flag").to_numpy().astype(int), used.column("features").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    rows, columns = np.repeat(np.arange(len(flags)), sizes), np.searchsorted(known, lists.flatten().to_numpy())
    grades = np.where(flags == 1, 1 + (sizes > np.median(sizes[flags == 1])), 0)
    weights, thresholds = fit_ordinal(rows, columns, grades, len(known))
    return SeverityModel(known, weights, thresholds)


def labelled_sample(documents: DataFrame, labels: DataFrame, flag: str = "toxic", key: str = "doc_id",
                    per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents for either flag.

    The ids are picked by hash, so at most 2 x ``per_class`` small rows are
    broadcast and no text is shuffled.
    """
    picked = [labels.where(F.col(flag) == value).select(F.col(key).alias("_key"), F.col(flag).alias("_flag"))
              .orderBy(F.xxhash64("_key"), "_key").limit(per_class) for value in (0, 1)]
    ids = F.broadcast(picked[0].unionByName(picked[1]))
    return documents.join(ids, documents[key] == ids["_key"]).select(
        documents["text"].alias("text"), F.col("_flag").alias(flag))


def grade_severity(documents: DataFrame, model: SeverityModel, text: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``severity`` (expected grade), ``grade`` and ``toxic``.

    ``grade`` counts the thresholds that the text passes with a probability of a
    half or more; ``toxic`` says that it passes the first. Null and empty texts
    have no features and get the severity of an ordinary clean text.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)],
                            F.col(text).alias("text"))
    kept = rows.drop("text").schema
    broadcast = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        fitted = broadcast.value
        weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weights[fitted.features] = fitted.weights
        telling = np.zeros(1 << FEATURE_BITS, dtype=bool)
        telling[fitted.features] = True
        for batch in batches:
            for part in batch_slices(batch, "text"):
                owner, codes = _features(part.column("text").to_pylist())
                hit = telling[codes]
                owner, codes = _distinct(owner[hit], codes[hit])
                above = fitted.exceed(np.bincount(owner, weights[codes], minlength=part.num_rows))
                passed = (above >= 0.5).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array(above.sum(axis=1)),
                     pa.array(passed, pa.int32()), pa.array(passed > 0)],
                    names=[*(f.name for f in kept), "severity", "grade", "toxic"])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept),
                        "severity double, grade int, toxic boolean"])
    return rows.mapInArrow(score, schema).toDF(*keep, "severity", "grade", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document, learned from a bounded labelled sample."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    return grade_severity(documents, fit_severity_model(labelled_sample(documents, labels)))
