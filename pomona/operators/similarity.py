"""Similarity search over feature vectors.

Probes are a bounded set (one row per chosen class), so probe-to-row distance
joins broadcast the probes and stream the rows. Per-probe rankings use
``row_number() <= k`` windows, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a probe never gathers more than
k rows per input partition.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions.columns import euclidean_distance
from pomona.operators.sampling import ranked_within


def class_representatives(rows: DataFrame, n: int = 5, label: str = "label",
                          key: str = "path", columns=("features",)) -> DataFrame:
    """For the n smallest labels (code points), the row with the smallest key."""
    payload = F.struct(F.col(key).alias(key), *[F.col(c) for c in columns])
    reps = rows.groupBy(label).agg(F.min_by(payload, F.col(key)).alias("_r"))
    return (reps.orderBy(label).limit(n)
            .select(label, *[F.col("_r")[c].alias(c) for c in [key, *columns]]))


def nearest_other_class(rows: DataFrame, probes: DataFrame, k: int = 3,
                        vector: str = "features", label: str = "label",
                        key: str = "path") -> DataFrame:
    """For each probe, the k nearest rows whose label differs from the probe's.

    ``probes`` must be small (it is broadcast); ``rows`` is streamed once.
    Distances are Euclidean in double; ties go to the smaller key.
    """
    p = probes.select(F.col(key).alias("probe_path"), F.col(label).alias("probe_label"),
                      F.col(vector).alias("_pv"))
    r = rows.select(F.col(key).alias("neighbour_path"), F.col(label).alias("neighbour_label"),
                    F.col(vector).alias("_rv"))
    pairs = r.join(F.broadcast(p), F.col("neighbour_label") != F.col("probe_label"))
    scored = pairs.select("probe_path", "probe_label", "neighbour_path", "neighbour_label",
                          euclidean_distance("_pv", "_rv").alias("distance"))
    order = Window.partitionBy("probe_path").orderBy("distance", "neighbour_path")
    return (scored.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("probe_path", "probe_label", "rank", "neighbour_path",
                    "neighbour_label", "distance"))


def top_k_nearest(rows: DataFrame, query: DataFrame, k: int = 10, vector: str = "features",
                  key: str = "path", label: str = "label") -> DataFrame:
    """The k rows nearest to the single row of ``query`` (excluding itself)."""
    q = query.select(F.col(key).alias("_qk"), F.col(vector).alias("_qv")).limit(1)
    scored = (rows.join(F.broadcast(q), F.col(key) != F.col("_qk"))
              .select(key, label, euclidean_distance(vector, "_qv").alias("distance")))
    top = scored.orderBy("distance", key).limit(k)
    order = Window.orderBy("distance", key)
    return top.select(F.row_number().over(order).alias("rank"), key, label, "distance")


def class_centroids(rows: DataFrame, vector: str = "features", label: str = "label") -> DataFrame:
    """Element-wise mean vector (double) and row count of every label.

    Uses MLlib's ``Summarizer``, a JVM aggregate with a partial phase, so a
    large class is summed map-side instead of being gathered in one task.
    """
    vec = rows.select(label, array_to_vector(F.col(vector)).alias("_v"))
    stats = vec.groupBy(label).agg(Summarizer.mean(F.col("_v")).alias("_mean"),
                                   F.count("*").alias("class_rows"))
    return stats.select(label, "class_rows", vector_to_array("_mean").alias("centroid"))


def distance_to_class_centroid(rows: DataFrame, vector: str = "features",
                               label: str = "label", key: str = "path") -> DataFrame:
    """Each row's distance to its label's centroid, ranked within the label by
    descending distance (ties: smaller key), 1 = farthest."""
    centroids = class_centroids(rows, vector, label)
    scored = (rows.select(key, label, vector).join(centroids, label)
              .select(key, label, "class_rows",
                      euclidean_distance(vector, "centroid").alias("distance")))
    ranked = ranked_within(scored.withColumn("_neg", -F.col("distance")), label, ["_neg", key])
    return ranked.select(key, label, "class_rows", "distance",
                         F.col("_pos").cast("int").alias("rank"))
