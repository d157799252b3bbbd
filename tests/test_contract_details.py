"""Details that are easy to lose: exact ranks, small counts, flat images, errors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pomona.functions import pixels
from pomona.operators import features, images, sampling
from pomona.plans import feature_jobs


def test_positions_match_a_plain_window_on_two_million_rows(spark):
    rows = (spark.range(2_000_000, numPartitions=16)
            .select(F.when(F.col("id") % 10 == 0, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 500)).alias("label"),
                    F.xxhash64("id").alias("order"), F.col("id").cast("string").alias("path")))
    ranked = sampling.ranked_within(rows, "label", ["order", "path"])
    n, distinct, low, total = ranked.agg(
        F.count("*"), F.countDistinct("label", "_pos"), F.min("_pos"), F.sum("_pos")).first()
    sizes = [r["count"] for r in rows.groupBy("label").count().collect()]
    assert (n, distinct, low) == (2_000_000, 2_000_000, 1)
    assert total == sum(s * (s + 1) // 2 for s in sizes)
    hot = ranked.where("label = 'hot'").orderBy("_pos").select("order").toPandas()["order"]
    assert hot.is_monotonic_increasing


def test_hash_of_a_flat_strip_ignores_rounding():
    strip = np.random.default_rng(3).integers(0, 256, (1, 100, 3), dtype=np.uint8)
    words = pixels.perceptual_hash(strip)
    bits = "".join(format(w & (2**64 - 1), "064b") for w in words)
    assert set(bits[16:]) == {"0"}


def test_fail_policy_raises_even_if_nothing_reads_the_vectors(spark):
    rows = spark.createDataFrame(
        [("good", 1, "deep_v1", [1.0, 2.0]), ("bad", 1, "deep_v1", None)],
        "path string, run_id long, extractor string, features array<float>").withColumn(
        "extracted_at", F.current_timestamp())
    with pytest.raises(Exception, match="bad"):
        features.apply_error_policy(rows, "fail", length=2).count()


def test_encoder_computes_in_double():
    class Held:
        value = np.random.default_rng(1).standard_normal((768, 32))
    image = np.random.default_rng(2).integers(0, 256, (16, 16, 3), dtype=np.uint8)
    scored = images.EncoderKernel(Held)([(image, 3, None)], None)[0]["embedding"]
    exact = (image.astype(np.float64).reshape(-1) / 127.5 - 1.0) @ Held.value
    np.testing.assert_array_equal(scored, exact.astype(np.float32))


@pytest.mark.parametrize("job", [feature_jobs.distinct_labels, feature_jobs.class_ratios,
                                 feature_jobs.train_test_split, feature_jobs.index_labels])
def test_label_jobs_do_not_shuffle_vectors(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("features" in line for line in aggregates)
