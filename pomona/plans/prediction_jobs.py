"""Jobs over the stored per-model test predictions of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators import predictions as ops
from pomona.sources.tables import CLASS_INDEX, MODEL_PREDICTIONS, read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.current_predictions(read_table(spark, tables_dir, MODEL_PREDICTIONS))


def join_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.join_predictions(_current(spark, tables_dir))


def majority_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_vote(ops.join_predictions(_current(spark, tables_dir)))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir).select("model", "label_index", "prediction")
    return ops.confusion_counts(current)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    confusion = ops.confusion_counts(ops.scored_rows(_current(spark, tables_dir)))
    return ops.classification_metrics(confusion)


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir).select("model", "label_index", "prediction")
    classes = ops.per_class_metrics(ops.confusion_counts(current))
    names = F.broadcast(read_table(spark, tables_dir, CLASS_INDEX)
                        .select(F.col("label_index").alias("_li"), "label"))
    out = classes.withColumn("label_index", F.col("cls").cast("int"))
    return (out.join(names, out["label_index"] == names["_li"], "left")
            .select("model", "label_index", "label", "support", "predicted",
                    "precision", "recall", "f1"))


def prediction_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.prediction_labels(_current(spark, tables_dir),
                                 read_table(spark, tables_dir, CLASS_INDEX))
