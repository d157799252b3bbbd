"""Loading the dataset tables of a folder.

A dataset folder holds one Parquet table per name: the photo listing
(``image_files``), stored features (``image_features``), stored classifier
outputs (``model_predictions``), the archive listing (``photo_files``), the
label dictionary (``class_index``) and the frozen encoder (``encoder_weights``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IMAGE_FILES = "image_files"
IMAGE_FEATURES = "image_features"
MODEL_PREDICTIONS = "model_predictions"
PHOTO_FILES = "photo_files"
CLASS_INDEX = "class_index"
ENCODER_WEIGHTS = "encoder_weights"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset folder; Catalyst prunes its columns."""
    return spark.read.parquet(table_path(tables_dir, name))
