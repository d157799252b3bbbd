"""The catalogue of jobs by name, and the reference SQL that states some of them.

``JOBS`` maps a job name to a function of (session, tables folder). Where a
job's result can be stated in plain SQL over the same tables, the statement
is kept beside the code in ``plans/sql/<name>.sql``; the test-suite runs it
with DuckDB and compares the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pomona.plans import (feature_jobs, image_jobs, model_jobs,
                          prediction_jobs, storage_jobs, stream_jobs)

SQL_DIR = Path(__file__).with_name("sql")

JOBS: dict[str, Callable] = {
    # feature table
    "current_feature_rows": feature_jobs.current_feature_rows,
    "read_features_check": feature_jobs.read_features_check,
    "pad_or_truncate_features": feature_jobs.pad_or_truncate_features,
    "feature_error_policy": feature_jobs.feature_error_policy,
    "orphan_feature_rows": feature_jobs.orphan_feature_rows,
    "write_features_parquet": feature_jobs.write_features_parquet,
    "compare_feature_runs": feature_jobs.compare_feature_runs,
    "distinct_labels": feature_jobs.distinct_labels,
    "class_ratios": feature_jobs.class_ratios,
    "class_representatives": feature_jobs.class_representatives,
    "train_test_split": feature_jobs.train_test_split,
    "bounded_sample": feature_jobs.bounded_sample,
    "rebalance_training_set": feature_jobs.rebalance_training_set,
    "undersample_classes": feature_jobs.undersample_classes,
    "filter_by_label": feature_jobs.filter_by_label,
    "index_labels": feature_jobs.index_labels,
    "nearest_other_class": feature_jobs.nearest_other_class,
    "top_k_nearest": feature_jobs.top_k_nearest,
    "distance_to_class_centroid": feature_jobs.distance_to_class_centroid,
    "attach_content": feature_jobs.attach_content,
    # stored predictions
    "join_predictions": prediction_jobs.join_predictions,
    "majority_vote": prediction_jobs.majority_vote,
    "confusion_counts": prediction_jobs.confusion_counts,
    "classification_metrics": prediction_jobs.classification_metrics,
    "per_class_metrics": prediction_jobs.per_class_metrics,
    "prediction_labels": prediction_jobs.prediction_labels,
    # decoded images
    "image_dimensions": image_jobs.image_dimensions,
    "filter_valid_images": image_jobs.filter_valid_images,
    "load_images_rgb": image_jobs.load_images_rgb,
    "resize_images_nearest": image_jobs.resize_images_nearest,
    "resize_images_bicubic": image_jobs.resize_images_bicubic,
    "flip_images": image_jobs.flip_images,
    "rotate_images": image_jobs.rotate_images,
    "adjust_brightness": image_jobs.adjust_brightness,
    "normalize_pixels": image_jobs.normalize_pixels,
    "color_histogram": image_jobs.color_histogram,
    "channel_stats": image_jobs.channel_stats,
    "gradient_texture": image_jobs.gradient_texture,
    "handcrafted_features": image_jobs.handcrafted_features,
    "perceptual_hash": image_jobs.perceptual_hash,
    "embed_images": image_jobs.embed_images,
    "featurize_images_to_parquet": image_jobs.featurize_images_to_parquet,
    "augment_training_images": image_jobs.augment_training_images,
    "dataset_counts": image_jobs.dataset_counts,
    # PCA and classifiers
    "standard_scale": model_jobs.standard_scale,
    "pca_project": model_jobs.pca_project,
    "explained_variance": model_jobs.explained_variance,
    "cumulative_variance": model_jobs.cumulative_variance,
    "components_for_threshold": model_jobs.components_for_threshold,
    "pca_2d_points": model_jobs.pca_2d_points,
    "similar_fruits_search": model_jobs.similar_fruits_search,
    "random_forest": model_jobs.random_forest,
    "logistic_regression": model_jobs.logistic_regression,
    "decision_tree": model_jobs.decision_tree,
    "top_feature_importances": model_jobs.top_feature_importances,
    "classify_image_features": model_jobs.classify_image_features,
    "predict_with_saved_model": model_jobs.predict_with_saved_model,
    # streams and merges
    "stream_class_counts": stream_jobs.stream_class_counts,
    "stream_quarantine_bad_files": stream_jobs.stream_quarantine_bad_files,
    "stream_featurize_images": stream_jobs.stream_featurize_images,
    "upsert_image_features": stream_jobs.upsert_image_features,
    "stream_classify_photos": stream_jobs.stream_classify_photos,
    "stream_upsert_lag": stream_jobs.stream_upsert_lag,
    "approx_nearest_neighbours": feature_jobs.approx_nearest_neighbours,
    "scan_with_fallback": storage_jobs.scan_with_fallback,
    "storage_uri_round_trip": storage_jobs.storage_uri_round_trip,
    "export_components_csv": model_jobs.export_components_csv,
    "cross_validate_forest": model_jobs.cross_validate_forest,
    "build_clean_training_set": image_jobs.build_clean_training_set,
}


def reference_sql(name: str) -> str | None:
    """The SQL statement of a job, or None when its result is not stated in SQL."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
