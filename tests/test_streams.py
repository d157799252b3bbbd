"""Streaming jobs: results equal the batch jobs, across restarts and replays.

The listing is split in row order into several Parquet files that arrive
one per micro-batch. A run is stopped half-way (only part of the files
exist), resumed with the same checkpoint, and finally its last committed
batch is forgotten so that Structured Streaming replays it; none of this may
change the result.
"""

import os
import shutil
from datetime import datetime

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pomona.functions.columns import split_of
from pomona.operators import features, models, upsert
from pomona.plans import image_jobs, model_jobs, stream_jobs
from pomona.plans.catalog import reference_sql
from pomona.sources.tables import read_table
from rowcompare import norm, normalise_rows


def split_table(src_file: str, dest_folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files, in row order,
    into staging; returns the staged file paths in order."""
    table = pq.read_table(src_file)
    os.makedirs(dest_folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    out = []
    for i in range(parts):
        path = os.path.join(dest_folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        out.append(path)
    return out


def arrive(staged: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for path in staged:
        shutil.copy(path, os.path.join(folder, os.path.basename(path)))


def forget_last_commit(checkpoint_dir: str) -> None:
    commits = os.path.join(checkpoint_dir, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


@pytest.fixture()
def staged_listing(sf001, tmp_path):
    staged = split_table(f"{sf001}/image_files.parquet", str(tmp_path / "staging"), 4)
    tables = tmp_path / "tables"
    os.makedirs(tables)
    shutil.copy(f"{sf001}/encoder_weights.parquet", tables / "encoder_weights.parquet")
    return staged, str(tables), tmp_path


def run_in_two_parts(job, staged, tables, tmp_path, name):
    out, ck = str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-ck")
    listing_dir = os.path.join(tables, f"{name}.parquet")
    arrive(staged[:2], listing_dir)
    job(out, ck)
    arrive(staged[2:], listing_dir)
    job(out, ck)
    return out, ck


def test_featurize_stream_equals_batch(spark, staged_listing, sf001):
    staged, tables, tmp_path = staged_listing

    def job(out, ck):
        return stream_jobs.stream_featurize_images(spark, tables, out, ck,
                                                   max_files_per_trigger=1)

    out, ck = run_in_two_parts(job, staged, tables, tmp_path, "image_files")
    forget_last_commit(ck)
    streamed = {r.path: r for r in job(out, ck).collect()}
    listing = read_table(spark, sf001, "image_files")
    weights = read_table(spark, sf001, "encoder_weights")
    batch = {r.path: r for r in image_jobs.featurize_images(listing, weights).collect()}
    assert set(streamed) == set(batch)
    for path, row in batch.items():
        assert streamed[path].label == row.label
        np.testing.assert_allclose(streamed[path].features, row.features, rtol=1e-6)
    newest = dict(duckdb.sql(f"""SELECT path, max(modificationTime)
        FROM read_parquet('{sf001}/image_files.parquet') GROUP BY path""").fetchall())
    assert all(norm(streamed[p].modificationTime) == norm(newest[p]) for p in streamed)


def test_quarantine_matches_batch_rejects(spark, tmp_path):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    staged = split_table(f"{sf01}/image_files.parquet", str(tmp_path / "staging"), 3)
    tables = str(tmp_path / "tables")
    out, ck = str(tmp_path / "q-out"), str(tmp_path / "q-ck")
    arrive(staged[:1], os.path.join(tables, "image_files.parquet"))
    stream_jobs.stream_quarantine_bad_files(spark, tables, out, ck, max_files_per_trigger=1)
    arrive(staged[1:], os.path.join(tables, "image_files.parquet"))
    stream_jobs.stream_quarantine_bad_files(spark, tables, out, ck, max_files_per_trigger=1)
    forget_last_commit(ck)
    got = stream_jobs.stream_quarantine_bad_files(spark, tables, out, ck,
                                                  max_files_per_trigger=1).collect()
    keys = [(r.path, r.modificationTime) for r in got]
    assert len(keys) == len(set(keys)), "a quarantined version appears twice"
    assert {r.reason for r in got} <= {"empty", "not_image", "corrupt"}
    assert all((r.reason == "empty") == (r.length == 0) for r in got)
    # Every rejected current version is quarantined.
    rejects = image_jobs.validate_images(read_table(spark, sf01, "image_files")) \
        .where("NOT valid").select("path", "reason").collect()
    quarantined = {(r.path, r.reason) for r in got}
    assert {(r.path, r.reason) for r in rejects} <= quarantined
    # Good versions were passed on, bad ones were not.
    passed = spark.read.parquet(f"{out}/passed").select("path", "modificationTime").collect()
    assert not ({(r.path, r.modificationTime) for r in passed} & set(keys))


UPSERT_SQL = """
SELECT path, label, run_id, extracted_at,
       coalesce(features IS NOT NULL AND len(features) = 1280
                AND NOT list_bool_or(list_transform(features, lambda x: isnan(x)))
                AND list_bool_or(list_transform(features, lambda x: x <> 0)), false) AS valid
FROM (SELECT *, row_number() OVER (PARTITION BY path
                                   ORDER BY extracted_at DESC, run_id DESC) AS rn
      FROM read_parquet('{src}') WHERE extractor = 'deep_v1')
WHERE rn = 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_batches_equal_all_at_once(spark, tmp_path, folder):
    src_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    src = f"{src_dir}/image_features.parquet"
    staged = split_table(src, str(tmp_path / "staging"), 3)
    tables = str(tmp_path / "tables")
    table_dir, ck = str(tmp_path / "merged"), str(tmp_path / "merged-ck")
    arrive(staged[:1], os.path.join(tables, "image_features.parquet"))
    stream_jobs.upsert_image_features(spark, tables, table_dir, ck, max_files_per_trigger=1)
    arrive(staged[1:], os.path.join(tables, "image_features.parquet"))
    stream_jobs.upsert_image_features(spark, tables, table_dir, ck, max_files_per_trigger=1)
    forget_last_commit(ck)
    merged = stream_jobs.upsert_image_features(spark, tables, table_dir, ck,
                                               max_files_per_trigger=1)
    assert len(upsert.complete_versions(spark, table_dir)) == 3
    got = sorted(normalise_rows((r.path, r.label, r.run_id, r.extracted_at, r.valid)
                                for r in merged.collect()))
    expected = sorted(normalise_rows(duckdb.sql(UPSERT_SQL.format(src=src)).fetchall()))
    assert got == expected
    at_once = upsert.merge_feature_rows(None, spark.read.parquet(src))
    assert sorted((r.path, r.run_id, r.valid) for r in at_once.collect()) == \
        [(p, r, v) for p, _, r, _, v in got]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_lag_counts_every_day_once_across_restarts(spark, tmp_path, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder, "image_features.parquet")
    staged = split_table(src, str(tmp_path / "staging"), 3)
    tables = str(tmp_path / "tables")
    folders = [str(tmp_path / name) for name in ("merged", "ck", "log")]

    def run():
        return stream_jobs.stream_upsert_lag(spark, tables, *folders, max_files_per_trigger=1)

    arrive(staged[:1], os.path.join(tables, "image_features.parquet"))
    run()
    arrive(staged[1:], os.path.join(tables, "image_features.parquet"))
    run()
    forget_last_commit(folders[1])
    found = run().collect()
    duckdb.sql(f"CREATE OR REPLACE TEMP VIEW image_features AS FROM read_parquet('{src}')")
    assert sorted(normalise_rows(found)) == sorted(normalise_rows(duckdb.sql(reference_sql("stream_upsert_lag")).fetchall()))
    days = dict(duckdb.sql("SELECT CAST(extracted_at AS DATE), count(DISTINCT path) FROM image_features "
                           "WHERE extractor = 'deep_v1' GROUP BY 1").fetchall())
    assert sum(days[r.batch_day] - r.paths_replaced for r in found) == upsert.merged_table(spark, folders[0]).count()


def test_a_merged_row_rewrites_only_its_bucket(spark, tmp_path):
    schema = "path string, label string, features array<float>, extractor string, run_id long, extracted_at timestamp"
    table = str(tmp_path / "merged")
    merge = upsert.merge_into(table, length=2, buckets=5)
    day = datetime(2026, 4, 1)
    rows = [(f"p{i}", "a", [1.0, 2.0], "deep_v1", 1, day) for i in range(60)] + [(None, "a", None, "deep_v1", 1, day)]
    merge(spark.createDataFrame(rows, schema), 0)
    merge(spark.createDataFrame([("p7", "b", [0.0, 0.0], "deep_v1", 2, day)], schema), 1)
    merge(spark.createDataFrame([("p7", "c", [1.0, 1.0], "other", 3, day)], schema), 2)
    folders = upsert.bucket_folders(spark, table)
    assert sorted(folders) == [0, 1, 2, 3, 4]
    assert sorted(f.split("/version=")[1][0] for f in folders.values()) == ["0", "0", "0", "0", "1"]
    found = {r.path: (r.label, r.valid) for r in upsert.merged_table(spark, table).collect()}
    assert found == {**{p: ("a", v is not None) for p, _, v, *_ in rows}, "p7": ("b", False)}


def test_photos_classified_in_batches_equal_scoring_them_at_once(spark, sf001, tmp_path):
    model, tables = str(tmp_path / "model"), str(tmp_path / "tables")
    model_jobs.save_photo_classifier(spark, sf001, model)
    staged = split_table(f"{sf001}/image_features.parquet", str(tmp_path / "staging"), 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        return stream_jobs.classify_arriving_photos(spark, tables, model, out, ck, max_files_per_trigger=1)

    arrive(staged[:2], os.path.join(tables, "image_features.parquet"))
    run()
    arrive(staged[2:], os.path.join(tables, "image_features.parquet"))
    run()
    forget_last_commit(ck)
    found = {r.path: (r.label, r.extracted_at, r.predicted_label) for r in run().collect()}

    newest = features.newest_rows(read_table(spark, sf001, "image_features")).where(split_of("path") == "test")
    usable = newest.where(features.is_usable("features"))
    scored = {r.path: r.prediction_label
              for r in models.load_pipeline(model).transform(models.with_vector(usable)).collect()}
    assert found == {r.path: (r.label, r.extracted_at, scored.get(r.path)) for r in newest.collect()}
    assert scored and set(scored.values()) <= {r.label for r in model_jobs.usable_rows(spark, sf001).collect()}
