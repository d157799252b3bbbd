"""The streaming jobs on a real folder tree read with the binary-file source.

The photos are tiny PNG files made up for the test and named *.jpg, as in
the stored listings; files arrive in two waves, and a hidden file, an
underscore file and a non-jpg file must be ignored.
"""

import os

import numpy as np

from pomona.sources.files import stream_binary_files
from pomona.sources.png import encode_png
from pomona.plans import stream_jobs


def write_photo(root, label, name, seed):
    folder = os.path.join(root, "Training", label)
    os.makedirs(folder, exist_ok=True)
    img = np.random.default_rng(seed).integers(0, 256, size=(4, 5, 3), dtype=np.uint8)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(encode_png(img))


def test_class_counts_from_folder_stream(spark, tmp_path):
    root = str(tmp_path / "photos")
    write_photo(root, "Apple Red", "a1.jpg", 1)
    write_photo(root, "Apple Red", "a2.jpg", 2)
    write_photo(root, "Pear", "p1.jpg", 3)
    write_photo(root, "Pear", "_skip.jpg", 4)
    write_photo(root, "Pear", "p2.png", 5)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_jobs.run_class_counts(stream_binary_files(spark, root), out, ck)
    write_photo(root, "Pear", "p3.jpg", 6)
    write_photo(root, "Kiwi", "k1.jpg", 7)
    stream_jobs.run_class_counts(stream_binary_files(spark, root), out, ck)
    got = {r.label: r.files for r in stream_jobs.class_counts_table(spark, out).collect()}
    assert got == {"Apple Red": 2, "Pear": 2, "Kiwi": 1}


def test_fallback_reads_the_photo_folder_first(spark, tmp_path):
    from pomona.plans import storage_jobs
    tables = tmp_path / "dataset"
    write_photo(str(tables / "photos"), "Fig", "f1.jpg", 8)
    write_photo(str(tables / "photos"), "Fig", ".hidden.jpg", 9)
    rows = storage_jobs.scan_with_fallback(spark, str(tables)).collect()
    assert [(r.label, r.source_location.endswith("photos")) for r in rows] == [("Fig", True)]
