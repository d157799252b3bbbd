"""Photo folders: reading real files, and a run from folder to classes. All photos are drawn here."""

import json
import struct
from pathlib import Path

import numpy as np
import pytest

from pomona.operators.models import ForestParams
from pomona.sources.photo_folders import list_photo_folder, read_photo_folder
from pomona.sources.png import encode_png


def encode_bmp(rgb: np.ndarray) -> bytes:
    """Uncompressed 24-bit BMP: rows from the bottom, blue first, padded to four bytes."""
    height, width, _ = rgb.shape
    rows = b"".join(row[:, ::-1].tobytes() + b"\0" * (-3 * width % 4) for row in rgb[::-1])
    return struct.pack("<2sIHHI", b"BM", 54 + len(rows), 0, 0, 54) + struct.pack(
        "<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(rows), 2835, 2835, 0, 0) + rows


def encode_tiff(rgb: np.ndarray) -> bytes:
    """Uncompressed RGB TIFF in one strip."""
    height, width, _ = rgb.shape
    entries = [(256, 4, 1, width), (257, 4, 1, height), (258, 3, 3, 8 + rgb.size), (259, 3, 1, 1), (262, 3, 1, 2),
               (273, 4, 1, 8), (277, 3, 1, 3), (278, 4, 1, height), (279, 4, 1, rgb.size)]
    directory = struct.pack("<H", len(entries)) + b"".join(struct.pack("<HHII", *e) for e in entries) + b"\0" * 4
    return struct.pack("<2sHI", b"II", 42, 8 + rgb.size + 6) + rgb.tobytes() + struct.pack("<3H", 8, 8, 8) + directory


@pytest.fixture(scope="module")
def photos(tmp_path_factory):
    root = tmp_path_factory.mktemp("photo folder+1")
    draw = np.random.default_rng(1)
    rgb = draw.integers(0, 256, (7, 5, 3), dtype=np.uint8)
    grey, alpha = rgb[:, :, 0], np.dstack([rgb, draw.integers(0, 256, (7, 5), dtype=np.uint8)])
    files = {
        "Pear+2/a b+c%25é%.jpg": encode_png(rgb), "Pêche/raw/x.PNG": encode_png(grey), "Pêche/alpha.JpEg": encode_png(alpha),
        "Pear+2/one.bmp": encode_bmp(rgb), "Pear+2/two.tiff": encode_tiff(rgb[:1, :1]), "Pear+2/upload.jpg": b"upload failed",
        "Pear+2/cut.png": encode_png(rgb)[:-40], "Pear+2/empty.jpg": b"", "Pear+2/_hidden.png": encode_png(rgb),
        "Pear+2/.hidden.png": encode_png(rgb), "Pear+2/notes.txt": encode_png(rgb)}
    for name, data in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    expected = {"Pear+2/a b+c%25é%.jpg": ("Pear+2", rgb), "Pêche/raw/x.PNG": ("raw", np.dstack([grey] * 3)),
                "Pêche/alpha.JpEg": ("Pêche", rgb), "Pear+2/one.bmp": ("Pear+2", rgb), "Pear+2/two.tiff": ("Pear+2", rgb[:1, :1])}
    return root, expected


@pytest.mark.parametrize("listed_as", [None, "s3a://photos/here/"])
def test_photos_of_all_formats_and_names(spark, photos, listed_as):
    root, expected = photos
    prefix = f"file:{root}" if listed_as is None else "s3a://photos/here"
    found = {r.path: (r.label, r.height, r.width, bytes(r.pixels)) for r in read_photo_folder(spark, str(root), listed_as=listed_as).collect()}
    assert found == {f"{prefix}/{name}": (label, *rgb.shape[:2], rgb.tobytes()) for name, (label, rgb) in expected.items()}


def test_listing_names_files_that_do_not_decode(spark, photos):
    names = {Path(r.path).name for r in list_photo_folder(spark, str(photos[0])).collect()}
    assert names == {Path(n).name for n in photos[1]} | {"upload.jpg", "cut.png"}


def test_many_small_files_are_read_in_few_tasks(spark, tmp_path):
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(most + 8):
        (tmp_path / f"{i}.png").write_bytes(encode_png(np.full((2, 2, 3), i % 256, dtype=np.uint8)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        for rows in (list_photo_folder(spark, str(tmp_path)), read_photo_folder(spark, str(tmp_path))):
            assert rows.rdd.getNumPartitions() == most and rows.count() == most + 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
