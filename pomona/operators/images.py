"""Image jobs as Arrow-batch maps.

Each operator selects only the columns it needs, then runs one
``mapInArrow`` pass: the bytes of every row are decoded once and the
requested NumPy kernel runs on the pixels, with no shuffle. When the output
is small (sizes, histograms, hashes, embeddings) it is computed for every
listed version before the current version is picked, so the shuffle carries
the small result instead of the file bytes.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from pomona.functions import pixels as px
from pomona.sources.png import decode_image

_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()

#: Images decoded and held at once by a task, whatever the size of Arrow batches.
IMAGES_AT_ONCE = 32


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    The package folder is zipped once per application and added with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        tmp = tempfile.mkdtemp(prefix="pomona-lib-")
        archive = os.path.join(tmp, "pomona.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)


def _schema(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def _list_array(values: list, item: pa.DataType) -> pa.Array:
    """Arrow list array from a list of 1-D NumPy arrays or None, without
    going through Python floats."""
    mask = [v is None for v in values]
    lengths = np.array([0 if v is None else len(v) for v in values], dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    parts = [np.asarray(v) for v in values if v is not None]
    flat = np.concatenate(parts) if parts else np.array([])
    arr = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=item),
                                   mask=pa.array(mask, type=pa.bool_()))
    return arr


def _to_arrow(column: list, field: pa.Field) -> pa.Array:
    if pa.types.is_list(field.type) and pa.types.is_floating(field.type.value_type):
        if any(isinstance(v, np.ndarray) for v in column):
            return _list_array(column, field.type.value_type)
    return pa.array(column, type=field.type)


class _Kernel:
    """Callable passed to ``mapInArrow``: decode, apply, emit.

    ``fn(rgb, channels, reason, row)`` returns a dict of output values or None
    to drop the row; ``row`` holds the pass-through columns.
    """

    def __init__(self, fn, out_schema: StructType, keep: list[str], batch_fn=None,
                 emit_failed: bool = False):
        self.fn = fn
        self.batch_fn = batch_fn
        self.out_schema = out_schema
        self.keep = keep
        self.emit_failed = emit_failed

    def __call__(self, batches):
        schema = to_arrow_schema(self.out_schema)
        for batch in batches:
            for at in range(0, batch.num_rows, IMAGES_AT_ONCE):
                yield self._apply(batch.slice(at, IMAGES_AT_ONCE), schema)

    def _apply(self, batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
        cols = {name: batch.column(name).to_pylist()
                for name in dict.fromkeys(self.keep + ["content"])}
        decoded = [decode_image(c) for c in cols["content"]]
        if self.batch_fn is not None:
            results = self.batch_fn(decoded, [{k: cols[k][i] for k in self.keep}
                                              for i in range(batch.num_rows)])
        else:
            results = [self.fn(rgb, ch, reason, {k: cols[k][i] for k in self.keep})
                       for i, (rgb, ch, reason) in enumerate(decoded)]
        out: dict[str, list] = {f.name: [] for f in schema}
        produced = [f.name for f in schema if f.name not in self.keep and f.name != "decoded"]
        for i, res in enumerate(results):
            if self.emit_failed:
                ok = res is not None and decoded[i][0] is not None
                if res is None:
                    res = {k: None for k in produced}
                res = dict(res, decoded=ok)
            elif res is None:
                continue
            for k in self.keep:
                if k in out:
                    out[k].append(cols[k][i])
            for k, v in res.items():
                out[k].append(v)
        arrays = [_to_arrow(out[f.name], f) for f in schema]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_images(files: DataFrame, fn, out_ddl: str, keep: list[str], batch_fn=None,
               emit_failed: bool = False) -> DataFrame:
    """Run a pixel kernel over the ``content`` column of ``files``.

    ``out_ddl`` lists the kernel's outputs; the pass-through columns named in
    ``keep`` are prepended with their input types. Rows that do not decode are
    left out, or with ``emit_failed`` kept with NULL outputs and a ``decoded``
    flag, so that a failed newer version can still supersede an older one.
    """
    ship_library(files.sparkSession)
    narrow = files.select(*keep, *([] if "content" in keep else ["content"]))
    keep_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                         for f in narrow.schema.fields if f.name in keep)
    ddl = ", ".join(x for x in (keep_ddl, out_ddl) if x)
    if emit_failed:
        ddl += ", decoded boolean"
    schema = _schema(ddl)
    return narrow.mapInArrow(_Kernel(fn, schema, keep, batch_fn, emit_failed), schema)


# Kernels. Each returns a dict for the row, or None to leave the row out.

def dimensions_kernel(rgb, channels, reason, row):
    if rgb is None:
        return {"width": 0, "height": 0, "channels": 0}
    return {"width": rgb.shape[1], "height": rgb.shape[0], "channels": channels}


def validity_kernel(rgb, channels, reason, row):
    if rgb is None:
        return {"valid": False, "width": None, "height": None, "reason": reason}
    return {"valid": True, "width": rgb.shape[1], "height": rgb.shape[0], "reason": None}


def _pixels_out(img):
    return {"height": int(img.shape[0]), "width": int(img.shape[1]), "pixels": img.tobytes()}


def rgb_kernel(rgb, channels, reason, row):
    return None if rgb is None else _pixels_out(rgb)


class ResizeKernel:
    def __init__(self, size: int, kind: str):
        self.size, self.kind = size, kind

    def __call__(self, rgb, channels, reason, row):
        if rgb is None:
            return None
        if self.kind == "nearest":
            return _pixels_out(px.resize_nearest(rgb, self.size, self.size))
        return _pixels_out(px.resize_filtered(rgb, self.size, self.size, self.kind))


class TensorKernel:
    def __init__(self, size: int = 16):
        self.size = size

    def __call__(self, rgb, channels, reason, row):
        if rgb is None:
            return None
        return {"tensor": px.normalize(px.resize_nearest(rgb, self.size, self.size))}


def histogram_kernel(rgb, channels, reason, row):
    return None if rgb is None else {"hist": px.color_histogram(rgb).tolist()}


def stats_kernel(rgb, channels, reason, row):
    return None if rgb is None else {"stats": px.channel_stats(rgb)}


def texture_kernel(rgb, channels, reason, row):
    return None if rgb is None else {"texture": px.gradient_texture(rgb)}


class HandcraftedKernel:
    def __init__(self, size: int = 128, pad: int | None = None):
        self.size, self.pad = size, pad

    def __call__(self, rgb, channels, reason, row):
        if rgb is None:
            return None
        f = px.handcrafted_features(rgb, self.size).astype(np.float32)
        if self.pad and self.pad > len(f):
            f = np.concatenate([f, np.zeros(self.pad - len(f), dtype=np.float32)])
        return {"features": f}


def flip_kernel(rgb, channels, reason, row):
    return None if rgb is None else _pixels_out(px.flip_horizontal(rgb))


class RotateKernel:
    def __init__(self, degrees: float | None = None):
        self.degrees = degrees

    def __call__(self, rgb, channels, reason, row):
        if rgb is None:
            return None
        angle = self.degrees if self.degrees is not None else row["angle"]
        return _pixels_out(px.rotate(rgb, angle))


class BrightnessKernel:
    def __init__(self, factor: float | None = None):
        self.factor = factor

    def __call__(self, rgb, channels, reason, row):
        if rgb is None:
            return None
        factor = self.factor if self.factor is not None else row["factor"]
        return _pixels_out(px.brightness(rgb, factor))


def phash_kernel(rgb, channels, reason, row):
    return {"phash": None if rgb is None else px.perceptual_hash(rgb)}


def augment_kernel(rgb, channels, reason, row):
    """Rotation, mirror and brightness driven by per-row draw columns; a step
    whose parameter column is NULL is skipped."""
    if rgb is None:
        return None
    img = rgb
    if row["rotation"] is not None:
        img = px.rotate(img, row["rotation"])
    if row["flipped"]:
        img = px.flip_horizontal(img)
    if row["brightness"] is not None:
        img = px.brightness(img, row["brightness"])
    return _pixels_out(img)


class EncoderKernel:
    """Scores decoded images with a frozen linear encoder held in a broadcast.

    The broadcast value (an input x output float64 matrix) is read once per
    worker process; every Arrow batch makes one matrix product for all of
    its decodable rows.
    """

    def __init__(self, weights_broadcast, size: int = 16, out_name: str = "embedding"):
        self.weights = weights_broadcast
        self.size = size
        self.out_name = out_name

    def __call__(self, decoded, rows):
        w = self.weights.value
        ok = [i for i, (rgb, _, _) in enumerate(decoded) if rgb is not None]
        results: list = [None] * len(decoded)
        if not ok:
            return results
        x = np.stack([px.normalize(px.resize_nearest(decoded[i][0], self.size, self.size), np.float64)
                      for i in ok])
        y = (x @ w).astype(np.float32)
        for j, i in enumerate(ok):
            results[i] = {self.out_name: y[j]}
        return results


class CheckedEncoderKernel(EncoderKernel):
    """``EncoderKernel`` that also reports why a row could not be scored:
    outputs ``embedding`` and ``reason`` (NULL for decoded rows), so that
    validation and embedding share one decode of the bytes."""

    def __call__(self, decoded, rows):
        scored = super().__call__(decoded, rows)
        return [dict(r, reason=None) if r is not None
                else {self.out_name: None, "reason": decoded[i][2]}
                for i, r in enumerate(scored)]


_LOADED: dict[str, object] = {}


class ModelKernel:
    """Scores decoded images with a model that is known only as bytes.

    ``load`` turns the bytes into a model, once per worker process; ``score`` takes the model
    and n images as an n x size x size x 3 array of values from -1 to 1 and returns n vectors.
    """

    def __init__(self, model_broadcast, load, score, size: int = 16):
        self.model, self.load, self.score, self.size = model_broadcast, load, score, size
        self.name = uuid.uuid4().hex

    def loaded(self):
        if self.name not in _LOADED:
            _LOADED.clear()
            _LOADED[self.name] = self.load(self.model.value)
        return _LOADED[self.name]

    def __call__(self, decoded, rows):
        ok = [i for i, (rgb, _, _) in enumerate(decoded) if rgb is not None]
        results: list = [None] * len(decoded)
        if not ok:
            return results
        images = np.stack([px.normalize(px.resize_nearest(decoded[i][0], self.size, self.size), np.float64)
                           for i in ok]).reshape(-1, self.size, self.size, 3)
        vectors = np.asarray(self.score(self.loaded(), images))
        if vectors.ndim != 2 or len(vectors) != len(ok):
            raise ValueError(f"the model returned an array of shape {vectors.shape} for {len(ok)} images")
        for i, vector in zip(ok, vectors.astype(np.float32)):
            results[i] = {"embedding": vector}
        return results


def encoder_matrix(weights: DataFrame) -> np.ndarray:
    """The encoder table (in_index, weights array) as an input x output matrix.

    The table is model-sized (one row per input position), so it is collected
    to the driver once and broadcast from there.
    """
    rows = weights.select("in_index", "weights").orderBy("in_index").collect()
    matrix = np.array([r.weights for r in rows], dtype=np.float64)
    index = np.array([r.in_index for r in rows])
    if not np.array_equal(index, np.arange(len(rows))):
        raise ValueError("encoder weights must cover input positions 0..n-1 once each")
    return matrix


def embed(files: DataFrame, weights: DataFrame, keep: list[str], size: int = 16,
          out_name: str = "embedding", emit_failed: bool = False) -> DataFrame:
    """One embedding per decodable row of ``files`` (see ``map_images`` for
    ``emit_failed``)."""
    spark = files.sparkSession
    matrix = encoder_matrix(weights)
    if matrix.shape[0] != size * size * 3:
        raise ValueError(f"encoder expects {matrix.shape[0]} inputs, not {size}x{size}x3")
    bc = spark.sparkContext.broadcast(matrix)
    return map_images(files, None, f"{out_name} array<float>", keep,
                      batch_fn=EncoderKernel(bc, size, out_name), emit_failed=emit_failed)


def with_label(df: DataFrame) -> DataFrame:
    from pomona.functions.columns import label_from_path
    return df.withColumn("label", label_from_path(F.col("path")))
