"""Principal components from covariances that the tasks add up with NumPy.

MLlib adds up the covariance row by row and decomposes it in Java, which takes most of the
time of a fit on wide vectors. Here every task multiplies whole batches of centred rows, and
only the decomposition of the finished covariance, a model-sized matrix, runs on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.operators.images import ship_library

BLOCK = 64
ROWS_AT_ONCE = 1024


def _matrix(values: pa.ListArray) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), -1)


def _scatter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's row count, mean and products of centred columns, cut into blocks of columns."""
    rows, mean, scatter = 0, 0.0, 0.0
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            x = _matrix(batch.column("x").slice(at, ROWS_AT_ONCE))
            own = x.mean(axis=0)
            apart, both = own - mean, rows + len(x)
            x = x - own
            scatter = scatter + x.T @ x + np.outer(apart, apart) * (rows * len(x) / both)
            mean, rows = mean + apart * (len(x) / both), both
    for at in range(0, len(scatter) if rows else 0, BLOCK):
        yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "rows": [rows], "mean": [mean.tobytes()],
                                          "scatter": [scatter[at:at + BLOCK].tobytes()]})


def _covariance_block(parts: pa.Table) -> pa.Table:
    """One block of columns of the covariance of all rows."""
    at = parts.column("block")[0].as_py()
    rows = parts.column("rows").to_numpy().astype(np.float64)
    means = np.stack([np.frombuffer(m) for m in parts.column("mean").to_pylist()])
    apart = means - rows @ means / rows.sum()
    total = (apart[:, at:at + BLOCK] * rows[:, None]).T @ apart
    for scatter in parts.column("scatter"):
        total += np.frombuffer(scatter.as_py()).reshape(total.shape)
    return pa.table({"block": pa.array([at], pa.int32()), "covariance": [(total / max(1, rows.sum() - 1)).tobytes()]})


def covariance(rows: DataFrame, vector: str) -> np.ndarray:
    """The sample covariance of a vector column. Each core adds up one matrix, however many partitions there are."""
    ship_library(rows.sparkSession)
    blocks = (rows.select(vector_to_array(vector).alias("x")).coalesce(rows.sparkSession.sparkContext.defaultParallelism)
              .mapInArrow(_scatter_blocks, "block int, rows long, mean binary, scatter binary")
              .groupBy("block").applyInArrow(_covariance_block, "block int, covariance binary").collect())
    if not blocks:
        raise ValueError("no rows to fit on")
    found = np.concatenate([np.frombuffer(b.covariance) for b in sorted(blocks, key=lambda b: b.block)])
    return found.reshape(int(len(found) ** 0.5), -1)


class PrincipalComponents(PCA):
    """Spark's ``PCA`` with the same parameters and components, fitted by ``covariance``."""

    def _fit(self, dataset: DataFrame) -> PrincipalComponentsModel:
        found = covariance(dataset, self.getInputCol())
        if self.getK() > len(found):
            raise ValueError(f"k is {self.getK()}, but vectors have {len(found)} values")
        variances, axes = np.linalg.eigh(found)
        shares = variances.clip(min=0) / max(np.trace(found), np.finfo(float).tiny)
        model = PrincipalComponentsModel(axes[:, ::-1][:, :self.getK()], shares[::-1][:self.getK()])
        return model._set(inputCol=self.getInputCol(), outputCol=self.getOutputCol())


class PrincipalComponentsModel(Model, HasInputCol, HasOutputCol, MLWritable, MLReadable):
    """Components as the columns of ``pc``, and the share of the variance that each explains."""

    def __init__(self, components: np.ndarray, shares: np.ndarray):
        super().__init__()
        self.pc = DenseMatrix(*components.shape, components.ravel(order="F"))
        self.explainedVariance = DenseVector(shares)

    def getK(self) -> int:
        return self.pc.numCols

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_library(dataset.sparkSession)
        components = dataset.sparkSession.sparkContext.broadcast(self.pc.toArray())

        @F.pandas_udf("array<double>")
        def project(vectors: pd.Series) -> pd.Series:
            parts = (np.stack(vectors[i:i + ROWS_AT_ONCE]) @ components.value for i in range(0, len(vectors), ROWS_AT_ONCE))
            return pd.Series([row for part in parts for row in part], dtype=object)
        return dataset.withColumn(self.getOutputCol(), array_to_vector(project(vector_to_array(self.getInputCol()))))

    def write(self) -> MLWriter:
        return _ComponentsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ComponentsReader()


class _ComponentsWriter(MLWriter):
    def __init__(self, model: PrincipalComponentsModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        rows = [(i, float(share), axis.tolist()) for i, (share, axis) in
                enumerate(zip(self.model.explainedVariance.toArray(), self.model.pc.toArray().T))]
        (self.sparkSession.createDataFrame(rows, "component int, share double, axis array<double>")
         .coalesce(1).write.parquet(f"{path}/components"))


class _ComponentsReader(MLReader):
    def load(self, path: str) -> PrincipalComponentsModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/components").orderBy("component").collect()
        model = PrincipalComponentsModel(np.array([r.axis for r in rows]).T, np.array([r.share for r in rows]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
