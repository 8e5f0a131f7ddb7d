"""Whiten embeddings: project them on the leading directions of their spread and give each direction unit variance.

Entries are rounded down to 64ths and shifted by ``OFFSET``, so sums are exact whole numbers and the result does not
depend on the order of rows. The covariance is summed by Spark, centred before multiplying. Its leading eigenpairs come from
``spectrum``, on the driver: the matrix is as large as a vector squared, however many rows there are. A last pass measures
how far the whitened rows' covariance is from the identity.

Rows with a null vector, an empty one, or null, NaN or infinite entries are left out, as are vectors of another length
than most have. Directions without spread can't be whitened; there are fewer components then, and none if all vectors are
equal. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.spectrum import leading_eigenpairs
from starmart.sources.tables import read_table

STEPS, OFFSET = 64, 1_000_000
#: A direction counts as spread if its variance is more than this share of the total.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """``rows`` vectors with ``sums`` per dimension; whitened values are (x - sums / rows) @ projection."""

    rows: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.rows) @ self.projection


def _vectors(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in a batch, and their whole numbers end to end; ``size`` asks for vectors of that length."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become NaN
    broken = np.bincount(np.repeat(np.arange(len(lengths)), lengths), ~np.isfinite(flat), len(lengths)) > 0
    usable = ~broken & (lengths > 0 if size is None else lengths == size)
    return np.flatnonzero(usable), np.floor(STEPS * flat[np.repeat(usable, lengths)]).astype(np.int64) + OFFSET


def _count(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors of the most common length, and their sums per dimension."""
    schema = pa.schema([("size", pa.int32()), ("cell", pa.int32()), ("value", pa.int64())])

    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size in np.unique(np.asarray(batch.column(0).value_lengths().fill_null(0))):
                places, x = _vectors(batch.column(0), int(size))
                if size and len(places):
                    totals[size] = totals.get(size, 0) + np.append(x.reshape(-1, size).sum(axis=0), len(places))
        for size, values in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), size), pa.int32()), pa.array(np.arange(len(values)), pa.int32()), pa.array(values)], schema=schema)

    sums = vectors.mapInArrow(run, "size int, cell int, value long").groupBy("size", "cell").agg(F.sum("value").alias("value"))
    most = sums.where("size = cell").orderBy(F.desc("value"), F.desc("size")).limit(1).select("size")
    found = sums.join(F.broadcast(most), "size").orderBy("cell").collect()
    return (found[-1].value, np.array([r.value for r in found[:-1]])) if found else (0, np.zeros(0, np.int64))


def _covariance(vectors: DataFrame, rows: int, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of what ``centred`` makes of the vectors; the sum of it must be zero."""
    schema = pa.schema([("cell", pa.int32()), ("value", pa.float64())])

    def run(batches):
        total = None
        for batch in batches:
            places, x = _vectors(batch.column(0), size)
            if len(places):
                y = centred(x.reshape(-1, size))
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            upper = total[np.triu_indices(len(total))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper)), pa.int32()), pa.array(upper)], schema=schema)

    upper = [r.value for r in vectors.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()]
    n = int((2 * len(upper)) ** 0.5)
    matrix = np.zeros((n, n))
    matrix[np.triu_indices(n)] = upper
    return np.triu(matrix, 1).T / rows + matrix / rows


def fit(embeddings: DataFrame, components: int = 32) -> Whitening:
    """Fit the leading ``components`` to all usable vectors of ``embeddings`` (embedding)."""
    vectors = embeddings.select("embedding")
    rows, sums = _count(vectors)
    if not rows:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    mean = sums / rows
    covariance = _covariance(vectors, rows, len(sums), lambda x: x - mean)
    values, directions = leading_eigenpairs(covariance, components)
    total = float(np.trace(covariance))
    spread = values > LEAST_SHARE * total
    return Whitening(rows, sums, directions[:, spread] / np.sqrt(values[spread]), values[spread] / (total or 1.0))


def identity_error(embeddings: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    if not model.explained.size:
        return 0.0
    measured = _covariance(embeddings.select("embedding"), model.rows, len(model.sums), model.project)
    return float(np.abs(measured - np.eye(len(measured))).max())


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """For each usable row of ``embeddings`` (vec_id, embedding): vec_id, the ``whitened`` vector, and ``deviation``, the squared
    distance of rows * x from the sums, exactly; null if that is beyond 64 bits."""
    schema = pa.schema([("vec_id", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])
    size = len(model.sums)

    def run(batches):
        for batch in batches:
            places, x = _vectors(batch.column(1), size)
            if model.explained.size and len(places):
                x = x.reshape(-1, size)
                fits = np.square(model.rows * (x - model.sums / model.rows)).sum(axis=1) < 2.0 ** 62
                exact = np.square(model.rows * x - model.sums).sum(axis=1)
                white = model.project(x)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array(exact, mask=~fits), lists], schema=schema)

    return embeddings.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row each, with the variance they explain."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    model = fit(embeddings)
    error = identity_error(embeddings, model)
    found = whiten(embeddings, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
