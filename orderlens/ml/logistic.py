"""L2 logistic regression by Newton's method.

Each step is one pass over the rows: tasks add up the gradient and the matrix of second derivatives of
their rows, and Spark sums these few thousand numbers.  About ten passes reach the optimum, also where
features are nearly dependent and a first-order method needs hundreds.

The rows are packed once into compressed blocks of thousands, so that a pass neither takes wide rows apart
again nor needs much memory to keep them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import Matrices, Vectors
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

SMALLEST_STEP = 1e-7


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block"])


def packed(rows: DataFrame) -> DataFrame:
    """Feature columns, then ``label`` (0 or 1) and ``weight``, as blocks of many rows."""
    return rows.mapInArrow(_pack, "block binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features with a last column of ones, labels and weights of each block."""
    for batch in batches:
        for block in batch.column(0):
            with pa.ipc.open_stream(block.as_buffer()) as stream:
                *features, label, weight = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in stream.read_next_batch().columns)
            yield np.column_stack([*features, np.ones(len(label))]), label, weight


def _chance(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin))


def _sums(theta: np.ndarray):
    """Loss, gradient and second derivatives at ``theta`` over the packed rows of a task, by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(theta)
        loss, gradient, second = 0.0, np.zeros(k), np.zeros((k, k))
        for rows, label, weight in _unpacked(batches):
            margin = rows @ theta
            chance = _chance(margin)
            loss += float(weight @ (np.logaddexp(0.0, margin) - label * margin))
            gradient += (weight * (chance - label)) @ rows
            second += (rows.T * (weight * chance * (1 - chance))) @ rows
        found = np.concatenate([[loss], gradient, second.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["place", "value"])

    return run


def fit_logistic(rows: DataFrame, c: float, max_steps: int) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that minimise 0.5·|w|² + c·Σ weight·loss over ``rows``: feature columns, then
    ``label`` (0 or 1) and ``weight``."""
    blocks = packed(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_packed(blocks, len(rows.columns) - 2, c, max_steps)
    finally:
        blocks.unpersist()


def fit_packed(blocks: DataFrame, k: int, c: float, max_steps: int) -> tuple[np.ndarray, float]:
    """The same over packed rows of ``k`` features, which should be cached.  Rows of weight 0 have no say."""
    penalty = np.append(np.ones(k), 0.0)
    best, least, step = np.zeros(k + 1), np.inf, np.zeros(k + 1)
    for _ in range(max_steps):
        theta = best - step
        summed = blocks.mapInArrow(_sums(theta), "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        found = np.array([value for _, value in sorted(summed)])
        loss = c * found[0] + 0.5 * float(penalty @ theta ** 2)
        if loss > least * (1 + 1e-12):  # too far: try half the way
            step = step / 2
        else:
            best, least = theta, loss
            step = np.linalg.solve(c * found[k + 2:].reshape(k + 1, k + 1) + np.diag(penalty), c * found[1:k + 2] + penalty * theta)
        if np.abs(step).max() < SMALLEST_STEP:
            best = best - step
            break
    return best[:k], float(best[k])


def score_packed(blocks: DataFrame, models: list[tuple[np.ndarray, float]]) -> DataFrame:
    """``model`` (its number), ``label``, ``weight`` and ``prediction`` (chance of class 1 over 0.5) of every packed row
    under every model, in one pass."""
    thetas = np.column_stack([np.append(w, b) for w, b in models])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, label, weight in _unpacked(batches):
            for number, margin in enumerate((rows @ thetas).T):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(label), number, np.int32)), pa.array(label.astype(np.int32)), pa.array(weight),
                                                  pa.array((_chance(margin) > 0.5).astype(np.int32))], names=["model", "label", "weight", "prediction"])

    return blocks.mapInArrow(run, "model int, label int, weight double, prediction int")


def as_model(spark: SparkSession, coefficients: np.ndarray, intercept: float, **columns: str) -> LogisticRegressionModel:
    """An MLlib model with these coefficients: its bounds leave the fit no choice.  The rows have deviation 1, so
    that MLlib's scaling changes nothing."""
    weights, constant = Matrices.dense(1, len(coefficients), coefficients.tolist()), Vectors.dense([intercept])
    rows = spark.createDataFrame([(y, Vectors.dense([x] * len(coefficients))) for x, y in ((-1.0, 0), (0.0, 1), (1.0, 1))],
                                 [columns["labelCol"], columns["featuresCol"]])
    return LogisticRegression(maxIter=0, standardization=False, lowerBoundsOnCoefficients=weights, upperBoundsOnCoefficients=weights,
                              lowerBoundsOnIntercepts=constant, upperBoundsOnIntercepts=constant, **columns).fit(rows)
