"""MLlib's multilayer perceptron, with its gradient computed on whole blocks of rows.

The network, its random start, its loss and its steps (L-BFGS) are those of ``MultilayerPerceptronClassifier``, and the result
is its model.  MLlib takes about a microsecond for a row in every pass; NumPy takes a fraction of that, which counts when all
rows are passed over a hundred times.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOGETHER = 4096  # rows computed at once; what they need stays in a core's own cache
PAST_STEPS = 10  # from which the curvature is estimated, as in MLlib
MOST_TRIES = 10  # of a step's length
DECREASE, CURVATURE = 1e-4, 0.9  # strong Wolfe conditions of a step

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _layers(weights: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix and offsets, in the order in which MLlib keeps them."""
    layers, at = [], 0
    for below, size in zip(sizes[:-1], sizes[1:]):
        end = at + below * size
        layers.append((weights[at:end].reshape(below, size).T, weights[end:end + size, None]))
        at = end + size
    return layers


def add_gradient(weights: np.ndarray, sizes: list[int], features: np.ndarray, labels: np.ndarray, total: np.ndarray) -> float:
    """The cross entropy summed over rows (the columns of ``features``); its gradient is added to ``total``."""
    layers, values = _layers(weights, sizes), [features]
    for matrix, offset in layers:
        out = matrix @ values[-1]
        out += offset
        if len(values) < len(layers):
            np.exp(np.negative(out, out=out), out=out)
            out += 1
            np.reciprocal(out, out=out)
        values.append(out)
    error = values.pop()
    error -= error.max(axis=0)
    actual = labels, np.arange(len(labels))
    loss = -error[actual].sum()
    np.exp(error, out=error)
    sums = error.sum(axis=0)
    loss += np.log(sums).sum()
    error /= sums
    error[actual] -= 1
    for (matrix, _), (to_matrix, to_offset), below in zip(layers[::-1], _layers(total, sizes)[::-1], values[::-1]):
        to_matrix += error @ below.T
        to_offset += error.sum(axis=1, keepdims=True)
        if below is not features:
            error = matrix.T @ error
            error *= below
            error *= 1 - below
    return loss


def _packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        if part.num_rows:
            features = part.column("features").flatten().to_numpy().reshape(part.num_rows, -1)
            labels = part.column("label").to_numpy().astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary()) for block in (features.T, labels)],
                                             ["features", "labels"])


def _summed(weights: np.ndarray, sizes: list[int]):
    """Number of rows, loss and gradient of a task's blocks."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, loss, total = 0, 0.0, np.zeros_like(weights)
        with np.errstate(over="ignore"):  # far from 0 a unit is fully on or off
            for part in parts:
                for block, known in zip(part.column("features"), part.column("labels")):
                    labels = np.frombuffer(known.as_buffer(), np.int32)
                    features = np.frombuffer(block.as_buffer()).reshape(sizes[0], -1)
                    rows += len(labels)
                    for i in range(0, len(labels), TOGETHER):
                        loss += add_gradient(weights, sizes, features[:, i:i + TOGETHER], labels[i:i + TOGETHER], total)
        yield pa.RecordBatch.from_arrays([pa.array([[rows, loss, *total]], pa.list_(pa.float64()))], ["sums"])
    return run


class _Point(NamedTuple):
    """What was found after a step of some length: the loss, its slope along the step and its gradient."""
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _between(one: _Point, other: _Point) -> float:
    """Where the cubic through two points is lowest, kept away from both."""
    a, b = sorted((one, other), key=lambda p: p.length)
    width = b.length - a.length
    d1 = a.slope + b.slope + 3 * (a.loss - b.loss) / width
    d2 = np.sqrt(max(d1 * d1 - a.slope * b.slope, 0.0))
    lowest = b.length - width * (b.slope + d2 - d1) / (b.slope - a.slope + 2 * d2)
    return min(max(a.length + 0.1 * width, lowest), a.length + 0.9 * width)


def _step(along: Callable[[float], _Point], start: _Point, length: float) -> _Point | None:
    """A point that meets the strong Wolfe conditions (Nocedal and Wright, algorithms 3.5 and 3.6), or none."""
    def too_high(point: _Point) -> bool:
        return point.loss > start.loss + DECREASE * point.length * start.slope

    def flat(point: _Point) -> bool:
        return abs(point.slope) <= CURVATURE * abs(start.slope)

    low, high = start, None
    for tries in range(MOST_TRIES):
        point = along(length)
        if not np.isfinite(point.loss):
            length /= 2
            continue
        if too_high(point) or (tries and point.loss >= low.loss):
            high = point
            break
        if flat(point):
            return point
        if point.slope >= 0:
            low, high = point, low
            break
        low, length = point, length * 1.5
    for _ in range(MOST_TRIES if high else 0):
        point = along(_between(low, high))
        if too_high(point) or point.loss >= low.loss:
            high = point
            continue
        if flat(point):
            return point
        if point.slope * (high.length - low.length) >= 0:
            high = low
        low = point
    return None


def _downhill(gradient: np.ndarray, past: deque) -> np.ndarray:
    """The direction of the next step, bent by the curvature that ``past`` steps met."""
    direction, shares = -gradient, []
    for step, change in reversed(past):
        shares.append(step @ direction / (step @ change))
        direction = direction - shares[-1] * change
    if past:
        step, change = past[-1]
        direction = direction * (step @ change / (change @ change))
    for step, change in past:
        direction = direction + step * (shares.pop() - change @ direction / (step @ change))
    return direction


def minimise(loss: Loss, at: np.ndarray, max_iter: int, tolerance: float) -> np.ndarray:
    """L-BFGS steps from ``at`` until the loss no longer falls, at most ``max_iter``."""
    value, gradient = loss(at)
    values, scale, past, steps = deque([value], 20), abs(value), deque(maxlen=PAST_STEPS), 0
    while steps < max_iter and np.linalg.norm(gradient) > max(tolerance * abs(value), 1e-8):
        direction = _downhill(gradient, past)

        def along(length: float, at=at, direction=direction) -> _Point:
            value, gradient = loss(at + length * direction)
            return _Point(length, value, gradient @ direction, gradient)

        start = _Point(0.0, value, gradient @ direction, gradient)
        found = _step(along, start, 1.0 if steps else 1 / np.linalg.norm(direction)) if start.slope <= 0 else None
        if found is None or found.length * np.linalg.norm(gradient) < 1e-10:
            if not past:
                break
            past.clear()  # the curvature may mislead, so the next attempt goes straight down
            continue
        past.append((found.length * direction, found.gradient - gradient))
        at, value, gradient, steps = at + found.length * direction, found.loss, found.gradient, steps + 1
        values.append(value)
        if max(values) - value <= tolerance * scale:
            break
    return at


class PerceptronClassifier(MultilayerPerceptronClassifier):
    """``MultilayerPerceptronClassifier`` for many rows."""

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        sizes, any_row = self.getLayers(), dataset.limit(1)
        start = super(PerceptronClassifier, self.copy({self.maxIter: 0}))._fit(any_row).weights
        blocks = dataset.select(vector_to_array(self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).alias("label")
                                ).mapInArrow(_packed, "features binary, labels binary").persist()

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            parts = blocks.mapInArrow(_summed(weights, sizes), "sums array<double>").toArrow().column("sums")
            sums = np.sum([np.zeros(2 + len(weights)), *parts.to_pylist()], axis=0)
            return sums[1] / max(sums[0], 1), sums[2:] / max(sums[0], 1)

        try:
            weights = minimise(loss, start.toArray(), self.getMaxIter(), self.getTol())
        finally:
            blocks.unpersist()
        # MLlib's own training makes the model; with no steps left to take it keeps the weights.
        found = super(PerceptronClassifier, self.copy({self.maxIter: 0, self.initialWeights: weights.tolist()}))._fit(any_row)
        return self._copyValues(found)
