"""Small linear classifiers over texts: features made in tasks, fits on bounded samples.

The features of a text are the shares of its pairs of neighbouring bytes, hashed to a fixed
number of columns.  They tell languages, markup, shouting and symbol noise apart without a
dictionary, and cost a few array operations for a whole batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 256
PIECE_BYTES = 1 << 20
BLOCK_ROWS = 1024


def text_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, one row per text, and a constant.

    A null or empty text has the constant alone.
    """
    texts = pa.array(pc.fill_null(texts, "").cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    counts = np.zeros(len(texts) * FEATURES, np.int64)
    for start in range(0, len(data), PIECE_BYTES):
        piece = data[start:start + PIECE_BYTES + 1]  # the last pair reaches into the next piece
        pairs = piece[:-1].astype(np.uint32) << np.uint32(8) | piece[1:]
        columns = (pairs * np.uint32(2654435761)) >> np.uint32(24)
        owners = np.repeat(np.arange(len(texts)), np.diff(np.clip(offsets - offsets[0], start, start + len(piece))))
        inside = owners[:-1] == owners[1:]
        counts += np.bincount(owners[:-1][inside] * FEATURES + columns[inside], minlength=len(counts))
    counts = counts.reshape(-1, FEATURES)
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.hstack([shares, np.ones((len(texts), 1))])


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """The feature lists of collected rows as one float32 matrix."""
    values = np.concatenate([np.zeros(0, np.float32), *(x.flatten().to_numpy() for x in lists.chunks)])
    return values.reshape(len(lists), -1 if len(lists) else 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression (Newton's method); ``penalty`` is per row.

    Without rows, or with a single class, the weights follow the penalty and stay finite.  Rows
    are taken in blocks, so a fit needs little memory besides ``x``, which may be float32.
    """
    weights = np.zeros(x.shape[1])
    ridge = penalty * max(len(y), 1)
    for _ in range(25):
        gradient, curvature = ridge * weights, ridge * np.eye(len(weights))
        for start in range(0, len(y), BLOCK_ROWS):
            rows = x[start:start + BLOCK_ROWS].astype(float)
            p = sigmoid(rows @ weights)
            gradient += rows.T @ (p - y[start:start + BLOCK_ROWS])
            curvature += (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows
        step = np.linalg.solve(curvature, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by the hash of ``key``: the same ones in every run."""
    return df.orderBy(F.xxhash64(F.lit("sample"), key), key).limit(size)
