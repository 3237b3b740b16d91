"""Convert numeric Arrow list arrays to NumPy matrices with one vector per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to doubles, scaling each by a power of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def group_by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a scaled matrix for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        yield mask, to_scaled_matrix(vectors.filter(mask))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
