"""Integer quantization of embeddings, so that sums and scores are exact regardless of aggregation order."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vagalake.functions.values import any_of

# Twice the difference between two values of this magnitude can be squared without overflowing 64 bits.
MAX_VALUE = 2**29


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each vector element ``c`` to ``floor(scale * c) + offset``."""

    scale: float = 2.0**16
    offset: int = 0

    def matrix(self, vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
        """Return a quantized matrix with one row per vector, zero-padded or truncated to ``dim`` columns."""
        lengths = pc.list_value_length(vectors).to_numpy()
        padded = np.zeros((len(lengths), max(dim, lengths.max(initial=0))))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        quantized = np.floor(self.scale * padded[:, :dim]) + self.offset
        if np.abs(quantized).max(initial=0) > MAX_VALUE:
            raise ValueError(
                f"An entry lies beyond {MAX_VALUE} on {self}; choose a smaller scale."
            )
        return quantized.astype(np.int64)


def is_finite(vector: Column) -> Column:
    """Return true if all elements are finite; null or false if the vector is null or contains null, NaN or infinity."""
    elements = vector.cast("array<double>")
    return ~any_of(
        F.array_contains(elements, value) for value in (math.nan, math.inf, -math.inf)
    )
