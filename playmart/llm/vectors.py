"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, when

from playmart.llm.arrays import flatten_lists


def select_ids_and_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (null if all zeros or any element is null or non-finite)."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    return embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        when(is_valid, col("embedding")).alias("vector"),
    )


def padded(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with at least ``min_width`` columns."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, avoiding overflow and underflow."""
    matrix = matrix / np.abs(matrix).max(axis=-1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)
