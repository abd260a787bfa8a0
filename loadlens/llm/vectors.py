"""Shared helpers for embedding operators: vector validation, rotations and random directions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, exists, forall, lit, size

_ANGLE_GRID_SIZE = 1 << 16


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is neither null nor zero, and has only finite components."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def most_common_dimension(valid_df: DataFrame) -> tuple[int, int]:
    """Return the most common ``vector`` dimension and its row count. Ties go to the larger one."""
    counts = valid_df.groupBy(size("vector").alias("dimension")).count()
    return counts.orderBy(desc("count"), desc("dimension")).first() or (1, 0)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to the rows of a float64 matrix."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length, including rows whose squares would overflow."""
    scaled = matrix / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def random_rotation(dimension: int, rng: np.random.Generator) -> np.ndarray:
    return np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]


def beta_upper_quantile(
    subspace_dims: int, total_dims: int, tail_probability: float
) -> float:
    """Return the beta distribution quantile that a random unit vector's squared norm in
    ``subspace_dims`` of ``total_dims`` dimensions exceeds with ``tail_probability``."""
    if subspace_dims >= total_dims:
        return 1.0
    angle = (np.arange(_ANGLE_GRID_SIZE) + 0.5) * np.pi / 2 / _ANGLE_GRID_SIZE
    log_density = (total_dims - subspace_dims - 1) * np.log(np.sin(angle)) + (
        subspace_dims - 1
    ) * np.log(np.cos(angle))
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.cos(
            angle[
                np.searchsorted(
                    cumulative_mass, min(tail_probability, 1) * cumulative_mass[-1]
                )
            ]
        )
        ** 2
    )
