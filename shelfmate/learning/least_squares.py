"""Per-key ridge regression, the building block of all factor models in this package.

Spark aggregates the normal equations, so a popular item's rows are reduced across many tasks, and
NumPy only solves the resulting systems. MLlib's ALS would collect each item's ratings in one task
and requires 32-bit ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def outer_product_sum(vector: str, size: int) -> Column:
    """Aggregate a vector column into its Gram matrix, packed as an upper triangle."""
    indices = zip(*np.triu_indices(size))
    return F.expr(
        f"array({', '.join(f'sum({vector}[{i}] * {vector}[{j}])' for i, j in indices)})"
    )


def vector_sum(vector: str, size: int, weight: str = "1") -> Column:
    """Aggregate a vector column into its element-wise sum, weighted by a SQL expression."""
    return F.expr(
        f"array({', '.join(f'sum({vector}[{i}] * ({weight}))' for i in range(size))})"
    )


def total_outer_product_sum(df: DataFrame, vector: str, size: int) -> np.ndarray:
    """Compute `outer_product_sum` over a whole DataFrame, returning zeros if it is empty."""
    return np.array(
        [entry or 0.0 for entry in df.agg(outer_product_sum(vector, size)).first()[0]]
    )


def ridge_fit(
    features: str,
    target: str,
    size: int,
    penalty: Column,
    shared_gram: np.ndarray | float = 0.0,
) -> Column:
    """Aggregate each group into the w minimizing sum((target - features . w)^2) + penalty |w|^2.

    `shared_gram` is the `outer_product_sum` of extra rows with target 0 that all groups share.
    """
    sums = outer_product_sum(features, size), vector_sum(features, size, target)
    return solve_ridge(*sums, size, penalty, shared_gram)


def solve_ridge(
    gram: Column,
    rhs: Column,
    size: int,
    penalty: Column,
    shared_gram: np.ndarray | float = 0.0,
) -> Column:
    """Solve the normal equations for the weights w defined in `ridge_fit`.

    `gram` is the features' `outer_product_sum` and `rhs` is their target-weighted `vector_sum`.
    """

    @F.arrow_udf(ArrayType(DoubleType()))
    def solve(grams: pa.Array, rhs_vectors: pa.Array, penalties: pa.Array) -> pa.Array:
        upper = np.triu_indices(size)
        triangles = grams.flatten().to_numpy().reshape(-1, len(upper[0])) + shared_gram
        systems = np.empty((len(triangles), size, size))
        systems[:, upper[0], upper[1]] = systems[:, upper[1], upper[0]] = triangles
        systems += penalties.to_numpy()[:, None, None] * np.eye(size)
        weights = np.linalg.solve(
            systems, rhs_vectors.flatten().to_numpy().reshape(-1, size, 1)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, weights.size + 1, size), weights.ravel()
        )

    return solve(gram, rhs, penalty.cast("double"))


def hashed_vector(key: str, size: int, scale: float) -> Column:
    """Return a pseudo-random vector determined by the key, with entries in [-scale, scale]."""
    entries = (
        f"xxhash64(xxhash64({key}), {i}) * {scale / 2**63}D" for i in range(size)
    )
    return F.expr(f"array({', '.join(entries)})")
