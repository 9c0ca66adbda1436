"""Column expressions for short vectors stored as `array<double>`.

Sums and products are unrolled per component so they benefit from Spark's code generation; higher-order
array functions are interpreted. Dense linear algebra runs in NumPy, one Arrow batch at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, concat, expr

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)


def array_from_sql(sql_exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions. Parsing one string is much faster than building many Columns."""
    return expr(f"array({', '.join(sql_exprs)})")


def dot(left_col: str, right_col: str, dim: int) -> Column:
    """Return the dot product of two vector columns."""
    return expr(" + ".join(f"{left_col}[{i}] * {right_col}[{i}]" for i in range(dim)))


def seeded_vector(key_col: str, dim: int, seed: int) -> Column:
    """Hash the key and seed into a vector uniform in [-0.5, 0.5], so task retries produce the same values."""
    return array_from_sql(
        f"xxhash64({key_col}, {seed}, {i}) / pow(2, 64)" for i in range(dim)
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow vectors to a NumPy matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a NumPy matrix to Arrow vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Multiply each row vector in `vector_col` by a small matrix."""

    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors) @ matrix)

    return arrow_udf(multiply, "array<double>")(vector_col)


def solve_ridge(
    target_col: str, vector_col: str, dim: int, penalty: Column, offset: Column
) -> Column:
    """Aggregate function: solve for the x that minimizes sum((target - offset - x . vector)^2) + penalty * |x|^2.

    `penalty` and `offset` may be aggregates over the same group. Spark aggregates the normal equations,
    so only one small row per group is sent to Python, regardless of group size.
    """
    row_idx, col_idx = np.triu_indices(dim)
    gram_exprs = [
        f"sum({vector_col}[{i}] * {vector_col}[{j}])"
        for i, j in zip(row_idx, col_idx, strict=True)
    ]
    moments = [
        expr(f"sum({target_col} * {vector_col}[{i}])")
        - offset * expr(f"sum({vector_col}[{i}])")
        for i in range(dim)
    ]

    def solve(sums: pa.Array, penalties: pa.Array) -> pa.Array:
        upper_triangle, rhs = np.hsplit(to_matrix(sums), [len(row_idx)])
        lhs = np.empty((len(sums), dim, dim))
        lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = upper_triangle
        lhs += penalties.to_numpy()[:, None, None] * np.eye(dim)
        return to_vectors(np.linalg.solve(lhs, rhs[..., None])[..., 0])

    return arrow_udf(solve, "array<double>")(
        concat(array_from_sql(gram_exprs), array(*moments)), penalty
    )


def partial_gram(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of the Gram matrix X'X, where the rows of X are one partition's vectors. For `mapInArrow`."""
    gram = np.zeros((dim, dim))
    for batch in batches:
        vectors = to_matrix(batch.column(0))
        gram += vectors.T @ vectors
    yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})
