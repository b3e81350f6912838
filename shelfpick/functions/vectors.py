"""Vector arithmetic on array columns, in double precision.

Sums are unrolled because Spark generates code for plain arithmetic, whereas it interprets
`aggregate` and `zip_with`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpick.functions.scalars import is_finite


def dot(left: str, right: str, rank: int, start: int = 0) -> Column:
    """Return the dot product of two vector columns over `rank` elements from `start`, or null if either is null."""
    return F.expr(
        " + ".join(
            f"double({left}[{dim}]) * {right}[{dim}]"
            for dim in range(start, start + rank)
        )
        or "0D"
    )


def norm(vector_col: str, rank: int) -> Column:
    return F.sqrt(dot(vector_col, vector_col, rank))


def cosine(left: str, right: str, rank: int) -> Column:
    """Return the cosine similarity, or null if either vector is all zeros."""
    return F.try_divide(dot(left, right, rank), norm(left, rank) * norm(right, rank))


def weighted_sum(weight: str, vector_col: str, rank: int) -> Column:
    """Aggregate vectors into a weighted sum. Its elements are null if no row has both a weight and a vector."""
    return F.expr(
        f"array({', '.join(f'sum(double({weight}) * {vector_col}[{dim}])' for dim in range(rank))})"
    )


def is_nonzero_vector(vector_col: str) -> Column:
    """Check whether any element is non-zero; false for a null vector."""
    return F.coalesce(
        (F.array_max(vector_col) != 0) | (F.array_min(vector_col) != 0), F.lit(False)
    )


def is_valid_vector(vector_col: str, rank: Column) -> Column:
    """Check whether the vector has exactly `rank` elements, all finite; false for a null vector."""
    return F.coalesce(
        (F.array_size(vector_col) == rank) & F.forall(vector_col, is_finite),
        F.lit(False),
    )


def explode_vector(vector_col: str) -> Column:
    """Explode a vector into one row per element, with columns `dim` and `weight`."""
    return F.posexplode(F.col(vector_col).cast("array<double>")).alias("dim", "weight")
