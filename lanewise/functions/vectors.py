"""Expressions over embedding vectors held as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def l2_norm_or_null(vector: Column, dimensions: int) -> Column:
    """The Euclidean length of `vector`, or null unless it has `dimensions` finite values that are not all zero."""

    def root(squares: Column) -> Column:
        # NaN sorts above infinity, so one comparison rules out both.
        return F.when((squares > 0) & (squares < float("inf")), F.sqrt(squares))

    norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x, root
    )
    return F.when(F.size(vector) == dimensions, norm)


def divide_vector(vector: Column, divisor: Column) -> Column:
    """`vector` with every value divided by `divisor`, as floats."""
    return F.transform(vector, lambda x: (x / divisor).cast("float"))
