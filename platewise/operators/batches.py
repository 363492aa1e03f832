"""Split a stored log into consecutive batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx


def batch_limits(rows: DataFrame, position: Column, n_batches: int) -> list[int]:
    """Return the inclusive upper bounds on `position` for `n_batches` roughly equal batches, in ascending order.

    Rows with the same position stay together, so there may be fewer batches. Empty input produces none.
    """
    if n_batches < 1:
        raise ValueError("There must be at least one batch.")
    fractions = [batch / n_batches for batch in range(1, n_batches + 1)]
    quantiles, max_position = rows.agg(
        percentile_approx(position, fractions, 1000), F.max(position)
    ).first()
    return (
        []
        if max_position is None
        else sorted(
            {max_position, *(min(limit, max_position) for limit in quantiles[:-1])}
        )
    )


def batch_number(position: Column, limits: list[int]) -> Column:
    """Return the zero-based index of the batch that contains `position`."""
    return sum(((position > limit).cast("int") for limit in limits), lit(0))
