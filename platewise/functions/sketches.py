"""HyperLogLog sketches for approximate distinct counts, which can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    xxhash64,
)

# 2^14 registers: a standard error of 0.8% in at most 16 KB. Small sets use far less space and are exact.
_LOG_REGISTERS = 14


def distinct_sketch(*columns: Column | str) -> Column:
    """Aggregate the distinct combinations of `columns`, including empty strings, into a sketch."""
    return hll_sketch_agg(xxhash64(*columns), _LOG_REGISTERS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    A sketch that has never been merged uses an order-dependent estimator. A union with itself
    switches it to the estimator that reads only the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
