"""Fixed-size sketches for approximate distinct counts that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8 % in at most 16 KB.
SKETCH_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first, because the sketch supports only a few types and would skip empty strings.
    """
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), SKETCH_PRECISION
    )


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independently of input order, duplicates and partitioning.

    The estimate of an unmerged sketch depends on update order; a union with itself removes that dependency.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
