"""Distinct counts estimated with sketches of a fixed size.

One aggregate builds a HyperLogLog sketch per group on every partition and
merges them, so no shuffle carries the distinct values themselves.  A sketch
lists its values while they are few, which makes small counts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the sketch's buckets: a relative error of about 0.6%.
SKETCH_SIZE = 14


def distinct_count(rows: DataFrame, group_cols: list[str], key_col: str, out_col: str, extra_aggs=()) -> DataFrame:
    """Per group, the number of distinct non-NULL ``key_col`` values, estimated."""
    sketch = F.hll_sketch_agg(F.col(key_col), F.lit(SKETCH_SIZE))
    estimated = rows.groupBy(*group_cols).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias(out_col), *extra_aggs)
    return estimated.select(*group_cols, *[c for c in estimated.columns if c not in (*group_cols, out_col)], out_col)
