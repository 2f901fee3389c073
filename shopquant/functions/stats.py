"""Order-independent sums and means.

Floating-point addition depends on the order in which partitions and
micro-batches are combined, so the same data could give results differing in
the last bits.  Summing in fixed-point decimal makes the result independent of
partitioning, of batch boundaries and of batch versus stream execution.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Nine decimals: exact for money (two decimals) and scores (four decimals).
EXACT = "decimal(38,9)"


def exact_sum(c: Column) -> Column:
    """Sum of a double column computed in decimal (nulls skipped, null over nothing)."""
    return F.sum(c.cast(EXACT)).cast("double")


def exact_avg(c: Column) -> Column:
    """Mean of a double column computed in decimal (nulls skipped, null over nothing)."""
    return F.try_divide(F.sum(c.cast(EXACT)), F.count(c)).cast("double")
