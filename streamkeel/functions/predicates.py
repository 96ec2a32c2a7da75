"""Threshold predicates with the semantics the jobs need.

Spark orders NaN above every number, so ``NaN > 30`` is true in Spark SQL; a
reading of NaN degrees is not hot, so the comparison is guarded.  A null
temperature is never above the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 30.0
HIGH = "high"
LOW = "low"


def above(temperature: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when strictly above ``threshold``; false for NaN, null and equality."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return F.coalesce((t > F.lit(threshold)) & ~F.isnan(t), F.lit(False))


def finite(temperature: Column | str) -> Column:
    """True for a number; false for null, NaN and the infinities."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return F.coalesce(~F.isnan(t) & (F.abs(t) < float("inf")), F.lit(False))


def high_low(temperature: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The routing tag: 'high' above the threshold, otherwise 'low'."""
    return F.when(above(temperature, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def nan_aware_min(temperature: Column | str) -> Column:
    """Aggregate minimum that is NaN when any input is NaN (nulls are ignored).

    Spark's ``min`` skips NaN because NaN sorts last; a window reducer that
    folds ``min`` pairwise on the JVM returns NaN once it meets one.
    """
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return F.when(F.max(F.isnan(t)), F.lit(float("nan"))).otherwise(F.min(t))
