"""Tail probabilities for the rank test and the slope test.

Neither Spark SQL nor DuckDB ships ``erfc`` or the incomplete beta function.
The JVM side of Spark bundles Apache Commons Math, reached with the built-in
``reflect``; these helpers are meant for aggregated rows (one per tag or
fit), not for per-row use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def erfc(x: Column) -> Column:
    """Complementary error function of a double column; NULL for NULL."""
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x.cast("double"))
    return F.when(x.isNotNull(), call.cast("double"))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta I(x; a, b); NULL when an argument is NULL."""
    call = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    )
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))
