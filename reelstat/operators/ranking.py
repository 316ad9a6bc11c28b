"""Distributed ranks and running totals over a sorted column.

A window with no partition puts every row in one task. Instead the values
are cut into ordered buckets at boundaries taken from a bounded sample, the
window runs inside each bucket, and each bucket adds the total of the
buckets before it, taken from a table with one row per bucket. The
boundaries are fixed literals, so every branch of the plan agrees on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values per bucket the window handles in one task.
ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 1024
SAMPLE_PER_BUCKET = 20


def _bounds(values: DataFrame, col: str) -> list:
    n = values.count()
    buckets = max(1, min(MAX_BUCKETS, n // ROWS_PER_BUCKET))
    if buckets == 1:
        return []
    frac = min(1.0, SAMPLE_PER_BUCKET * buckets / n)
    sample = sorted(
        r[0] for r in values.select(col).sample(False, frac, seed=17).limit(4 * SAMPLE_PER_BUCKET * buckets).collect()
    )
    step = len(sample) / buckets
    return sorted({sample[int(i * step)] for i in range(1, buckets)})


def _bucket(col: str, bounds: list) -> Column:
    if not bounds:
        return F.lit(0)
    lits = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(lits, lambda b: b < F.col(col)))


def _with_offsets(df: DataFrame, weight: Column) -> DataFrame:
    sizes = df.groupBy("_bucket").agg(weight.alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per bucket (at most MAX_BUCKETS): bounded, safe to broadcast.
    return df.join(F.broadcast(offsets), "_bucket")


def dense_codes(values: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """0-based code of each distinct non-null value of ``col``, ascending.

    Strings compare by their UTF-8 bytes, which is code point order.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    bounds = _bounds(distinct, col)
    b = distinct.withColumn("_bucket", _bucket(col, bounds))
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(col)))
    return _with_offsets(local, F.count("*")).select(
        col, (F.col("_offset") + F.col("_local") - 1).cast("int").alias(code_col)
    )


def running_totals(hist: DataFrame, order_col: str, weight: str, out_col: str) -> DataFrame:
    """Adds ``out_col`` = total ``weight`` of rows whose ``order_col`` is <= this row's.

    ``hist`` must hold each ``order_col`` value once.
    """
    bounds = _bounds(hist, order_col)
    b = hist.withColumn("_bucket", _bucket(order_col, bounds))
    w = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("_local", F.sum(weight).over(w))
    return _with_offsets(local, F.sum(weight)).withColumn(
        out_col, F.col("_offset") + F.col("_local")
    ).drop("_bucket", "_local", "_offset")
