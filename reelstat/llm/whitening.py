"""Whitening of embeddings from variances alone, by the polarisation identity.

Embeddings are turned into whole numbers, so that every sum is exact and does
not depend on how the table is partitioned. The covariance is fitted on each
distinct vector once. With ``a`` the centred value of one dimension and ``b``
that of another,

    2 * sum(a * b) = sum((a + b)^2) - sum(a^2) - sum(b^2),

so sums of squares for every dimension and for every sum of two dimensions
give all covariances. A task adds its squares up and hands on one row for each
of them; the driver only sees those totals, whose number depends on the
dimensions alone, and finds the eigenvectors.

Rows without a vector, or with a null or non-finite entry, are left out, and so
are vectors whose length is not the most frequent one (of equally frequent
lengths the greatest counts). Repeated rows and null ids are kept and each give
their own results. Directions in which the vectors do not vary have no
component; an empty table, or one with a single distinct vector, gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table
from reelstat.session import run_dir

#: An entry c becomes the whole number floor(STEPS * c) + SHIFT.
STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 16
#: Rows whose pair sums are held at a time.
BLOCK = 1 << 10
#: Squares are built from two halves of so many bits, which keeps their sums over a block within 64 bits.
HALF = 24


def whole_numbers(vector: Column, steps: int = STEPS, shift: int = SHIFT) -> Column:
    """The vector as whole numbers; entries beyond 2^62 steps count as 2^62."""
    most = F.lit(float(1 << 62))
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * steps, most), -most)) + F.lit(shift))


def finite_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, x) for the usable rows: whole-number vectors of the most frequent length."""
    vector = df[vector_column]
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = df.select(df[id_column].alias("id"), vector.alias("v")).where(vector.isNotNull() & finite)
    length = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("v") == (length["d"] if length else 0)).select("id", whole_numbers(F.col("v")).alias("x"))


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exact: as Python integers where 64 bits might not do."""
    if n * max(int(np.abs(x).max(initial=0)), 1) < 1 << 60:
        return x * n - sums.astype(np.int64)
    return x.astype(object) * n - sums


def pair_places(d: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(d, 1)


def sums_of_squares(a: np.ndarray) -> np.ndarray:
    """Exact column sums of squares of at most ``BLOCK`` rows, as Python integers."""
    if a.dtype == object or np.abs(a).max(initial=0) >= 1 << 2 * HALF - 1:
        return (a.astype(object) ** 2).sum(axis=0)
    high, low = a >> HALF, a & ((1 << HALF) - 1)
    squares = [np.einsum("ij,ij->j", p, q).astype(object) for p, q in ((high, high), (high, low), (low, low))]
    return squares[0] * (1 << 2 * HALF) + squares[1] * (1 << HALF + 1) + squares[2]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            yield np.stack(batch["x"].iloc[at : at + BLOCK].to_numpy())


@dataclass
class Whitening:
    """A fitted whitening: ``weights`` has one column for each component, scaled to unit variance."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def project(self, a: np.ndarray) -> np.ndarray:
        return (a / self.n).astype(float) @ self.weights


def covariance(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of column ``x``, from sums of squares of all dimensions and all sums of two."""
    d = len(sums)

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, other = pair_places(d)
        total = np.zeros(d + len(one), dtype=object)
        for x in _blocks(batches):
            a = centred(x, n, sums)
            total += np.concatenate([sums_of_squares(a), sums_of_squares(a[:, one] + a[:, other])])
        yield pd.DataFrame({"place": np.arange(len(total)), "squares": [Decimal(int(v)) for v in total]})

    found = rows.select("x").mapInPandas(squares, "place int, squares decimal(38,0)").groupBy("place").agg(F.sum("squares").alias("squares"))
    totals = [int(r["squares"]) for r in found.orderBy("place").collect()]
    one, other = pair_places(d)
    result = np.diag([q / n**3 for q in totals[:d]])
    for i, j, both in zip(one, other, totals[d:]):
        result[i, j] = result[j, i] = (both - totals[i] - totals[j]) / (2 * n**3)
    return result


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits the components on the rows of column ``x``, each of which counts once; None if nothing varies."""
    totals = rows.select(F.posexplode("x").alias("place", "v")).groupBy("place").agg(
        F.sum(F.col("v").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")
    )
    totals = totals.orderBy("place").collect()
    if not totals:
        return None
    n, sums = totals[0]["n"], np.array([int(r["total"]) for r in totals], dtype=object)
    matrix = covariance(rows, n, sums)
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(values)[::-1][:components]
    order = [i for i in order if values[i] > len(sums) * np.finfo(float).eps * values.max()]
    if not order:
        return None
    fitted = Whitening(n, sums, vectors[:, order] / np.sqrt(values[order]), [float(v) for v in values[order] / np.trace(matrix)])
    fitted.identity_error = identity_error(rows, fitted)
    return fitted


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in _blocks(batches):
            w = fitted.project(centred(x, fitted.n, fitted.sums))
            moments = np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])
            yield pd.DataFrame({"place": np.arange(len(moments)), "moment": moments})

    found = rows.select("x").mapInPandas(products, "place int, moment double").groupBy("place").agg(F.sum("moment").alias("moment"))
    moments = np.array([r["moment"] for r in found.orderBy("place").collect()]) / fitted.n
    k = len(fitted.explained)
    mean, products_of = moments[:k], moments[k:].reshape(k, k)
    return float(np.abs(products_of - np.outer(mean, mean) - np.eye(k)).max())


def whiten(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row for each usable row of ``df`` and component.

    ``whitened`` is the row's value on the component, ``explained`` the
    component's share of all variance, ``deviation`` the row's exact squared
    distance from the mean, times n^2, where ``n`` vectors were fitted, and
    ``identity_error`` how far the whitened vectors are from uncorrelated.
    """
    spark = df.sparkSession
    rows = finite_vectors(df, id_column, vector_column)
    path = run_dir(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    fitted = fit_whitening(spark.read.parquet(path), components)
    if fitted is None:
        fitted, rows = Whitening(0, np.zeros(0), np.zeros((0, 0)), [0.0]), rows.limit(0)

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def projected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a = centred(np.stack(batch.to_numpy()), fitted.n, fitted.sums)
            deviation = [Decimal(int(v)) for v in sums_of_row_squares(a)]
            yield pd.DataFrame({"deviation": deviation, "whitened": list(fitted.project(a))})

    results = rows.select("id", projected("x").alias("p")).select("id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
    return results.select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, fitted.explained)), F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def sums_of_row_squares(a: np.ndarray) -> np.ndarray:
    """Exact row sums of squares."""
    if a.dtype != object and a.shape[1] * int(np.abs(a).max(initial=0)) ** 2 < 1 << 63:
        return np.einsum("ij,ij->i", a, a)
    return (a.astype(object) ** 2).sum(axis=1)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 16 strongest whitened components; ``deviation`` is null beyond a long."""
    found = whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
