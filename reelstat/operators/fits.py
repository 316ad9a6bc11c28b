"""Pearson correlations and least-squares fits as single-pass aggregations.

Spark's ``regr_*`` aggregates skip rows where either value is NULL, which is
exactly the pairwise-complete rule, and they accumulate centred sums, which
stay accurate where raw power sums would cancel. ``try_divide`` turns a
constant column (a zero centred sum) into NULL instead of an error or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.tails import regularized_beta
from reelstat.operators.joins import one_row


PAIRS_PER_PASS = 64


def _clamp(r: Column) -> Column:
    """|r| <= 1 against rounding; NULL stays NULL (``greatest`` would skip it)."""
    return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def correlation_matrix(df: DataFrame, variables: dict[str, Column]) -> DataFrame:
    """x, y, n, r for every ordered pair of ``variables`` (name -> column), x = y included.

    When no variable is NULL on any row, pairwise-complete rows are all rows
    and the matrix comes from one distributed Gramian (MLlib ``Correlation``)
    of mean-centred vectors; centring first keeps large-magnitude columns
    such as epoch seconds from cancelling. Otherwise each pair is aggregated
    over its own complete rows. Either way r(x, y) = r(y, x), r(x, x) = 1
    (NULL for a constant x) and |r| <= 1 hold exactly.
    """
    names = list(variables)
    vals = df.select(*[variables[n].cast("double").alias(f"_v{i}") for i, n in enumerate(names)])
    cols = [f"_v{i}" for i in range(len(names))]
    summary = vals.agg(
        F.count("*").alias("_rows"),
        F.count_if(F.exists(F.array(*[F.col(c) for c in cols]), lambda v: v.isNull())).alias("_incomplete"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
    ).first()
    if summary["_incomplete"] == 0:
        return _complete_correlations(vals, names, summary)
    return _pairwise_correlations(vals, names)


def _complete_correlations(vals: DataFrame, names: list[str], summary) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    spark = vals.sparkSession
    n = summary["_rows"]
    k = len(names)
    if n >= 2:
        centred = vals.select(
            array_to_vector(F.array(*[F.col(f"_v{i}") - F.lit(summary[f"_m{i}"]) for i in range(k)])).alias("v")
        )
        matrix = Correlation.corr(centred, "v").first()[0].toArray()
        spread = vals.agg(*[(F.max(f"_v{i}") > F.min(f"_v{i}")).alias(f"_s{i}") for i in range(k)]).first()
    rows = []
    for i in range(k):
        for j in range(k):
            r = None
            if n >= 2 and spread[f"_s{i}"] and spread[f"_s{j}"]:
                r = 1.0 if i == j else float(max(-1.0, min(1.0, (matrix[i][j] + matrix[j][i]) / 2.0)))
            rows.append((names[i], names[j], int(n), r))
    return spark.createDataFrame(rows, "x string, y string, n bigint, r double")


def _pairwise_correlations(vals: DataFrame, names: list[str]) -> DataFrame:
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    parts = []
    for start in range(0, len(pairs), PAIRS_PER_PASS):
        chunk = pairs[start : start + PAIRS_PER_PASS]
        aggs = []
        for k, (i, j) in enumerate(chunk):
            x, y = F.col(f"_v{i}"), F.col(f"_v{j}")
            aggs += [
                F.regr_count(y, x).alias(f"_n{k}"),
                F.regr_sxx(y, x).alias(f"_sxx{k}"),
                F.regr_syy(y, x).alias(f"_syy{k}"),
                F.regr_sxy(y, x).alias(f"_sxy{k}"),
            ]
        stats = vals.agg(*aggs)
        rows = []
        for k, (i, j) in enumerate(chunk):
            n, sxx, syy, sxy = (F.col(f"_{s}{k}") for s in ("n", "sxx", "syy", "sxy"))
            if i == j:
                r = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
            else:
                r = F.when((n >= 2) & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))
            r = _clamp(r)
            for a, b in {(i, j), (j, i)}:
                rows.append(
                    F.struct(F.lit(names[a]).alias("x"), F.lit(names[b]).alias("y"), n.cast("bigint").alias("n"), r.alias("r"))
                )
        parts.append(stats.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def linear_fits(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Least squares of y on x per pair: n, slope, intercept, r, slope stderr, two-sided p.

    The p-value of the t test for slope 0 with n - 2 degrees of freedom is the
    regularized incomplete beta I(1 - r^2; (n - 2) / 2, 1 / 2).
    """
    aggs = []
    for k, (x, y) in enumerate(pairs):
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
        aggs += [
            F.regr_count(yc, xc).alias(f"_n{k}"),
            F.regr_sxx(yc, xc).alias(f"_sxx{k}"),
            F.regr_syy(yc, xc).alias(f"_syy{k}"),
            F.regr_sxy(yc, xc).alias(f"_sxy{k}"),
            F.regr_avgx(yc, xc).alias(f"_ax{k}"),
            F.regr_avgy(yc, xc).alias(f"_ay{k}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for k, (x, y) in enumerate(pairs):
        n, sxx, syy, sxy, ax, ay = (F.col(f"_{s}{k}") for s in ("n", "sxx", "syy", "sxy", "ax", "ay"))
        rows.append(
            F.struct(
                F.lit(x).alias("x"), F.lit(y).alias("y"), n.alias("n"), sxx.alias("sxx"), syy.alias("syy"),
                sxy.alias("sxy"), ax.alias("ax"), ay.alias("ay"),
            )
        )
    long = stats.select(F.inline(F.array(*rows)))
    # try_divide throughout: Spark may evaluate shared subexpressions ahead
    # of the CASE that guards them, and ANSI mode fails a plain division by 0.
    slope = F.when(F.col("sxx") > 0, F.try_divide(F.col("sxy"), F.col("sxx")))
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    r = _clamp(r)
    fit = long.select(
        "x", "y", F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
        (F.col("ay") - slope * F.col("ax")).alias("intercept"), r.alias("r"), "sxx", "syy",
    )
    df_t = F.col("n") - 2
    big_n = F.col("n") > 2
    stderr = F.when(
        big_n & F.col("r").isNotNull(),
        F.sqrt(F.try_divide(F.try_divide((1 - F.col("r") ** 2) * F.col("syy"), F.col("sxx")), df_t)),
    )
    pvalue = F.when(
        big_n & F.col("r").isNotNull(),
        F.when(F.abs(F.col("r")) >= 1.0, F.lit(0.0)).otherwise(
            regularized_beta(1 - F.col("r") ** 2, df_t / 2.0, F.lit(0.5))
        ),
    )
    return fit.select("x", "y", "n", "slope", "intercept", "r", stderr.alias("stderr"), pvalue.alias("pvalue"))


def fitted_points(df: DataFrame, key: str, fits: DataFrame) -> DataFrame:
    """Rows x fits where both values are present, with the fitted value.

    Each row is expanded into its (at most one per fit) points and joined to
    the fits table, which holds one row per fit and is broadcast.
    """
    pairs = [(r["x"], r["y"]) for r in fits.select("x", "y").collect()]
    points = F.array(
        *[
            F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).cast("double").alias("x_value"), F.col(y).cast("double").alias("y_value"))
            for x, y in pairs
        ]
    )
    exploded = df.select(key, F.inline(points)).where(F.col("x_value").isNotNull() & F.col("y_value").isNotNull())
    return exploded.join(one_row(fits.select("x", "y", "slope", "intercept")), ["x", "y"]).select(
        key, "x", "y", "x_value", "y_value", (F.col("intercept") + F.col("slope") * F.col("x_value")).alias("fitted")
    )
