"""Tag-versus-rest comparison: means, gap and Mann-Whitney rank test per tag.

Every tag splits the same population in two, so one ranking of the metric
serves all tags. With N rows, t rows at each distinct value and n1 rows
holding the tag::

    midrank(v) = rows with value <= v - (t(v) - 1) / 2
    U1 = sum of the tag's midranks - n1 (n1 + 1) / 2,  n2 = N - n1
    T = sum(t^3 - t),  sigma^2 = n1 n2 / 12 * ((N + 1) - T / (N (N - 1)))
    z = (max(U1, n1 n2 - U1) - n1 n2 / 2 - 0.5) / sigma
    pvalue = erfc(|z| / sqrt 2) / 2            (one-sided, normal approximation)
    pvalue_two_sided = min(1, erfc(z / sqrt 2))

The plan is a fixed number of aggregations and joins however many tags
there are: a value histogram, its running totals, a (tag, value) histogram
joined to the midranks, and one broadcast row of totals. u, z and the
p-values are NULL when the rest is empty or all values tie; no correction
for multiple tests is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.tails import erfc
from reelstat.operators.joins import checked_broadcast, one_row
from reelstat.operators.ranking import running_totals

EFFECT_COLUMNS = [
    "n_with",
    "n_without",
    "mean_with",
    "mean_without",
    "difference",
    "u",
    "z",
    "pvalue",
    "pvalue_two_sided",
]


def tag_effects(rows: DataFrame, tag: str, metric: str, tag_name: str | None = None, single: bool = False) -> DataFrame:
    """Per distinct tag: counts, means with and without it, their gap and the rank test.

    ``tag`` is an array column (a tag listed twice in a row counts once), or
    a single-valued column when ``single`` is set. Rows with a NULL metric
    are left out of the population.
    """
    tag_name = tag_name or tag
    pop = rows.where(F.col(metric).isNotNull()).select(
        (F.array(F.col(tag)) if single else F.array_distinct(F.col(tag))).alias("_tags"),
        F.col(metric).cast("double").alias("_v"),
    )
    hist = pop.groupBy("_v").agg(F.count("*").alias("_t"))
    ranks = running_totals(hist, "_v", "_t", "_le").select(
        "_v", (F.col("_le") - (F.col("_t") - 1) / 2.0).alias("_midrank")
    )
    totals = one_row(
        hist.agg(
            F.sum("_t").alias("_N"),
            F.sum(F.col("_t") * F.col("_v")).alias("_sum"),
            F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("_T"),
        )
    )
    by_tag_value = (
        pop.select(F.explode("_tags").alias("_tag"), "_v")
        .where(F.col("_tag").isNotNull())
        .groupBy("_tag", "_v")
        .agg(F.count("*").alias("_c"))
    )
    per_tag = (
        by_tag_value.join(checked_broadcast(ranks), "_v")
        .groupBy("_tag")
        .agg(
            F.sum("_c").alias("n_with"),
            F.sum(F.col("_c") * F.col("_v")).alias("_tag_sum"),
            F.sum(F.col("_c") * F.col("_midrank")).alias("_rank_sum"),
        )
        .crossJoin(totals)
    )
    n1 = F.col("n_with").cast("double")
    n2 = (F.col("_N") - F.col("n_with")).cast("double")
    N = F.col("_N").cast("double")
    u1 = F.col("_rank_sum") - n1 * (n1 + 1) / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * ((N + 1) - F.try_divide(F.col("_T"), N * (N - 1))))
    testable = (n2 > 0) & (sigma > 0)
    z = F.when(testable, F.try_divide(F.greatest(u1, n1 * n2 - u1) - n1 * n2 / 2.0 - 0.5, sigma))
    out = per_tag.select(
        F.col("_tag").alias(tag_name),
        F.col("n_with").cast("bigint").alias("n_with"),
        (F.col("_N") - F.col("n_with")).cast("bigint").alias("n_without"),
        F.try_divide(F.col("_tag_sum"), n1).alias("mean_with"),
        F.try_divide(F.col("_sum") - F.col("_tag_sum"), n2).alias("mean_without"),
        F.when(n2 > 0, u1).alias("u"),
        z.alias("z"),
    )
    root2 = F.sqrt(F.lit(2.0))
    return out.select(
        tag_name,
        "n_with",
        "n_without",
        "mean_with",
        "mean_without",
        (F.col("mean_with") - F.col("mean_without")).alias("difference"),
        F.when(F.col("z").isNotNull(), F.col("u")).alias("u"),
        "z",
        (erfc(F.abs(F.col("z")) / root2) / 2.0).alias("pvalue"),
        F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), erfc(F.col("z") / root2))).alias("pvalue_two_sided"),
    )
