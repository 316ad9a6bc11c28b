"""Exploration jobs: the numbers behind the correlation, missing-value and scatter charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import fits
from reelstat.plans.preparation import (
    feature_rows,
    features_from_tables,
    materialize,
    null_profile_of,
    population_and_genres,
    clean_from,
)
from reelstat.session import run_dir
from reelstat.sources.files import write_csv, write_ordered_csv

# The four scatter charts: (x, y) of each fitted line.
FIT_PAIRS = [
    ("audience_average", "audience_percent"),
    ("audience_average", "critic_percent"),
    ("audience_average", "critic_average"),
    ("year", "audience_average"),
]

NUMERIC_FEATURES = [
    "cast_member",
    "director",
    "country_of_origin",
    "original_language",
    "publication_date",
    "audience_average",
    "audience_percent",
    "audience_ratings",
    "critic_average",
    "critic_percent",
    "oscars",
    "awards",
    "nominations",
    "year",
    "month",
    "day",
    "dayofweek",
    "num_actors",
]


def flag_labels(features: DataFrame) -> list[str]:
    """The genre flag keys of a feature table (at most one per frequent genre)."""
    return sorted(r[0] for r in features.select(F.explode(F.map_keys("genre_flags"))).distinct().collect())


def feature_variables(features: DataFrame) -> dict:
    """Numeric feature columns plus one 0/1 variable per genre flag, named by its label."""
    out = {c: F.col(c) for c in NUMERIC_FEATURES}
    for label in flag_labels(features):
        out[label] = F.coalesce(F.col("genre_flags")[label], F.lit(0))
    return out


def correlations_of(features: DataFrame) -> DataFrame:
    return fits.correlation_matrix(features, feature_variables(features))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric feature variables."""
    return correlations_of(features_from_tables(spark, data_dir))


def linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four exploration fits with correlation, slope standard error and p-value."""
    return fits.linear_fits(features_from_tables(spark, data_dir), FIT_PAIRS)


def fitted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed points with their fitted values for the four exploration fits."""
    features = features_from_tables(spark, data_dir)
    lines = materialize(fits.linear_fits(features, FIT_PAIRS))
    return fits.fitted_points(features, "wikidata_id", lines)


def exploration_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correlations, missing-value chart data and four fits with their points in one run.

    Each output is written as CSV under ``out_dir``; the result lists them
    with their row counts and paths.
    """
    out_dir = out_dir or run_dir(spark, "exploration")
    pop, genres = population_and_genres(spark, data_dir)
    features = materialize(feature_rows(clean_from(pop, genres)))
    lines = materialize(fits.linear_fits(features, FIT_PAIRS))
    outputs = {
        "correlations": correlations_of(features),
        "fits": lines,
        "points": fits.fitted_points(features, "wikidata_id", lines),
    }
    written = []
    write_ordered_csv(null_profile_of(pop), f"{out_dir}/null_profile", "_pos")
    written.append(("null_profile", f"{out_dir}/null_profile"))
    for name, df in outputs.items():
        write_csv(df, f"{out_dir}/{name}")
        written.append((name, f"{out_dir}/{name}"))
    counts = [
        (name, spark.read.option("header", True).csv(path).count(), path) for name, path in written
    ]
    return spark.createDataFrame(counts, "output string, rows bigint, path string")
