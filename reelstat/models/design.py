"""The model design: target, feature list, standardization and vectors.

The target is ``audience_average``. The features are every feature-table
column except the id, the target and the two other audience scores, plus
one 0/1 feature per genre flag, named by its label. The feature list is
small (tens of names), so means and scales travel as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET = "audience_average"
KEY = "wikidata_id"

BASE_FEATURES = [
    "cast_member",
    "director",
    "country_of_origin",
    "original_language",
    "publication_date",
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
    """Genre flag keys over all rows, in code-point order."""
    return sorted(r[0] for r in features.select(F.explode(F.map_keys("genre_flags"))).distinct().collect())


def feature_names(features: DataFrame) -> list[str]:
    return BASE_FEATURES + flag_labels(features)


def feature_column(name: str) -> Column:
    if name in BASE_FEATURES:
        return F.col(name).cast("double")
    return F.coalesce(F.col("genre_flags")[name], F.lit(0)).cast("double")


def feature_frame(features: DataFrame, names: list[str], extra: list[str] = ()) -> DataFrame:
    """``KEY``, ``TARGET``, extra columns and one double column per feature (``f0``..)."""
    return features.select(
        KEY, F.col(TARGET).cast("double").alias(TARGET), *extra, *[feature_column(n).alias(f"f{i}") for i, n in enumerate(names)]
    )


@dataclass
class Scaler:
    """Per-feature mean and scale (population standard deviation, 1 when 0)."""

    names: list[str]
    mean: list[float]
    scale: list[float]

    def vector(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Adds the standardized feature vector of the ``f0``.. columns."""
        cols = [(F.col(f"f{i}") - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(self.mean, self.scale))]
        return df.withColumn(out, array_to_vector(F.array(*cols)))

    def rows(self) -> list[tuple]:
        return list(zip(self.names, self.mean, self.scale))


def fit_scaler(frame: DataFrame, names: list[str]) -> Scaler:
    """Means and population standard deviations of the ``f`` columns, in one aggregation."""
    k = len(names)
    aggs = [F.avg(f"f{i}").alias(f"m{i}") for i in range(k)] + [F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(k)]
    r = frame.agg(*aggs).first()
    mean = [float(r[f"m{i}"]) if r[f"m{i}"] is not None else 0.0 for i in range(k)]
    scale = [float(r[f"s{i}"]) if r[f"s{i}"] not in (None, 0.0) else 1.0 for i in range(k)]
    return Scaler(names, mean, scale)


def raw_vector(df: DataFrame, k: int, out: str = "raw", centre: list[float] | None = None) -> DataFrame:
    """The unscaled feature vector, optionally centred."""
    cols = [F.col(f"f{i}") - F.lit(centre[i]) if centre else F.col(f"f{i}") for i in range(k)]
    return df.withColumn(out, array_to_vector(F.array(*cols)))
