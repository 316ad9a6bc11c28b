"""Tag effect jobs: does a genre, actor, director, country or language go with
higher or lower audience ratings, and is the gap significant?

Each job compares, per tag, the movies holding it with all other movies of
its population (mean with, mean without, their difference, Mann-Whitney U,
z and p-values). Populations: all clean movies for genres, countries and
languages; the movies with a frequent actor (director) for actor (director)
effects. Results are sorted by difference, descending.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.ranktest import EFFECT_COLUMNS, tag_effects
from reelstat.operators.tags import row_tag_counts
from reelstat.plans.preparation import MIN_PERSON_MOVIES, clean_from_tables, frequent_people_rows, materialize
from reelstat.session import run_dir
from reelstat.sources.files import write_csv

METRIC = "audience_average"


def ranked(df: DataFrame, tag_col: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("difference"), tag_col)


def genre_effects_of(clean: DataFrame) -> DataFrame:
    return ranked(tag_effects(clean, "genre_label", METRIC), "genre_label")


def actor_effects_of(clean: DataFrame) -> DataFrame:
    pop = frequent_people_rows(clean, "cast_member")
    return ranked(tag_effects(pop, "cast_member", METRIC), "cast_member")


def director_effects_of(clean: DataFrame) -> DataFrame:
    pop = frequent_people_rows(clean, "director")
    return ranked(tag_effects(pop, "director", METRIC), "director")


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent genre label: rating with vs without it and the rank test."""
    return genre_effects_of(clean_from_tables(spark, data_dir))


def actor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent actor, among movies with a frequent actor."""
    return actor_effects_of(clean_from_tables(spark, data_dir))


def director_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent director, among movies with a frequent director."""
    return director_effects_of(clean_from_tables(spark, data_dir))


def country_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country of origin (after the default fill), against all other clean movies."""
    clean = clean_from_tables(spark, data_dir)
    return ranked(tag_effects(clean, "country_of_origin", METRIC, single=True), "country_of_origin")


def language_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original language (after the default fill), against all other clean movies."""
    clean = clean_from_tables(spark, data_dir)
    return ranked(tag_effects(clean, "original_language", METRIC, single=True), "original_language")


def tag_effects_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Genre, actor and director comparisons in one job; one CSV per kind, rows together."""
    out_dir = out_dir or run_dir(spark, "tag_effects")
    clean = materialize(clean_from_tables(spark, data_dir))
    kinds = {
        "genre": (genre_effects_of(clean), "genre_label"),
        "actor": (actor_effects_of(clean), "cast_member"),
        "director": (director_effects_of(clean), "director"),
    }
    parts = []
    for kind, (df, tag_col) in kinds.items():
        df = materialize(df)
        write_csv(df, f"{out_dir}/{kind}_pvalue", files=1)
        parts.append(df.select(F.lit(kind).alias("kind"), F.col(tag_col).alias("tag"), *EFFECT_COLUMNS))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


TAG_KINDS = {"genre": ("genre_label", 1), "actor": ("cast_member", MIN_PERSON_MOVIES), "director": ("director", MIN_PERSON_MOVIES)}
#: Features up to which MLlib solves a linear regression directly.
DIRECT_FEATURES = 4096
ADJUSTED_SCHEMA = "kind string, tag string, n_with bigint, effect double"


def _named(kind: str, column: str) -> Column:
    return F.transform(column, lambda tag: F.concat(F.lit(f"{kind}:"), tag))


def adjusted_effects_of(clean: DataFrame) -> DataFrame:
    """One ridge regression of the rating on all tags at once (penalty 1, free intercept).

    The fit has one coefficient per tag, so the frequent tags and their counts
    are held by the driver like any linear model; rows stay distributed as
    sparse 0/1 vectors.
    """
    spark = clean.sparkSession
    rows = materialize(clean.select(METRIC, *[column for column, _ in TAG_KINDS.values()]))
    found = []
    for kind, (column, least) in TAG_KINDS.items():
        counts = row_tag_counts(rows, column).where(F.col("movies") >= least).orderBy("tag")
        found += [(kind, r["tag"], r["movies"]) for r in counts.collect()]
    if not found:
        return spark.createDataFrame([], ADJUSTED_SCHEMA)
    encoder = CountVectorizerModel.from_vocabulary(
        [f"{kind}:{tag}" for kind, tag, _ in found], inputCol="tags", outputCol="features", binary=True
    )
    tagged = rows.select(METRIC, F.concat(*[_named(kind, column) for kind, (column, _) in TAG_KINDS.items()]).alias("tags"))
    # MLlib minimises the mean squared error / 2 + regParam / deviation of the ratings * penalty / 2. It takes the
    # population deviation where it solves the equations directly, else that of a sample.
    deviation = F.stddev_pop(METRIC) if len(found) <= DIRECT_FEATURES else F.stddev_samp(METRIC)
    strength = rows.agg(deviation / F.count("*")).first()[0]
    ridge = LinearRegression(
        labelCol=METRIC, regParam=strength, elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=1000
    )
    effects = ridge.fit(encoder.transform(tagged)).coefficients.toArray()
    return spark.createDataFrame([(*tag, float(b)) for tag, b in zip(found, effects)], ADJUSTED_SCHEMA)


def adjusted_tag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each genre, frequent actor and frequent director adds to a film's rating, all others held equal."""
    return adjusted_effects_of(clean_from_tables(spark, data_dir))
