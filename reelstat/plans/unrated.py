"""Expected audience ratings of films that have none yet.

The features are what the dump and the detail service say about a film: its
genres, people, country, language, subjects, date and awards. No score of any
kind is used. Tags are hashed into a vector of fixed width, so nothing about
them has to be known beforehand, and a ridge regression is fitted on it.

Unrated films are predicted from all rated ones. Rated films are predicted as
well, to judge the model: each by a model fitted without its fold.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.awards import AWARD_COLUMNS, award_columns
from reelstat.models import splits
from reelstat.plans.details import cache_from_log, details_from
from reelstat.plans.extraction import movie_table, slim_entities
from reelstat.plans.preparation import materialize
from reelstat.sources.tables import read_audience_ratings

LIST_TAGS = ["genre", "director", "cast_member", "main_subject", "filming_location", "omdb_genres"]
SINGLE_TAGS = ["country_of_origin", "original_language", "series", "based_on"]
#: Width of the hashed tag vector.
TAG_WIDTH = 1 << 11
#: A tag's effect is pulled towards zero as if this many average films held the tag as well.
PRIOR_FILMS = 50


def _tags(columns: list[str]) -> Column:
    """All tags of a film in one list, each with the name of its column."""

    def named(name: str) -> Column:
        values = F.array(name) if name in SINGLE_TAGS else F.col(name)
        present = F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda v: v.isNotNull())
        return F.transform(present, lambda v: F.concat(F.lit(f"{name}:"), v))

    return F.concat(*[named(c) for c in columns])


def film_facts(movies: DataFrame, details: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per film: its id, mean rating (``actual``), fold, tags and numbers; missing facts are zero."""
    scores = ratings.where(F.col("audience_average").isNotNull()).groupBy("rotten_tomatoes_id").agg(
        F.avg("audience_average").alias("actual")
    )
    films = movies.join(scores, "rotten_tomatoes_id", "left").join(details, "imdb_id", "left")
    numbers = [
        F.coalesce((F.year("publication_date") - 1980) / 20.0, F.lit(0.0)).alias("age"),
        F.ln(F.coalesce(F.greatest(F.size("cast_member"), F.lit(0)), F.lit(0)) + 1.0).alias("actors"),
        F.coalesce(F.col("made_profit").cast("double"), F.lit(0.0)).alias("profit"),
    ]
    awards = [F.ln(c + 1.0).alias(name) for c, name in zip(award_columns(F.col("omdb_awards")), AWARD_COLUMNS)]
    return films.select(
        "wikidata_id",
        "actual",
        splits.fold(F.col("wikidata_id")).alias("fold"),
        _tags(LIST_TAGS + SINGLE_TAGS).alias("tags"),
        *numbers,
        *awards,
    )


def predict_films(facts: DataFrame) -> DataFrame:
    """``wikidata_id``, ``rated``, ``actual`` and ``prediction`` for every film of ``film_facts``.

    Predictions are null while no other film is rated.
    """
    encode = Pipeline(
        stages=[
            HashingTF(inputCol="tags", outputCol="tag_vector", numFeatures=TAG_WIDTH, binary=True),
            VectorAssembler(inputCols=["tag_vector", "age", "actors", "profit", *AWARD_COLUMNS], outputCol="features"),
        ]
    )
    facts = materialize(encode.fit(facts).transform(facts).select("wikidata_id", "actual", "fold", "features"))
    rated, new = facts.where("actual is not null"), facts.where("actual is null")
    sums = {r["fold"]: (r["n"], r["total"]) for r in rated.groupBy("fold").agg(F.count("*").alias("n"), F.sum("actual").alias("total")).collect()}
    n, total = sum(c for c, _ in sums.values()), sum(t for _, t in sums.values())

    def predicted(train: DataFrame, films: DataFrame) -> DataFrame:
        # MLlib divides the penalty by the deviation of the ratings.
        strength = train.agg(PRIOR_FILMS * F.stddev_samp("actual") / F.count("*")).first()[0] or 0.0
        ridge = LinearRegression(labelCol="actual", regParam=strength, standardization=False, solver="l-bfgs")
        return ridge.fit(train).transform(films)

    parts = [predicted(rated, new) if n else new.withColumn("prediction", F.lit(None).cast("double"))]
    for fold, (in_fold, _) in sorted(sums.items()):
        films = rated.where(F.col("fold") == fold)
        if in_fold < n:
            parts.append(predicted(rated.where(F.col("fold") != fold), films))
        else:  # no other fold has a rated film, so the mean of all other films serves
            parts.append(films.withColumn("prediction", F.try_divide(F.lit(total) - F.col("actual"), F.lit(n - 1.0))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("wikidata_id", F.col("actual").isNotNull().alias("rated"), "actual", "prediction")


def predict_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """An expected audience average for every film, from what is known about it without any scores."""
    movies = materialize(movie_table(slim_entities(spark, data_dir)))
    details = details_from(movies, cache_from_log(spark, data_dir))
    return predict_films(film_facts(movies, details, read_audience_ratings(spark, data_dir)))
