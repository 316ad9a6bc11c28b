"""Report jobs over the movie table, the ratings file and the clean movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.joins import checked_broadcast
from reelstat.operators.tags import row_tag_counts
from reelstat.plans.details import cache_from_log, details_from
from reelstat.plans.extraction import genre_labels, label_map, movie_table, movies_from_dump, slim_entities
from reelstat.plans.preparation import clean_from_tables, materialize
from reelstat.sources.tables import RATING_COLUMNS, read_audience_ratings


def profit_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: movies with known box office and cost, how many made a profit, the share."""
    entities = slim_entities(spark, data_dir)
    movies = movie_table(entities).where(F.col("made_profit").isNotNull())
    per_genre = (
        movies.select(F.explode(F.array_distinct("genre")).alias("genre"), "made_profit")
        .groupBy("genre")
        .agg(F.count("*").alias("movies"), F.count_if("made_profit").alias("profitable"))
    )
    labels = genre_labels(entities).withColumnRenamed("wikidata_id", "genre")
    return per_genre.join(checked_broadcast(labels), "genre", "left").select(
        "genre",
        "genre_label",
        "movies",
        "profitable",
        (F.col("profitable") / F.col("movies")).alias("share"),
    )


def yearly_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean audience and critic scores of the clean movies per publication year."""
    clean = clean_from_tables(spark, data_dir)
    return clean.groupBy("year").agg(
        F.count("*").alias("movies"),
        F.avg("audience_average").alias("audience_average_mean"),
        F.avg("critic_average").alias("critic_average_mean"),
        F.count("critic_average").alias("critic_rows"),
    ).orderBy("year")


RATINGS_OUTCOMES = ["movie_rated", "movie_unrated", "movie_multi_rated", "rating_unmatched", "rating_imdb_mismatch"]


def ratings_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the ratings file covers the movie table, and how far its ids agree."""
    movies = materialize(
        movies_from_dump(spark, data_dir).select("wikidata_id", "rotten_tomatoes_id", F.col("imdb_id").alias("movie_imdb_id"))
    )
    ratings = read_audience_ratings(spark, data_dir).select("rotten_tomatoes_id", "imdb_id")
    per_key = ratings.groupBy("rotten_tomatoes_id").agg(F.count("*").alias("n"))
    per_movie = movies.join(per_key, "rotten_tomatoes_id", "left").agg(
        F.count_if(F.col("n") >= 1).alias("movie_rated"),
        F.count_if(F.col("n").isNull()).alias("movie_unrated"),
        F.count_if(F.col("n") >= 2).alias("movie_multi_rated"),
    )
    # A ratings row disagrees with some movie of its id if it differs from the smallest or the largest one.
    ids = movies.groupBy("rotten_tomatoes_id").agg(F.min("movie_imdb_id").alias("low"), F.max("movie_imdb_id").alias("high"))
    per_rating = ratings.join(ids, "rotten_tomatoes_id", "left").agg(
        F.count_if(F.col("low").isNull()).alias("rating_unmatched"),
        F.count_if((F.col("imdb_id") != F.col("low")) | (F.col("imdb_id") != F.col("high"))).alias("rating_imdb_mismatch"),
    )
    # Two one-row aggregates side by side.
    facts = per_movie.crossJoin(per_rating)
    return facts.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("outcome"), F.col(k).cast("bigint").alias("count")) for k in RATINGS_OUTCOMES]))
    )


# The same result as SQL (DuckDB), for the tests; NaN reads as NULL.
DUPLICATE_RATING_KEYS_SQL = """
WITH r AS (
    SELECT rotten_tomatoes_id, imdb_id,
        CASE WHEN isnan(audience_average) THEN NULL ELSE audience_average END AS a1,
        CASE WHEN isnan(audience_percent) THEN NULL ELSE audience_percent END AS a2,
        CASE WHEN isnan(audience_ratings) THEN NULL ELSE audience_ratings END AS a3,
        CASE WHEN isnan(critic_average) THEN NULL ELSE critic_average END AS c1,
        CASE WHEN isnan(critic_percent) THEN NULL ELSE critic_percent END AS c2
    FROM audience_ratings
), per_row AS (
    SELECT rotten_tomatoes_id, count(*) AS n FROM r
    GROUP BY rotten_tomatoes_id, imdb_id, a1, a2, a3, c1, c2
)
SELECT rotten_tomatoes_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, count(*) > 1 AS conflicting
FROM per_row GROUP BY rotten_tomatoes_id HAVING sum(n) >= 2
"""


def duplicate_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings-site ids held by several rows, and whether those rows disagree."""
    ratings = read_audience_ratings(spark, data_dir)
    whole = F.struct(*[F.col(c) for c in ["imdb_id", *RATING_COLUMNS]])
    per_row = ratings.groupBy("rotten_tomatoes_id", whole.alias("_row")).agg(F.count("*").alias("_n"))
    return (
        per_row.groupBy("rotten_tomatoes_id")
        .agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(
            "rotten_tomatoes_id",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
    )


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """English wiki titles held by two or more movies, with the movie ids."""
    movies = movies_from_dump(spark, data_dir)
    return (
        movies.groupBy("enwiki_title")
        .agg(F.count("*").alias("movies"), F.sort_array(F.collect_list("wikidata_id")).alias("wikidata_ids"))
        .where(F.col("movies") >= 2)
    )


def movie_credits_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's directors and cast with their English names, one row per list position."""
    entities = slim_entities(spark, data_dir)
    movies = movie_table(entities)
    roles = [F.struct(F.lit(r).alias("role"), F.col(r).alias("people")) for r in ("director", "cast_member")]
    credits = movies.select("wikidata_id", F.explode(F.array(*roles)).alias("r")).select(
        "wikidata_id", F.col("r.role").alias("role"), F.posexplode("r.people").alias("position", "person_id")
    )
    labels = label_map(entities).withColumnsRenamed({"wikidata_id": "person_id", "label": "person_label"})
    return credits.join(labels, "person_id", "left").select("wikidata_id", "role", "position", "person_id", "person_label")


def approx_distinct_people(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct cast members and directors of the movie table (HyperLogLog++)."""
    movies = movies_from_dump(spark, data_dir)
    people = movies.select(
        F.explode(
            F.array(
                F.struct(F.lit("cast_member").alias("role"), F.col("cast_member").alias("ids")),
                F.struct(F.lit("director").alias("role"), F.col("director").alias("ids")),
            )
        ).alias("r")
    ).select(F.col("r.role").alias("role"), F.explode("r.ids").alias("person_id"))
    est = people.groupBy("role").agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("people"))
    roles = spark.createDataFrame([("cast_member",), ("director",)], "role string")
    return roles.join(est, "role", "left").select("role", F.coalesce("people", F.lit(0.0)).alias("people"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of audience average per frequent genre label (Greenwald-Khanna sketch).

    ``percentile_approx`` with accuracy A has a rank error of at most n / A,
    well inside 1% of n.
    """
    clean = clean_from_tables(spark, data_dir)
    rows = clean.select(F.explode(F.array_distinct("genre_label")).alias("genre_label"), "audience_average")
    q = F.percentile_approx("audience_average", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("genre_label").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "genre_label", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def match_genres(movies: DataFrame, details: DataFrame, genres: DataFrame) -> DataFrame:
    """Each dump genre and service genre that some movie holds together, with counts, shares and the best match."""
    known = details.where(F.col("omdb_genres").isNotNull()).select(
        "imdb_id", F.array_distinct("omdb_genres").alias("service_genres")
    )
    both = materialize(movies.select("imdb_id", F.array_distinct("genre").alias("genres")).join(known, "imdb_id"))
    pairs = (
        both.select(F.explode("genres").alias("genre"), "service_genres")
        .select("genre", F.explode("service_genres").alias("service_genre"))
        .groupBy("genre", "service_genre")
        .agg(F.count("*").alias("movies"))
    )
    with_genre = row_tag_counts(both, "genres", "genre").withColumnRenamed("movies", "genre_movies")
    with_service = row_tag_counts(both, "service_genres", "service_genre").withColumnRenamed("movies", "service_movies")
    labels = genres.withColumnRenamed("wikidata_id", "genre")
    first = Window.partitionBy("genre").orderBy(F.desc("movies"), "service_genre")
    return (
        pairs.join(with_genre, "genre")
        .join(with_service, "service_genre")
        .join(labels, "genre", "left")
        .select(
            "genre",
            "genre_label",
            "service_genre",
            "movies",
            (F.col("movies") / F.col("genre_movies")).alias("share_of_genre"),
            (F.col("movies") / F.col("service_movies")).alias("share_of_service"),
            (F.row_number().over(first) == 1).alias("best"),
        )
    )


def genre_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which service genre stands for which dump genre, by the films that carry both."""
    slim = slim_entities(spark, data_dir)
    movies = movie_table(slim)
    return match_genres(movies, details_from(movies, cache_from_log(spark, data_dir)), genre_labels(slim))
