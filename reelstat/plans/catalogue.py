"""The film catalogue: one readable record per film, with names, scores and details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.joins import checked_broadcast
from reelstat.plans.details import cache_from_log, details_from
from reelstat.plans.extraction import labels_for, movie_table, slim_entities
from reelstat.sources.tables import read_audience_ratings

#: Catalogue column -> movie column that holds ids.
LISTS = {"genres": "genre", "directors": "director", "cast": "cast_member"}
SINGLE = {"country": "country_of_origin", "language": "original_language", "series": "series"}


def named(movies: DataFrame, entities: DataFrame) -> DataFrame:
    """``wikidata_id`` and every column of ``LISTS`` and ``SINGLE`` with ids replaced by their labels.

    An id without a label stands for itself. Order and repeats stay, and a null
    column stays null. The labels of used ids are sent to every task if their
    number is within the checked bound, so frequent ids move no rows.
    """
    columns = [F.struct(F.lit(name).alias("part"), F.col(c).alias("ids")) for name, c in LISTS.items()]
    columns += [F.struct(F.lit(name).alias("part"), F.when(F.col(c).isNotNull(), F.array(c)).alias("ids")) for name, c in SINGLE.items()]
    parts = movies.select("wikidata_id", F.explode(F.array(*columns)).alias("p")).select("wikidata_id", "p.*")
    used = parts.select("wikidata_id", "part", F.posexplode_outer("ids").alias("at", "id"))
    labels = labels_for(entities, used.select("id"), "id").withColumnsRenamed({"wikidata_id": "id"})
    name = F.struct("at", F.coalesce("label", "id").alias("name"))
    # Rows of null lists have no place.
    found = F.sort_array(F.collect_list(F.when(F.col("at").isNotNull(), name)))
    lists = used.join(checked_broadcast(labels), "id", "left").groupBy("wikidata_id", "part").agg(found["name"].alias("names"))
    films = lists.groupBy("wikidata_id").agg(F.map_from_entries(F.collect_list(F.struct("part", "names"))).alias("names"))
    names = [F.when(F.size(F.col("names")[n]) > 0, F.col("names")[n]) for n in (*LISTS, *SINGLE)]
    single = [(c if n in LISTS else c[0]).alias(n) for n, c in zip((*LISTS, *SINGLE), names)]
    return films.select("wikidata_id", *single)


def film_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film with its title, date, names of people and places, mean scores, plot and awards; missing data drops no film."""
    entities = slim_entities(spark, data_dir)
    movies = movie_table(entities)
    ratings = read_audience_ratings(spark, data_dir)
    scores = ("audience_average", "critic_average")
    # NaN stands for a missing score.
    means = [F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in scores]
    details = details_from(movies, cache_from_log(spark, data_dir))
    return (
        movies.join(named(movies, entities).withColumnRenamed("series", "series_name"), "wikidata_id")
        .join(ratings.groupBy("rotten_tomatoes_id").agg(*means), "rotten_tomatoes_id", "left")
        .join(details, "imdb_id", "left")
        .select(
            "wikidata_id", F.coalesce("label", "enwiki_title").alias("title"), "publication_date", *LISTS, "country", "language",
            "series_name", *scores, F.col("omdb_plot").alias("plot"), F.col("omdb_awards").alias("awards"),
        )
        .withColumnRenamed("series_name", "series")
    )
