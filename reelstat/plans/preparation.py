"""Preparation jobs: join movies with ratings and details, profile, fill, derive, encode.

The rated, dated population is the movie table left-joined to the ratings
(on the ratings-site id) and to the movie details (on the IMDb id), keeping
rows with an audience average and a publication date. Catalyst turns both
left joins into inner joins where the filter needs the right side and
pushes the ``isNotNull`` filters into the scans.

Intermediate tables that feed more than one branch of a job are
materialized with ``checkpoint()`` into the shared checkpoint folder, which
cuts their lineage and makes row ids stable for the regrouping joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.awards import award_columns
from reelstat.operators.joins import checked_broadcast, one_row
from reelstat.operators.ranking import dense_codes
from reelstat.operators.tags import is_frequent_share, restrict_tags, row_tag_counts, tag_shares
from reelstat.plans.details import cache_from_log, details_from
from reelstat.plans.extraction import genre_labels, movie_table, slim_entities
from reelstat.session import run_dir, shared_dir
from reelstat.sources.files import write_csv, write_ordered_csv
from reelstat.sources.tables import read_audience_ratings

# Defaults filled in for missing values, as the analysis assumes them:
# English (Q1860) as original language, the United States (Q30) as country,
# and a stand-in person id for an unknown director or cast.
DEFAULT_LANGUAGE = "Q1860"
DEFAULT_COUNTRY = "Q30"
UNKNOWN_PERSON = "QNULL"

# A genre is frequent when it holds at least 3.4% of all genre occurrences
# (in tenths of a percent, for an exact integer comparison).
GENRE_SHARE_TENTHS = 34
# A person is frequent with at least this many clean movie rows.
MIN_PERSON_MOVIES = 30

NULL_PROFILE_COLUMNS = [
    "cast_member",
    "country_of_origin",
    "director",
    "enwiki_title",
    "filming_location",
    "genre",
    "imdb_id",
    "main_subject",
    "original_language",
    "publication_date",
    "series",
    "wikidata_id",
    "audience_average",
    "audience_percent",
    "audience_ratings",
    "critic_average",
    "critic_percent",
    "omdb_awards",
]

CLEAN_COLUMNS = [
    "wikidata_id",
    "enwiki_title",
    "genre",
    "genre_label",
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

LABEL_CODED = ["cast_member", "director", "country_of_origin", "original_language"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rated_population(movies: DataFrame, ratings: DataFrame, details: DataFrame) -> DataFrame:
    """Movies x ratings x details, rows with an audience average and a date.

    Each matching ratings row, exact repeats included, gives its own row.
    """
    joined = movies.join(ratings.drop("imdb_id"), "rotten_tomatoes_id", "left").join(details, "imdb_id", "left")
    return joined.where(F.col("audience_average").isNotNull() & F.col("publication_date").isNotNull())


def population_and_genres(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The materialized rated population and the genre lookup, from one parse of the dump."""
    slim = slim_entities(spark, data_dir)
    movies = movie_table(slim)
    details = details_from(movies, cache_from_log(spark, data_dir))
    pop = materialize(rated_population(movies, read_audience_ratings(spark, data_dir), details))
    return pop, genre_labels(slim)


def population_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return population_and_genres(spark, data_dir)[0]


def null_profile_of(pop: DataFrame, columns: list[str] = NULL_PROFILE_COLUMNS) -> DataFrame:
    """Percent of rows where each column is NULL (or NaN), in the given column order.

    One aggregation over the population, then one row per column.
    """
    types = dict(pop.dtypes)

    def missing(c: str) -> F.Column:
        m = F.col(c).isNull()
        if types[c] in ("double", "float"):
            m = m | F.isnan(c)
        return m

    agg = pop.agg(F.count("*").alias("_n"), *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("columns"), F.col(f"_m{i}").alias("_m")) for i, c in enumerate(columns)]
    )
    return agg.select("_n", F.inline(rows)).select(
        "_pos", "columns", F.try_divide(F.col("_m") * 100.0, F.col("_n")).alias("percent_nan")
    )


def null_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing-value percentages of the rated, dated rows before filling, written as CSV."""
    out_dir = out_dir or run_dir(spark, "null_profile")
    profile = null_profile_of(population_from_tables(spark, data_dir))
    write_ordered_csv(profile, f"{out_dir}/null_profile", "_pos")
    return spark.read.schema("columns string, percent_nan double").option("header", True).csv(f"{out_dir}/null_profile")


def genre_share_table(pop: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre id: label, occurrences, share of all occurrences, frequent flag."""
    shares = tag_shares(pop, "genre")
    labelled = shares.join(checked_broadcast(genres.withColumnRenamed("wikidata_id", "tag")), "tag", "left")
    return labelled.select(
        F.col("tag").alias("genre"),
        "genre_label",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        "share",
        is_frequent_share("occurrences", "_total", GENRE_SHARE_TENTHS).alias("frequent"),
    )


def genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of all genre occurrences among rated, dated movies."""
    return genre_share_table(*population_and_genres(spark, data_dir))


def frequent_genre_labels(pop: DataFrame, genres: DataFrame) -> dict[str, str]:
    """Frequent genre id -> label (the id when unlabelled).

    A frequent genre holds at least 3.4% of all occurrences, so there are at
    most 29 of them: the map is provably small and is shipped as a literal.
    """
    table = genre_share_table(pop, genres).where("frequent")
    return {r["genre"]: (r["genre_label"] if r["genre_label"] is not None else r["genre"]) for r in table.collect()}


def clean_rows(pop: DataFrame, frequent: dict[str, str]) -> DataFrame:
    """Fill defaults, derive award and date columns, attach frequent genre labels."""
    if frequent:
        lookup = F.create_map(*[x for k, v in sorted(frequent.items()) for x in (F.lit(k), F.lit(v))])
        labels = F.array_distinct(
            F.filter(F.transform(F.col("genre"), lambda g: F.element_at(lookup, g)), lambda x: x.isNotNull())
        )
    else:
        labels = F.array().cast("array<string>")
    unknown = F.array(F.lit(UNKNOWN_PERSON))
    d = F.col("publication_date")
    filled = pop.select(
        "wikidata_id",
        "enwiki_title",
        "genre",
        F.coalesce(labels, F.array().cast("array<string>")).alias("genre_label"),
        F.coalesce(F.col("cast_member"), unknown).alias("cast_member"),
        F.coalesce(F.col("director"), unknown).alias("director"),
        F.coalesce(F.col("country_of_origin"), F.lit(DEFAULT_COUNTRY)).alias("country_of_origin"),
        F.coalesce(F.col("original_language"), F.lit(DEFAULT_LANGUAGE)).alias("original_language"),
        "publication_date",
        "audience_average",
        "audience_percent",
        "audience_ratings",
        "critic_average",
        "critic_percent",
        *award_columns(F.col("omdb_awards")),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("dayofweek"),
    )
    return filled.withColumn("num_actors", F.size("cast_member")).where(F.size("genre_label") > 0).select(*CLEAN_COLUMNS)


def clean_from(pop: DataFrame, genres: DataFrame) -> DataFrame:
    return clean_rows(pop, frequent_genre_labels(pop, genres))


def clean_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean movie rows, materialized once for the jobs that branch on them."""
    pop, genres = population_and_genres(spark, data_dir)
    return clean_from(pop, genres)


def clean_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean movie rows; writes the null profile (before filling) and the clean table as CSV."""
    out_dir = out_dir or run_dir(spark, "clean_movies")
    pop, genres = population_and_genres(spark, data_dir)
    write_ordered_csv(null_profile_of(pop), f"{out_dir}/null_profile", "_pos")
    clean = materialize(clean_from(pop, genres))
    write_csv(clean, f"{out_dir}/clean")
    return clean


# ---------------------------------------------------------------- people


def person_counts(clean: DataFrame, role: str) -> DataFrame:
    """Clean rows per person of ``role``, the unknown-person filler included."""
    return row_tag_counts(clean, role, role).withColumn(
        "frequent", F.col("movies") >= MIN_PERSON_MOVIES
    ).select(role, F.col("movies").cast("bigint").alias("movies"), "frequent")


def cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean movie rows per cast member, and whether the actor is frequent."""
    return person_counts(clean_from_tables(spark, data_dir), "cast_member")


def director_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean movie rows per director, and whether the director is frequent."""
    return person_counts(clean_from_tables(spark, data_dir), "director")


POPULATION_COLUMNS = ["wikidata_id", "enwiki_title", "genre_label", "cast_member", "director", "audience_average"]


def frequent_people_rows(clean: DataFrame, role: str) -> DataFrame:
    """Clean rows restricted to frequent people of ``role``; rows left with none dropped.

    ``clean`` must be materialized: rows get an id that both sides of the
    regrouping join must agree on.
    """
    rows = materialize(clean.select(*POPULATION_COLUMNS).withColumn("_row", F.monotonically_increasing_id()))
    frequent = person_counts(rows, role).where("frequent")
    return restrict_tags(rows, "_row", role, frequent, role).select(*POPULATION_COLUMNS)


def frequent_cast_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population for actor effects."""
    return frequent_people_rows(clean_from_tables(spark, data_dir), "cast_member")


def frequent_director_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population for director effects."""
    return frequent_people_rows(clean_from_tables(spark, data_dir), "director")


# ---------------------------------------------------------------- encoding


def coded_text(c: str) -> F.Column:
    """The text a column is coded on: lists are joined with ', ' in list order."""
    if c in ("cast_member", "director"):
        return F.array_join(F.col(c), ", ")
    return F.col(c)


def label_code_table(clean: DataFrame) -> DataFrame:
    """column, value, code: rank of each distinct value within its column."""
    parts = []
    for c in LABEL_CODED:
        values = clean.select(coded_text(c).alias("value"))
        parts.append(dense_codes(values, "value").select(F.lit(c).alias("column"), "value", "code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer code of each distinct value of the four label-encoded columns."""
    return label_code_table(clean_from_tables(spark, data_dir))


def genre_flag_labels(clean: DataFrame) -> list[str]:
    """Labels occurring in any row's genre_label (at most one per frequent genre)."""
    return sorted(r[0] for r in clean.select(F.explode("genre_label")).distinct().collect())


def feature_rows(clean: DataFrame) -> DataFrame:
    """All-numeric feature rows; codes are assigned before incomplete rows are dropped."""
    labels = genre_flag_labels(clean)
    flags = F.map_from_arrays(
        F.array(*[F.lit(x) for x in labels]).cast("array<string>"),
        F.array(*[F.array_contains("genre_label", x).cast("int") for x in labels]).cast("array<int>"),
    )
    coded = clean.select(
        "wikidata_id",
        *[coded_text(c).alias(f"_{c}") for c in LABEL_CODED],
        (F.unix_date("publication_date").cast("bigint") * 86400).alias("publication_date"),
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
        flags.alias("genre_flags"),
    )
    for c in LABEL_CODED:
        codes = dense_codes(clean.select(coded_text(c).alias("value")), "value").withColumnsRenamed(
            {"value": f"_{c}", "code": c}
        )
        if c in ("country_of_origin", "original_language"):
            codes = checked_broadcast(codes)
        coded = coded.join(codes, f"_{c}", "left")
    out = coded.select(
        "wikidata_id",
        *LABEL_CODED,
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
        "genre_flags",
    )
    return out.dropna("any")


#: The columns of the feature table as CSV, where the genre flags are JSON text.
FEATURE_CSV_SCHEMA = (
    "wikidata_id string, cast_member int, director int, country_of_origin int, original_language int, publication_date bigint, "
    "audience_average double, audience_percent double, audience_ratings double, critic_average double, critic_percent double, "
    "oscars bigint, awards bigint, nominations bigint, year int, month int, day int, dayofweek int, num_actors int, genre_flags string"
)


def features_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, materialized for the jobs that branch on it."""
    return materialize(feature_rows(clean_from_tables(spark, data_dir)))


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature table job: writes the null profile, the clean table and the features as CSV."""
    out_dir = out_dir or run_dir(spark, "feature_table")
    clean = clean_movies(spark, data_dir, out_dir)
    features = materialize(feature_rows(clean))
    write_csv(features, f"{out_dir}/features")
    return features
