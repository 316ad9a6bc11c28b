"""Detail-service jobs: reply status, the reply cache, movie details and fetch planning.

The cache holds, per requested IMDb id, the latest cacheable reply (found or
not found) by fetch time, ties broken by the larger request id. Merging is a
``max_by`` per id, which Spark aggregates partially on the map side, so ids
requested many times never pile up in one task, and merging the log in any
pieces and order gives the same table.
"""

from __future__ import annotations

import uuid
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.awards import award_columns
from reelstat.functions.replies import CACHEABLE, field, parse_body, reply_status, split_genres
from reelstat.plans.extraction import movies_from_dump
from reelstat.session import run_dir
from reelstat.sources.files import write_jsonl, write_parquet
from reelstat.sources.tables import read_detail_replies
from reelstat.streaming.tables import latest_version, read_latest, upsert

# The same results as SQL (DuckDB, over the raw tables as views), for the tests: the reply status and
# the merged cache; the tests compare the Spark jobs with it.
REPLY_STATUS_SQL = """
WITH once AS (
    SELECT request_id, any_value(imdb_id) AS imdb_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
    FROM detail_replies GROUP BY request_id
)
SELECT request_id, imdb_id, fetched_at,
    CASE
        WHEN NOT coalesce(json_valid(body), false) OR json_type(body::JSON) <> 'OBJECT' THEN 'bad_json'
        WHEN json_extract_string(body, '$.Response') = 'True' THEN 'found'
        WHEN json_extract_string(body, '$.Response') = 'False'
             AND json_extract_string(body, '$.Error') = 'Error getting data.' THEN 'not_found'
        WHEN json_extract_string(body, '$.Error') = 'Request limit reached!' THEN 'quota'
        ELSE 'error'
    END AS status
FROM once
"""

DETAIL_CACHE_MERGE_SQL = (
    "WITH s AS ("
    + REPLY_STATUS_SQL
    + """), b AS (
    SELECT s.request_id, s.imdb_id, s.fetched_at, s.status, d.body
    FROM s JOIN (SELECT DISTINCT request_id, body FROM detail_replies) d USING (request_id)
    WHERE s.status IN ('found', 'not_found')
)
SELECT imdb_id, status, fetched_at, request_id, body FROM b
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY fetched_at DESC, request_id DESC) = 1
"""
)

CACHE_SCHEMA = "imdb_id string, status string, fetched_at timestamp, request_id bigint, body string"
DETAILS_SCHEMA = "imdb_id string, omdb_genres array<string>, omdb_plot string, omdb_awards string"


def with_status(replies: DataFrame) -> DataFrame:
    """Every logged row with the status of its reply, copies included."""
    return replies.withColumn("status", reply_status(parse_body(F.col("body"))))


def classify_replies(replies: DataFrame) -> DataFrame:
    """One row per request id with its status; twice-logged rows count once."""
    return with_status(replies).dropDuplicates(["request_id"])


def reply_status_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every logged reply; unreadable replies are set aside in their own table."""
    out_dir = out_dir or run_dir(spark, "reply_status")
    status = with_status(read_detail_replies(spark, data_dir))
    write_parquet(status.where(F.col("status") == "bad_json").dropDuplicates(["request_id"]), f"{out_dir}/unreadable")
    # Without the bodies, few bytes are shuffled to drop copies.
    return status.select("request_id", "imdb_id", "fetched_at", "status").dropDuplicates(["request_id"])


def cacheable(classified: DataFrame) -> DataFrame:
    """Found and not-found replies in cache layout; quota and errors never enter."""
    return classified.where(F.col("status").isin(CACHEABLE)).select(
        "imdb_id", "status", "fetched_at", "request_id", "body"
    )


def latest_per_id(rows: DataFrame) -> DataFrame:
    """The latest row per imdb_id by (fetched_at, request_id)."""
    best = F.max_by(
        F.struct("status", "fetched_at", "request_id", "body"), F.struct("fetched_at", "request_id")
    )
    return rows.groupBy("imdb_id").agg(best.alias("r")).select(
        "imdb_id", "r.status", "r.fetched_at", "r.request_id", "r.body"
    )


def merge_cache(cache: DataFrame | None, replies: DataFrame) -> DataFrame:
    """Upsert newly logged replies into a cache table by imdb_id; a reply logged twice changes nothing."""
    new = cacheable(with_status(replies))
    rows = new if cache is None else cache.select(*new.columns).unionByName(new)
    return latest_per_id(rows)


def read_cache(spark: SparkSession, cache_root: str) -> DataFrame:
    """The reply cache kept in ``cache_root``, empty if there is none yet."""
    return read_latest(spark, cache_root, CACHE_SCHEMA)


def update_cache(spark: SparkSession, cache_root: str, replies: DataFrame) -> DataFrame:
    """Merge newly logged replies into the cache in ``cache_root``; only the buckets of their ids are rewritten."""
    cache = read_cache(spark, cache_root)
    known = cache.join(replies.select("imdb_id").distinct(), "imdb_id", "left_semi")
    last = latest_version(spark, cache_root)
    upsert(spark, cache_root, CACHE_SCHEMA, ["imdb_id"], merge_cache(known, replies), 0 if last is None else last + 1)
    return read_cache(spark, cache_root)


def detail_cache_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reply cache in ``out_dir`` (a fresh one if not given) after merging the whole log into it."""
    return update_cache(spark, out_dir or run_dir(spark, "detail_cache"), read_detail_replies(spark, data_dir))


def cache_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply cache computed from the log without writing."""
    return merge_cache(None, read_detail_replies(spark, data_dir))


def details_from(movies: DataFrame, cache: DataFrame) -> DataFrame:
    """Details of movies whose cache entry is found: service genres, plot, awards."""
    ids = movies.select("imdb_id").where(F.col("imdb_id").isNotNull()).distinct()
    found = cache.where(F.col("status") == "found").select("imdb_id", parse_body(F.col("body")).alias("doc"))
    return found.join(ids, "imdb_id", "left_semi").select(
        "imdb_id",
        split_genres(field(F.col("doc"), "Genre")).alias("omdb_genres"),
        field(F.col("doc"), "Plot").alias("omdb_plot"),
        field(F.col("doc"), "Awards").alias("omdb_awards"),
    )


def details_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie details table computed from the dump and the reply log without writing."""
    return details_from(movies_from_dump(spark, data_dir), cache_from_log(spark, data_dir))


def movie_details(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The movie details table, written as gzip JSON lines."""
    out_dir = out_dir or run_dir(spark, "movie_details")
    write_jsonl(details_from_tables(spark, data_dir), f"{out_dir}/details")
    return spark.read.schema(DETAILS_SCHEMA).json(f"{out_dir}/details")


def award_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oscar, win and nomination counts of each movie's awards text, by number position."""
    details = details_from_tables(spark, data_dir)
    return details.select("imdb_id", *award_columns(F.col("omdb_awards")))


def cache_coverage(movies: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct movie imdb_ids answered as found, as not found, or still missing."""
    ids = movies.select("imdb_id").where(F.col("imdb_id").isNotNull()).distinct()
    joined = ids.join(cache.select("imdb_id", "status"), "imdb_id", "left")
    outcome = F.coalesce(F.col("status"), F.lit("missing"))
    counts = joined.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("n"))
    spark = movies.sparkSession
    outcomes = spark.createDataFrame([("found",), ("not_found",), ("missing",)], "outcome string")
    return outcomes.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("count")
    )


def detail_cache_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many movies the reply cache answers, and how many still need a fetch."""
    return cache_coverage(movies_from_dump(spark, data_dir), cache_from_log(spark, data_dir))


# ---------------------------------------------------------------- fetching

DEFAULT_BUDGET = 1000


def missing_films(movies: DataFrame, cache: DataFrame) -> DataFrame:
    """Every film id that the cache doesn't answer, with the length of its JSON record.

    The record length is a heuristic for how much is known about a movie.
    """
    size = F.length(F.to_json(F.struct(*[F.col(c) for c in movies.columns])))
    missing = (
        movies.where(F.col("imdb_id").startswith("tt"))
        .join(cache.select("imdb_id"), "imdb_id", "left_anti")
        .select("imdb_id", "wikidata_id", size.alias("record_length"))
    )
    return missing.groupBy("imdb_id").agg(
        F.max("record_length").alias("record_length"), F.min("wikidata_id").alias("wikidata_id")
    )


def fetch_order(movies: DataFrame, cache: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Movies missing from the cache, longest JSON record first, within the budget.

    So the most interesting ones are fetched before the quota runs out. Ties
    break on imdb_id for a stable order. ``orderBy().limit()`` runs as a
    per-partition top-k plus one small merge, never a full sort.
    """
    top = missing_films(movies, cache).orderBy(F.desc("record_length"), "imdb_id").limit(budget)
    return top.select(
        F.row_number().over(_rank_window()).alias("priority"), "imdb_id", "wikidata_id", "record_length"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("record_length"), "imdb_id")


def fetch_priority(spark: SparkSession, data_dir: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """The day's fetch list: uncached movies, longest record first, at most ``budget``."""
    return fetch_order(movies_from_dump(spark, data_dir), cache_from_log(spark, data_dir), budget)


Fetcher = Callable[[str], str]


def fetch_replies(todo: DataFrame, fetch: Callable[[], Fetcher]) -> DataFrame:
    """Call the remote service for each id of ``todo``, longest record first, and return the replies.

    ``fetch`` builds a client: a function from imdb_id to the reply text. One
    task makes all calls of a run (a day's budget), so they keep their order
    and the first quota reply ends the run. Ids that do not start with 'tt'
    are refused before any call. Request ids hold a number drawn for the run,
    so they stay unique in the log. The result should be written once and
    read back, since Spark may rerun a task and calls have side effects.
    """
    run_number = uuid.uuid4().int >> 97

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = fetch()
        stopped = False
        base = run_number << 32
        k = 0
        for batch in batches:
            out = []
            for imdb_id in batch["imdb_id"]:
                if stopped:
                    break
                if not str(imdb_id).startswith("tt"):
                    raise ValueError(f"not a film id: {imdb_id!r}")
                body = client(imdb_id)
                out.append((base + k, imdb_id, pd.Timestamp.now(tz="UTC"), body))
                k += 1
                if '"Request limit reached!"' in body:
                    stopped = True
            yield pd.DataFrame(out, columns=["request_id", "imdb_id", "fetched_at", "body"])

    return todo.repartition(1).sortWithinPartitions(F.desc("record_length"), "imdb_id").mapInPandas(
        run, "request_id bigint, imdb_id string, fetched_at timestamp, body string"
    )


def enrich_incremental(
    spark: SparkSession,
    movies: DataFrame,
    cache_root: str,
    fetch: Callable[[DataFrame], DataFrame],
    budget: int | None = DEFAULT_BUDGET,
) -> DataFrame:
    """One enrichment run: look up, fetch misses within budget, append, merge.

    ``fetch`` takes the films to ask for (``imdb_id``, ``wikidata_id``,
    ``record_length``) and returns their replies (``request_id``, ``imdb_id``,
    ``fetched_at``, ``body``): ``fetch_replies`` with a client, or any other
    step, such as a join to replies at hand. Without a budget it gets all
    missing films.

    Returns the details table of the movies found so far. A later run over the
    same ``cache_root`` only fetches the movies still missing, so runs resume
    where the quota stopped.
    """
    known = read_cache(spark, cache_root)
    todo = missing_films(movies, known) if budget is None else fetch_order(movies, known, budget)
    log_path = f"{cache_root}/fetched-{uuid.uuid4().hex[:12]}"
    write_parquet(fetch(todo), log_path)
    return details_from(movies, update_cache(spark, cache_root, spark.read.parquet(log_path)))


def detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's successive answers of the detail service, with the period that each one held."""
    return answer_versions(read_detail_replies(spark, data_dir))


def answer_versions(replies: DataFrame) -> DataFrame:
    """One row per film and run of equal answers, in order of fetch time.

    Bodies are reduced to the answer before anything is shuffled, and one
    shuffle by film serves every step after the copies are dropped.
    """
    doc = F.when(F.col("status") == "found", parse_body(F.col("body")))
    answer = F.struct(
        "status", split_genres(field(doc, "Genre")).alias("genres"), field(doc, "Plot").alias("plot"), field(doc, "Awards").alias("awards")
    )
    rows = with_status(replies).where(F.col("status").isin(CACHEABLE)).select("request_id", "imdb_id", "fetched_at", answer.alias("answer"))
    in_turn = Window.partitionBy("imdb_id").orderBy("fetched_at", "request_id")
    begins = ~F.col("answer").eqNullSafe(F.lag("answer").over(in_turn))
    numbered = rows.dropDuplicates(["request_id"]).withColumn("begins", begins.cast("long")).withColumn("version", F.sum("begins").over(in_turn))
    versions = numbered.groupBy("imdb_id", "version").agg(
        F.first("answer").alias("answer"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("replies")
    )
    following = F.lead("valid_from").over(Window.partitionBy("imdb_id").orderBy("version"))
    return versions.select("imdb_id", "version", "answer.*", "valid_from", following.alias("valid_to"), "replies")
