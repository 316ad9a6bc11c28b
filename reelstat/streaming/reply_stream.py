"""Structured Streaming jobs over service replies arriving as Parquet files.

Replies may arrive late (earlier fetch time than rows already seen) and
twice. The cache keeps, per imdb_id, the latest cacheable reply by
(fetched_at, request_id): a ``max_by`` aggregation whose state Structured
Streaming keeps in its state store, so a late reply only wins if it is
really later, and a twice-logged reply changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstat.functions.replies import CACHEABLE, parse_body, reply_status
from reelstat.plans.details import CACHE_SCHEMA, DETAILS_SCHEMA, DETAIL_CACHE_MERGE_SQL, REPLY_STATUS_SQL, details_from
from reelstat.sources.tables import DETAIL_REPLIES_SCHEMA
from reelstat.streaming.tables import read_latest, upsert

WINDOW_SCHEMA = "window_start timestamp, status string, replies bigint"

# The final state of the streams as SQL (DuckDB), for the tests: the reply cache
# equals the batch merge over the whole log, and the window counts equal an
# hourly count of distinct requests per status.
REPLY_STREAM_CACHE_SQL = DETAIL_CACHE_MERGE_SQL

REPLY_STATUS_WINDOWS_SQL = (
    "SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS window_start, status, count(*)::BIGINT AS replies FROM ("
    + REPLY_STATUS_SQL
    + ") GROUP BY 1, 2"
)


def reply_rows(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The arriving replies with their status."""
    rows = spark.readStream.schema(DETAIL_REPLIES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    return rows.withColumn("status", reply_status(parse_body(F.col("body"))))


def latest_cacheable(replies: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("status", "fetched_at", "request_id", "body"), F.struct("fetched_at", "request_id"))
    return (
        replies.where(F.col("status").isin(CACHEABLE))
        .groupBy("imdb_id")
        .agg(best.alias("r"))
        .select("imdb_id", "r.status", "r.fetched_at", "r.request_id", "r.body")
    )


def start_cache_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Upsert the reply cache by imdb_id with each batch's changed entries."""
    cols = [c.split(" ")[0] for c in CACHE_SCHEMA.split(", ")]

    def write(changed: DataFrame, batch_id: int) -> None:
        upsert(spark, table_dir, CACHE_SCHEMA, ["imdb_id"], changed.select(*cols), batch_id)

    return (
        latest_cacheable(reply_rows(spark, source_dir, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def start_status_windows(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Replies per hour of fetch time and status, updated when late rows arrive.

    Twice-logged rows are dropped by request_id first. No watermark is set,
    since late rows of any age must still count; the state store keeps the
    seen request ids and the window counts.
    """
    once = reply_rows(spark, source_dir, files_per_batch).dropDuplicates(["request_id"])
    counts = once.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "status").agg(
        F.count("*").alias("replies")
    )

    def write(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select("window_start", "status", "replies")
        upsert(spark, table_dir, WINDOW_SCHEMA, ["window_start", "status"], rows, batch_id)

    return counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir).start()


def start_details_upsert(
    spark: SparkSession, source_dir: str, movies: DataFrame, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep the movie details table current from the arriving replies.

    The latest cacheable reply per imdb_id is kept in streaming state; each
    batch upserts the movies whose latest reply is found and deletes those
    whose latest reply became not found. ``movies`` is a static table.
    """
    movie_ids = movies.select("imdb_id").where(F.col("imdb_id").isNotNull()).distinct()

    def write(changed: DataFrame, batch_id: int) -> None:
        changed = changed.join(movie_ids, "imdb_id", "left_semi").persist()
        try:
            found = details_from(movie_ids, changed)
            gone = changed.where(F.col("status") != "found").select("imdb_id")
            upsert(spark, table_dir, DETAILS_SCHEMA, ["imdb_id"], found, batch_id, deletes=gone)
        finally:
            changed.unpersist()

    return (
        latest_cacheable(reply_rows(spark, source_dir, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def read_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    return read_latest(spark, table_dir, schema)
