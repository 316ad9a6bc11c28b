"""Structured Streaming jobs over dump lines arriving as Parquet files.

The source is a folder that receives files of ``line_id``, ``line`` rows.
Progress lives in the checkpoint folder, so a stopped job resumes at the
first unprocessed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstat.plans.extraction import MOVIE_COLUMNS, MOVIE_SCHEMA, SLIM_COLUMNS, movie_table, parse_entities, quarantine_lines
from reelstat.sources.tables import ENTITY_DUMP_SCHEMA
from reelstat.streaming.tables import read_latest, upsert


def dump_lines(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The arriving dump lines as a stream."""
    return spark.readStream.schema(ENTITY_DUMP_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start_entity_extract(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Append each batch's entities (with line_id) and quarantined lines.

    Each batch writes into folders named by its batch id, replacing them on
    a replay, so every line's output is written exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # The lines are read from their files for either table: kept in memory, they are many times as large.
        parse_entities(batch).write.mode("overwrite").parquet(f"{table_dir}/entities/batch={batch_id}")
        quarantine_lines(batch).write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={batch_id}")

    return (
        dump_lines(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def read_entity_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended entity table (line_id and the 31 entity columns)."""
    return spark.read.parquet(f"{table_dir}/entities").drop("batch")


def start_movie_upsert(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep the movie table current: each batch's films are upserted by wikidata_id.

    A line that arrives later replaces the film's row, so a repeated one changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        films = movie_table(parse_entities(batch, SLIM_COLUMNS)).select(*MOVIE_COLUMNS)
        upsert(spark, table_dir, MOVIE_SCHEMA, ["wikidata_id"], films, batch_id)

    return (
        dump_lines(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def read_movie_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest(spark, table_dir, MOVIE_SCHEMA)

