"""Readers for the three raw inputs, with declared schemas.

Missing numbers arrive both as NULL and as NaN. Spark keeps NaN apart from
NULL (and ``avg`` over a NaN is NaN), so every reader turns NaN into NULL
before any statistic sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENTITY_DUMP_SCHEMA = "line_id bigint, line string"

AUDIENCE_RATINGS_SCHEMA = (
    "rotten_tomatoes_id string, imdb_id string, audience_average double, "
    "audience_percent double, audience_ratings double, critic_average double, "
    "critic_percent double"
)
RATING_COLUMNS = [
    "audience_average",
    "audience_percent",
    "audience_ratings",
    "critic_average",
    "critic_percent",
]

DETAIL_REPLIES_SCHEMA = "request_id bigint, imdb_id string, fetched_at timestamp, body string"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has task slots.

    A large dump arrives in many files and row groups and is left as it is;
    a coarse input (one row group, or one unsplittable file) would otherwise
    run its whole parse in a single task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_entity_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump as one row per text line: ``line_id``, ``line``."""
    return spread(spark.read.schema(ENTITY_DUMP_SCHEMA).parquet(table_path(data_dir, "entity_dump")))


def read_audience_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped ratings file, NaN read as NULL."""
    df = spark.read.schema(AUDIENCE_RATINGS_SCHEMA).parquet(table_path(data_dir, "audience_ratings"))
    return df.withColumns({c: nan_to_null(c) for c in RATING_COLUMNS})


def read_detail_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of detail-service replies."""
    return spread(spark.read.schema(DETAIL_REPLIES_SCHEMA).parquet(table_path(data_dir, "detail_replies")))
