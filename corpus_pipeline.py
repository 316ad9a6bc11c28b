"""From raw documents to training pieces: five stages, each over all rows that the one before kept.

1. ``languages``: documents without a recognised language go.
2. ``exact_copies``: of equal texts one stays.
3. ``near_copies``: of texts with nearly equal fingerprints one stays.
4. ``source_mix``: every source is thinned out or repeated to reach its share.
5. ``pieces``: texts are encoded into subword pieces, in the added column ``piece_ids``.

All stages but the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.llm.exact_dedup import drop_copies
from reelstat.llm.language_id import keep_known_languages
from reelstat.llm.mixing import mix
from reelstat.llm.pieces import add_pieces, vocabulary_path
from reelstat.llm.simhash import drop_near_duplicates
from reelstat.llm.tables import read_table
from reelstat.session import run_dir

#: Mean probability below which no language can be told; texts in two languages stay above it.
LEAST_SCORE = 0.35


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_known_languages(docs, LEAST_SCORE)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return add_pieces(docs, vocabulary_path())


STAGES = [
    ("languages", languages),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_mix", source_mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents; each result is written to the shared folder and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{run_dir(spark, 'pipeline')}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
