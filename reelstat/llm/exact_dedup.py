"""Exact duplicates: equal texts are found by combining, first locally, then by salt, then globally.

Two texts are equal when they are identical after each run of ASCII white
space is replaced by one space. Rows are combined three times, and each time
the whole normalised text is part of the grouping key, so a digest collision
can never merge two different texts:

1. inside each task (partial aggregation), so that a text with millions of
   copies leaves a task as one row;
2. per (text, salt), so that no task receives all partial rows of a hot text;
3. per text, over one row for each salt.

Null text counts as empty. Rows that share an id and a text are copies of
each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import SPACES, free_name, read_table, text_of
from reelstat.session import run_dir

SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, f"[{SPACES}]+", " ")


def _combined(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct (digest, content): its smallest id and its number of rows."""
    salted = rows.groupBy("digest", "content", (F.spark_partition_id() % salts).alias("salt")).agg(
        F.min("id").alias("keep_id"), F.count("*").alias("n")
    )
    return salted.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))


def find_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
    salts: int = SALTS,
) -> DataFrame:
    """For every row: its id, ``keep_id`` (smallest id of its group), ``group_size``, ``kept``, ``digest``.

    Only groups of two rows or more are written and joined back, by digest; a
    row without a match stands alone. Should two different texts share a
    digest, the rows with that digest are matched by their whole text instead.
    """
    rows = docs.select(docs[id_column].alias("id"), normalised(text_of(docs, text_column)).alias("content"))
    rows = rows.select("id", digest(F.col("content")).alias("digest"), "content")
    path = run_dir(docs.sparkSession, "copies")
    (
        _combined(rows, salts)
        .groupBy("digest")
        .agg(F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
        .where("n > 1")
        .write.parquet(path)
    )
    groups = docs.sparkSession.read.parquet(path)
    clashing = groups.where("texts > 1").select("digest")
    if clashing.isEmpty():
        found = rows.drop("content").join(groups, "digest", "left")
    else:
        exact = _combined(rows.join(clashing, "digest", "left_semi"), salts)
        clear = rows.join(clashing, "digest", "left_anti").drop("content")
        found = clear.join(groups.drop("texts"), "digest", "left").unionByName(
            rows.join(exact, ["digest", "content"]).drop("content")
        )
    keep_id = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies: of equal texts the row with the smallest id stays.

    All columns are returned as they are. Of repeated rows (same id, same
    text) one stays.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "copy-groups")
    find_copies(docs, id_column, text_column).where("group_size > 1").write.parquet(path)
    copies = spark.read.parquet(path).select(F.col(id_column).alias("copy_id"), "digest", "kept")
    twice = copies.where("kept").groupBy("copy_id", "digest").count().where("count > 1")
    name = free_name(docs, "digest_of_text")
    keyed = docs.withColumn(name, sha256(normalised(text_of(docs, text_column))))

    def match(other: DataFrame) -> Column:
        return keyed[id_column].eqNullSafe(other["copy_id"]) & (keyed[name] == other["digest"])

    dropped = copies.where("not kept")
    left = keyed.join(dropped, match(dropped), "left_anti")
    if not twice.isEmpty():
        once = keyed.join(twice, match(twice), "left_semi").dropDuplicates([id_column, name])
        left = left.join(twice, match(twice), "left_anti").unionByName(once)
    return left.drop(name)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, the size of its group and its text digest."""
    return find_copies(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")
