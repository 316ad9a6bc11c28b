"""Re-cutting the raw dump into gzip text shards of bounded size, whole lines only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.session import run_dir
from reelstat.sources.tables import ENTITY_DUMP_SCHEMA, table_path

TARGET = 1 << 31


def reshard_lines(dump: DataFrame, path: str, target: int = TARGET) -> DataFrame:
    """Writes the column ``line`` as gzip text shards of at most ``target`` bytes and lists them.

    Lines are dealt by hash into parts of about half the target. In each part a
    running byte total, cut at the target less the longest line, gives the
    shard: a shard's first line starts below the cut and its last one ends at
    most one line above it. Returns ``shard`` (file name), ``n_lines``, ``n_bytes``.
    """
    sized = dump.select("line_id", "line", (F.octet_length("line") + 1).cast("long").alias("n"))
    total, longest = sized.agg(F.sum("n"), F.max("n")).first()
    if (longest or 0) > target:
        raise ValueError(f"a line of {longest} bytes does not fit into shards of {target} bytes")
    parts = max(1, -(-2 * (total or 0) // target))
    before = Window.partitionBy("part").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    room = target - (longest or 0) + 1
    (
        sized.withColumn("part", F.pmod(F.xxhash64("line_id"), F.lit(parts)))
        .withColumn("cut", F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / room))
        .select("line", "part", "cut")
        .write.partitionBy("part", "cut")
        .option("compression", "gzip")
        .text(path)
    )
    written = dump.sparkSession.read.schema("value string, part long, cut long").option("lineSep", "\n").text(path)
    return (
        written.groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"), "part", "cut")
        .agg(F.count("*").alias("n_lines"), F.sum(F.octet_length("value") + 1).alias("n_bytes"))
        .select(F.format_string("part=%d/cut=%d/%s", "part", "cut", "file").alias("shard"), "n_lines", "n_bytes")
    )


def reshard_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The entity dump as gzip text shards of at most 2 GiB of text each."""
    dump = spark.read.schema(ENTITY_DUMP_SCHEMA).parquet(table_path(data_dir, "entity_dump"))
    return reshard_lines(dump, out_dir or run_dir(spark, "reshard_dump"))
