"""Tables that are updated by key, a few buckets at a time.

Rows lie in hash buckets of their key. An update writes a new version of the
buckets that its keys fall into and a small manifest, which says for every
bucket which version holds its rows; files of all other buckets stay as they
are. Readers take the newest version whose manifest is complete, so a failed
update changes nothing. A streaming job numbers versions by its batches:
replaying a batch recomputes the same version from the one before it, so the
result is exactly-once. Old versions stay for readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest complete version (older than ``before`` if given)."""
    numbers = sorted((int(n[2:]) for n in _names(spark, root) if n.startswith("v=")), reverse=True)
    older = (n for n in numbers if before is None or n < before)
    return next((n for n in older if "_SUCCESS" in _names(spark, f"{root}/v={n}/manifest")), None)


def _manifest(spark: SparkSession, root: str, version: int | None) -> dict[int, int]:
    """For every bucket with rows the version that wrote it."""
    if version is None:
        return {}
    rows = spark.read.schema("bucket int, version long").parquet(f"{root}/v={version}/manifest").collect()
    return {r.bucket: r.version for r in rows}


def _rows(spark: SparkSession, root: str, schema: str, buckets: dict[int, int]) -> DataFrame:
    paths = [f"{root}/v={version}/data/bucket={bucket}" for bucket, version in sorted(buckets.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of the newest version, or an empty table."""
    return _rows(spark, root, schema, _manifest(spark, root, latest_version(spark, root)))


def upsert(
    spark: SparkSession, root: str, schema: str, keys: list[str], rows: DataFrame, version: int, deletes: DataFrame | None = None
) -> None:
    """Write ``version``: ``rows`` replace those with equal ``keys``, and the keys of ``deletes`` go.

    Keys are not null, and no two of ``rows`` share one.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int").alias("bucket")
    # Written once and read back: a stream's rows come out of its state a single time.
    rows.write.mode("overwrite").parquet(f"{root}/v={version}/changes")
    rows = spark.read.schema(schema).parquet(f"{root}/v={version}/changes")
    changed = rows.select(*keys)
    if deletes is not None:
        changed = changed.unionByName(deletes.select(*keys))
    touched = {r.bucket for r in changed.select(bucket).distinct().collect()}
    held = _manifest(spark, root, latest_version(spark, root, before=version))
    current = _rows(spark, root, schema, {b: v for b, v in held.items() if b in touched})
    new = current.join(changed, keys, "left_anti").unionByName(rows).select("*", bucket)
    # Balanced parts: few files for small buckets, several tasks for large ones.
    new.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/v={version}/data")
    written = {int(n.removeprefix("bucket=")) for n in _names(spark, f"{root}/v={version}/data") if n.startswith("bucket=")}
    manifest = {b: v for b, v in held.items() if b not in touched} | dict.fromkeys(written, version)
    listed = spark.createDataFrame(sorted(manifest.items()), "bucket int, version long")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{root}/v={version}/manifest")
