"""Sharding by rendezvous hashing: each record goes to the shard that scores highest for its key.

The score of shard s with weight w for key k is ``-w / ln(u)``, where u in
(0, 1) comes from a hash of (k, s). Scores of different shards are
independent, so a new shard only takes records, and only into itself, and
each shard receives records in proportion to its weight. Nothing but the key
and the weights decides, so reruns and other machines agree.

A null key is hashed like any other value (all such rows share a shard);
repeated keys share a shard; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table

SHARDS = 40
#: Rows of a shard are numbered inside this many hash parts, each sorted alone: 40 shards
#: hold 100 billion rows at about 600,000 rows to a part.
PARTS = 4096
#: Bytes that a stored record needs besides its text.
RECORD_OVERHEAD = 16


def _score(key: Column, shard: Column, weight: Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    return -weight / F.log(uniform)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to. Weights must be positive."""
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")
    scored = F.transform(
        F.array(*[F.lit(float(w)) for w in weights]),
        lambda w, i: F.struct(_score(key, i, w).alias("score"), (-i).alias("order")),
    )
    return -F.array_max(scored)["order"]


def number_slots(rows: DataFrame, shard: str, key: str, parts: int = PARTS) -> DataFrame:
    """Adds ``slot``: the position of each row in its shard, from 0 without gaps.

    A shard may hold more rows than one task should sort, so rows are numbered
    inside hash parts of the shard and moved up by the rows of the parts
    before. The table of parts has at most shards x parts rows.
    """
    part = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(parts)).cast("int")
    rows = rows.withColumn("part", part)
    before = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(shard, "part")
        .count()
        .select(shard, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    inside = F.row_number().over(Window.partitionBy(shard, "part").orderBy(key)) - 1
    return (
        rows.withColumn("inside", inside)
        .join(F.broadcast(offsets), [shard, "part"])
        .withColumn("slot", F.col("offset") + F.col("inside"))
        .drop("part", "inside", "offset")
    )


def assign_shards(
    docs: DataFrame, weights: Sequence[float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per record: id, stored ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``grown_shard`` is the shard after one more shard, of the last weight, is
    added. A null text has no bytes.
    """
    key, text = docs[id_column], docs[text_column].cast("string")
    placed = docs.select(
        key.alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        shard_of(key, weights).alias("shard"),
        shard_of(key, [*weights, weights[-1]]).alias("grown_shard"),
    )
    slots = number_slots(placed, "shard", "key")
    return slots.select(F.col("key").alias(id_column), "size", "text_crc32", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents placed in 40 equal shards by their id."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), [1.0] * SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
