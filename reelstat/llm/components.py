"""Connected components of a large edge list, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The edges of one node are spread over so many join keys, since a component's root meets all its members.
SALTS = 16


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For edges (u, v): (v, m) and the sides, where m is the smallest of u and its neighbours."""
    smallest = (
        edges.groupBy("u")
        .agg(F.min("v").alias("m"))
        .select("u", F.least("u", "m").alias("m"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int"))
    return salted.join(smallest, ["u", "salt"]).select("u", "v", "m")


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b of type long), root being the smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours and itself to the smallest of them. Edges never
    grow in number, and a component of n nodes becomes a star after about
    log n rounds. Rounds are cut by ``checkpoint()`` in the shared folder.
    """
    now = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    seen = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        now = (
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        state = _state(now)
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
