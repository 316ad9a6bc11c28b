"""Operators on multi-valued attributes ("tags": genres, cast, directors)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.joins import checked_broadcast, one_row


def tag_occurrences(df: DataFrame, tag_col: str) -> DataFrame:
    """Occurrences per tag: every list element counts, repeats included."""
    return df.select(F.explode(tag_col).alias("tag")).groupBy("tag").agg(F.count("*").alias("occurrences"))


def tag_shares(df: DataFrame, tag_col: str) -> DataFrame:
    """Occurrences per tag with ``share`` = 100 x occurrences / all occurrences."""
    occ = tag_occurrences(df, tag_col)
    total = one_row(occ.agg(F.sum("occurrences").alias("_total")))
    return occ.crossJoin(total).withColumn(
        "share", F.col("occurrences").cast("double") * 100.0 / F.col("_total")
    )


def is_frequent_share(occurrences: str, total: str, percent_tenths: int) -> F.Column:
    """occurrences / total >= percent_tenths / 1000, compared exactly in integers."""
    return F.col(occurrences) * 1000 >= F.col(total) * percent_tenths


def row_tag_counts(df: DataFrame, tag_col: str, out_col: str = "tag") -> DataFrame:
    """Rows holding each tag; a tag listed twice in one row counts once.

    Map-side partial aggregation keeps a hot tag (one held by a third of the
    rows) from landing whole in one task.
    """
    return (
        df.select(F.explode(F.array_distinct(tag_col)).alias(out_col))
        .groupBy(out_col)
        .agg(F.count("*").alias("movies"))
    )


def restrict_tags(df: DataFrame, row_id: str, tag_col: str, keep: DataFrame, keep_col: str) -> DataFrame:
    """Keep only the tags listed in ``keep``, first-occurrence order, no repeats.

    Rows left with no tag are dropped. ``row_id`` must identify rows and be
    stable (the input should be materialized). The tags are exploded with
    their position, semi-joined with ``keep`` (broadcast when its size is
    under the checked bound) and regrouped per row in position order.
    """
    exploded = df.select(row_id, F.posexplode(F.array_distinct(tag_col)).alias("_pos", "_tag"))
    keys = keep.select(F.col(keep_col).alias("_tag"))
    kept = exploded.join(checked_broadcast(keys), "_tag", "left_semi")
    regrouped = kept.groupBy(row_id).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_tag"))), lambda s: s["_tag"]).alias("_kept")
    )
    return df.join(regrouped, row_id, "inner").withColumn(tag_col, F.col("_kept")).drop("_kept")
