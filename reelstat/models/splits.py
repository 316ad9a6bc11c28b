"""Reproducible train/validation splits and cross-validation folds.

Sides and folds are functions of a seed and the movie id only (a 64-bit
xxHash), so they do not depend on partitioning, row order or reruns, and
repeated rows of one movie always land together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 1_000_000
VALID_SHARE = 0.25
FOLDS = 5


def _unit(seed: int, salt: str, key: Column) -> Column:
    """A uniform number in [0, 1) from (seed, salt, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(HASH_BUCKETS)) / HASH_BUCKETS


def side(key: Column, seed: int = 0, valid_share: float = VALID_SHARE) -> Column:
    return F.when(_unit(seed, "holdout", key) < valid_share, F.lit("valid")).otherwise(F.lit("train"))


def fold(key: Column, seed: int = 0, folds: int = FOLDS) -> Column:
    return F.floor(_unit(seed, "fold", key) * folds).cast("int")


def holdout(features: DataFrame, key: str = "wikidata_id", seed: int = 0) -> DataFrame:
    """One row per distinct id with its side, 'train' or 'valid' (about 75/25)."""
    return features.select(key).distinct().select(key, side(F.col(key), seed).alias("side"))


def folds_of(split: DataFrame, key: str = "wikidata_id", seed: int = 0, folds: int = FOLDS) -> DataFrame:
    """The training ids of ``split`` with a fold in 0..folds-1."""
    return split.where(F.col("side") == "train").select(key, fold(F.col(key), seed, folds).alias("fold"))


def with_side(features: DataFrame, key: str = "wikidata_id", seed: int = 0) -> DataFrame:
    """Feature rows with their side attached (computed per row; no join needed)."""
    return features.withColumn("side", side(F.col(key), seed))
