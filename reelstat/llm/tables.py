"""Readers and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of text that a Python worker handles at a time.
GROUP_CHARACTERS = 1 << 20

#: ASCII white space, as a regular expression class body.
SPACES = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_of(df: DataFrame, column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, so that helper columns never clash."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_groups(batches: Iterable[pd.Series]) -> Iterator[list[str]]:
    """The texts of all batches in order, in groups of bounded size (or of one long text), to bound memory."""
    for batch in batches:
        group, size = [], 0
        for text in batch:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARACTERS:
                yield group
                group, size = [], 0
        if group:
            yield group
