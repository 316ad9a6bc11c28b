"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of a text; a document's probabilities are the
means over all its bytes. It is trained on the driver with a bounded sample:
for each language the ``SAMPLE`` labelled documents with the smallest hash, and
of each a piece of at most ``PIECE`` characters. Documents whose hash remainder
is 0 are held out. The languages are the distinct labels, a short closed list.

Null text, and text without any letter, is ``und`` with score 0; so is
everything if no document has a label. Repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.bigru import WINDOW, Network, train
from reelstat.llm.tables import free_name, read_table, text_groups, text_of

UNKNOWN = "und"
SAMPLE, PIECE = 600, 512
PARTS = 64
FOLDS = 5


def held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % FOLDS == 0


def learn(labelled: DataFrame) -> tuple[list[str], Network | None]:
    """The languages and a network for them, from a table (key, text, lang)."""
    order = F.xxhash64("key")
    start = F.pmod(order, F.greatest(F.length("text") - PIECE, F.lit(0)) + 1).cast("int") + 1
    # A language may hold most rows, so the smallest hashes are found in parts first.
    part = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(PARTS))
    in_part = Window.partitionBy("lang", part).orderBy(order, "key")
    by_hash = Window.partitionBy("lang").orderBy(order, "key")
    rows = (
        labelled.where("lang is not null and length(text) > 0")
        .select("key", "lang", F.substring("text", start, F.lit(PIECE)).alias("piece"))
        .withColumn("n", F.row_number().over(in_part))
        .where(F.col("n") <= SAMPLE)
        .withColumn("n", F.row_number().over(by_hash))
        .where(F.col("n") <= SAMPLE)
        .orderBy("lang", "n")
        .collect()
    )
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return [], None
    windows, labels = [], []
    for r in rows:
        piece = r["piece"].encode("utf-8")
        piece = piece.ljust(WINDOW, b" ")
        for at in range(0, len(piece) - WINDOW + 1, WINDOW):
            windows.append(np.frombuffer(piece, dtype=np.uint8, count=WINDOW, offset=at))
            labels.append(languages.index(r["lang"]))
    # Languages with fewer examples are repeated, so that all weigh the same.
    labels = np.array(labels)
    most = np.bincount(labels).max()
    picked = np.concatenate([np.resize(np.flatnonzero(labels == k), most) for k in range(len(languages))])
    return languages, train(np.array(windows)[picked], labels[picked], len(languages))


def language_of(text: Column, languages: list[str], network: Network | None) -> Column:
    """A struct (lang, score) for a text column that is never null."""

    @F.pandas_udf("lang string, score double")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(languages, dtype=object)
        for texts in text_groups(batches):
            found = network.pooled([t.encode("utf-8") for t in texts])
            yield pd.DataFrame({"lang": names[found.argmax(axis=1)], "score": found.max(axis=1).clip(0, 1)})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    return F.when(text.rlike(r"\p{L}"), labelled(text)).otherwise(unknown)


def _learned(docs: DataFrame, id_column: str, text_column: str, lang_column: str) -> tuple[list[str], Network | None]:
    training = docs.where(F.coalesce(~held_out(docs[id_column]), F.lit(True)))
    return learn(training.select(training[id_column].alias("key"), text_of(training, text_column).alias("text"), training[lang_column].alias("lang")))


def predict_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """For every row its id, ``held_out``, ``lang_pred`` and ``score``, learned from the labelled rows of ``docs``."""
    languages, network = _learned(docs, id_column, text_column, lang_column)
    found = docs.select(
        docs[id_column].alias(id_column),
        F.coalesce(held_out(docs[id_column]), F.lit(False)).alias("held_out"),
        language_of(text_of(docs, text_column), languages, network).alias("found"),
    )
    return found.select(id_column, "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_known_languages(
    docs: DataFrame,
    least_score: float,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages with at least ``least_score``.

    If no document has a label, there is nothing to learn languages from, and
    every row whose text has a letter is kept.
    """
    languages, network = _learned(docs, id_column, text_column, lang_column)
    if network is None:
        return docs.where(text_of(docs, text_column).rlike(r"\p{L}"))
    name = free_name(docs, "found_language")
    rows = docs.withColumn(name, language_of(text_of(docs, text_column), languages, network))
    return rows.where((F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.score") >= least_score)).drop(name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return predict_languages(read_table(spark, data_dir, "documents"))
