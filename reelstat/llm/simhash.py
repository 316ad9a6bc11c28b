"""Near-duplicates by SimHash: fingerprints that differ in few bits, found through a Golay code.

A document's fingerprint has a bit set when more than half of its word
shingles' hashes have it set, so texts that share most shingles differ in few
bits. Two documents are linked when their fingerprints differ in at most two.

**Candidates.** The 64 bits are cut into three segments. If two fingerprints
differ in two bits, one segment at least is equal, and the segment after it
differs in at most two bits, so its Golay keys (see ``golay``) meet. A
fingerprint therefore has up to 18 join keys: for each segment its exact bits
and one Golay key of the next segment. Each pair that meets is verified.

**Groups.** Documents with the same fingerprint are one node, so copies never
form pairs. Fingerprints in a key with many others are not paired either: each
is listed under itself and its 64 neighbours at one bit, and whoever shares
such a place is at most two bits apart and linked to the smallest one there.
That finds the same components in linear time.

Null text and text without words have the fingerprint zero and are linked like
any other; text with fewer words than a shingle is one shingle. Rows that
share an id share a component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.components import connected_components
from reelstat.llm.golay import NO_KEY, codeword_indices
from reelstat.llm.tables import read_table, text_of
from reelstat.session import run_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints under one key up to which they are compared in pairs.
PAIRED = 128
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles, repeats included."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, BLOCK):
        part = words[start : start + BLOCK + width - 1]
        hashes = [digest(join(s), SEED) for s in zip(*(part[i:] for i in range(width)))]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(prints.view(np.int64))

    return of_texts(text)


def join_keys(prints: np.ndarray) -> np.ndarray:
    """Up to 18 keys for each fingerprint; unused places hold -1."""
    bits = np.asarray(prints, dtype=np.int64).view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        near = codeword_indices(parts[(i + 1) % len(parts)])
        keys.append(np.where(near == NO_KEY, NO_KEY, (((i << 22) | exact)[:, None] << 12) | near))
    return np.concatenate(keys, axis=1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _key_lists(prints: pd.Series) -> pd.Series:
    return pd.Series([row[row != NO_KEY] for row in join_keys(prints.to_numpy())])


def _near_places(fp: Column) -> Column:
    """The fingerprint itself and its 64 neighbours at a distance of one bit."""
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: fp.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    return F.concat(F.array(fp), flips)


def fingerprint_links(prints: DataFrame, paired: int = PAIRED) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fp, distinct) at most two bits apart.

    Every linked pair is at most two bits apart, and any two fingerprints that
    close are connected, directly or through others that are as close.
    """
    spark = prints.sparkSession
    path = run_dir(spark, "simhash-keys")
    prints.select("fp", F.explode(_key_lists("fp")).alias("key")).write.parquet(path)
    keys = spark.read.parquet(path)
    crowds = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    crowd_path = run_dir(spark, "simhash-crowds")
    crowds.write.parquet(crowd_path)
    crowds = spark.read.parquet(crowd_path)
    few = keys.join(crowds.where(F.col("n") <= paired), "key", "left_semi")
    one, other = few.select("key", F.col("fp").alias("a")), few.select("key", F.col("fp").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    pairs = one.join(other, (one["key"] == other["key"]) & near).select("a", "b")
    many = keys.join(crowds.where(F.col("n") > paired), "key", "left_semi").select("fp").distinct()
    places = many.select("fp", F.explode(_near_places(F.col("fp"))).alias("place"))
    firsts = places.groupBy("place").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = places.join(firsts, "place").where("fp != a").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(stars)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """For every row its id, fingerprint (hexadecimal) and ``component_id``, the smallest id it is linked to."""
    spark = docs.sparkSession
    path = run_dir(spark, "simhash-prints")
    docs.select(
        docs[id_column].alias("id"), fingerprint_column(text_of(docs, text_column), shingle_words).alias("fp")
    ).write.parquet(path)
    slim = spark.read.parquet(path)
    prints = slim.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(prints.select("fp")))
    labelled = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    label_path = run_dir(spark, "simhash-components")
    labelled.join(smallest, "root").select("fp", "component_id").write.parquet(label_path)
    return slim.join(spark.read.parquet(label_path), "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates: that with the smallest id.

    Rows are told apart by their id: rows that share one stay or go together,
    and rows without an id stay.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "simhash-dropped")
    groups = near_duplicates(docs, id_column, text_column, shingle_words)
    groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("dropped_id")).write.parquet(path)
    dropped = spark.read.parquet(path)
    return docs.join(dropped, docs[id_column] == dropped["dropped_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
