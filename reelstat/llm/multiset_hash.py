"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph (line) is hashed into a wide vector, and a document's
fingerprint is the sum of its paragraphs' vectors, lane by lane, modulo a power
of two. So the order of paragraphs does not matter, and a paragraph can be
added or taken away by adding or subtracting its vector.

The vector has two parts, both of lanes modulo 2^32. 16 lanes are a
cryptographic hash of the whole paragraph; they differ as soon as any paragraph
does. 128 lanes are sums of +1 and -1 hashed from the paragraph's three-word
sequences; the squared distance of two such sums estimates how many sequences
differ, which gives a likeness between 0 and 1 (standard error about 0.09). No
text that fits in a row has enough sequences for a sum to overflow.

Null text counts as empty, which is one empty paragraph.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table, text_of

EXACT_LANES, LIKENESS_LANES = 16, 128
SEQUENCE_WORDS = 3
#: Sequences hashed at a time.
BLOCK = 1 << 15
#: Bytes of text that a task sorts and compares.
TASK_BYTES = 1 << 27
#: The place in the order of rows that have no id.
LAST = (1 << 63) - 1

Fingerprint = tuple[np.ndarray, np.ndarray]


def _signs(words: list[bytes]) -> np.ndarray:
    """The sum of the +1/-1 vectors of a paragraph's word sequences."""
    total = np.zeros(LIKENESS_LANES, dtype=np.int64)
    if not words:
        return total
    width = min(SEQUENCE_WORDS, len(words))
    count = len(words) - width + 1
    digest, join = xxhash.xxh3_128_digest, b" ".join
    for start in range(0, count, BLOCK):
        part = words[start : start + BLOCK + width - 1]
        hashes = b"".join([digest(join(s)) for s in zip(*(part[i:] for i in range(width)))])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, LIKENESS_LANES // 8), axis=1)
        total += 2 * bits.sum(axis=0, dtype=np.int64) - len(bits)
    return total


def fingerprint(text: str) -> Fingerprint:
    """The sum of the vectors of all paragraphs of ``text``."""
    paragraphs = text.encode("utf-8", "surrogatepass").split(b"\n")
    digests = b"".join([hashlib.blake2b(p).digest() for p in paragraphs])
    exact = np.frombuffer(digests, dtype="<u4").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint32)
    likeness = sum((_signs(p.split()) for p in paragraphs), np.zeros(LIKENESS_LANES, dtype=np.int64))
    return exact, likeness.astype(np.uint32)


def add(a: Fingerprint, b: Fingerprint) -> Fingerprint:
    """The fingerprint of the paragraphs of both."""
    return a[0] + b[0], a[1] + b[1]


def remove(a: Fingerprint, b: Fingerprint) -> Fingerprint:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return a[0] - b[0], a[1] - b[1]


def to_hex(f: Fingerprint) -> str:
    return (f[0].astype("<u4").tobytes() + f[1].astype("<u4").tobytes()).hex()


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """The estimated share of word sequences that both have: 1 for equal fingerprints, near 0 for unrelated ones."""
    if np.array_equal(a[0], b[0]):
        return 1.0
    x, y = (f[1].view(np.int32).astype(np.float64) for f in (a, b))
    size = x @ x + y @ y
    return float(np.clip(2 * (x @ y) / size, 0.0, 1.0)) if size else 0.0


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row its id and the fingerprint of its text in hexadecimal."""

    @F.pandas_udf("string")
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: to_hex(fingerprint(t)))

    return docs.select(docs[id_column].alias(id_column), of_texts(text_of(docs, text_column)).alias("fingerprint"))


def with_successor(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Sorts rows so that each one is directly followed by the row with the next id, after the last by the first.

    Rows without an id come last; rows that share an id are ordered by their
    texts. Ids are cut into ranges of about equal counts, so many that a task
    holds about ``TASK_BYTES`` of text however large the table is. Each range is
    sorted in one task, and its last row needs the first row of the next range,
    so that row is sent there as well, as a ``guest``. The table of first rows
    has one row per range. Adds the columns ``order``, ``span`` and ``guest``.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("order", F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    ranges = 4 * tasks
    cuts = docs.approxQuantile("order", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        docs = Bucketizer(splits=splits, inputCol="order", outputCol="span").transform(docs)
    else:
        docs = docs.withColumn("span", F.lit(0.0))
    firsts = sorted((r["span"], r["first"]) for r in docs.groupBy("span").agg(F.min("order").alias("first")).collect())
    before = [(first, earlier) for (earlier, _), (_, first) in pairwise(firsts)]
    if firsts:
        before.append((firsts[0][1], firsts[-1][0]))
    heads = spark.createDataFrame(before, "first long, earlier double")
    own = F.struct(F.col("span"), F.lit(False).alias("guest"))
    sent = F.struct(F.col("earlier").alias("span"), F.lit(True).alias("guest"))
    places = F.when(F.col("earlier").isNull(), F.array(own)).otherwise(F.array(own, sent))
    return (
        docs.join(F.broadcast(heads), F.col("order") == F.col("first"), "left")
        .withColumn("place", F.explode(places))
        .select(*[c for c in docs.columns if c != "span"], "place.*")
        .repartition(tasks, "span")
        .sortWithinPartitions("span", "guest", "order", text_column)
    )


def _edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of the next text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each row that is not a guest, made when the row after it arrives."""
    held = None
    for batch in batches:
        out = []
        for span, guest, doc_id, text in zip(batch["span"], batch["guest"], batch["doc_id"], batch["text"]):
            now = fingerprint(text)
            if held is not None and held[0] == span:
                _, before_id, before, own = held
                edited = _edited(before, text)
                changed = fingerprint(edited)
                digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
                row = (before_id, len(before), digest, to_hex(own), to_hex(changed))
                out.append((*row, likeness(own, changed), likeness(own, now)))
            held = None if guest else (span, doc_id, text, now)
        yield pd.DataFrame(out, columns=_COLUMNS)


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = (
    "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compared_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's fingerprint, that of an edited version, and its likeness to both the edit and the next row.

    The edit replaces the last half of the text by the beginning of the next
    row's. Null text counts as empty. Every row gives one row: rows without an
    id come last in the order of ids, rows that share one are ordered by their
    texts, and a single row is followed by itself. An empty table gives an empty
    result, and other columns are ignored.
    """
    # As text, ids survive the way through pandas whole, with nulls among them.
    rows = docs.select(docs[id_column].cast("string").alias("doc_id"), text_of(docs, text_column).alias("text"))
    found = with_successor(rows, "doc_id", "text").mapInPandas(_compare, _SCHEMA)
    return found.select(F.col("doc_id").cast("long").alias(id_column), *_COLUMNS[1:])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """``compared_fingerprints`` of all documents."""
    return compared_fingerprints(read_table(spark, data_dir, "documents"))
