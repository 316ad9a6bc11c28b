"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed hash, read as a number in [0, 1). A source that
should give a share f of its words gives the documents whose hash lies below
a threshold. The threshold comes from a histogram of words by source and hash
bucket: the budget ends in one bucket, only that bucket is divided again, and
after three divisions of 4,096 a bucket holds one document or a few. Nothing
is sorted, each pass is a sum over (source, bucket), and a larger budget keeps
all documents of a smaller one.

Targets: the sources in code-point order (null last) weigh 1, 2, 3, 1, 2, ...
and share all words; none may give more than three times its own words, and
what it cannot take goes to the others by weight. A target above a source's
size means that whole copies of it are taken, and a part by threshold.

Null text has no words; a null source is a source of its own; rows that share
an id share a hash and are taken together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.tables import SPACES, free_name, read_table, text_of
from reelstat.session import run_dir

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Hash bits by which each pass divides a bucket, and the number of passes.
BITS, PASSES = 12, 3


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{SPACES}]+")).cast("long")


def _bucket(hashed: Column, passes: int) -> Column:
    """The hash's first ``passes`` x 12 bits as a number."""
    return F.shiftrightunsigned(hashed, 64 - BITS * passes)


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row per source.

    With r = cap / weight, the sources with the smallest r are the ones that
    reach their cap. Walking up in that order, ``level`` is what a weight of 1
    receives if all before are capped; it rises until the first source that
    stays below its cap, so its maximum is the final level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = F.col("source_size") * float(max_repeats)
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def source_cuts(sized: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: size, target, ``copies`` taken of every document, and the ``cut`` below which one more is taken.

    ``sized`` has the columns source, size and hashed.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = (
        source_targets(sizes, weights, max_repeats)
        .withColumn("copies", copies)
        .withColumn("need", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("cut", F.lit(0).cast("long"))
    )
    state = ["source", "source_size", "target", "copies"]
    up_to = Window.partitionBy("source").orderBy("bucket")
    for done in range(PASSES):
        known = cuts.withColumnRenamed("source", "of")
        inside = F.col("source").eqNullSafe(F.col("of"))
        if done:
            inside &= _bucket(F.col("hashed"), done) == F.col("cut")
        sums = (
            sized.join(known, inside)
            .groupBy(*state, "need", _bucket(F.col("hashed"), done + 1).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("up_to", F.sum("words").over(up_to))
        )
        # A source without words has no bucket that exceeds its need; its last one serves.
        holds = F.when(F.col("up_to") > F.col("need"), F.col("bucket"))
        sums = sums.groupBy(*state, "need").agg(
            F.coalesce(F.min(holds), F.max("bucket")).alias("cut"),
            F.coalesce(F.min(F.when(F.col("up_to") > F.col("need"), F.struct("bucket", "up_to", "words"))), F.max(F.struct("bucket", "up_to", "words"))).alias("edge"),
        )
        cuts = sums.select(
            *state,
            (F.col("need") - F.col("edge.up_to") + F.col("edge.words")).alias("need"),
            "cut",
            F.col("edge.words").alias("words"),
        )
        if done < PASSES - 1:
            cuts = cuts.drop("words")
    # The last bucket is taken whole if that comes nearer to the target.
    return cuts.select(*state, (F.col("cut") + (F.col("need") * 2 > F.col("words")).cast("long")).alias("cut"))


def _taken_copies(hashed: Column) -> Column:
    return (F.col("copies") + (_bucket(hashed, PASSES) < F.col("cut")).cast("long")).cast("long")


def _plan(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> tuple[DataFrame, DataFrame]:
    """The slim table (id, source, size, hashed) and the cuts, both written to the shared folder."""
    spark = docs.sparkSession
    slim, small = run_dir(spark, "mix-sizes"), run_dir(spark, "mix-cuts")
    docs.select(
        docs[id_column].alias("id"),
        docs[source_column].alias("source"),
        word_count(text_of(docs, text_column)).alias("size"),
        F.xxhash64(docs[id_column]).alias("hashed"),
    ).write.parquet(slim)
    sized = spark.read.parquet(slim)
    source_cuts(sized).write.parquet(small)
    return sized, spark.read.parquet(small).withColumnRenamed("source", "of")


def mixed_sizes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """For every row: its id, size in words, its source's size and target, and the words the mix takes of it."""
    sized, cuts = _plan(docs, id_column, text_column, source_column)
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("size") * _taken_copies(F.col("hashed"))).alias("taken"),
    )


def mix(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its columns as they are."""
    _, cuts = _plan(docs, id_column, text_column, source_column)
    cuts = cuts.select("of", "copies", "cut")
    whole = free_name(docs, "row")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(whole))
    hashed = F.xxhash64(F.col(f"{whole}.{id_column}"))
    return (
        rows.join(cuts, F.col(f"{whole}.{source_column}").eqNullSafe(F.col("of")))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), _taken_copies(hashed).cast("int"))))
        .select(f"{whole}.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    return mixed_sizes(read_table(spark, data_dir, "documents"))
