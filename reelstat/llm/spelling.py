"""Spelling variants: words that differ by one letter, each led to its most frequent neighbour.

**Words** are the maximal runs of Latin letters in all texts, with A to Z in
lower case, of a least length and number of occurrences.

**Candidates.** A word's letters, repeats counted, are a set with a place for
the first, second, third... occurrence of each letter. Replacing one letter
changes two places of that set, and inserting or deleting one changes a single
place. The places are dealt into parts, and a word gets a signature for every
way to leave out as many parts as an edit can change: for two words one edit
apart, some signature is equal. As letters alone leave anagrams together, a
signature also holds the first or the last half of the word, of which one edit
leaves at least one alone. Words meet in an equi-join on these signatures.

**Verification.** Every pair that meets is compared, so that exactly the words
at an edit distance of one are near.

Null and empty texts have no words, repeated rows count each time, and an empty
table gives an empty result. Other columns of the table are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.tables import text_of
from reelstat.session import run_dir

#: Latin letters without and with accents.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word's form is so many times as frequent, at least.
TIMES = 5
#: (letters that one word has more, parts to leave out, parts in all) for each kind of edit.
EDITS = ((0, 2, 4), (1, 1, 3))
#: Distinct words that a task counts before it hands them on.
COUNTED = 1 << 19

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Texts are read in blocks of a million characters that end where a word ends, which bounds the memory of a long text.
_BLOCKS = re.compile(f"(?s).{{1,1000000}}[{LETTERS}]*")


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case; all other characters stay."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")


def word_runs(text: str, least: int) -> Iterator[list[str]]:
    """The maximal runs of at least ``least`` letters, block by block."""
    runs = re.compile(f"[{LETTERS}]{{{least},}}")
    for block in _BLOCKS.finditer(text):
        yield runs.findall(block[0])


def word_counts(docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n) over all texts, counted in each task first, so that frequent words cost no more than others."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for runs in word_runs(lower_ascii(text), least_letters):
                    found.update(runs)
                if len(found) >= COUNTED:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    texts = docs.select(text_of(docs, text_column).alias("text"))
    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of whole numbers."""
    x = (values.astype(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def letter_places(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, place) for every letter, the k-th occurrence of a letter having a place of its own."""
    lengths = [len(w) for w in words]
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    order = np.lexsort((letters, owner))
    letters, at = letters[order], np.arange(len(letters))
    first = np.ones(len(letters), dtype=bool)
    first[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
    return owner, (letters << 32) + at - np.maximum.accumulate(np.where(first, at, 0))


def signatures(words: list[str]) -> np.ndarray:
    """One row of signatures for each word; two words one edit apart share at least one."""
    owner, places = letter_places(words)
    lengths = np.array([len(w) for w in words])
    columns = []
    for kind, (more, left_out, parts) in enumerate(EDITS):
        sums = np.zeros((len(words), parts), dtype=np.uint64)
        np.add.at(sums, (owner, (_mixed(places, kind) % np.uint64(parts)).astype(int)), _mixed(places, 11))
        # With an insertion in view, a word is read once as the shorter and once as the longer of the two.
        for shorter in {0: lengths, more: lengths - more}.values():
            heads = [w[: n // 2] for w, n in zip(words, shorter)]
            tails = [w[len(w) - (n - n // 2) :] for w, n in zip(words, shorter)]
            for side, halves in enumerate((heads, tails)):
                half = pd.util.hash_array(np.array(halves, dtype=object), categorize=False)
                for gone in combinations(range(parts), left_out):
                    kept = sums.sum(axis=1) - sums[:, gone].sum(axis=1)
                    tag = hash((kind, side, *gone)) & 0xFFFF
                    columns.append(_mixed(_mixed(kept, tag) ^ half, 0) + _mixed(shorter, tag))
    return np.stack(columns, axis=1).view(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _signature_lists(words: pd.Series) -> pd.Series:
    return pd.Series(list(signatures(words.tolist())), index=words.index)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b) for all pairs of ``words`` (column word, distinct) at an edit distance of one, with a < b."""
    spark = words.sparkSession
    path = run_dir(spark, "word-signatures")
    words.select("word", F.explode(_signature_lists("word")).alias("signature")).write.parquet(path)
    one = spark.read.parquet(path).select("signature", F.col("word").alias("a"))
    other = spark.read.parquet(path).select("signature", F.col("word").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    pair_path = run_dir(spark, "near-words")
    one.join(other, (one["signature"] == other["signature"]) & near).select("a", "b").distinct().write.parquet(pair_path)
    return spark.read.parquet(pair_path)


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for links (word, form): where following the forms ends. Each round doubles the steps taken."""
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        path = run_dir(spark, "word-roots")
        roots.write.parquet(path)
        roots = spark.read.parquet(path)
        next_roots = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        joined = roots.join(next_roots, roots["root"] == next_roots["via"], "left")
        if joined.where("further is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(
    docs: DataFrame,
    text_column: str = "text",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    times: int = TIMES,
) -> DataFrame:
    """Every word with its number of occurrences and near words, its ``form`` and its ``root``.

    The form is the near word with the most occurrences (of equally frequent
    ones the first in code-point order), if it occurs at least ``times`` as
    often as the word; else it is null. The root is where following the forms
    ends: the word itself if it has none.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "words")
    word_counts(docs, text_column, least_letters).where(F.col("n") >= least_count).write.parquet(path)
    words = spark.read.parquet(path)
    pairs = near_words(words.select("word"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("word", "near")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= times * F.col("n")
    known = words.join(best, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    known_path = run_dir(spark, "word-forms")
    known.write.parquet(known_path)
    known = spark.read.parquet(known_path)
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
