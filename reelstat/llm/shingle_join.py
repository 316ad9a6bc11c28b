"""Documents joined by the Jaccard similarity of their word shingles, through a matrix of tokens and groups.

A document's set holds its distinct shingles of five words, A to Z in lower
case, or its whole word sequence if that is shorter. Two documents are linked if
their sets share at least 80 of 100 shingles of their union. Sets are compared
whole, and no link between different sets is lost:

1. Documents with equal sets become one node.
2. Shingles are put in one order for all documents, frequent ones last. Two
   linked sets then share one of the shingles that fill the first fifth of either
   one, and a few more if a little more than a fifth is taken. Only those are
   joined on, and sets that share too few of them with any other are done with.
3. Each set is compared with a few leaders of every such shingle, sets that have
   it too. Sets linked in this way form groups of similar documents.
4. A group's rows of the matrix are its leading shingles, and with them goes the
   union of its members' tokens, as a bit map. A set from another group that
   shares a leading shingle is held against the union: if over a fifth of its
   tokens are missing there, no member can be linked to it.
5. Only groups that pass are opened, and their members compared one by one.

Large groups keep one union for every few members. The most frequent shingles
are found by counting in every task; which ones they are affects the time that
the join takes, never its result.

A document without words, or without text, is linked with nothing. Rows that
share an id are told apart by their texts. A row without an id takes part and
reaches the smallest id of its links, if any. An empty table gives an
empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.components import connected_components
from reelstat.llm.tables import read_table, text_groups, text_of
from reelstat.session import run_dir

SHINGLE_WORDS = 5
#: Linked sets share so many of 100 shingles of their union.
LEAST_PERCENT = 80
#: Frequent shingles that are put last; their hashes go to every task.
FREQUENT = 1 << 17
#: Shingles that a task counts at a time, and how often one must occur among them to be handed on.
COUNTED = 1 << 21
REPEATED = 3
#: One in so many shingles of a set leads it beyond those needed, and linked sets share as many more.
MORE = 20
#: 64-bit words of a token bit map.
MAP_WORDS = 8
#: Members that share one token union.
ROOM = 32
#: Sets that are compared with one copy of a set.
COMPARED = 1000
#: Leaders of a shingle in each round of forming groups; the matrix finds what they leave.
LEADERS = (16,)

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = 0x9E3779B97F4A7C15


def shingle_set(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of a text's distinct shingles, in ascending order."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    width = min(width, len(words))
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : i + len(total)] * np.uint64(pow(_ODD, i + 1, 1 << 64))
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(total ^ (total >> np.uint64(32)))


def most_missing(n: int, least_percent: int) -> int:
    """How many of its n shingles a set may lack in another that it is linked to."""
    return n * (100 - least_percent) // 100


def leading(shingles: np.ndarray, frequent: np.ndarray, places: np.ndarray, least_percent: int) -> np.ndarray:
    """The first shingles in the common order: ``frequent`` ones (ascending) come last, by their ``places``."""
    at = np.searchsorted(frequent, shingles)
    at[at == len(frequent)] = 0
    known = frequent[at] == shingles if len(frequent) else np.zeros(len(shingles), dtype=bool)
    late = np.where(known, places[at] + 1 if len(frequent) else 0, 0)
    return shingles[np.argsort(late, kind="stable")][: most_missing(len(shingles), least_percent) + 1 + len(shingles) // MORE]


def bit_map(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * MAP_WORDS, dtype=np.uint8)
    bits[shingles % np.uint64(64 * MAP_WORDS)] = 1
    return np.packbits(bits).view(np.int64)


def frequent_shingles(texts: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of column ``text``, ascending, and their places by frequency."""

    def repeated(parts: list[np.ndarray]) -> pd.DataFrame:
        found, times = np.unique(np.concatenate(parts), return_counts=True)
        often = times >= REPEATED
        return pd.DataFrame({"shingle": found[often].view(np.int64), "times": times[often]})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for text in (t for group in text_groups(b["text"] for b in batches) for t in group):
            parts.append(shingle_set(text))
            size += len(parts[-1])
            if size >= COUNTED:
                yield repeated(parts)
                parts, size = [], 0
        if parts:
            yield repeated(parts)

    sums = texts.mapInPandas(counted, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    rows = sums.orderBy(F.desc("times"), "shingle").limit(most).select("shingle").toPandas()["shingle"].to_numpy(dtype=np.int64)
    order = np.argsort(rows.view(np.uint64))
    return rows.view(np.uint64)[order], len(rows) - order


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, f"shingles-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def described(texts: DataFrame, least_percent: int) -> DataFrame:
    """For every document its id, ``n`` shingles, ``digest`` of the set, token bit map and leading shingles."""
    frequent, places = frequent_shingles(texts.select("text"))

    @F.pandas_udf("n long, digest string, bits array<long>, first array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                s = shingle_set(text)
                first = leading(s, frequent, places, least_percent) if len(s) else s
                rows.append((len(s), xxhash.xxh3_128_hexdigest(s.tobytes()), bit_map(s), first.view(np.int64)))
            yield pd.DataFrame(rows, columns=["n", "digest", "bits", "first"])

    return texts.select("id", "text_key", describe("text").alias("s")).select("id", "text_key", "s.*")


def missing_bits(one: str, other: str) -> Column:
    """Bits of map ``one`` that ``other`` lacks: each stands for a token at least that is missing there."""
    return sum(
        (F.bit_count(F.col(one)[i].bitwiseAND(F.bitwise_not(F.col(other)[i]))) for i in range(1, MAP_WORDS)),
        F.bit_count(F.col(one)[0].bitwiseAND(F.bitwise_not(F.col(other)[0]))),
    )


def may_hold(n: str, bits: str, union: str, least_percent: int) -> Column:
    """Whether a set of ``n`` tokens could lie within ``union`` as far as a link asks for."""
    return missing_bits(bits, union) * 100 <= F.col(n) * (100 - least_percent)


def may_be_linked(least_percent: int) -> Column:
    """Whether sizes and bit maps allow a link between the sets of columns n, bits and b_n, b_bits."""
    alike = F.least("n", "b_n") * 100 >= F.greatest("n", "b_n") * least_percent
    return alike & may_hold("n", "bits", "b_bits", least_percent) & may_hold("b_n", "b_bits", "bits", least_percent)


def links(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Those pairs (a, b) of ``sets`` whose shingles are similar enough, compared whole.

    A set that meets very many others is copied, so that no task compares more
    than a few of them with it.
    """
    pairs = _saved(pairs, "candidates")
    one, other = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    crowds = pairs.groupBy("b").agg(F.ceil(F.count("*") / COMPARED).alias("copies"))
    dealt = pairs.join(crowds, "b").withColumn("copy", F.pmod(F.xxhash64("a"), F.col("copies"))).drop("copies")
    copied = other.join(crowds, "b").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    both = dealt.join(one, "a").join(copied.drop("copies"), ["b", "copy"])
    shared = F.size(F.array_intersect("a_set", "b_set"))
    alike = shared * 100 >= (F.size("a_set") + F.size("b_set") - shared) * least_percent
    return _saved(both.where(alike).select("a", "b"), "links")


def grouped(sets: DataFrame, found: DataFrame | None) -> DataFrame:
    """(node, n, bits, group, size) for every set: its group of linked sets, and the number of members."""
    if found is None:
        return sets.select("node", "n", "bits", F.col("node").alias("group"), F.lit(1).cast("long").alias("size"))
    roots = connected_components(found)
    joined = sets.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
    sizes = joined.groupBy("group").agg(F.count("*").alias("size"))
    return _saved(joined.join(sizes, "group").select("node", "n", "bits", "group", "size"), "groups")


def shared_by_groups(leads: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``leads`` whose shingle leads sets of several groups, with the columns of ``groups``."""
    rows = leads.join(groups.select("node", "group"), "node")
    mixed = rows.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    return _saved(leads.join(mixed.select("shingle"), "shingle", "left_semi").join(groups, "node"), "matrix-rows")


def pairs_with_leaders(rows: DataFrame, leaders: int, least_percent: int) -> DataFrame:
    """Pairs that may be linked: each set and up to ``leaders`` sets that share one of its leading shingles.

    A set only meets leaders of other groups, and none from a smaller group.
    """
    seat = F.pmod(F.xxhash64("node"), F.lit(leaders))
    chosen = rows.groupBy("shingle", seat.alias("seat")).agg(F.min(F.struct("node", "size", "group", "n", "bits")).alias("b"))
    chosen = chosen.select(
        F.col("shingle").alias("b_shingle"), F.struct("b.size", "b.group").alias("b_group"), F.col("b.node").alias("b"),
        F.col("b.n").alias("b_n"), F.col("b.bits").alias("b_bits"),
    )
    met = (rows["shingle"] == chosen["b_shingle"]) & (F.struct("size", "group") < F.col("b_group")) & may_be_linked(least_percent)
    return rows.join(chosen, met).select(F.col("node").alias("a"), "b").distinct()


def pairs_by_matrix(rows: DataFrame, groups: DataFrame, least_percent: int) -> DataFrame:
    """All pairs of sets from different groups that may be linked: members of groups whose token union allows it."""
    room = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / ROOM)).alias("b_room")
    members = groups.select(
        F.col("group").alias("b_group"), room, F.col("size").alias("b_size"), F.col("node").alias("b"), F.col("n").alias("b_n"),
        F.col("bits").alias("b_bits"),
    )
    union = F.array(*(F.bit_or(F.col("b_bits")[i]) for i in range(MAP_WORDS))).alias("union")
    unions = members.groupBy("b_group", "b_size", "b_room").agg(union)
    matrix = rows.select(F.col("shingle").alias("b_shingle"), F.col("group").alias("b_group"), room).distinct().join(unions, ["b_group", "b_room"])
    larger = F.struct("size", "group") < F.struct("b_size", "b_group")
    opens = (rows["shingle"] == matrix["b_shingle"]) & larger & may_hold("n", "bits", "union", least_percent)
    opened = rows.join(matrix, opens).select("node", "n", "bits", F.col("b_group").alias("other"), F.col("b_room").alias("room")).distinct()
    inside = (opened["other"] == members["b_group"]) & (opened["room"] == members["b_room"]) & may_be_linked(least_percent)
    return opened.join(members, inside).select(F.col("node").alias("a"), "b")


def leading_rows(sets: DataFrame, least_percent: int) -> DataFrame:
    """(shingle, node) for the leading shingles that several sets have, of sets that have enough of those to be linked."""
    rows = sets.select(F.explode("first").alias("shingle"), "node")
    several = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    rows = _saved(rows.join(several, "shingle", "left_semi"), "several")
    smallest = F.floor(F.col("n") * least_percent / 100)
    enough = rows.groupBy("node").agg(F.count("*").alias("shared")).join(sets.select("node", "n"), "node")
    enough = enough.where(F.col("shared") > F.floor(smallest / MORE)).select("node")
    return _saved(rows.join(enough, "node", "left_semi"), "leading")


def whole_sets(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, shingles) for ``sets``, for which one text of each is read again."""

    @F.pandas_udf("array<long>")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingle_set(t).view(np.int64) for t in batch], index=batch.index)

    wanted = _saved(sets.select("node", F.col("at.id").alias("at_id"), F.col("at.text_key").alias("at_key")), "wanted")
    at = texts["id"].eqNullSafe(wanted["at_id"]) & (texts["text_key"] == wanted["at_key"])
    found = texts.join(wanted, at).select("node", "text").dropDuplicates(["node"])
    return _saved(found.select("node", whole("text").alias("shingles")), "sets")


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """For every row its id, ``n_shingles`` and ``component_id``, the smallest id it is linked to, itself included."""
    text = text_of(docs, text_column)
    texts = docs.select(docs[id_column].alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    rows = _saved(described(texts, least_percent), "documents")
    sets = rows.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("first_id"),
        F.min(F.struct("id", "text_key")).alias("at"),
        *(F.first(c).alias(c) for c in ("n", "bits", "first")),
    )
    sets = _saved(sets.withColumn("node", F.monotonically_increasing_id()), "distinct")
    leads = leading_rows(sets, least_percent)
    active = _saved(sets.join(leads.select("node").distinct(), "node", "left_semi").select("node", "n", "bits", "at"), "active")
    whole = whole_sets(texts, active)

    groups, found = grouped(active, None), None
    for leaders in (*LEADERS, None):
        shared = shared_by_groups(leads, groups)
        pairs = pairs_with_leaders(shared, leaders, least_percent) if leaders else pairs_by_matrix(shared, groups, least_percent)
        more = links(pairs, whole, least_percent)
        found = found.unionByName(more) if found else more
        if leaders:
            groups = grouped(active, found)
    roots = connected_components(found)

    labelled = sets.join(roots, "node", "left").select("digest", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = _saved(labelled.join(smallest, "root").select("digest", "component_id"), "components")
    linked = rows.where("n > 0").join(labels, "digest").select("id", "n", "component_id")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.unionByName(alone).toDF(id_column, "n_shingles", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of similar documents."""
    return similar_documents(read_table(spark, data_dir, "documents"))
