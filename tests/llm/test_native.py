"""Exact duplicates, mixing and sharding against plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelstat.llm.exact_dedup import drop_copies, find_copies
from reelstat.llm.mixing import mix, mixed_sizes, source_targets
from reelstat.llm.sharding import assign_shards


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_match_grouping_by_whole_text(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r.text)].append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, find_copies(odd_docs).collect())) == want


def test_colliding_digests_do_not_merge_different_texts(odd_docs):
    exact = find_copies(odd_docs).drop("digest").collect()
    weak = find_copies(odd_docs, digest=lambda t: F.substring(F.sha2(t, 256), 1, 1)).drop("digest").collect()
    assert Counter(exact) == Counter(weak)


def test_drop_copies_keeps_one_row_per_text_and_all_columns(odd_docs):
    left = drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [plain(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({plain(r.text) for r in odd_docs.collect()})


def test_targets_share_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 50), (None, 0), ("d", 40)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes, (1, 2, 3), 3).collect()}
    # b stops at 30; a, c and d share the other 170 by 1 : 3 : 1.
    assert found == {"a": 34.0, "b": 30.0, "c": 102.0, "d": 34.0, None: 0.0}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('w ', int(1 + id % 40)) text", "if(id % 3 = 0, 'hot', concat('s', id % 5)) source")
    first = {r.doc_id: r for r in mixed_sizes(docs).collect()}
    assert first == {r.doc_id: r for r in mixed_sizes(docs.repartition(3)).collect()}
    taken, target = Counter(), {}
    for r in docs.select("doc_id", "source").collect():
        taken[r.source] += first[r.doc_id].taken
        target[r.source] = first[r.doc_id].target
        assert first[r.doc_id].taken <= 3 * first[r.doc_id]["size"]
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)


def test_mix_handles_odd_rows(spark, odd_docs):
    assert mixed_sizes(odd_docs).count() == odd_docs.count()
    mixed = mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert mix(odd_docs.limit(0)).count() == 0


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark, odd_docs):
    docs = spark.range(4000).selectExpr("id doc_id", "cast(id as string) text")
    rows = assign_shards(docs, [1.0] * 7).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    grown = {r.doc_id: r.shard for r in assign_shards(docs, [1.0] * 8).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in rows)
    assert max(map(len, by_shard.values())) < 1.25 * 4000 / 7
    heavy = Counter(r.shard for r in assign_shards(docs, [3.0, 1.0]).collect())
    assert 0.7 < heavy[0] / 4000 < 0.8
    assert assign_shards(odd_docs, [1.0] * 3).count() == odd_docs.count()
    assert assign_shards(odd_docs.limit(0), [1.0]).count() == 0
