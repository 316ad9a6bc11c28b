"""SimHash fingerprints, the Golay keys and the groups against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelstat.llm import simhash
from reelstat.llm.golay import NO_KEY, codeword_indices


def brute_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest id reachable over links of two bits or fewer."""
    group = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return {i: min(g) for i, g in group.items()}


def test_words_two_bits_apart_share_a_codeword():
    rng = random.Random(1)
    words = [rng.getrandbits(23) for _ in range(300)]
    near = [w ^ (1 << rng.randrange(23)) ^ (1 << rng.randrange(23)) for w in words]
    for a, b in zip(codeword_indices(np.array(words)), codeword_indices(np.array(near))):
        assert set(a) & set(b) - {NO_KEY}


def test_fingerprints_of_odd_texts(odd_docs):
    rows = odd_docs.where("length(text) < 1000 or text is null").select("doc_id", "text").collect()
    for r in rows:
        assert simhash.fingerprint(r.text or "") == brute_print(r.text)


@pytest.mark.parametrize("paired", [1000, 3])
def test_links_connect_what_brute_force_connects(spark, paired):
    rng = random.Random(2)
    prints = set()
    for _ in range(12):
        now = rng.getrandbits(64)
        for _ in range(25):
            prints.add(now)
            now ^= sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 3))))
    numbered = dict(enumerate(sorted(prints)))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in numbered.values()]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), paired)
    group = {s: s for (s,) in signed}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links.collect():
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
        group[root(a)] = root(b)
    want = Counter(brute_groups(numbered).values())
    assert sorted(want.values()) == sorted(Counter(map(root, group)).values())


def test_near_duplicates_keep_one_of_each_group(spark, odd_docs):
    base = " ".join(f"w{i}" for i in range(3000))
    docs = spark.createDataFrame([(3, base), (1, base + " end"), (2, "other text here"), (7, base)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {3: 1, 1: 1, 7: 1, 2: 2}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2]
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
