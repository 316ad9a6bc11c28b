"""Linked documents against a comparison of every pair."""

import random

import pytest

from reelstat.llm import shingle_join
from reelstat.llm.shingle_join import similar_documents


def shingles(text, width=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for k, (i, _) in enumerate(sets):
        if i is not None:
            least[find(k)] = min(i, least.get(find(k), i))
    return sorted(((i, len(s), least.get(find(k))) for k, (i, s) in enumerate(sets)), key=str)


def made_up_texts(seed):
    """Invented texts: families of copies with a few changed words, and a passage that many share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=30)
    texts = []
    for family in range(12):
        base = rng.choices(words, k=rng.choice([4, 8, 40, 90])) + passage * (family % 2)
        for _ in range(60 if family == 5 else 6):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(w.upper() if rng.random() < 0.1 else w for w in copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, leaders", [(1, (4,)), (3, ())])
def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch, seed, leaders):
    monkeypatch.setattr(shingle_join, "LEADERS", leaders)
    rows = list(enumerate(made_up_texts(seed)))
    docs = spark.createDataFrame([(i, t, 0, "own") for i, t in rows], "doc_id long, text string, n int, node string")
    found = sorted((tuple(r) for r in similar_documents(docs.repartition(5)).collect()), key=str)
    assert found == expected(rows)


def test_odd_documents(spark, odd_docs):
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in similar_documents(odd_docs).collect()), key=str) == expected(rows)
    assert similar_documents(odd_docs.limit(0)).count() == 0
