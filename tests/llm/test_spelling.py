"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

from reelstat.llm.spelling import group_spellings, signatures


def one_edit(a, b):
    """Whether a and b differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, least=6, count=5, times=5):
    found = Counter()
    for t in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            found["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    n = {w: c for w, c in found.items() if len(w) >= least and c >= count}
    rows = {}
    for w in n:
        near = [v for v in n if one_edit(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form = best if best and n[best] >= times * n[w] else None
        rows[w] = [w, form, None, n[w], len(near), n.get(form)]
    for w, row in rows.items():
        root = w
        while rows[root][1]:
            root = rows[root][1]
        row[2] = root
    return {tuple(r) for r in rows.values()}


def made_up_texts(seed=1):
    """Invented words of few syllables, some with a letter changed, so that many are near each other."""
    rng = random.Random(seed)
    syllables = ["an", "ti", "on", "éa", "her", "s"]
    words = ["".join(rng.choices(syllables, k=rng.randint(3, 5))) for _ in range(120)]
    texts = []
    for _ in range(400):
        line = []
        for w in rng.choices(words, weights=[1.5 ** -(i % 20) for i in range(120)], k=20):
            at = rng.randrange(len(w))
            edit = rng.choice([w] * 6 + [w[:at] + w[at + 1 :], w[:at] + "x" + w[at:], w[:at] + "o" + w[at + 1 :]])
            line.append(edit.title() if rng.random() < 0.2 else edit)
        texts.append(rng.choice([" ", "-", "7", "\n"]).join(line))
    return texts


def test_variants_match_a_comparison_of_all_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long")
    found = group_spellings(docs.repartition(6))
    want = expected(texts)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert sum(r[1] is not None for r in want) > 50


def test_words_one_edit_apart_share_a_signature():
    rng = random.Random(5)
    for _ in range(300):
        w = "".join(rng.choices("aabcdeé", k=rng.randint(6, 12)))
        at = rng.randrange(len(w))
        for v in (w[:at] + w[at + 1 :], w[:at] + "b" + w[at + 1 :], w[:at] + "z" + w[at:]):
            one, other = signatures([w, v])
            assert set(one) & set(other)


def test_odd_documents(spark, odd_docs):
    texts = [r.text for r in odd_docs.select("text").collect()]
    assert {tuple(r) for r in group_spellings(odd_docs, least_letters=1, least_count=1).collect()} == expected(texts, 1, 1)
    assert group_spellings(odd_docs.limit(0)).count() == 0
