"""Operators on single texts: tokens, pieces, personal data, pages, fingerprints and languages."""

import hashlib
import os
import random
import re
import struct
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstat.llm import bigru, html_text, multiset_hash, personal_data, pieces
from reelstat.llm.language_id import keep_known_languages, predict_languages
from reelstat.llm.token_counts import PrefixCounter, count_tokens


def test_token_counts_are_the_library_s(odd_docs, vocabulary):
    path = os.path.join(vocabulary, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = count_tokens(odd_docs, path, keep_prefixes=True).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = texts[r.doc_id]
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False))
        for end, tokens in list(zip(r.word_ends, r.prefix_tokens))[:50]:
            assert tokens == len(library.encode(text[:end], add_special_tokens=False))


def test_prefixes_that_end_inside_a_word(vocabulary):
    with open(os.path.join(vocabulary, "word_bpe_49k.json"), encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    library = Tokenizer.from_file(os.path.join(vocabulary, "word_bpe_49k.json"))
    text = "It's unbelievable, <|endoftext|> isn't it?"
    words, counts = next(counter.running_counts([text]))
    for whole, word in enumerate(words):
        for inside in range(len(word)):
            prefix = " ".join([*(w.decode() for w in words[:whole]), word.decode()[:inside]])
            assert counter.prefix_count(words, counts, whole, inside) == len(library.encode(prefix, add_special_tokens=False))


def _field(number, data):
    size, out = len(data), b""
    while size > 127:
        out, size = out + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + out + bytes([size]) + data


def _unigram_model(words):
    """A serialized unigram model with made-up scores: three control pieces, the 256 bytes and ``words``."""
    listed = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    listed += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] + [(w, s, 1) for w, s in words.items()]
    body = b"".join(
        _field(1, _field(1, w.encode()) + b"\x15" + struct.pack("<f", s) + b"\x18" + bytes([kind])) for w, s, kind in listed
    )
    return body + _field(2, b"\x18\x01\x98\x02\x01") + _field(3, _field(1, b"identity") + b"\x18\x01\x20\x00\x28\x01")


def test_segmentation_is_that_of_a_unigram_model():
    rng = random.Random(3)
    words = {c: -5 - rng.random() for c in "▁abc"}
    for _ in range(60):
        words["▁" * rng.randrange(2) + "".join(rng.choices("abc", k=rng.randrange(1, 6)))] = -3 - 6 * rng.random()
    model = _unigram_model(words)
    codec, library = pieces.UnigramCodec(pieces.read_pieces(model)), SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices("abc  \nü☃", k=rng.randrange(0, 300))) for _ in range(100)] + ["abc" * 200]
    assert [x.tolist() for x in codec.encode(texts)] == library.encode(texts)


def test_pieces_restore_every_text(odd_docs, vocabulary):
    model = pieces.read_model(pieces.vocabulary_path(vocabulary))
    assert all(r.restored for r in pieces.checked_pieces(odd_docs, model).collect())
    added = pieces.add_pieces(odd_docs, pieces.vocabulary_path(vocabulary))
    assert added.columns == [*odd_docs.columns, "piece_ids_"] and added.count() == odd_docs.count()


# The addresses and numbers below are made up for the tests.
PERSONAL = [
    "write to a.b@mail.example.com, or a@b", "x@y@z.org at 10.0.0.1 and 300.1.1.1 or 1.2.3.4.5",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (243) 555-5526 and +12", "@@@ a@b..c", "1" * 3000, "", "١٢٣",
]
STRICT = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def test_strict_spans_equal_plain_patterns():
    for text in PERSONAL:
        want = []
        for kind, pattern in enumerate(STRICT):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                good = (
                    True,
                    all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else False,
                    12 <= len(digits) <= 19 and personal_data.luhn(digits),
                    9 <= len(digits) <= 15,
                )[kind]
                if good:
                    want.append((m.start(), kind, m.end()))
        assert personal_data.strict_spans(text) == sorted(want)


def test_model_adds_loose_formats_and_leaves_other_numbers():
    model, thresholds = personal_data.trained()
    texts = ["call (243) 555-5526 now", "mail anna (at) example (dot) com", "version 1.2.3 of 2019-04-05", "look at the dot in"]
    added = [[(t[a:b], k) for a, k, b in more] for t, (_, more) in zip(texts, personal_data.find_spans(texts, model, thresholds))]
    assert added == [[("(243) 555-5526", personal_data.PHONE)], [("anna (at) example (dot) com", personal_data.EMAIL)], [], []]


def test_numbers_of_many_groups_are_found_whole():
    model, thresholds = personal_data.trained()
    # Made-up numbers, some next to each other.
    numbers = ["00 33 1 23 45 67 89", "5 5 5 1 2 3 4 5 6 7", "0 6 1 2 3 4 5 6 7 8", "4111111111111111 4111111111111111"]
    texts = [f"phone {n} today" for n in numbers[:3]] + [f"note {numbers[3]} und"]
    added = [[t[a:b] for a, _, b in sorted(more)] for t, (_, more) in zip(texts, personal_data.find_spans(texts, model, thresholds))]
    assert added == [[n] for n in numbers[:3]] + [numbers[3].split()]


def test_personal_data_of_odd_rows(odd_docs):
    assert personal_data.find_personal_data(odd_docs).where("base is not null").count() == odd_docs.count()


PAGE = """<html><body><header>Site</header><div id="menu"><a href=x>Home</a></div><div class="content"><h2>Title &amp; co</h2>
<p>First <b>bold</b>  text here.<p>Second one is long enough.<div class="ad">Buy now</div><script>var a = "<p>";</script><p>Third.</div>
<div class="comments"><p>I liked this a lot, thanks for the article</div><footer>c</footer>"""


def test_page_text_without_boilerplate(spark):
    assert html_text.main_text(PAGE, {}) == "Title & co\nFirst bold text here.\nSecond one is long enough.\nThird."
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, PAGE, None), (3, PAGE, None)], "page_id long, html string, text string")
    found = html_text.extract_text(pages).collect()
    assert sorted(r.n_chars for r in found)[:2] == [0, 0] and len(found) == 4
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_fingerprints_ignore_order_and_can_be_edited():
    f = multiset_hash.fingerprint
    whole = f("one line\nanother line\none line")
    assert multiset_hash.to_hex(whole) == multiset_hash.to_hex(f("another line\none line\none line"))
    assert multiset_hash.to_hex(whole) != multiset_hash.to_hex(f("another line\none line"))
    assert multiset_hash.to_hex(multiset_hash.remove(whole, f("one line"))) == multiset_hash.to_hex(f("another line\none line"))
    rng = random.Random(4)
    a, b = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(600)) for _ in range(2))
    half = a[: len(a) // 2] + b[len(b) // 2 :]
    assert abs(multiset_hash.likeness(f(a), f(half)) - 0.5) < 0.3 and multiset_hash.likeness(f(a), f(b)) < 0.35


def test_likeness_of_a_sequence_repeated_very_often():
    often, half = (multiset_hash.fingerprint("word " * n) for n in (40_002, 20_002))
    assert abs(multiset_hash.likeness(often, half) - 0.8) < 1e-9


def test_fingerprints_of_odd_rows(odd_docs):
    assert multiset_hash.fingerprints(odd_docs).where("length(fingerprint) = 1152").count() == odd_docs.count()


def test_gradients_match_numeric_ones():
    rng = np.random.default_rng(0)
    side = bigru.Direction(*(rng.normal(0, 0.5, s) for s in ((256, 24), (8, 24), (8, 2))))
    seen, off = rng.integers(0, 256, (5, 3)), rng.normal(size=(5, 3, 8))

    def loss():
        return float((side.states(seen)[0] * off).sum())

    _, kept = side.states(seen)
    for weights, gradient in zip((side.table, side.recur), side.gradients(seen, kept, off)):
        for at in [(seen[0, 0], 3), (seen[1, 1], 20)] if len(weights) == 256 else [(2, 5), (7, 23)]:
            weights[at] += 1e-3
            above = loss()
            weights[at] -= 2e-3
            below = loss()
            weights[at] += 1e-3
            assert abs((above - below) / 2e-3 - gradient[at]) < 1e-2 * max(1, abs(gradient[at]))


def test_languages_of_held_out_documents(spark, odd_docs):
    rng = random.Random(5)
    words = {"en": "the of and that thing with".split(), "de": "der und nicht eine schön für".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=60)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame([*rows, (500, "123 !", "en"), (501, None, "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in predict_languages(docs).collect()}
    held = [(found[i].lang_pred, lang) for i, _, lang in rows if found[i].held_out]
    assert len(held) > 10 and all(a == b for a, b in held)
    assert found[500].lang_pred == found[501].lang_pred == "und"
    kept = keep_known_languages(odd_docs, 0.0)
    assert kept.columns == odd_docs.columns and 0 < kept.count() < odd_docs.count()
    unlabelled = odd_docs.where("lang is null")
    with_letters = {r.doc_id for r in unlabelled.collect() if any(c.isalpha() for c in r.text or "")}
    assert {r.doc_id for r in keep_known_languages(unlabelled, 0.5).collect()} == with_letters != set()
    assert predict_languages(odd_docs.where("lang is null")).where("lang_pred = 'und'").count() > 0


@pytest.mark.parametrize("name", ['class="content has-sidebar"', 'class="post no-comments"', 'id="social-history"'])
def test_articles_stay_whatever_their_class_names_hold(name):
    page = f"<nav><a>Home</a></nav><div {name}><p>One long sentence of the article.</p><p>And another one.</p></div>"
    assert html_text.main_text(page, {}) == "One long sentence of the article.\nAnd another one."


def test_boilerplate_inside_a_line_is_left_out():
    page = '<article><p>Before <span class="ad">buy <b>this</b> now</span>and <b class="lead">after</b>.</p><div class="adBanner">No</div></article>'
    assert html_text.main_text(page, {}) == "Before and after."


def test_best_run_matches_a_search_over_all_runs():
    rng = random.Random(4)
    for _ in range(200):
        gains = [rng.randint(-9, 9) + rng.random() for _ in range(rng.randint(0, 9))]
        costs = [rng.random() * 3 for _ in gains]
        sums = {(i, j): sum(gains[i:j]) - sum(costs[i + 1 : j]) for j in range(len(gains) + 1) for i in range(j)}
        best = max(sums, key=sums.get, default=None)
        assert html_text.best_run(gains, costs) == (best if best and sums[best] > 0 else (0, 0))


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    assert html_text.main_text("<div>word " * 20_000 + "</p>" * 20_000, {}).count("word") == 20_000
    assert time.process_time() - start < 2


def test_spans_of_long_logs_take_linear_time():
    # Made-up addresses.
    line = "host 10.0.0.7 mail ann@example.org call 555-123-4567 or 0171 555 0199\n"
    model = personal_data.trained()
    [(strict, added)] = personal_data.find_spans([line], *model)
    start = time.perf_counter()
    [(many, more)] = personal_data.find_spans([line * 25_000], *model)
    assert time.perf_counter() - start < 60
    assert len(many) == 25_000 * len(strict) and len(more) >= 25_000 * len(added) > 0


def test_covered_stretches_equal_a_search_over_all_spans():
    rng = random.Random(3)
    for _ in range(200):
        spans = [(s, 0, s + rng.randint(1, 6)) for s in (rng.randrange(40) for _ in range(rng.randrange(8)))]
        covered = personal_data.Covered(spans)
        for start in range(45):
            span = (start, 1, start + rng.randint(1, 5))
            free = all(span[2] <= s or e <= span[0] for s, _, e in spans)
            assert covered.leaves(span) == free
            if free and rng.random() < 0.2:
                covered.take(span)
                spans.append(span)


def test_compared_fingerprints_equal_plain_python(spark, odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.select("doc_id", "text").collect()]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1].encode()))
    expected = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own, changed, after = map(multiset_hash.fingerprint, (text, edited, following))
        digest = hashlib.sha256(edited.encode()).hexdigest()
        near = (multiset_hash.likeness(own, changed), multiset_hash.likeness(own, after))
        expected.append((doc_id, len(text), digest, multiset_hash.to_hex(own), multiset_hash.to_hex(changed), *near))
    found = [tuple(r) for r in multiset_hash.compared_fingerprints(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert multiset_hash.compared_fingerprints(odd_docs.limit(0)).count() == 0
