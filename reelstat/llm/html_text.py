"""Main text of web pages, found as the maximum-scoring run of page tokens.

A page is read as a row of tokens, words and tags. Words score positive where
article text usually stands and negative where menus, adverts or footers do;
tags score negative. The run with the largest sum, found in one linear scan, is
the main text. The scores are log odds counted on labelled pages: pages that
mark their article themselves (with one ``article`` or ``main`` element) are
labels for how text inside and outside of it is wrapped, which then also serves
pages without such a mark. A few wrappers are known beforehand.

Inside the run, wrappers that never hold article text (scripts, forms, menus,
adverts, notices, reader comments) are left out. Character references are
decoded, white space inside a block becomes one space, and blocks are joined by
a line feed.

An element counts as a menu, an advert and so on by its tag, or by a class, id or
role made of such words alone: ``ad-banner`` and ``site-footer`` do, while
``has-sidebar`` and ``social-history`` say nothing about the text inside.

Null or empty html gives an empty text. Repeated rows each give theirs, and an
empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import read_table, text_groups, text_of

#: Labelled pages from which the scores are counted.
SAMPLE = 500
#: Elements whose content is never text.
RAW = ("script", "style", "template", "noscript", "svg", "iframe", "textarea", "title")
#: Elements that never hold article text.
BOILERPLATE = frozenset(("nav", "footer", "aside", "form", "head", "header", "button", "select", "menu", "dialog", *RAW))
#: Words in a class, id or role that tell the same.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo promotion related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that such a name may hold besides.
PLACE_NAMES = frozenset(
    "area bar block bottom box button buttons container content global group inner item left link links list main outer page post "
    "primary right secondary section site slot top unit wrap wrapper".split()
)
#: Boilerplate that often stands in the middle of an article; it does not end the run.
EMBEDDED = frozenset(
    "-ad -ads -advert -advertisement -aside -banner -button -dialog -form -newsletter -notice -popup -promo -promotion "
    "-related -select -share -social -sponsor -sponsored -subscribe -toolbar -widget".split()
)
ARTICLE = frozenset(("article", "main"))
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open paragraph or list item ends where one of these begins.
SELF_CLOSING = frozenset("p li dt dd option tr td th".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPLIT = re.compile(r"[^a-z]+")
#: Between the words of a name like adBanner.
_CAPITAL = re.compile(r"(?<=[a-z])(?=[A-Z])")

TAG_SCORE = -0.2
#: Pages' worth of belief in what is known beforehand.
PRIOR = 5.0


def _boilerplate_name(rest: str) -> str | None:
    """A word for boilerplate from a class, id or role that holds nothing but such words and places."""
    for m in _NAMES.finditer(rest):
        for name in "".join(filter(None, m.groups())).split():
            words = set(filter(None, _SPLIT.split(_CAPITAL.sub("-", name).lower())))
            if words & BOILERPLATE_NAMES and words <= BOILERPLATE_NAMES | PLACE_NAMES:
                return min(words & BOILERPLATE_NAMES)
    return None


def _wrapper(tag: str, rest: str) -> str:
    """How an element is counted: by its tag, or as boilerplate if its names say so."""
    if tag in BOILERPLATE:
        return "-" + tag
    if "=" in rest and tag not in ARTICLE and tag not in ("html", "body") and (found := _boilerplate_name(rest)):
        return "-" + found
    return tag if tag.isalpha() or tag[1:].isdigit() else "custom"


def blocks(html: str) -> Iterator[tuple[str, tuple[str, ...], int]]:
    """The page as (text, kinds of wrappers around it, the nearest last, tags since the last block), in page order."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    tags = 0
    muted: list[str] = []  # open inline elements from the first boilerplate one on

    def ready() -> Iterator[tuple[str, tuple[str, ...], int]]:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield text, stack[-1][1] if stack else (), tags

    at = 0
    for m in _TOKEN.finditer(html):
        if not muted:
            pieces.append(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif m["end"]:
                if muted and muted[-1] == tag:
                    muted.pop()
            elif tag not in VOID and (muted or "=" in m["rest"] and _boilerplate_name(m["rest"])):
                muted.append(tag)
            continue
        muted.clear()
        for block in ready():
            yield block
            tags = 0
        tags += 1
        if m["end"]:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID:
            if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
                stack.pop()
                opened[tag] -= 1
            around, kind = stack[-1][1] if stack else (), _wrapper(tag, m["rest"])
            # Each kind is kept once, where it is nearest, so deep nesting costs no more than shallow.
            stack.append((tag, around if around[-1:] == (kind,) else (*(w for w in around if w != kind), kind)))
            opened[tag] += 1
    if not muted:
        pieces.append(html[at:])
    yield from ready()


Scores = dict[str, float]


def learn_scores(pages: list[str]) -> Scores:
    """For each wrapper the log odds that a word inside it belongs to the article."""
    inside, outside = Counter(), Counter()
    for page in pages:
        found = list(blocks(page))
        if not any(ARTICLE & set(w) for _, w, _ in found):
            continue
        for text, wrappers, _ in found:
            counts = inside if ARTICLE & set(wrappers) else outside
            for w in set(wrappers) - ARTICLE - {"html", "body"}:
                counts[w] += len(text.split())
    scores = {}
    for w in set(inside) | set(outside):
        known = -1.0 if w.startswith("-") else 1.0
        total = inside[w] + outside[w]
        share = (inside[w] + PRIOR * (known > 0)) / (total + PRIOR)
        scores[w] = max(-2.0, min(2.0, math.log((share + 0.05) / (1.05 - share))))
    return scores


def _block_score(text: str, wrappers: tuple[str, ...], scores: Scores) -> float:
    """The sum over a block's words: of the wrapper that speaks against them, else of the nearest one."""
    words = len(text.split())
    against = [w for w in wrappers if w.startswith("-")]
    if against and EMBEDDED.issuperset(against):
        return 0.0  # left out later, so it counts neither way
    if against:
        return words * min(-0.1, *(scores.get(w, -1.0) for w in against))
    if ARTICLE & set(wrappers):
        return words * 2.0
    return words * next((scores[w] for w in reversed(wrappers) if w in scores), 1.0)


def best_run(gains: list[float], costs: list[float]) -> tuple[int, int]:
    """The run (first, end) with the largest sum of gains, less the costs between its members; (0, 0) if none is positive."""
    best, run, start, chosen = 0.0, 0.0, 0, (0, 0)
    for i, (gain, cost) in enumerate(zip(gains, costs)):
        run -= cost
        if run <= 0:
            run, start = 0.0, i
        run += gain
        if run > best:
            best, chosen = run, (start, i + 1)
    return chosen


def main_text(html: str, scores: Scores) -> str:
    """The blocks of the best run, without boilerplate, joined by line feeds."""
    found = list(blocks(html))
    first, end = best_run([_block_score(t, w, scores) for t, w, _ in found], [-TAG_SCORE * tags for *_, tags in found])
    return "\n".join(t for t, wrappers, _ in found[first:end] if not any(w.startswith("-") for w in wrappers))


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """All columns of ``pages`` but the html, with ``text`` and its length ``n_chars`` in code points.

    Columns of ``pages`` with these two names are replaced.
    The scores come from the ``SAMPLE`` pages with the smallest hash of their id.
    """
    html = text_of(pages, html_column)
    # Ids first: only the chosen pages travel to the driver.
    full = pages.where((html != "") & pages[id_column].isNotNull())
    chosen = full.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE).collect()
    sample = full.where(full[id_column].isin([r[0] for r in chosen])).select(html.alias("html")).limit(SAMPLE)
    scores = learn_scores([r["html"] for r in sample.collect()])

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for group in text_groups(batches):
            yield pd.Series([main_text(h, scores) for h in group])

    others = [pages[c] for c in pages.columns if c.lower() not in (html_column.lower(), "text", "n_chars")]
    found = pages.select(*others, extracted(html).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
