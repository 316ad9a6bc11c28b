"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Two finders work together. Strict formats (with the Luhn check for cards and
value ranges for addresses) always count. On top of them, generators with high
recall propose spans that may overlap: every run of neighbouring digit groups,
and addresses with a spelt-out "at" and "dot". Boosted trees judge each by its
format and by the words around it, and a threshold for each kind, calibrated on
held-out examples, decides which are personal data. Of overlapping proposals
the most probable is kept, and none may overlap a strict match.

The trees are trained on examples written from format rules, so the model does
not depend on the table. Null text counts as empty and has no spans; spans are
code-point offsets, end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.boosted_trees import BoostedTrees, fit, threshold_for_precision
from reelstat.llm.tables import read_table, text_groups, text_of

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))
PRECISION = 0.99
Span = tuple[int, int, int]  # start, kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run can only start a match at its first digit, so the look-behind changes nothing but the time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches, found from each @ outwards, so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, EMAIL, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """All spans in a strict format, sorted by start and kind."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                found.append((m.start(), IP, m.end()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m.group())
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), CARD, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                found.append((m.start(), PHONE, m.end()))
    return sorted(found)


_GROUPS = re.compile(r"[(+]{0,2}[0-9]+\)?(?:[\x20./-]{1,2}\(?[0-9]+\)?)*")
_GROUP = re.compile(r"[(+]*[0-9]+\)?")
_SPELT = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}(?:"
    r"\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:[(\[]dot[)\]]\x20?|\.)[A-Za-z0-9-]{2,63})+"
    r"|\x20at\x20[A-Za-z0-9-]{1,63}(?:\x20dot\x20[A-Za-z0-9-]{2,63})+"
    r"|\x20?@\x20?[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{2,63})+)"
)
#: Common last parts of host names.
TOP_DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")
#: Most digits that one number has.
MOST_DIGITS = 19


def proposals(text: str) -> Iterator[Span]:
    """Spans that could be personal data; they may overlap and most are not."""
    if "at" in text and "dot" in text or "@" in text:
        for m in _SPELT.finditer(text):
            yield m.start(), EMAIL, m.end()
    if not _DIGIT.search(text):
        return
    for run in _GROUPS.finditer(text):
        groups = [(g.start(), g.end(), len(_NOT_DIGIT.sub("", g.group()))) for g in _GROUP.finditer(text, *run.span())]
        for i, (start, _, _) in enumerate(groups):
            digits = 0
            # Every group has a digit, so no number has more groups than digits.
            for _, end, n in groups[i : i + MOST_DIGITS]:
                digits += n
                if digits > MOST_DIGITS:
                    break
                if 4 <= digits <= 12 and text.count(".", start, end) == 3:
                    yield start, IP, end
                if digits >= 12:
                    yield start, CARD, end
                if 7 <= digits <= 15:
                    yield start, PHONE, end


#: Words near a span that speak for a kind, and words that speak against personal data.
CUES = {
    EMAIL: ("mail", "contact", "write", "reach"),
    IP: ("ip", "address", "server", "host", "client"),
    CARD: ("card", "visa", "credit", "debit", "payment"),
    PHONE: ("phone", "tel", "call", "mobile", "fax", "ring"),
}
OTHER_CUES = ("version", "order", "invoice", "isbn", "serial", "date", "page", "section", "price", "total", "id")
_WORD = re.compile(r"[a-z]+")
CONTEXT = 40


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span, as numbers."""
    start, kind, end = span
    inside = text[start:end]
    digits = _NOT_DIGIT.sub("", inside)
    lengths = [len(g) for g in re.findall(r"[0-9]+", inside)] or [0]
    parts = [int(g[:6]) for g in re.findall(r"[0-9]+", inside)]
    near = set(_WORD.findall(text[max(0, start - CONTEXT) : start].lower()))
    before, after = text[start - 1 : start], text[end : end + 1]
    return [
        kind,
        len(digits),
        len(lengths),
        lengths[0],
        lengths[-1],
        max(lengths),
        max(parts, default=0),
        inside.count("."),
        inside.count("-"),
        inside.count(" "),
        inside.count("/"),
        inside.startswith(("+", "(")) + 2 * ("(" in inside and ")" in inside),
        bool(digits) and luhn(digits),
        len(near & set(CUES[kind])),
        len(near & set(OTHER_CUES)),
        bool(before) and not before.isspace(),
        text[max(0, start - 2) : max(0, start - 1)].isdigit(),
        bool(after) and (after.isdigit() or after in "-/" or text[end : end + 2][1:].isdigit()),
        len(inside),
        kind == EMAIL and re.split(r"[^A-Za-z]+", inside.rstrip(")]"))[-1].lower() in TOP_DOMAINS,
    ]


def _example_texts(rng: np.random.Generator, count: int) -> Iterator[tuple[str, list[Span]]]:
    """Made-up sentences, each with the spans of its personal data."""

    def number(pattern: str) -> str:
        return re.sub("#", lambda _: str(rng.integers(0, 10)), pattern)

    def pick(options: tuple[str, ...]) -> str:
        return options[rng.integers(len(options))]

    names = ("anna", "li.wei", "omar", "j.smith", "sales", "kontakt")
    hosts = ("example", "mail", "firma", "corp-net")
    personal = {
        PHONE: ("(###) ###-####", "###-###-####", "0## ### ## ##", "00## ### ######", "### ### ####", "+## ### ######",
                "00 ## # ## ## ## ##", "0# ## ## ## ##", "# # # # # # # # # #", "0 # # # # # # # # #", "0 0 # # # # # # # # # # #"),
        CARD: ("#### #### #### ####", "####-####-####-####", "################", "#### ###### #####"),
    }
    other = (
        "20##-0#-1#", "1#/0#/20##", "20##-0#-1# 1#:##", "#.#.#", "#.##.#.#.#", "# ### ###", "###.##", "########", "##############",
        "################", "#### #### #### ####", "978-#-##-######-#", "#-##", "### ###", "####-####", "######-##", "##.##.20##", "#.#.####.###",
        "# # # # # # #", "# # # # # # # # # # # # # # # # # # # # # #", "## ## # ## ## # ##", "19## 19## 20## 20##",
    )
    for _ in range(count):
        kind = int(rng.integers(-4, 4))
        lead = pick(("the of and", "in einer", "para los", "est le", "note"))
        if kind < 0:
            value, cue = number(pick(other)), pick(OTHER_CUES)
        elif kind == EMAIL:
            sign, dot = (("(at)", "(dot)"), ("[at]", "[dot]"), (" at ", " dot "))[rng.integers(3)]
            value, cue = pick(names) + sign + pick(hosts) + dot + pick(("com", "org", "de")), pick(CUES[kind])
        elif kind == IP:
            value, cue = ".".join(str(x) for x in rng.integers(0, 256, 4)), pick(CUES[kind])
        else:
            value, cue = number(pick(personal[kind])), pick(CUES[kind])
            if kind == CARD and rng.random() < 0.5:
                # Only one number in ten passes the check by chance.
                value = next(v for d in range(10) if luhn(_NOT_DIGIT.sub("", v := f"{value[:-1]}{d}")))
        if rng.random() < 0.5:
            lead = f"{lead} {cue}"
        # Some numbers are directly followed by another.
        times = 2 if kind in (CARD, PHONE) and rng.random() < 0.15 else 1
        text = f"{lead} {' '.join([value] * times)}{pick((' ', '. ', ', '))}{pick(('which was', 'und', 'que'))}"
        starts = [len(lead) + 1 + i * (len(value) + 1) for i in range(times)]
        valid = kind >= 0 and (kind != CARD or luhn(_NOT_DIGIT.sub("", value)))
        yield text, [(at, kind, at + len(value)) for at in starts] if valid else []
    # Plain prose with "at" and "dot" in it is not an address.
    words = ("look", "the", "noon", "your", "line", "home", "red", "and", "this", "point", "into")
    for _ in range(count // 20):
        yield f"{pick(words)} at {pick(words)} dot {pick(words)} {pick(words)}", []


@cache
def trained(count: int = 4000) -> tuple[BoostedTrees, tuple[float, ...]]:
    """The trees and the threshold of each kind; two thirds of the examples train, the rest calibrate."""
    rows, labels = [], []
    for text, spans in _example_texts(np.random.default_rng(7), count):
        for proposed in proposals(text):
            rows.append(features(text, proposed))
            labels.append(proposed in spans)
    x, y = np.array(rows, dtype=np.float64), np.array(labels, dtype=np.float64)
    held = np.arange(len(x)) % 3 == 0
    model = fit(x[~held], y[~held])
    sure = model.probability(x[held])
    kinds = x[held, 0]
    return model, tuple(
        max(0.5, threshold_for_precision(sure[kinds == k], y[held][kinds == k], PRECISION)) for k in range(len(KINDS))
    )


class Covered:
    """The stretches of a text that spans take up, kept in order, so that a look-up is a bisection."""

    def __init__(self, spans: list[Span] = ()) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def leaves(self, span: Span) -> bool:
        """Whether all of ``span`` is still free."""
        at = bisect_left(self.starts, span[2])
        return at == 0 or self.ends[at - 1] <= span[0]

    def take(self, span: Span) -> None:
        """Adds a free span."""
        at = bisect_left(self.starts, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[2])


def find_spans(texts: list[str], model: BoostedTrees, thresholds: tuple[float, ...]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its strict spans and the spans that the model adds."""
    strict = [strict_spans(t) for t in texts]
    covered = [Covered(s) for s in strict]
    open_spans = [(i, s) for i, t in enumerate(texts) for s in proposals(t) if covered[i].leaves(s)]
    added: list[list[Span]] = [[] for _ in texts]
    if open_spans:
        sure = model.probability(np.array([features(texts[i], s) for i, s in open_spans], dtype=np.float64))
        for at in np.argsort(-sure, kind="stable"):
            i, span = open_spans[at]
            if sure[at] >= thresholds[span[1]] and covered[i].leaves(span):
                added[i].append(span)
                covered[i].take(span)
    return list(zip(strict, added))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row its id, strict spans (``base``) and all ``spans``, as kind:start:end joined by commas, and counts of the strict ones.

    Null text counts as empty. Every row gives one row, also when rows or ids
    repeat or an id is missing; an empty table gives an empty result.
    """
    model, thresholds = trained()

    counts = ", ".join(f"n_{k} long" for k in KINDS)

    @F.pandas_udf(f"{counts}, base string, spans string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in text_groups(batches):
            rows = []
            for strict, added in find_spans(texts, model, thresholds):
                kinds = [kind for _, kind, _ in strict]
                rows.append([*map(kinds.count, range(len(KINDS))), _written(strict), _written(strict + added)])
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"])

    return docs.select(docs[id_column].alias(id_column), found(text_of(docs, text_column)).alias("f")).select(
        id_column, "f.*"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strict spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
