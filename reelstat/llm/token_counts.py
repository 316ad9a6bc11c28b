"""Token counts by prefix: each text's exact count at every word end, kept as a running sum.

The tokenizer drops white space and never joins characters across it, so the
count of a prefix is the count of the words before plus that of the word it
ends in. One pass over a text therefore answers every question about its
prefixes: its total, whether it fits a limit, and where to cut it so that it
does, all without encoding it again. Only distinct words reach the tokenizer
library, so counts are the library's own, special strings included.

Null text counts as empty; repeated rows are counted each; an empty table gives
an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.tables import read_table, text_groups, text_of

LIMIT = 2048
#: Distinct words whose counts a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 250_000
#: Words given to the library at a time.
TOGETHER = 10_000


class PrefixCounter:
    """Counts tokens of texts and of their prefixes with a word-wise tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, int] = {}

    def _learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = list(words)
        for at in range(0, len(new), TOGETHER):
            part = new[at : at + TOGETHER]
            encoded = self._tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self._known.update(zip(part, map(len, encoded)))

    def running_counts(self, texts: list[str]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """For each text its words and, for 0 to all words, the tokens of that many first words."""
        split = [t.encode("utf-8").split() for t in texts]
        self._learn(set(chain.from_iterable(split)))
        for words in split:
            counts = np.zeros(len(words) + 1, dtype=np.int64)
            np.cumsum(np.fromiter(map(self._known.__getitem__, words), np.int64, len(words)), out=counts[1:])
            yield words, counts

    def prefix_count(self, words: list[bytes], counts: np.ndarray, whole: int, inside: int) -> int:
        """Tokens of the prefix that holds ``whole`` words and ``inside`` characters of the next."""
        if not inside:
            return int(counts[whole])
        cut = words[whole].decode()[:inside]
        return int(counts[whole]) + len(self._tokenizer.encode(cut, add_special_tokens=False).ids)


def word_ends(text: str) -> np.ndarray:
    """The code-point offset at which each white-space separated word of ``text`` ends."""
    octets = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    starts_char = (octets & 0xC0) != 0x80
    blank = (octets == 32) | ((octets >= 9) & (octets <= 13))
    ends = np.flatnonzero(~blank & np.append(blank[1:], True))
    return np.cumsum(starts_char)[ends]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = LIMIT,
    keep_prefixes: bool = False,
) -> DataFrame:
    """For every row its id, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``words_within_limit``.

    ``words_within_limit`` is the longest run of first words that keeps to the
    limit. With ``keep_prefixes`` the columns ``word_ends`` and ``prefix_tokens``
    store, for every word, the offset of its end and the exact tokens up to it.
    """
    vocabulary = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = "n_tokens long, words_within_limit long"
    if keep_prefixes:
        schema += ", word_ends array<int>, prefix_tokens array<int>"

    @F.pandas_udf(schema)
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(vocabulary)
        for texts in text_groups(batches):
            runs = [c for _, c in counter.running_counts(texts)]
            out = {
                "n_tokens": [int(c[-1]) for c in runs],
                "words_within_limit": [int(np.searchsorted(c, limit, side="right")) - 1 for c in runs],
            }
            if keep_prefixes:
                out["word_ends"] = [word_ends(t).astype(np.int32) for t in texts]
                out["prefix_tokens"] = [c[1:].astype(np.int32) for c in runs]
            yield pd.DataFrame(out)

    text = text_of(docs, text_column)
    rows = docs.select(
        docs[id_column].alias(id_column), F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("c")
    )
    found = rows.select(id_column, "n_bytes", "c.*")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return found.select("doc_id", "n_bytes", "n_tokens", "over_limit", "words_within_limit")
