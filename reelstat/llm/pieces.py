"""Encoding of texts into subword pieces and back, with the vocabulary of a SentencePiece model file.

Texts are segmented by the unigram model (see ``unigram``): the pieces whose
log scores have the largest sum. Models of that kind store such scores. Models
built by merging store the rank of each merge instead; there the piece of rank
r is taken to have a share of text in proportion to 1 / (r + 1), the usual
frequency of ranked words.

Decoding gives back the exact text: white space is marked inside the pieces,
and characters without a piece are spelt as bytes. Null text counts as empty and
has no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from reelstat.llm.tables import free_name, read_table, text_groups, text_of
from reelstat.llm.unigram import Pieces, UnigramCodec


def read_pieces(model: bytes) -> Pieces:
    """The vocabulary of a serialized model. It must have a piece for each byte."""
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    texts: list[str | None] = [processor.id_to_piece(i) for i in ids]
    scores = np.array([processor.get_score(i) for i in ids])
    octets = {int(texts[i][3:5], 16): i for i in ids if processor.is_byte(i)}
    if len(octets) < 256:
        raise ValueError("the model has no byte pieces, so some texts could not be encoded")
    for i in ids:
        if processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
            texts[i] = None
    if scores.min() < -100 and (scores == np.floor(scores)).all():  # merge ranks, not logarithms
        scores = -np.log1p(-scores) - np.log(np.log(len(scores)))
    return Pieces(tuple(texts), scores, np.array([octets[b] for b in range(256)], dtype=np.int32))


@cache
def codec_of(model: bytes) -> UnigramCodec:
    """One codec per worker, since building the trie takes a moment."""
    return UnigramCodec(read_pieces(model))


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encoded(text: Column, model: bytes) -> Column:
    """The piece ids of a text column that is never null."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for texts in text_groups(batches):
            yield pd.Series(codec.encode(texts))

    return ids_of(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of a column of piece ids."""

    @F.pandas_udf("string")
    def texts_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for batch in batches:
            yield batch.map(lambda x: codec.decode(np.asarray(x, dtype=np.int32)))

    return texts_of(ids)


def add_pieces(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``piece_ids`` (with underscores appended if the name is taken)."""
    return docs.withColumn(free_name(docs, "piece_ids"), encoded(text_of(docs, text_column), read_model(model_path)))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def checked_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row its id, ``piece_ids``, ``n_pieces`` and whether decoding gives back the text (``restored``)."""

    @F.pandas_udf("piece_ids array<int>, restored boolean")
    def both_ways(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(model)
        for texts in text_groups(batches):
            found = codec.encode(texts)
            yield pd.DataFrame({"piece_ids": found, "restored": [codec.decode(ids) == t for ids, t in zip(found, texts)]})

    rows = docs.select(docs[id_column].alias(id_column), both_ways(text_of(docs, text_column)).alias("p"))
    return rows.select(id_column, "p.piece_ids", F.size("p.piece_ids").cast("long").alias("n_pieces"), "p.restored")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of every document, and whether decoding them gives back its text."""
    return checked_pieces(read_table(spark, data_dir, "documents"), read_model(vocabulary_path(tokenizer_dir)))
