import os

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "a  b\tc", "a b c", "a b c", "Ünïcödé 漢字 ☃ 😀", "▁mark▁ed", "x" * 50_000,
    "word " * 20_000, "line one\nline two\nline one", "12345", "!!! ???",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls in every column, repeated rows, empty and long texts, and clashing column names."""
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[6], rows[6], (None, "no id", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, size string"
    docs = spark.createDataFrame(rows, schema)
    for name in ("digest", "kept", "shard", "copies", "fp", "span", "piece_ids"):
        docs = docs.selectExpr("*", f"'own' as {name}")
    return docs


@pytest.fixture(scope="session")
def vocabulary():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR names no tokenizer folder")
