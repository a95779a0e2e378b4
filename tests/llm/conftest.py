"""Fixtures of the corpus tests; the Spark session is that of the other tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and blank texts, copies, repeated and missing ids, and a column named like a result."""
    texts = [None, "", " ", "One two  three.\n\n Four's five<|endoftext|> six", "One two  three.\n\n Four's five<|endoftext|> six",
             "Größe 12 日本 don't", "x" * 3000, "a b " * 2000, "tail  ", "\tTab\x1c!"]
    rows = [(i if i != 7 else None, t, "en", "made-up") for i, t in enumerate(texts)] + [(3, "another text with id three", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, source string")
