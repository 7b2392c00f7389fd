"""Fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(portal_tables):
    """Return (doc_id, text) for every document in the sample dataset."""
    table = pq.read_table(f"{portal_tables}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizers():
    """Return the directory containing the pretrained tokenizers."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizers' files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
