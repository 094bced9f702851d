"""Small documents that the corpus tests share. All texts, secrets included, are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    """The test documents with nulls and repeated rows."""
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")


@pytest.fixture()
def make_docs(spark):
    """Builds a documents table from texts (ids count from 0) or from (id, text) pairs."""
    def build(*texts):
        pairs = [text if isinstance(text, tuple) else (number, text) for number, text in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, None, None) for i, t in pairs], SCHEMA)
    return build
