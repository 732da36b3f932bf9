import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts; a column's name clashes with those of the operators."""

    def build(*texts):
        rows = [(k, text, "en", len(text or ""), True) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, kept boolean")

    return build
