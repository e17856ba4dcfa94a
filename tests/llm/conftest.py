import os
from pathlib import Path

import pytest

from shoptide.llm.tables import read_corpus_table


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def labels(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "labels")
