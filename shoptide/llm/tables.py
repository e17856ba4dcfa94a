"""Loaders for the corpus tables and the tokenizer used to encode the corpus."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptide.llm.bpe import BytePairTokenizer
from shoptide.sources.tables import table_path

TOKENIZER_VERSION = "byte_bpe_50k"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full corpus table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / f"{TOKENIZER_VERSION}.json"
    )
