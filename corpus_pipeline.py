"""Convert raw documents to training tokens: quality filtering, boilerplate removal, dedup, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the
previous stage's full output. All stages but the last preserve the input columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, zeroifnull

from shoptide.llm import bpe, decontamination, line_templates, near_dedup, quality
from shoptide.llm.tables import load_corpus_tokenizer, read_corpus_table
from shoptide.storage import Location, Scratch, create_scratch_dir, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the corpus labels. Null text is treated as empty."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.keep_high_quality(
        docs, quality.train_quality_model(training_docs, labels)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents. No rows are dropped, and null text stays null."""
    return line_templates.remove_recurring_lines(
        docs, line_templates.TemplateRules(passage_words=None)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster. Null texts and empty texts each form a cluster.

    Long lines shared by the remaining documents are then deduplicated to their first occurrence. Removing them
    earlier would make near duplicates look different, and both would be kept.
    """
    return line_templates.remove_repeated_passages(
        near_dedup.drop_near_duplicates(docs)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded ``text`` per row. Null text yields no tokens."""
    encoded = bpe.encode_documents(docs, load_corpus_tokenizer(), decode_again=True)
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, col("decoded").alias("text"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to shared storage and read back, so losing an executor recomputes at
    most part of one stage. Intermediate output is deleted once the next stage's output is complete.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with temporary_tables():
            docs = stage_dir.store(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


def run_into(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Apply all stages, checkpointing each output so that a rerun resumes after the last completed stage.

    Each attempt writes to a new directory under ``output/<stage>``. Attempts without ``_SUCCESS`` are ignored.
    Use a different ``output`` if the input or the stages change.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Location(spark, output) / name
        if completed_paths := [
            attempt.path
            for attempt in stage_dir.children()
            if (attempt / "_SUCCESS").exists()
        ]:
            docs = spark.read.parquet(min(completed_paths))
        else:
            with temporary_tables():
                docs = Scratch(stage_dir, "attempt").store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=run_into.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder of the stages' outputs"
    )
    args = parser.parse_args(argv)
    tokens = run_into(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data,
        args.output,
    )
    n_documents, n_tokens = tokens.agg(
        count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{n_documents} documents, {n_tokens} tokens")


if __name__ == "__main__":
    main()
