from shoptide.llm.__main__ import main
from shoptide.storage import get_checkpoint_root


def test_command_saves_one_row_per_document_and_leaves_no_checkpoints(
    spark, corpus, corpus_dir, tmp_path
):
    initial_checkpoint_count = len(get_checkpoint_root(spark).children())
    output_path = str(tmp_path / "result")
    main(["contamination", "--data", corpus_dir, "--save", output_path])
    assert spark.read.parquet(output_path).count() == corpus.count()
    assert len(get_checkpoint_root(spark).children()) == initial_checkpoint_count
