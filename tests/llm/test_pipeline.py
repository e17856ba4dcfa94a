import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, raise_error, substring, when

import corpus_pipeline
from shoptide.llm import queries
from shoptide.llm.tables import read_corpus_table
from shoptide.storage import materialize, get_checkpoint_root
from tests.llm.support import make_documents, random_text, with_clashing_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def empty_dir(corpus_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_pylist([], pq.read_schema(Path(corpus_dir) / name)),
            data_dir / name,
        )
    shutil.copy(Path(corpus_dir) / "benchmark.parquet", data_dir)
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus, corpus_dir, labels):
    high_quality_df = (
        corpus.join(labels, "doc_id")
        .where("quality = 1 AND n_chars > 3000")
        .select(substring("text", 1000, 1500))
    )
    texts = sorted(
        {
            " ".join(text.split()[::-1])
            for (text,) in collect_sorted_rows(high_quality_df)
        }
    )[:8]
    benchmark_text = (
        read_corpus_table(spark, corpus_dir, "benchmark")
        .orderBy(length("text").desc())
        .first()
        .text
    )
    cases = [
        (doc_id, f"Visitor number {doc_id}\n{texts[doc_id]}") for doc_id in range(6)
    ]
    cases += [
        cases[0],
        (None, texts[7]),
        (10, "BUY!! NOW!! " * 99),
        (11, f"{texts[1]} fin"),
    ]
    cases += [(12, f"{texts[6]} {benchmark_text}"), (20, None), (21, "")]
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in cases]
    docs_df, ids_per_stage = (
        with_clashing_columns(spark.createDataFrame(rows, corpus.schema)),
        [],
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        ids_per_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.where("text != ''").select("doc_id")
                )
            ]
        )

    clean_ids = [None, 0, 1, 2, 3, 4, 5]
    assert ids_per_stage == [[None, 0, *clean_ids[1:], 11, 12]] * 2 + [
        [*clean_ids, 12],
        clean_ids,
        clean_ids,
    ]
    decoded_rows = collect_sorted_rows(
        docs_df.where("n_tokens > 0").select("doc_id", "text")
    )
    assert decoded_rows == [(None, texts[7]), *enumerate(texts[:6])]


def test_repeated_passage_removal_does_not_mask_near_duplicates(spark, corpus_dir):
    passage = random_text(1, 150)
    body = random_text(2, 150)
    unrelated = random_text(3, 200)
    rows = [
        (1, f"{passage}\n{body}"),
        (2, f"{passage}\n{body} fin"),
        *[(3, f"{unrelated}\n{passage}")] * 2,
        (4, None),
    ]
    docs_df = make_documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
    assert collect_sorted_rows(docs_df.select("doc_id", "text")) == [
        rows[0],
        (3, unrelated),
        (4, None),
    ]


def test_run_retains_most_documents_and_cleans_up_intermediate_checkpoints(
    spark, corpus, corpus_dir
):
    n_checkpoints_before = len(get_checkpoint_root(spark).children())
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        0.6 * corpus.count()
        < result_df.count()
        == result_df.select("text").distinct().count()
        < corpus.count()
    )
    assert len(get_checkpoint_root(spark).children()) == n_checkpoints_before + 1


def test_run_with_output_dir_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch, capsys
):
    calls = []

    def select_documents(spark, docs, sf_dir):
        calls.append("choose")
        return docs.orderBy("doc_id").limit(3)

    def count_tokens(spark, docs, sf_dir):
        calls.append("count")
        return docs.withColumn(
            "n_tokens",
            when(lit(len(calls) > 2), 5).otherwise(raise_error("out of disk")),
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("choose", select_documents), ("count", count_tokens)],
    )
    options = ["--data", corpus_dir, "--output", str(tmp_path)]
    with pytest.raises(Exception, match="out of disk"):
        corpus_pipeline.main(options)
    for _ in range(2):
        corpus_pipeline.main(options)
        assert capsys.readouterr().out == "3 documents, 15 tokens\n"
    assert calls == ["choose", "count", "count"]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_duplicates,
        queries.boilerplate_lines,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.document_languages,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
