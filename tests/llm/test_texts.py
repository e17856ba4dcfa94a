import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shoptide.llm.texts import Texts, Words, iter_text_chunks, make_text_udf
from shoptide.llm.training import SampleLimit, sample_labelled_documents
from tests.llm.support import make_documents, folded_words
from tests.support import make_df, collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("aB9 .\n\x00é語", max_size=40), max_size=5))
def test_words_are_tokenized_per_text_and_hashed_by_content(texts):
    words = Words.of(Texts.of([text.encode() for text in texts]))
    tokens = [
        words.data[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert [
        tokens[words.bounds[i] : words.bounds[i + 1]] for i in range(len(texts))
    ] == list(map(folded_words, texts))
    assert (
        len(set(zip(tokens, words.hashes, strict=True)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_chunks_preserve_text_boundaries_and_order():
    values = [b"x" * size for size in (3, 0, 50, 1, 1, 0, 9, 9, 9)]
    chunks = [list(chunk) for chunk in iter_text_chunks(pa.array(values)[1:], 10)]
    assert sum(chunks, []) == values[1:]
    assert len(chunks) > 2


def test_text_udf_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    raw_df = make_df(spark, [(1, None), (2, b"a\xffb")], "doc_id bigint, raw binary")
    decode_udf = make_text_udf(
        lambda texts: pa.array([text.decode() for text in texts]), "string"
    )
    assert collect_sorted_rows(
        raw_df.select("doc_id", decode_udf(col("raw").cast("string")))
    ) == [(1, ""), (2, "a�b")]


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = make_documents(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(500)]
    )
    labels_df = docs_df.select("doc_id", (col("doc_id") < 25).alias("label"))
    sample, sample_labels = sample_labelled_documents(
        docs_df, labels_df, SampleLimit(rows=40)
    )
    assert len(sample) == 40 and sample_labels == [
        int(text) < 25 for text in sample.to_pylist()
    ]
    assert (
        sample_labelled_documents(
            docs_df.repartition(5), labels_df, SampleLimit(rows=40, text_bytes=205)
        )[0]
        == sample[:20]
    )
    assert (
        12
        <= sum(
            sample_labelled_documents(
                docs_df, labels_df, SampleLimit(rows=40), balanced=True
            )[1]
        )
        <= 25
    )


def test_training_sample_excludes_null_and_conflicting_labels(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "one"),
            (1, "one"),
            (2, "two"),
            (3, "three"),
            (4, None),
            (None, "nameless"),
        ],
    )
    labels_df = make_df(
        spark,
        [(1, 0), (1, 0), (2, 0), (2, 1), (3, None), (4, 1), (None, 1)],
        "doc_id bigint, label int",
    )
    sample, sample_labels = sample_labelled_documents(docs_df, labels_df, SampleLimit())
    assert sorted(zip(sample.to_pylist(), sample_labels, strict=True)) == [
        (b"", 1),
        (b"one", 0),
    ]
