import random
from itertools import groupby

import pytest

from shoptide.llm import decontamination, queries
from shoptide.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.support import (
    CLASHING_NAMES,
    make_documents,
    folded_words,
    random_text,
    random_words,
)
from tests.support import query_duckdb, assert_rows_equal, make_df, collect_sorted_rows


def make_benchmark(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def brute_force_contamination(doc_id, text, items):
    words = folded_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, folded_words(item)) for item_id, item in items if folded_words(item)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        doc_id,
        len(words),
        len(hit_positions),
        spans,
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_matches_brute_force(spark, rows, items):
    actual = collect_sorted_rows(
        compute_benchmark_overlap(
            make_documents(spark, rows), make_benchmark(spark, items)
        )
    )
    assert sorted(actual, key=repr) == sorted(
        (brute_force_contamination(*row, items) for row in rows), key=repr
    )


@pytest.mark.parametrize("filter_cells", [1 << 22, 1])
def test_finds_all_shared_ngrams_even_with_saturated_filter(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_CELLS", filter_cells)
    rng = random.Random(1)
    vocabulary = ["a", "B", "c,", "é", "É", "7"]
    items = [
        rng.choices(vocabulary, k=size) for size in [*range(4, 16), 20, 30, 50]
    ] + [["a"] * 20, ["zebra"]]
    texts = []
    for _ in range(200):
        item = rng.choice(items)
        start = rng.choice([0, 0, 1, 5])
        excerpt = item[start : start + rng.choice([12, 13, 14, 50])]
        texts.append(
            rng.choices(vocabulary, k=rng.choice([0, 3, 300]))
            + excerpt * rng.randint(1, 2)
        )
    assert_matches_brute_force(
        spark,
        list(enumerate(map(" ".join, texts))),
        list(enumerate(map("\n".join, items))),
    )


def test_handles_edge_case_rows(spark):
    words = random_words(1, 20)
    item = " ".join(words)
    rows = [
        (1, None),
        (2, ""),
        (3, "--"),
        (4, item),
        (4, item),
        (4, "other"),
        (None, item.upper()),
    ]
    rows += [
        (5, " ".join(words[:10])),
        (6, " ".join(words[10:])),
        (7, f"{random_text(2, 200_000)} {item}"),
        (8, "no id"),
    ]
    assert_matches_brute_force(
        spark,
        rows,
        [(1, item), (1, item), (2, None), (3, "?"), (None, "No ID"), (10, item)],
    )


def test_drops_documents_at_five_percent_overlap(spark):
    item = random_text(1, 13)
    docs_df = make_documents(
        spark,
        [
            (1, f"{item} {random_text(2, 247)}"),
            (1, f"{item} {random_text(2, 248)}"),
            (2, None),
            (None, item),
        ],
    )
    clean_rows = collect_sorted_rows(
        drop_contaminated(docs_df, make_benchmark(spark, [(1, item)]))
    )
    assert clean_rows == [
        (1, f"{item} {random_text(2, 248)}", *CLASHING_NAMES),
        (2, None, *CLASHING_NAMES),
    ]


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])


def test_corpus_contamination_matches_reference_sql(spark, corpus_dir):
    expected = query_duckdb(
        corpus_dir, queries.BENCHMARK_CONTAMINATION_SQL, ["documents", "benchmark"]
    )
    assert any(expected["contaminated"].to_pylist())
    assert_rows_equal(queries.benchmark_contamination(spark, corpus_dir), expected)
