import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, lit, when

from shoptide.llm.token_counts import (
    DELETE,
    INSERT,
    RETRACT,
    REVISE,
    TokenLedger,
    build_token_count_changes,
    build_delete_changes,
)
from shoptide.storage import Location
from tests.llm.support import make_documents
from tests.support import make_df, collect_sorted_rows


def make_changes(spark, rows):
    schema = "change string, doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint"
    return make_df(spark, rows, schema)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def test_incremental_totals_match_full_recompute_after_each_batch(spark, ledger):
    rng, active_rows, expected_totals = random.Random(1), [], []
    choices = (
        [INSERT, INSERT, REVISE, DELETE],
        [None, *range(15)],
        ["web", None],
        ["en", "de"],
        "ab",
        [None, 3, 10**10],
    )
    for batch_id in range(4):
        batch = [tuple(map(rng.choice, choices)) for _ in range(30)]
        batch += batch[:5]
        assert ledger.apply(make_changes(spark, batch), batch_id)
        for change_type, doc_id, _, _, version, _ in batch:
            active_rows = [
                row
                for row in active_rows
                if row[1] != doc_id
                or change_type == INSERT
                or (change_type == REVISE and row[4] != version)
            ]
        active_rows += [row for row in batch if row[0] != DELETE]
        doc_counts = Counter(row[2:5] for row in active_rows)
        expected_totals.append(
            {
                (*key, n, sum(row[5] or 0 for row in active_rows if row[2:5] == key))
                for key, n in doc_counts.items()
            }
        )
    assert [
        Counter(collect_sorted_rows(ledger.totals(batch_id))) for batch_id in range(4)
    ] == list(map(Counter, expected_totals))


def test_batch_is_applied_exactly_once_after_crash_and_replay(
    spark, ledger, tmp_path, monkeypatch
):
    batch_df = make_changes(spark, [(INSERT, 1, "web", "en", "a", 5)])

    def fail_write(*_):
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "write_once", fail_write)
        ledger.apply(batch_df, 3)
    assert collect_sorted_rows(ledger.totals()) == []
    assert [TokenLedger(spark, str(tmp_path)).apply(batch_df, 3) for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "a", 1, 5)]


def test_changes_with_before_images_do_not_read_history(spark, ledger, tmp_path):
    old_row = (1, "web", "en", "a", 5)
    unchanged_row = (2, "web", "en", "a", 7)
    ledger.apply(make_changes(spark, [(INSERT, *old_row), (INSERT, *unchanged_row)]), 0)
    history_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("batches/0-*/entries/*.parquet")
    }
    assert history_files
    # Deliberately corrupt the first batch's entries so that any attempt to read them fails.
    for file in history_files:
        file.write_bytes(b"damaged")
    ledger.apply(
        make_changes(spark, [(RETRACT, *old_row), (INSERT, 1, "web", "de", "a", 6)]), 1
    )
    assert collect_sorted_rows(ledger.totals()) == [
        ("web", "de", "a", 1, 6),
        ("web", "en", "a", 1, 7),
    ]

    for file, content in history_files.items():
        file.write_bytes(content)
    ledger.apply(make_changes(spark, [(DELETE, *old_row)]), 2)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "a", 1, 7)]


def test_rejects_out_of_order_and_invalid_batches(spark, ledger):
    assert ledger.apply(make_changes(spark, []), 5)
    with pytest.raises(ValueError, match="comes after"):
        ledger.apply(make_changes(spark, []), 4)
    with pytest.raises(PySparkException, match="unknown kind"):
        ledger.apply(make_changes(spark, [(None, 1, "web", "en", "a", 5)]), 6)
    assert collect_sorted_rows(ledger.totals()) == []


def test_documents_are_counted_rolled_up_and_deleted(spark, ledger):
    docs_df = make_documents(
        spark, [(1, "ab"), (1, "ab"), (2, None), (3, ""), (4, "x" * 10**6)]
    )
    docs_df = docs_df.withColumns(
        {"source": lit("web"), "lang": when(col("doc_id") < 4, "en")}
    )
    ledger.apply(build_token_count_changes(docs_df, {"chars": length("text")}), 0)
    ledger.apply(build_delete_changes(docs_df), 1)
    assert collect_sorted_rows(
        ledger.rollup(as_of=0)
        .where("all_sources")
        .select("all_langs", "lang", "n_docs", "n_tokens")
    ) == [
        (False, None, 1, 10**6),
        (False, "en", 4, 4),
        (True, None, 5, 10**6 + 4),
    ]
    assert collect_sorted_rows(ledger.totals()) == []
