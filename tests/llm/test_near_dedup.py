import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm import queries
from shoptide.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from shoptide.llm.shingles import (
    OrderMinHash,
    are_similar,
    fold_parity_bitmap,
    build_parity_bitmap,
)
from shoptide.llm.texts import Texts
from tests.llm.support import (
    CLASHING_NAMES,
    make_documents,
    folded_words,
    random_text,
    random_words,
    reference_components,
)
from tests.support import collect_sorted_rows

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=40).map(
    lambda values: np.array(values, np.uint64)
)


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row = offsets
    for symbol in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_dedup(rows):
    """Pair each ID with its cluster's minimum ID, using full edit distance on all pairs that share enough shingles."""
    sequences = {}
    for doc_id, text in rows:
        words = folded_words(text)
        sequences[doc_id] = [
            hash(tuple(words[i : i + 5]) or text) for i in range(max(len(words) - 4, 1))
        ]
    shingle_counts = {
        doc_id: Counter(sequence) for doc_id, sequence in sequences.items()
    }

    def is_near_duplicate(left_id, right_id):
        min_len, max_len = sorted([len(sequences[left_id]), len(sequences[right_id])])
        if 5 * min_len < 4 * max_len or shingle_counts[left_id].keys().isdisjoint(
            shingle_counts[right_id]
        ):
            return False
        if (
            5 * (shingle_counts[left_id] & shingle_counts[right_id]).total()
            < 4 * max_len
        ):
            return False
        return (
            5 * edit_distance(sequences[left_id], np.array(sequences[right_id]))
            <= max_len
        )

    edges = [pair for pair in combinations(sequences, 2) if is_near_duplicate(*pair)]
    return sorted(reference_components(list(sequences), edges).items())


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for new_word in random_words(seed, n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [new_word] * rng.randint(0, 1)
    return " ".join(words)


@settings(deadline=None, max_examples=500)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_matches_full_edit_distance(left, right):
    similarity = 1 - edit_distance(left, right) / max(len(left), len(right))
    assert are_similar(left, right, similarity)
    assert not are_similar(left, right, similarity + 0.001)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_parity_bitmaps_give_lower_bound_on_edit_distance(left, right):
    bitmaps = build_parity_bitmap(left), build_parity_bitmap(right)
    hamming_distance = np.bitwise_count(
        np.bitwise_xor(
            *(fold_parity_bitmap(bitmap, min(map(len, bitmaps))) for bitmap in bitmaps)
        )
    ).sum()
    assert hamming_distance + abs(len(left) - len(right)) <= 2 * edit_distance(
        left, right
    )


def test_signatures_are_sensitive_to_order_and_repetition():
    words = random_words(1, 300)
    texts = [words, [*words, "end"], words[::-1], words[:3] * 2, words[:3] * 100]
    minhash = OrderMinHash(shingle_words=1)
    sequences = minhash.shingles(Texts.of([" ".join(text).encode() for text in texts]))
    base_sig, extended_sig, reversed_sig, two_repeats_sig, many_repeats_sig = map(
        minhash.signature, sequences
    )
    assert (base_sig == extended_sig).mean() > 0.8
    assert not (base_sig == reversed_sig).any()
    assert (two_repeats_sig == many_repeats_sig).mean() < 0.3


@pytest.mark.parametrize("block_size", [4096, 6])
def test_clusters_chains_and_shared_passages_match_brute_force(spark, block_size):
    base_words = random_words(1, 200)
    chain_words = random_words(2, 400)
    passage = random_text(3, 70)
    texts = [
        apply_random_edits(base_words, seed % 16, seed) for seed in range(100, 220)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 12)]
    texts += [
        f"{passage} {random_text(seed, 10 + seed % 40)}" for seed in range(300, 380)
    ]
    texts += [
        " ".join(base_words[100:] + base_words[:100]),
        *(random_text(seed, 60) for seed in range(400, 420)),
    ]
    rows = list(
        zip(random.Random(4).sample(range(1000), len(texts)), texts, strict=True)
    )
    clusters_df = find_near_duplicate_clusters(
        make_documents(spark, rows), block_size=block_size
    )
    assert collect_sorted_rows(
        clusters_df.select("doc_id", "class_id")
    ) == brute_force_dedup(rows)


def test_corpus_duplicates_match_brute_force(spark, corpus, corpus_dir):
    actual = collect_sorted_rows(
        queries.document_duplicates(spark, corpus_dir).select("doc_id", "class_id")
    )
    assert actual == brute_force_dedup(
        collect_sorted_rows(corpus.select("doc_id", "text"))
    )


LONG_TEXT = random_text(5, 60_000)
EDGE_CASE_ROWS = [
    *[(1, None), (2, None), (3, ""), (4, ""), (5, "?!"), (6, "...")],
    *[(7, "Hi there"), (8, "hi, THERE!"), (9, "hi"), (None, "hi")],
    *[
        (10, random_text(6, 30)),
        (10, random_text(6, 30)),
        (10, random_text(7, 30)),
        (None, random_text(8, 30)),
    ],
    *[(11, LONG_TEXT), (12, f"new {LONG_TEXT} ending")],
]


def test_handles_edge_case_rows(spark):
    assert collect_sorted_rows(
        find_near_duplicate_clusters(make_documents(spark, EDGE_CASE_ROWS))
    ) == [
        *[(None, None, 1, True), (None, 9, 2, False)],
        *[
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 2, True),
            (4, 3, 2, False),
            (5, 5, 1, True),
            (6, 6, 1, True),
        ],
        *[(7, 7, 2, True), (8, 7, 2, False), (9, 9, 2, True)],
        *[
            (10, 10, 1, True),
            (10, 10, 2, True),
            (10, 10, 2, True),
            (11, 11, 2, True),
            (12, 11, 2, False),
        ],
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    deduped_rows = collect_sorted_rows(
        drop_near_duplicates(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert [row[0] for row in deduped_rows] == [None, 1, 3, 5, 6, 7, 9, 10, 10, 11]
    assert all(
        row[:2] in EDGE_CASE_ROWS and list(row[2:]) == CLASHING_NAMES
        for row in deduped_rows
    )
