import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptide.llm import queries
from shoptide.llm.embedding_dedup import SignHashing, find_near_duplicate_vectors
from shoptide.llm.tables import read_corpus_table
from shoptide.llm.tiles import TILE_KEYS, assign_to_tiles, map_tiles
from shoptide.session import settings
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import make_df, collect_sorted_rows


def make_embeddings(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return with_clashing_columns(spark.createDataFrame(table))


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    cluster_ids = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, cluster_ids[vec_id], cluster_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1), strict=True)
    )


@pytest.mark.parametrize("block_size", [1024, 20])
def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, block_size):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, 24))
    base_vectors = np.repeat(centroids, [150, 40, *[5] * 28], axis=0)
    chain = [
        np.cos(angle) * np.eye(24)[0] + np.sin(angle) * np.eye(24)[1]
        for angle in np.arange(15) * 0.3
    ]
    vectors = [
        *(base_vectors + 0.27 * rng.standard_normal(base_vectors.shape)),
        *chain,
        *[centroids[0]] * 60,
        3 * centroids[0],
    ]
    rows = [
        (int(vec_id), list(vector), int(vec_id % 7 == 0))
        for vec_id, vector in zip(rng.permutation(999), vectors)
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings(spark, rows), block_size=block_size)
    ) == brute_force_dedup(rows)


def test_corpus_embedding_duplicates_match_brute_force(spark, corpus_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, corpus_dir, "embeddings").select(
            "vec_id", "embedding", "label"
        )
    )
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, corpus_dir)
    ) == brute_force_dedup(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (12, [1.0, 1.0], None)
    ] * 2
    rows += [
        (20, [1.0, 1.0], 1),
        (20, [1.0, 1.0], 1),
        (21, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    rows += [(30, [1.0, 1.0, 0.0], 1), (31, [-1.0, -1.0], 1), (32, [1.0, 1.0], 2)]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings(spark, rows))
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in [*range(13), 12]),
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)],
        *((vec_id, 0, vec_id, True) for vec_id in (30, 31, 32)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(make_embeddings(spark, [])))
        == []
    )


@pytest.mark.parametrize("n_vectors", [100, 10**6])
def test_candidate_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    lsh = SignHashing.tuned(n_vectors, 0.93, 1e-5)
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.standard_normal((3000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    hamming_distances = np.bitwise_count(
        lsh.codes(base) ^ lsh.codes(0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal)
    )
    assert (
        (hamming_distances == 0).any(axis=1)
        & (hamming_distances.sum(axis=1) <= lsh.max_flips)
    ).mean() >= 0.999


def test_candidate_pairs_are_compared_once_in_bounded_tiles(spark):
    rows = [(1, node, node < 60) for node in range(100)] + [
        (2, node, False) for node in range(100, 104)
    ]
    tiled_df = assign_to_tiles(
        make_df(spark, rows, "bucket bigint, node bigint, settled boolean"), 10
    )
    assert (
        max(row["count"] for row in tiled_df.groupBy(*TILE_KEYS).count().collect())
        <= 40
    )

    def generate_pairs(tile):
        nodes = tile.rows["node"].to_pylist()
        pairs = sorted(
            {
                (min(a, b), max(a, b))
                for a in nodes[tile.left]
                for b in nodes[tile.right]
                if a != b
            }
        )
        return pa.record_batch(list(zip(*pairs, strict=True)), ["a", "b"])

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pair_counts = Counter(
            collect_sorted_rows(
                map_tiles(tiled_df, generate_pairs, "a bigint, b bigint")
            )
        )
    assert pair_counts == Counter(
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and not (a[2] and b[2])
    )
