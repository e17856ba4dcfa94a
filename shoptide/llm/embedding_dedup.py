"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002), exact cosine and connected components.

Identical vectors are deduplicated into one weighted node. Only the nodes' sign codes are shuffled for every hash
table; a full vector is joined only into the tiles where it has a candidate match. Tiles return edge counts and a
spanning forest, so a cluster of near-duplicates is never materialized as pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from shoptide.llm.keys import content_key, with_node_ids
from shoptide.llm.texts import configure_arrow_batch_size
from shoptide.llm.tiles import TILE_KEYS, Tile, assign_to_tiles, map_tiles
from shoptide.operators.graphs import connected_components
from shoptide.operators.hot_keys import skew_join
from shoptide.storage import materialize, materialize_with_cleanup

_VECTORS_PER_BUCKET = 64
_FEWEST_BITS, _MOST_BITS = 8, 30


@dataclass(frozen=True)
class SignHashing:
    """LSH with ``tables`` codes of ``bits`` sign bits each. ``max_flips`` caps a candidate pair's total Hamming distance."""

    bits: int
    tables: int
    max_flips: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> "SignHashing":
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate`` for pairs at the threshold."""
        n_bits = min(
            max((n_vectors // _VECTORS_PER_BUCKET).bit_length(), _FEWEST_BITS),
            _MOST_BITS,
        )
        flip_prob = max(math.acos(threshold) / math.pi, 1e-6)
        n_tables = math.ceil(
            math.log(miss_rate / 2) / math.log1p(-((1 - flip_prob) ** n_bits))
        )
        # Allocate the other half of the miss rate to the Hamming distance limit, using Hoeffding's inequality.
        margin = math.sqrt(n_bits * n_tables * math.log(2 / miss_rate) / 2)
        return cls(
            n_bits, n_tables, math.ceil(n_bits * n_tables * flip_prob + margin), seed
        )

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash code for every table."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.tables * self.bits)
        )
        signs = (_rescale_vectors(vectors) @ planes > 0).reshape(
            len(vectors), self.tables, self.bits
        )
        return (signs @ (1 << np.arange(self.bits))).astype(self.code_type)

    def candidates(self, tile: Tile) -> np.ndarray:
        """Return a left-by-right mask of candidate pairs, excluding pairs that share a bucket in an earlier table."""
        codes = np.frombuffer(
            b"".join(tile.rows["codes"].to_pylist()), self.code_type
        ).reshape(-1, self.tables)
        left, right = codes[tile.left], codes[tile.right]
        table_idx = tile.rows["table"][0].as_py()
        is_candidate = np.empty((len(left), len(right)), bool)
        for start in range(0, len(left), 64):
            distances = np.bitwise_count(left[start : start + 64, None] ^ right)
            is_candidate[start : start + 64] = (
                distances.sum(axis=2) <= self.max_flips
            ) & distances[:, :, :table_idx].all(axis=2)
        return np.triu(is_candidate, 1) if tile.is_diagonal else is_candidate


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-5,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows directly linked),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has that id).
    Pairs below the threshold are never linked. A pair exactly at the threshold is missed with probability
    at most ``miss_rate``, regardless of input size.

    A vector has no links if its label is null, if it is null, empty or all zeros, or if it has a null or
    non-finite element. Vectors of different dimensions are never linked. Repeated rows count as duplicates of
    each other. A row with a null id is linked as usual, but never provides the component id and is never kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the cosine threshold must be in (0, 1], got {threshold}")
    configure_arrow_batch_size(embeddings_df.sparkSession)
    return materialize_with_cleanup(
        lambda: _cluster_vectors(embeddings_df, threshold, miss_rate, block_size, seed),
        "vector-duplicates",
    )


def _cluster_vectors(
    embeddings_df: DataFrame,
    threshold: float,
    miss_rate: float,
    block_size: int,
    seed: int,
) -> DataFrame:
    key = when(_is_comparable(), content_key("label", "embedding"))
    vectors_df = embeddings_df.select("vec_id", "label", "embedding").withColumn(
        "key", key
    )
    grouped = vectors_df.where(col("key").isNotNull()).groupBy(
        "key", "label", "embedding"
    )
    nodes_df = with_node_ids(
        grouped.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "vectors",
    )

    max_label_count = (
        nodes_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = SignHashing.tuned(max_label_count, threshold, miss_rate, seed)
    edges_df = materialize(
        _find_similarity_edges(nodes_df, lsh, threshold, block_size), "vector-links"
    )

    components_df = (
        nodes_df.select("key", "node", "copies", "first_id")
        .join(
            edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(
            connected_components(
                edges_df.select(col("node").alias("a"), col("root").alias("b"))
            ),
            "node",
            "left",
        )
        .withColumn("n_links", col("copies") - 1 + coalesce("n_links", lit(0)))
        .withColumn("component", coalesce("component", "node"))
    )
    components_df = materialize(components_df, "vector-components")
    min_ids_df = materialize(
        components_df.groupBy("component").agg(F.min("first_id").alias("smallest")),
        "smallest-ids",
    )
    component_id = coalesce("smallest", "vec_id")
    keys_df = materialize(vectors_df.select("vec_id", "key"), "vector-keys")
    return skew_join(
        keys_df, skew_join(components_df, min_ids_df, "component"), "key", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.cast("bigint").alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _is_comparable() -> Column:
    all_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return (
        col("label").isNotNull()
        & all_finite
        & exists("embedding", lambda value: value != 0)
    )


def _find_similarity_edges(
    nodes_df: DataFrame, lsh: SignHashing, threshold: float, block_size: int
) -> DataFrame:
    """Return one row per linked ``node`` per tile, with its link count ``n_links`` and its component ``root`` in that tile."""

    @arrow_udf("binary")
    def compute_sign_codes(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.empty((len(vectors), lsh.tables), lsh.code_type)
        for length in np.unique(lengths):
            codes[lengths == length] = lsh.codes(
                _to_matrix(vectors.filter(lengths == length))
            )
        return pa.array([row.tobytes() for row in codes], pa.binary())

    candidate_columns = [*TILE_KEYS, "block", "node", "table"]

    def filter_candidates(tile: Tile) -> pa.RecordBatch | None:
        is_candidate = lsh.candidates(tile)
        if not is_candidate.any():
            return None
        return tile.rows.select(candidate_columns).filter(
            _sum_neighbor_weights(tile, is_candidate, np.ones(len(tile.rows), bool)) > 0
        )

    def verify_candidates(tile: Tile) -> pa.RecordBatch:
        vectors = _rescale_vectors(_to_matrix(tile.rows["embedding"]))
        norms = np.linalg.norm(vectors, axis=1)
        similarities = (
            vectors[tile.left]
            @ vectors[tile.right].T
            / np.outer(norms[tile.left], norms[tile.right])
        )
        label_ids = tile.rows["label"].dictionary_encode().indices.to_numpy()
        adjacency = (
            lsh.candidates(tile)
            & (similarities >= threshold)
            & (label_ids[tile.left, None] == label_ids[tile.right])
        )
        n_links = _sum_neighbor_weights(tile, adjacency, tile.rows["copies"].to_numpy())
        node_ids = tile.rows["node"].to_numpy()
        edges = pa.record_batch(
            {
                "node": node_ids,
                "n_links": n_links,
                "root": node_ids[_find_component_roots(tile, adjacency)],
            }
        )
        return edges.filter(n_links > 0)

    blocking_key = xxhash64("label", size("embedding")).alias("space")
    codes_df = materialize(
        nodes_df.select(
            "node", blocking_key, compute_sign_codes("embedding").alias("codes")
        ),
        "sign-codes",
    )
    bytes_per_code = lsh.code_type.itemsize
    code = substring("codes", col("table") * bytes_per_code + 1, bytes_per_code)
    bucketed_df = codes_df.withColumn(
        "table", explode(sequence(lit(0), lit(lsh.tables - 1)))
    ).select(
        xxhash64("space", "table", code).alias("bucket"),
        "node",
        "table",
        "codes",
        lit(False).alias("settled"),
    )
    tiled_df = assign_to_tiles(bucketed_df, block_size)
    candidates_df = map_tiles(
        tiled_df, filter_candidates, tiled_df.select(*candidate_columns).schema.toDDL()
    )
    candidate_vectors_df = candidates_df.join(codes_df.drop("space"), "node").join(
        nodes_df.select("node", "label", "embedding", "copies"), "node"
    )
    return map_tiles(
        candidate_vectors_df,
        verify_candidates,
        "node bigint, n_links bigint, root bigint",
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _sum_neighbor_weights(
    tile: Tile, adjacency: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each row in the tile, return the total weight of its neighbours."""
    totals = np.zeros(len(weights), np.int64)
    totals[tile.left] += adjacency @ weights[tile.right]
    totals[tile.right] += weights[tile.left] @ adjacency
    return totals


def _find_component_roots(tile: Tile, adjacency: np.ndarray) -> np.ndarray:
    """For each row, return the smallest row index in its connected component within the tile."""
    src, dst = np.nonzero(adjacency)
    dst = dst + tile.right.start
    roots = np.arange(len(tile.rows))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
