"""Near-duplicate document detection using Order MinHash buckets, banded alignment and connected components.

Exact duplicates are first collapsed into a single node. Every pair of texts that shares a bucket is then
covered without enumerating all pairs:

1. Each member is aligned with its bucket's most central member. This connects a group of near-duplicates
   of any size with about one alignment per text.
2. If a bucket still contains multiple groups, their members are compared in tiles of bounded size. An exact lower
   bound on the edit distance prunes nearly all of those pairs, and the rest are aligned. Texts that fall into a hot
   bucket only because they quote the same passage are filtered out beforehand by an exact, linear-time test.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shoptide.llm.keys import (
    content_key,
    hint_shuffle_hash,
    document_join_condition,
    with_node_ids,
)
from shoptide.llm.shingles import (
    OrderMinHash,
    are_similar,
    max_edit_distance,
    fold_parity_bitmap,
    label_shingle_occurrences,
    build_parity_bitmap,
)
from shoptide.llm.texts import iter_text_chunks, make_text_udf, to_utf8
from shoptide.llm.tiles import Tile, assign_to_tiles, map_tiles
from shoptide.operators.graphs import connected_components, join_node_values
from shoptide.operators.hot_keys import HotKeys, skew_join
from shoptide.storage import materialize, materialize_with_cleanup


def find_near_duplicate_clusters(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: OrderMinHash = OrderMinHash(),
    block_size: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag per document.

    Two texts are linked if their word shingle sequences have an edit similarity of at least ``threshold``,
    ignoring ASCII case and punctuation. Each cluster is a connected component, and its smallest ``doc_id`` is both
    the cluster id and the document to keep. Texts without words match only identical texts, and null texts match
    only each other. Duplicate rows get identical results. A row with a null id is kept only if every id in its
    cluster is null.
    """
    return materialize_with_cleanup(
        lambda: _assign_clusters(documents, threshold, minhash, block_size).drop("key"),
        "duplicates",
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    minhash: OrderMinHash = OrderMinHash(),
    block_size: int = 4096,
) -> DataFrame:
    """Keep exactly one full row per cluster from ``find_near_duplicate_clusters``, even if rows are duplicated."""

    def find_duplicates() -> DataFrame:
        cluster_members = _assign_clusters(
            documents, threshold, minhash, block_size
        ).where(col("class_size") > 1)
        row_counts = cluster_members.groupBy("doc_id", "key", "kept").count()
        return row_counts.where(~col("kept") | (col("count") > 1))

    duplicates = materialize_with_cleanup(find_duplicates, "surplus-documents")
    unique_docs = documents.join(
        hint_shuffle_hash(duplicates),
        document_join_condition(documents, duplicates),
        "left_anti",
    )
    repeated_keys = duplicates.where("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = documents.join(
        repeated_keys, document_join_condition(documents, repeated_keys), "left_semi"
    )
    return unique_docs.union(
        repeated_docs.groupBy(content_key("text"))
        .agg(first(struct("*")).alias("row"))
        .select("row.*")
    )


def _assign_clusters(
    documents: DataFrame, threshold: float, minhash: OrderMinHash, block_size: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError(f"the similarity threshold must be in (0, 1], got {threshold}")
    documents = documents.select("doc_id", "text")
    buckets = _map_shingles(minhash, minhash.signature, "array<bigint>").alias(
        "buckets"
    )
    signatures = with_node_ids(
        documents.select("doc_id", content_key("text").alias("key"), buckets),
        "sketches",
    )
    dedup_aggs = (
        F.min("node").alias("node"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
    )
    distinct_texts = materialize(
        signatures.groupBy("key").agg(*dedup_aggs, first("buckets").alias("buckets")),
        "distinct-texts",
    )

    nodes = distinct_texts.drop("buckets")
    candidates = _find_candidate_nodes(distinct_texts)
    candidate_keys = nodes.join(candidates, "node", "left_semi")
    texts = documents.join(
        hint_shuffle_hash(candidate_keys),
        document_join_condition(documents, candidate_keys),
    ).select("node", "text")
    texts = materialize(texts.distinct(), "candidate-texts")
    groups = _cluster_candidates(candidates, texts, threshold, minhash, block_size)

    grouped = nodes.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    grouped = materialize(
        grouped.where((col("copies") > 1) | groups["node"].isNotNull()), "grouped-texts"
    )
    canonical_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "key")).alias(
        "first"
    )
    clusters = materialize(
        grouped.groupBy("group").agg(canonical_doc, F.sum("copies").alias("size")),
        "classes",
    )
    is_singleton = col("size").isNull()
    doc_id = col("doc_id")
    canonical_id = col("first.doc_id")
    clusters_by_text = skew_join(grouped.select("key", "group"), clusters, "group")
    return skew_join(
        signatures.select("doc_id", "key"), clusters_by_text, "key", "left"
    ).select(
        "doc_id",
        "key",
        coalesce(canonical_id, doc_id).alias("class_id"),
        coalesce("size", lit(1)).alias("class_size"),
        (
            is_singleton
            | (doc_id.eqNullSafe(canonical_id) & (col("key") == col("first.key")))
        ).alias("kept"),
    )


def _map_shingles(
    minhash: OrderMinHash, func: Callable[[np.ndarray], object], return_type: str
) -> Column:
    """Apply ``func`` to the shingles of each row's ``text`` in a UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_text_udf(
        lambda texts: pa.array(map(func, minhash.shingles(texts)), arrow_type),
        return_type,
    )("text")


def _find_candidate_nodes(signatures: DataFrame) -> DataFrame:
    """Return each ``node`` that shares ``buckets`` with others, with those buckets' total size as ``centrality``."""
    members = signatures.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").count().where(col("count") > 1), "shared-buckets"
    )
    bucket_aggs = collect_list("bucket").alias("buckets"), F.sum("count").alias(
        "centrality"
    )
    return materialize(
        skew_join(members, shared_buckets, "bucket").groupBy("node").agg(*bucket_aggs),
        "candidates",
    )


def _cluster_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    threshold: float,
    minhash: OrderMinHash,
    block_size: int,
) -> DataFrame:
    """Assign each candidate ``node`` to a ``group`` of near-duplicates."""
    members = candidates.select(
        "node", "centrality", explode("buckets").alias("bucket")
    )
    centre = max_by("node", struct("centrality", "node")).alias("centre")
    centres = materialize(members.groupBy("bucket").agg(centre), "centres")
    hot_buckets = HotKeys.of(members, "bucket")
    centre_pairs = hot_buckets.join(members.drop("centrality"), centres).where(
        col("node") != col("centre")
    )
    centre_pairs = materialize(
        centre_pairs.select("bucket", "node", "centre"), "spokes"
    )
    edges = _verify_candidate_pairs(
        centre_pairs.select(col("node").alias("a"), col("centre").alias("b")),
        texts,
        threshold,
        minhash,
    )
    groups = _merge_linked_groups(
        candidates.select("node", col("node").alias("group")), edges
    )

    unresolved = _get_unresolved_bucket_members(
        centre_pairs.drop("centre").join(groups, "node"), hot_buckets
    )
    unresolved = _prune_hot_buckets(unresolved, texts, threshold, minhash, block_size)
    edges = _verify_candidate_pairs(
        _find_candidate_pairs(unresolved, texts, threshold, minhash, block_size),
        texts,
        threshold,
        minhash,
    )
    cross_group_edges = join_node_values(materialize(edges, "bridges"), groups)
    return _merge_linked_groups(
        groups,
        cross_group_edges.select(col("group_a").alias("a"), col("group_b").alias("b")),
    )


def _merge_linked_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``edges`` (``a``, ``b``) and return the updated ``group`` of each ``node``."""
    merged = skew_join(
        groups,
        connected_components(edges).withColumnRenamed("node", "group"),
        "group",
        "left",
    )
    return materialize(
        merged.select("node", coalesce("component", "group").alias("group")), "groups"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, minhash: OrderMinHash
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose texts meet the similarity threshold."""

    def iter_shingles(batch: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batch):
            yield from minhash.shingles(chunk)

    @arrow_udf("boolean")
    def is_similar(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        shingle_pairs = zip(iter_shingles(texts_a), iter_shingles(texts_b), strict=True)
        return pa.array(
            [are_similar(a, b, threshold) for a, b in shingle_pairs], pa.bool_()
        )

    text_pairs = join_node_values(materialize(pairs.distinct(), "pairs"), texts)
    return text_pairs.where(
        is_similar.asNondeterministic()(to_utf8("text_a"), to_utf8("text_b"))
    ).select("a", "b")


def _get_unresolved_bucket_members(
    members: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    """Return the members of buckets with multiple groups, flagging each bucket's largest group as ``settled``."""
    mixed_buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("group", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_open"),
        )
        .where(col("n_open") > 0)
    )
    unresolved = hot_buckets.join(members, materialize(mixed_buckets, "mixed-buckets"))
    return materialize(
        unresolved.withColumn("settled", col("group") == col("largest")).drop(
            "largest"
        ),
        "undecided",
    )


def _prune_hot_buckets(
    members: DataFrame,
    texts: DataFrame,
    threshold: float,
    minhash: OrderMinHash,
    block_size: int,
) -> DataFrame:
    """Drop texts from hot buckets if they can't match a text from another group in those buckets.

    A match requires at least the fraction ``threshold`` of a text's shingles to also occur in other groups.
    """
    is_hot = col("n_open") > block_size
    if members.where(is_hot).isEmpty():
        return members

    labelled_shingles = _map_shingles(
        minhash,
        lambda shingles: label_shingle_occurrences(shingles).view(np.int64),
        "array<bigint>",
    )
    hot_texts = texts.join(
        members.where(is_hot).select("node", "group").distinct(), "node"
    )
    hot_texts = hot_texts.select("node", "group", labelled_shingles.alias("shingles"))
    exploded = materialize(hot_texts, "crowd").withColumns(
        {"length": F.size("shingles"), "shingle": explode("shingles")}
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("is_shared")
    )
    shared = skew_join(
        exploded.drop("shingles"),
        materialize(shingle_flags.where("is_shared"), "shared-shingles"),
        "shingle",
    )
    candidates = (
        shared.groupBy("node", "length")
        .count()
        .where(col("count") >= col("length") * threshold - 1e-6)
    )
    retained_members = members.where(is_hot).join(candidates, "node", "left_semi")
    return materialize(
        members.where(~is_hot).unionByName(retained_members), "undecided"
    )


def _find_candidate_pairs(
    members: DataFrame,
    texts: DataFrame,
    threshold: float,
    minhash: OrderMinHash,
    block_size: int,
) -> DataFrame:
    """Return the cross-group pairs (``a``, ``b``) within each bucket that pass the parity bitmap filter."""

    def compute_sketch(shingles: np.ndarray) -> tuple:
        return len(shingles), build_parity_bitmap(shingles), minhash.signature(shingles)

    sketch_col = _map_shingles(
        minhash, compute_sketch, "length bigint, parities binary, buckets array<bigint>"
    ).alias("outline")
    sketches = (
        texts.join(members, "node", "left_semi")
        .select("node", sketch_col)
        .select("node", "outline.*")
    )
    tiled_members = assign_to_tiles(members.drop("n_open"), block_size).join(
        sketches, "node"
    )
    return map_tiles(
        tiled_members,
        lambda tile: _find_candidate_pairs_in_tile(tile, threshold),
        "a bigint, b bigint",
    )


def _find_candidate_pairs_in_tile(
    tile: Tile, threshold: float
) -> pa.RecordBatch | None:
    """Compare each member with longer ones that pass the length filter, folding their parity bitmaps to match its own.

    A pair that collides in multiple hash tables is emitted only for the first of those tables.
    """
    rows = tile.rows.take(np.argsort(tile.rows["length"].to_numpy(), kind="stable"))
    nodes, groups, lengths, blocks = (
        rows[name].to_numpy() for name in ("node", "group", "length", "block")
    )
    buckets = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)
    earlier_buckets = buckets[:, : np.argmax(buckets[0] == rows["bucket"][0].as_py())]
    parities = rows["parities"].to_pylist()
    max_edits = max_edit_distance(lengths, threshold)
    window_ends = np.searchsorted(lengths - max_edits, lengths, "right").tolist()
    bitmap_sizes = [len(parity) for parity in parities]
    pairs, bitmaps, fold_start = [], np.empty((0, 0), np.uint64), 0
    for i, (size, window_end) in enumerate(zip(bitmap_sizes, window_ends, strict=True)):
        candidates = np.arange(i + 1, window_end)
        candidates = candidates[
            (groups[candidates] != groups[i])
            & (tile.is_diagonal | (blocks[candidates] != blocks[i]))
        ]
        if not len(candidates):
            continue
        if size != 8 * bitmaps.shape[1]:
            fold_start, fold_end = (
                i,
                window_ends[np.searchsorted(bitmap_sizes, size, "right") - 1],
            )
            bitmaps = np.stack(
                [
                    fold_parity_bitmap(parity, size)
                    for parity in parities[fold_start:fold_end]
                ]
            )
        hamming_distances = np.bitwise_count(
            bitmaps[candidates - fold_start] ^ bitmaps[i - fold_start]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            hamming_distances + lengths[candidates] - lengths[i]
            <= 2 * max_edits[candidates]
        ]
        candidate_nodes = nodes[
            candidates[(earlier_buckets[candidates] != earlier_buckets[i]).all(axis=1)]
        ]
        if len(candidate_nodes):
            pairs.append(
                [
                    np.minimum(nodes[i], candidate_nodes),
                    np.maximum(nodes[i], candidate_nodes),
                ]
            )
    return (
        pa.record_batch(list(np.concatenate(pairs, axis=1)), ["a", "b"])
        if pairs
        else None
    )
