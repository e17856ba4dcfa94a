"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are written to scratch tables in shared storage, so losing an executor costs only one pass.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from shoptide.operators.hot_keys import HotKeys, skew_join
from shoptide.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from shoptide.storage import materialize, materialize_with_cleanup, create_scratch_dir

# A star graph contracts in two passes under a fixed node ordering, so reuse each ordering for several passes.
_PASSES_PER_ORDERING = 4

_STEPS_PER_PASS = 8
_EDGES_PER_SHARD = 50_000

_STEP = """(
    SELECT /*+ SHUFFLE_HASH(scores) */ target AS id, max(edges.shards) AS shards, sum(score * share) AS score
    FROM {edges} AS edges JOIN {scores} AS scores USING ({keys})
    GROUP BY target
)"""
_COPY_TO_SHARDS = (
    "(SELECT id, explode(sequence(0, shards - 1)) AS shard, score FROM {scores})"
)

# Every PageRank iteration has the same known size and no skew, so replanning and recompiling only add overhead.
_REPEATED_STEPS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected ``edges`` (``a``, ``b``) with its ``component`` label.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.
    Each pass contracts every node into its minimum neighbour under a random ordering, which collapses
    paths of any length in a logarithmic number of passes (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    return materialize_with_cleanup(lambda: _label_by_contraction(edges), "components")


def join_node_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` (``node``, ``x``) to both endpoints of ``edges`` (``a``, ``b``), adding ``x_a`` and ``x_b``.

    The edges should be materialized. High-degree nodes are salted to spread their edges across tasks.
    """
    _, value_col = values.columns
    joined = edges
    for endpoint in ("a", "b"):
        joined = HotKeys.of(edges, endpoint).join(
            joined, values.toDF(endpoint, f"{value_col}_{endpoint}")
        )
    return joined


def _label_by_contraction(edges: DataFrame) -> DataFrame:
    remaining = _deduplicate_edges(edges, "a", "b")
    levels = []
    while not remaining.isEmpty():
        parents = materialize(
            _find_min_neighbours(remaining, len(levels) // _PASSES_PER_ORDERING),
            "parents",
        )
        levels.append(parents)
        remaining = _deduplicate_edges(
            join_node_values(remaining, parents), "parent_a", "parent_b"
        )

    labels = remaining.limit(0).toDF("node", "component")
    for parents in reversed(levels):
        labelled = skew_join(
            parents, labels.withColumnRenamed("node", "parent"), "parent", "left"
        )
        labels = labelled.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame, a_col: str, b_col: str) -> DataFrame:
    normalized = edges.select(
        least(a_col, b_col).alias("a"), greatest(a_col, b_col).alias("b")
    )
    return materialize(normalized.where(col("a") != col("b")).distinct(), "links")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``parent``, the node with the lowest hash among itself and its neighbours."""
    rank_a = xxhash64(lit(seed), "a")
    rank_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("parent"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("parent", "rank").alias("parent"))


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Add the PageRank ``score`` of each ``node`` to ``nodes``.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. ``follow`` is the damping factor: the
    probability of following an outgoing edge rather than teleporting to a random node. Dangling nodes always
    teleport. Iteration stops when no score's relative change over a full pass exceeds ``tolerance``.
    """
    if not 0 <= follow < 1:
        raise ValueError(f"the chance to follow a move must be in [0, 1), got {follow}")
    outgoing = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("_weight"),
        ceil(count("*") / _EDGES_PER_SHARD).alias("_shards"),
    )
    indexed_nodes = nodes.join(outgoing, "node", "left").withColumn(
        "_id", monotonically_increasing_id()
    )
    indexed_nodes = materialize(indexed_nodes.fillna(1, "_shards"), "nodes")
    n_nodes = indexed_nodes.count()
    if n_nodes == 0:
        return nodes.withColumn("score", lit(0.0))

    transitions = materialize(
        _build_transition_edges(indexed_nodes, n_nodes, edges, follow), "edges"
    )
    scores = _run_power_iteration(transitions, tolerance).where(col("id") >= 0)
    total = scores.agg(F.sum("score")).first()[0]
    normalized_scores = scores.select(
        col("id").alias("_id"), (col("score") / total).alias("score")
    )
    return indexed_nodes.join(normalized_scores, "_id").select(*nodes.columns, "score")


def _build_transition_edges(
    indexed_nodes: DataFrame, size: int, edges: DataFrame, follow: float
) -> DataFrame:
    """Build the transition matrix as an edge list, where ``id`` sends a ``share`` of its score to ``target``.

    Virtual node -1 holds the teleport mass, so an iteration needs no global sum. The edges of high-degree
    nodes are split into several shards, and ``shards`` is the target's shard count.
    """
    teleport_id = lit(-1).cast("bigint")
    teleport_shards = lit(math.ceil(size / _EDGES_PER_SHARD)).cast("bigint")
    teleport_prob = when(col("_weight").isNull(), 1.0).otherwise(1 - follow)
    targets = indexed_nodes.select("node", "_id", "_shards", teleport_prob).toDF(
        "target_node", "target", "shards", "jumps"
    )
    sources = indexed_nodes.select("node", "_id", "_shards", "_weight").toDF(
        "source", "id", "own_shards", "all_weight"
    )

    damped_edges = (
        edges.withColumnRenamed("target", "target_node")
        .join(sources, "source")
        .join(targets, "target_node")
        .withColumn("share", follow * col("weight") / col("all_weight"))
    )
    from_teleport = targets.withColumns(
        {"id": teleport_id, "own_shards": teleport_shards, "share": lit(1 / size)}
    )
    incoming = from_teleport.unionByName(damped_edges.select(*from_teleport.columns))
    to_teleport = (
        incoming.groupBy("id", "own_shards")
        .agg(F.sum(col("share") * col("jumps")).alias("share"))
        .withColumns({"target": teleport_id, "shards": teleport_shards})
    )
    transitions = to_teleport.unionByName(incoming.select(*to_teleport.columns))
    return transitions.select(
        "id",
        pmod(xxhash64("target"), "own_shards").alias("shard"),
        "target",
        "shards",
        "share",
    )


def _run_power_iteration(edges: DataFrame, tolerance: float) -> DataFrame:
    """Iterate from the teleport distribution until the scores converge. The edges are shuffled only once."""
    spark = edges.sparkSession
    n_edges, max_shards = edges.agg(count("*"), F.max("shards")).first()
    join_keys = ["id", "shard"] if max_shards > 1 else ["id"]
    n_partitions = min(
        get_shuffle_partitions(spark), 1 + math.ceil(n_edges / _EDGES_PER_SHARD)
    )
    scores = edges.where(col("id") < 0).select(
        col("target").alias("id"), "shards", col("share").alias("score")
    )
    scratch_dirs, max_change = [], math.inf
    with settings(
        spark, _REPEATED_STEPS | {SHUFFLE_PARTITIONS: str(n_partitions)}
    ), _cached_view(edges, join_keys) as edges_view:
        while max_change > tolerance:
            previous_scores = scores.select("id", col("score").alias("before"))
            scratch_dirs.append(create_scratch_dir(spark, "scores"))
            scores = scratch_dirs[-1].store(
                spark.sql(_build_iteration_sql(edges_view, join_keys), scores=scores)
            )
            max_change = (
                scores.join(previous_scores, "id")
                .agg(F.max(F.abs(col("before") / col("score") - 1)))
                .first()[0]
            )
    for scratch_dir in scratch_dirs[:-1]:
        scratch_dir.discard()
    return scores


def _build_iteration_sql(edges: str, keys: Sequence[str]) -> str:
    """Unroll several iterations over ``{scores}`` into one SQL statement.

    Spark analyses this much faster than a chain of DataFrame calls.
    """
    statement = "{scores}"
    for _ in range(_STEPS_PER_PASS):
        scores = (
            _COPY_TO_SHARDS.format(scores=statement) if "shard" in keys else statement
        )
        statement = _STEP.format(edges=edges, scores=scores, keys=", ".join(keys))
    return statement


@contextmanager
def _cached_view(rows: DataFrame, keys: Sequence[str]) -> Iterator[str]:
    """Yield the name of a cached temporary view of ``rows``, partitioned by ``keys``.

    A named view is needed because passing the DataFrame as an argument to ``spark.sql`` would uncache it.
    """
    view_name = f"edges_{uuid.uuid4().hex}"
    rows.repartition(*keys).createTempView(view_name)
    try:
        rows.sparkSession.catalog.cacheTable(view_name)
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
