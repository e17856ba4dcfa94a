"""Exact top-N item co-occurrence, even when a few baskets contain most of the catalogue.

Regular baskets are self-joined in blocks. The largest baskets skip the self-join: each item records its membership
of them in a bitset. Items with the same bitset have identical co-occurrence counts in those baskets, so only the
first few per bitset can reach the top N without also co-occurring in a regular basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptide.operators.ranking import top_n
from shoptide.storage import materialize

_LARGE_FROM = 200
_MOST_LARGE_BASKETS = 64


def find_top_cooccurrences(basket_items: DataFrame, top: int) -> DataFrame:
    """Find the ``top`` most frequently co-occurring items for each item.

    Returns ``thing``, ``rn``, ``other``, ``n_shared``, and the two items' basket counts, ``n_own`` and ``n_other``.
    Ties are broken by ascending ``other``. ``basket_items`` must contain distinct (``basket``, ``thing``) rows
    and should be materialized, as it is read several times.
    """
    basket_sizes = materialize(
        basket_items.groupBy("basket").count().where(col("count") >= _LARGE_FROM),
        "basket-sizes",
    )
    large_baskets = [
        row.basket
        for row in basket_sizes.orderBy(desc("count"), "basket").take(
            _MOST_LARGE_BASKETS
        )
    ]
    is_large = col("basket").isin(large_baskets)
    basket_bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        array_position(lit(large_baskets), col("basket")) - 1,
    )
    bitset = bit_or(when(is_large, basket_bit).otherwise(0)).alias("bits")
    items = materialize(
        basket_items.groupBy("thing").agg(F.count("*").alias("n_own"), bitset), "things"
    )

    pairs = _generate_pairs_by_block(
        basket_items.where(~is_large), basket_sizes
    ).withColumn("n_shared", lit(1))
    if large_baskets:
        pairs = pairs.unionByName(
            _find_top_pairs_by_bitset(items, top + 1).withColumn("n_shared", lit(0))
        )
    pair_counts = (
        pairs.where(col("thing") != col("other"))
        .groupBy("thing", "other")
        .agg(F.sum("n_shared").alias("n_shared"))
        .join(items.toDF("other", "n_other", "other_bits"), "other")
        .join(items, "thing")
        .withColumn(
            "n_shared",
            col("n_shared") + bit_count(col("bits").bitwiseAND(col("other_bits"))),
        )
    )
    ranked = top_n(pair_counts, ["thing"], "other", top, by="n_shared")
    return ranked.select("thing", "rn", "other", "n_shared", "n_own", "n_other")


def _generate_pairs_by_block(
    basket_items: DataFrame, basket_sizes: DataFrame
) -> DataFrame:
    """Generate all (``thing``, ``other``) pairs per basket. Baskets in ``basket_sizes`` are split across tasks."""
    n_blocks = coalesce(ceil(col("count") / _LARGE_FROM), lit(1))
    with_sizes = basket_items.join(basket_sizes, "basket", "left")
    left = with_sizes.select(
        "basket", pmod(xxhash64("thing"), n_blocks).alias("block"), "thing"
    )
    all_blocks = explode(sequence(lit(0), n_blocks - 1)).alias("block")
    right = with_sizes.select("basket", all_blocks, col("thing").alias("other"))
    return left.join(right, ["basket", "block"]).select("thing", "other")


def _find_top_pairs_by_bitset(items: DataFrame, count: int) -> DataFrame:
    """Pair each item with the ``count`` items that share the most large baskets with it. May include self-pairs."""
    candidates = top_n(
        items.where(col("bits") != 0), ["bits"], "thing", count, by="bits"
    )
    bit_positions = F.filter(
        sequence(lit(0), lit(_MOST_LARGE_BASKETS - 1)),
        lambda pos: bit_get("bits", pos) == 1,
    )
    candidates = materialize(
        candidates.select("bits", "thing", "rn", explode(bit_positions).alias("place")),
        "first-things",
    )
    matches = (
        candidates.where("rn = 1")
        .select("bits", "place")
        .join(candidates.selectExpr("place", "thing AS other"), "place")
    )
    top_matches = materialize(
        top_n(
            matches.groupBy("bits", "other").count(),
            ["bits"],
            "other",
            count,
            by="count",
        ),
        "best-things",
    )
    return items.join(top_matches, "bits").select("thing", "other")
