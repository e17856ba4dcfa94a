"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that operators use for their own intermediate and output columns.
CLASHING_NAMES = [
    "key",
    "node",
    "row",
    "label",
    "score",
    "count",
    "words",
    "lines",
    "removed_lines",
    "kept",
    "a.b",
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns that operators must ignore and preserve."""
    return with_clashing_columns(make_df(spark, rows, "doc_id bigint, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns)
    )


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def folded_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_components(nodes: Sequence[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
