"""Compute, diff and format top-N rankings per window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    format_string,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoptide.functions.clock import Windows, format_utc
from shoptide.operators.windows import explode_runs

# Format arguments: window end, number of ranked entries, then one line per entry.
_REPORT_TEMPLATE = "统计时间：%s.0\n=============== Top%d ===============\n%s\n\n\n"


def top_n(
    df: DataFrame, groups: Sequence[str], key: str, n: int, by: str = "cnt"
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank ``rn``, ordered by ``by`` descending, then ``key`` ascending.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles only ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*groups).orderBy(desc(by), key))
    return df.withColumn("rn", rank).where(col("rn") <= n)


def top_n_of_runs(
    runs: DataFrame,
    windows: Windows,
    key: str,
    n: int,
    by: str = "cnt",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute ``top_n`` per window and group from run-length encoded totals.

    A run outranked by ``n`` others with the same window range can't reach the top ``n`` in any of those
    windows, so it is pruned before exploding. The remaining row count doesn't grow with key cardinality.
    """
    candidates = top_n(runs, ["first", "last", *groups], key, n, by).drop("rn")
    return top_n(explode_runs(candidates, windows), ["window_end", *groups], key, n, by)


def diff_rankings(entries: DataFrame) -> DataFrame:
    """Return the additions and retractions that turn the old ranking into the new one.

    ``entries`` contains both: old rows with ``is_add`` false and new rows with it true. Unchanged entries cancel out.
    """
    entry_cols = [name for name in entries.columns if name != "is_add"]
    net_changes = entries.groupBy(*entry_cols).agg(
        F.sum(when(col("is_add"), 1).otherwise(-1)).alias("_balance")
    )
    return net_changes.where(col("_balance") != 0).select(
        (col("_balance") > 0).alias("is_add"), *entry_cols
    )


def apply_changelog(changelog: DataFrame) -> DataFrame:
    """Return the entries that remain after applying all additions and retractions."""
    return diff_rankings(changelog).where("is_add").drop("is_add")


def format_reports(ranked: DataFrame, key: str, line_format: str) -> DataFrame:
    """Format one text report per window. ``line_format`` takes the rank, key and count."""
    rankings = ranked.groupBy("window_end").agg(
        sort_array(collect_list(struct("rn", key, "cnt"))).alias("places")
    )
    lines = transform(
        "places",
        lambda entry: format_string(line_format, entry["rn"], entry[key], entry["cnt"]),
    )
    report = format_string(
        _REPORT_TEMPLATE,
        format_utc(col("window_end")),
        size("places"),
        array_join(lines, "\n"),
    )
    return rankings.select("window_end", report.alias("report"))
