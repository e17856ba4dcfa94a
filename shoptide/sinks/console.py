"""Console sink for inspecting job output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit
from pyspark.sql.streaming import StreamingQuery


def with_label(df: DataFrame, label: str | None) -> DataFrame:
    """Prepend ``label``, if given, as an ``output`` column so that several outputs can share one console."""
    return df if label is None else df.select(lit(label).alias("output"), "*")


def print_rows(
    df: DataFrame, label: str | None = None, limit: int | None = None
) -> StreamingQuery | None:
    """Print a batch DataFrame, or start a query that prints each micro-batch of a stream.

    All rows are printed unless ``limit`` is set. They are fetched one partition at a time, so the full
    result does not need to fit in driver memory.
    """
    if df.isStreaming:
        return df.writeStream.foreachBatch(
            lambda batch_df, _: print_rows(batch_df, label, limit)
        ).start()
    display_df = with_label(df if limit is None else df.limit(limit), label)
    string_cols = [
        coalesce(display_df[i].cast("string"), lit("NULL"))
        for i in range(len(display_df.columns))
    ]
    print(f"|{'|'.join(display_df.columns)}|")
    for (line,) in display_df.select(concat_ws("|", *string_cols)).toLocalIterator():
        print(f"|{line}|")
    return None
