"""Funnel analysis over an ordered sequence of stages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from shoptide.operators.timeline import EVENT_ORDER, Timeline, least


def compute_funnel(
    events: DataFrame,
    group_col: str,
    member_col: str,
    stages: Mapping[str, Column],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Count the members of each group who reached each stage after completing all earlier stages in order.

    Requires at least two ``stages`` and returns one count column per stage. Events that tie on ``order`` count
    as in order. Groups where no member reached the first stage are excluded.
    """
    (
        *early_stages,
        (penultimate_stage, penultimate_condition),
        (last_stage, last_condition),
    ) = stages.items()
    position = struct(*order)

    # Match greedily: the earliest qualifying event for a stage leaves the most candidates for the next.
    timeline = Timeline.of(events, [group_col, member_col], order)
    is_in_order = lit(True)
    for stage, condition in early_stages:
        timeline = timeline.overall(
            **{stage: least(when(condition & is_in_order, position))}
        )
        is_in_order = position >= col(stage)
    members = timeline.rows.groupBy(group_col, member_col).agg(
        *(F.min(stage).alias(stage) for stage, _ in early_stages),
        F.min(when(penultimate_condition & is_in_order, position)).alias(
            penultimate_stage
        ),
        F.max(when(last_condition, position)).alias(last_stage),
    )
    members = members.withColumn(
        last_stage, when(col(last_stage) >= col(penultimate_stage), col(last_stage))
    )
    counts = members.groupBy(group_col).agg(
        *(count(stage).alias(stage) for stage in stages)
    )
    return counts.where(col(next(iter(stages))) > 0)
