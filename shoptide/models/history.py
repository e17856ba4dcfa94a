"""The latest event time, used as the reference point for time-based holdout splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_max_event_time(events: DataFrame) -> int:
    """Return the maximum ``epoch_s``, or 0 if there are no events."""
    return events.agg(F.max("epoch_s")).first()[0] or 0
