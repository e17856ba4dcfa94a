"""Event time in epoch seconds: its valid range, the shop's calendar and time windows.

Nothing here depends on the session's time zone.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    timestamp_seconds,
    unix_seconds,
    window,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MAX_EPOCH_S = 4_000_000_000
SHOP_UTC_OFFSET = 8 * HOUR

Time = Column | str | int


def _to_seconds_column(time: Time) -> Column:
    return col(time) if isinstance(time, str) else lit(time)


def period_end_s(size: int, time: Time = "epoch_s", utc_offset: int = 0) -> Column:
    """The exclusive end of the period of ``size`` seconds that holds the time."""
    return (
        floor((_to_seconds_column(time) + utc_offset) / size) + 1
    ) * size - utc_offset


def period_end(size: int, time: Time = "epoch_s", utc_offset: int = 0) -> Column:
    """``period_end_s`` as an instant named ``window_end``."""
    return timestamp_seconds(period_end_s(size, time, utc_offset)).alias("window_end")


def shop_day(time: Time = "epoch_s", utc_offset: int = SHOP_UTC_OFFSET) -> Column:
    """The date that the shop's calendar shows at the time."""
    return date_from_unix_date(
        floor((_to_seconds_column(time) + utc_offset) / DAY).cast("int")
    ).alias("shop_day")


def format_utc(instant: Column) -> Column:
    """An instant in whole seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + make_dt_interval(secs=unix_seconds(instant))).cast("string")


@dataclass(frozen=True)
class Windows:
    """Half-open windows of ``size`` seconds. Window number ``k`` starts at ``k * slide``."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"windows need 0 < slide <= size, got size {self.size} and slide {self.slide}"
            )

    @property
    def overlap(self) -> int:
        """The most windows that one event can lie in."""
        return -(-self.size // self.slide)

    def first(self, time: Time = "epoch_s") -> Column:
        """The number of the earliest window that ends after the time."""
        return floor((_to_seconds_column(time) - self.size) / self.slide) + 1

    def last(self, time: Time = "epoch_s") -> Column:
        """The number of the latest window that has started by the time."""
        return floor(_to_seconds_column(time) / self.slide)

    def end_s(self, number: Column) -> Column:
        return number * self.slide + self.size

    def last_end_s(self, time: Time = "epoch_s") -> Column:
        """When the last window that holds the time ends."""
        return self.end_s(self.last(time))

    def end(self, number: Column) -> Column:
        return timestamp_seconds(self.end_s(number)).alias("window_end")

    def of(self, instant: Column | str) -> Column:
        """The same windows as a grouping column for a watermarked stream."""
        return window(instant, f"{self.size} seconds", f"{self.slide} seconds")


SLIDING_HOUR = Windows(HOUR, 5 * MINUTE)
