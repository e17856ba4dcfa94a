"""Format definitions and parsers that convert the six raw text logs to typed records.

Lines are split on every separator, with no quoting or trimming. Extra trailing fields are ignored
and empty strings are preserved. Both batch and streaming DataFrames are supported.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    unix_seconds,
    when,
)

from shoptide.functions.clock import MAX_EPOCH_S

# Field validation errors in priority order. The first that applies becomes the line's rejection reason.
FIELD_ERROR_REASONS = ("bad_time", "bad_id", "empty_url")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ACCESS_TIME_PATTERN = (
    r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}):((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])\z"
)


@dataclass(frozen=True)
class Field:
    """A log field. ``parse`` returns null for invalid input, which rejects the line with ``fault`` as the reason."""

    name: str
    parse: Callable[[Column], Column] = lambda text: text
    fault: str | None = None

    def is_bad(self, value: Column) -> Column:
        if self.fault == "bad_time":
            return value.isNull() | ~value.between(0, MAX_EPOCH_S)
        return value.isNull()


def _integer_field(
    name: str, data_type: str = "bigint", fault: str = "bad_id"
) -> Field:
    return Field(
        name,
        lambda text: when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)),
        fault,
    )


def _access_time_field(time_zone: str) -> Field:
    """Build a field that parses ``dd/MM/yyyy:HH:mm:ss`` to epoch seconds.

    The text is rewritten in ISO order and cast, so that no parser setting can make parsing more lenient.
    """
    iso_replacement = f"$3-$2-$1 $4 {ZoneInfo(time_zone).key}"

    def parse(text: Column) -> Column:
        timestamp = regexp_replace(
            text, _ACCESS_TIME_PATTERN, iso_replacement
        ).try_cast("timestamp_ltz")
        return when(text.rlike(_ACCESS_TIME_PATTERN), unix_seconds(timestamp))

    return Field("epoch_s", parse, "bad_time")


_EPOCH_S_FIELD = _integer_field("epoch_s", fault="bad_time")


@dataclass(frozen=True)
class LogFormat:
    """The line format of one feed. A ``None`` entry in ``fields`` marks a field to skip."""

    feed: str
    fields: tuple[Field | None, ...]
    separator: str = ","

    def check(self, lines: DataFrame) -> DataFrame:
        """Parse ``line`` into typed columns and add a rejection ``reason``, which is null for valid lines."""
        tokens = split("line", self.separator, len(self.fields) + 1)
        field_indexes = {
            field: lit(index) for index, field in enumerate(self.fields) if field
        }
        return _parse_and_validate(lines, tokens, lit(len(self.fields)), field_indexes)

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Return the parsed records of valid lines, keeping all input columns except ``line``."""
        return self.check(lines).where(col("reason").isNull()).drop("line", "reason")

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return malformed lines unchanged, with their rejection ``reason``."""
        return (
            self.check(lines)
            .where(col("reason").isNotNull())
            .select(*lines.columns, "reason")
        )


def access_format(time_zone: str = "UTC") -> LogFormat:
    """Build the web access log format. Timestamps are parsed in ``time_zone``, ignoring the line's own zone."""
    url_field = Field("url", lambda text: when(text != "", text), "empty_url")
    fields = (
        Field("ip"),
        Field("user_id"),
        None,
        _access_time_field(time_zone),
        None,
        Field("http_method"),
        url_field,
    )
    return LogFormat("access", fields, separator=" ")


ACCESS = access_format()
BEHAVIOR = LogFormat(
    "behavior",
    (
        _integer_field("user_id"),
        _integer_field("item_id"),
        _integer_field("category_id", "int"),
        Field("behavior"),
        _EPOCH_S_FIELD,
    ),
)
AD_CLICK = LogFormat(
    "ad_click",
    (
        _integer_field("user_id"),
        _integer_field("ad_id"),
        Field("province"),
        Field("city"),
        _EPOCH_S_FIELD,
    ),
)
LOGIN = LogFormat(
    "login",
    (_integer_field("user_id"), Field("ip"), Field("login_state"), _EPOCH_S_FIELD),
)
ORDER = LogFormat(
    "order",
    (_integer_field("order_id"), Field("event_type"), Field("tx_id"), _EPOCH_S_FIELD),
)
RECEIPT = LogFormat("receipt", (Field("tx_id"), Field("pay_channel"), _EPOCH_S_FIELD))

FORMATS = {
    log_format.feed: log_format
    for log_format in (BEHAVIOR, ACCESS, AD_CLICK, LOGIN, ORDER, RECEIPT)
}


def validate_mixed_feeds(log_lines: DataFrame) -> DataFrame:
    """Validate lines from any mix of feeds in one scan, adding ``epoch_s`` and ``reason`` (null for valid lines)."""

    def lookup_by_feed(values: Mapping[str, int | str]) -> Column:
        return get(lit([values.get(feed) for feed in FORMATS]), "_format")

    field_indexes: dict[Field, dict[str, int]] = {}
    for feed, log_format in FORMATS.items():
        for index, field in enumerate(log_format.fields):
            if field and field.fault:
                field_indexes.setdefault(field, {})[feed] = index
    aliased_field_indexes = {
        replace(field, name=f"_field_{i}"): lookup_by_feed(index_by_feed)
        for i, (field, index_by_feed) in enumerate(field_indexes.items())
    }

    min_fields = lookup_by_feed(
        {feed: len(log_format.fields) for feed, log_format in FORMATS.items()}
    )
    tokens = split(
        "line",
        lookup_by_feed(
            {feed: log_format.separator for feed, log_format in FORMATS.items()}
        ),
        min_fields + 1,
    )
    reason = when(min_fields.isNull(), "unknown_feed").otherwise(col("reason"))
    indexed_df = log_lines.withColumn(
        "_format", array_position(lit(list(FORMATS)), col("feed")).cast("int") - 1
    )
    event_time = coalesce(
        *(field.name for field in aliased_field_indexes if field.fault == "bad_time")
    ).alias("epoch_s")
    return _parse_and_validate(
        indexed_df, tokens, min_fields, aliased_field_indexes
    ).select(*log_lines.columns, event_time, reason.alias("reason"))


def _parse_and_validate(
    lines: DataFrame,
    tokens: Column,
    min_fields: Column,
    field_indexes: Mapping[Field, Column],
) -> DataFrame:
    """Parse each field from its index in ``tokens`` and add the rejection ``reason``. A null index skips the field."""
    field_cols = [
        field.parse(get("_texts", index)).alias(field.name)
        for field, index in field_indexes.items()
    ]
    record = struct((size("_texts") >= min_fields).alias("_complete"), *field_cols)
    # The inline generator blocks predicate pushdown, which would make downstream filters parse the line again.
    parsed_df = lines.withColumn("_texts", tokens).select("*", inline(array(record)))

    reason = when(~col("_complete"), "too_few_fields")
    for error_reason in FIELD_ERROR_REASONS:
        for field, index in field_indexes.items():
            if field.fault == error_reason:
                reason = reason.when(
                    index.isNotNull() & field.is_bad(col(field.name)), error_reason
                )
    return parsed_df.withColumn("reason", reason).drop("_texts", "_complete")
