"""Group events into fixed-length periods anchored at their first event.

Each period's start depends on the previous period's start, which window functions cannot express. Each key's
events are therefore split into pages of bounded size, and each page is folded as an array. Most keys fit in one
page. For the rest, each page is first summarised by a transition table (``moves``) that maps every possible
incoming period to an outgoing period. Transitions compose, so combining them in a tree resolves the actual
incoming period of each page.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shoptide.operators.timeline import EVENT_ORDER, Timeline, count_if
from shoptide.session import get_shuffle_partitions
from shoptide.storage import materialize

# Maximum events per page, and the fan-in at each level of the transition tree.
_PAGE_SIZE = 256


def prepare_period_events(
    events: DataFrame, key: str, kind: Column, duration_s: Column
) -> DataFrame:
    """Project events to the input schema of ``build_anchored_periods``.

    ``duration_s`` is the length of a period opened by this kind of event, or null if the kind never opens one.
    """
    return events.select(
        key,
        "seq",
        "epoch_s",
        kind.alias("kind"),
        coalesce(duration_s, lit(-1)).cast("bigint").alias("lasts"),
        lit(1).cast("bigint").alias("n_events"),
        col("epoch_s").alias("last_s"),
    )


def build_anchored_periods(events: DataFrame, key: str) -> DataFrame:
    """Group the output of ``prepare_period_events`` into periods per key. The key must not be null.

    An event outside any period opens a new one, which runs through ``epoch_s + lasts`` and is never
    extended. Events of the same kind are added to it. The first event of a different kind closes it
    and does not open a period of its own.

    Each period is returned as its opening event, with ``n_events`` and ``last_s`` including the added
    events, so an open period can be passed back in as an event. ``ended`` is true if a different kind
    closed it, and ``settled_s`` is the second at which it was closed or expired.
    """
    pages = materialize(_paginate_events(events, key), "event-pages")
    max_page = pages.agg(F.max("page")).first()[0]
    if not max_page:
        return _folded(pages, key, lit(None))

    is_single_page = (col("page") == 0) & (size("events") < _PAGE_SIZE)
    # Pages are compute-heavy for their size, so repartition explicitly to keep AQE from coalescing them.
    multi_page = pages.where(~is_single_page).repartition(
        get_shuffle_partitions(pages.sparkSession), key, "page"
    )
    with_incoming = multi_page.join(
        _resolve_incoming_periods(
            _compute_page_transitions(multi_page, key), key, max_page
        ).hint("shuffle_hash"),
        [key, "page"],
    )
    # A period that spans pages yields one partial result per page, and these are merged below.
    carried_period = when(
        ~col("entering.ended"),
        col("entering").withField("n_events", lit(0).cast("bigint")),
    )
    merged_periods = (
        _folded(with_incoming, key, carried_period)
        .groupBy(key, "seq", "epoch_s", "kind", "lasts")
        .agg(F.sum("n_events"), F.max("last_s"), F.max("ended"), F.min("settled_s"))
    )
    return _folded(pages.where(is_single_page), key, lit(None)).union(merged_periods)


def _paginate_events(events: DataFrame, key: str) -> DataFrame:
    """Collect a sorted ``events`` array per key and ``page``, representing each event as the period it would open."""
    initial_state = lit(False).alias("ended"), (col("epoch_s") + col("lasts")).alias(
        "settled_s"
    )
    period_struct = struct(
        *EVENT_ORDER, "kind", "lasts", "n_events", "last_s", *initial_state
    )
    numbered = Timeline.of(events, [key]).before(_number=count_if()).rows
    page = floor(col("_number") / _PAGE_SIZE).alias("page")
    return numbered.groupBy(key, page).agg(
        sort_array(collect_list(period_struct)).alias("events")
    )


def _is_open(period: Column, event: Column) -> Column:
    return ~period["ended"] & (event["epoch_s"] <= period["settled_s"])


def _advance_period(period: Column, event: Column) -> Column:
    """Return the latest period after applying the event."""
    updated = period.withField(
        "n_events", period["n_events"] + event["n_events"]
    ).withField("last_s", event["last_s"])
    closed = period.withField("ended", lit(True)).withField(
        "settled_s", event["epoch_s"]
    )
    next_state = when(period["kind"] == event["kind"], updated).otherwise(closed)
    return when(_is_open(period, event), next_state).otherwise(event)


def _folded(pages: DataFrame, key: str, entering: Column) -> DataFrame:
    """Fold each page's events into periods, using the incoming period ``entering`` as the initial state."""

    def apply_event(acc: Column, event: Column) -> Column:
        latest = element_at(acc, -1)
        completed = when(
            _is_open(latest, event), F.slice(acc, 1, size(acc) - 1)
        ).otherwise(acc)
        return concat(completed, array(_advance_period(latest, event)))

    periods = aggregate(
        "events", array(coalesce(entering, _null_like(col("events")[0]))), apply_event
    )
    columns = (
        "seq",
        "epoch_s",
        "kind",
        "lasts",
        "n_events",
        "last_s",
        "ended",
        "settled_s",
    )
    return (
        pages.select(key, inline(periods))
        .where(col("lasts") >= 0)
        .select(key, *columns)
    )


def _compute_page_transitions(pages: DataFrame, key: str) -> DataFrame:
    """Compute each page's transition table (``moves``) and the latest expiry of an incoming period (``reach``).

    An incoming period must have the previous event's kind, and the outcome depends only on the last event it covers.
    """
    previous_events = pages.select(
        key, (col("page") + 1).alias("page"), element_at("events", -1).alias("previous")
    )
    previous = col("previous")
    first_mismatch_pos = array_position(
        transform("events", lambda event: event["kind"] == previous["kind"]), False
    )
    event_times = F.slice(
        "events.epoch_s",
        1,
        when(first_mismatch_pos > 0, first_mismatch_pos.cast("int")).otherwise(
            _PAGE_SIZE
        ),
    )

    def compute_outgoing(through_s: Column) -> Column:
        latest = aggregate(
            "events", previous.withField("settled_s", through_s), _advance_period
        )
        return when(
            latest["ended"] | ~latest["seq"].eqNullSafe(previous["seq"]), latest
        )

    with_previous = pages.join(previous_events, [key, "page"], "left").withColumn(
        "reach", previous["settled_s"]
    )
    return with_previous.select(
        key, "page", "reach", _build_transition_table(event_times, compute_outgoing)
    )


def _build_transition_table(
    event_times: Column, compute_outgoing: Callable[[Column], Column]
) -> Column:
    """Build ``moves``, which maps the last event time an incoming period covers (-1 for none) to the outgoing period.

    The outgoing period (``leaving``) is null if the incoming period is still open at the end of the page.
    """
    candidate_times = array_union(
        array(lit(-1).cast("bigint")),
        F.filter(event_times, lambda ts: ts <= col("reach")),
    )
    transitions = transform(
        candidate_times,
        lambda ts: struct(ts.alias("through_s"), compute_outgoing(ts).alias("leaving")),
    )
    return transitions.alias("moves")


def _apply_transition(transitions: Column, period: Column, through_s: Column) -> Column:
    """Return the latest period after a page. A null period represents an earlier one that expires at ``through_s``."""
    expiry_s = when(period["ended"], -1).otherwise(
        coalesce(period["settled_s"], through_s)
    )
    return coalesce(
        element_at(
            F.filter(
                transitions, lambda transition: transition["through_s"] <= expiry_s
            ),
            -1,
        )["leaving"],
        period,
    )


def _resolve_incoming_periods(
    page_transitions: DataFrame, key: str, max_page: int
) -> DataFrame:
    """Resolve each page's incoming period (``entering``) from the transition tables.

    Each level of recursion reduces the rows per key by a factor of up to ``_PAGE_SIZE``.
    """
    parent_page = floor(col("page") / _PAGE_SIZE).alias("page")
    child_pages = sort_array(collect_list(struct("page", "reach", "moves"))).alias(
        "parts"
    )
    page_groups = materialize(
        page_transitions.groupBy(key, parent_page).agg(child_pages), "page-moves"
    )
    null_period = _null_like(col("parts")[0]["moves"][0]["leaving"])

    def compute_outgoing(through_s: Column) -> Column:
        return aggregate(
            "parts",
            null_period,
            lambda period, child: _apply_transition(child["moves"], period, through_s),
        )

    def append_outgoing(acc: Column, child: Column) -> Column:
        return concat(
            acc, array(_apply_transition(child["moves"], element_at(acc, -1), lit(-1)))
        )

    if max_page < _PAGE_SIZE:
        with_incoming = page_groups.withColumn("entering", null_period)
    else:
        event_times = flatten("parts.moves")["through_s"]
        composed = page_groups.withColumn("reach", col("parts")[0]["reach"])
        composed = composed.select(
            key, "page", "reach", _build_transition_table(event_times, compute_outgoing)
        )
        with_incoming = page_groups.join(
            _resolve_incoming_periods(composed, key, max_page // _PAGE_SIZE),
            [key, "page"],
        )
    exploded = with_incoming.select(
        key, "page", posexplode(aggregate("parts", array("entering"), append_outgoing))
    )
    page = (col("page") * _PAGE_SIZE + col("pos")).alias("page")
    return exploded.where(col("pos") < _PAGE_SIZE).select(
        key, page, col("col").alias("entering")
    )


def _null_like(value: Column) -> Column:
    return when(lit(False), value)
