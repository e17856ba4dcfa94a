"""Tests for ingesting raw logs, text files and topics. All lines, including the malformed ones, are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptide.jobs import ingest
from shoptide.plans.ingest import BEHAVIOR_MERGE_SQL
from shoptide.session import default_settings
from shoptide.sinks.table import Table
from shoptide.sinks.text import write_feeds
from shoptide.sources import logs, streams, text, topics
from shoptide.sources.tables import (
    SCHEMAS,
    read_events,
    read_feed,
    read_table,
    table_path,
)
from shoptide.streaming.run import Run
from tests.awkward import SMALLEST
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    make_df,
    with_seq,
    collect_sorted_rows,
)


def make_log_lines(spark, raw_lines, start=1):
    return make_df(
        spark,
        with_seq(((line,) for line in raw_lines), start),
        "seq bigint, line string",
    )


def test_behaviour_line_validation(spark):
    expected_reasons = {
        f"+007,{SMALLEST},-0,,0,extra": None,
        "1,2,3,pv,4000000000": None,
        "1,2,3,pv": "too_few_fields",
        "x,2,3,pv,": "bad_time",
        "1,2,3,pv,5\n": "bad_time",
        "1,2,3,pv,4000000001": "bad_time",
        "1,2,2147483648,pv,5": "bad_id",
        "1 ,2,3,pv,5": "bad_id",
        "1e3,2,3,pv,5": "bad_id",
        "+,2,3,pv,5": "bad_id",
    }
    lines = make_log_lines(spark, expected_reasons)
    assert (
        dict(logs.BEHAVIOR.check(lines).select("line", "reason").collect())
        == expected_reasons
    )
    assert collect_sorted_rows(logs.BEHAVIOR.accepted(lines))[0] == (
        1,
        7,
        SMALLEST,
        0,
        "",
        0,
    )


def test_access_timestamps_are_parsed_in_given_time_zone(spark):
    lines = make_log_lines(
        spark, ["192.0.2.1  - 29/02/1972:08:00:00 -0500 GET /a%20b ignored"]
    )
    midnight = datetime(1972, 2, 29, tzinfo=UTC).timestamp()
    assert collect_sorted_rows(logs.ACCESS.accepted(lines)) == [
        (1, "192.0.2.1", "", midnight + 8 * 3600, "GET", "/a%20b")
    ]
    assert (
        logs.access_format("Asia/Shanghai").accepted(lines).first().epoch_s == midnight
    )


def test_overlapping_loads_deduplicate_and_failed_strict_load_writes_nothing(
    spark, tmp_path
):
    raw_lines = ["1,create,,10", "broken", "1,pay,t1,20", "2,create,,90000"]
    with pytest.raises(
        ingest.MalformedLineError, match="line 2 of the order log: too_few_fields"
    ):
        ingest.load_log(
            make_log_lines(spark, raw_lines), str(tmp_path), feed="order", strict=True
        )
    assert not list(tmp_path.iterdir())

    ingest.load_log(
        make_log_lines(spark, raw_lines[:1]), str(tmp_path), feed="order", strict=True
    )
    ingest.load_log(make_log_lines(spark, raw_lines[:2]), str(tmp_path), feed="order")
    table = ingest.load_log(
        make_log_lines(spark, raw_lines[1:], start=2), str(tmp_path), feed="order"
    )
    assert collect_sorted_rows(table.select("seq", "tx_id")) == [
        (1, ""),
        (3, "t1"),
        (4, ""),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected")) == [
        (2, "broken", "too_few_fields", "order")
    ]
    assert len(list(tmp_path.glob("records/shop_day=*"))) == 2


def test_audit_accounts_for_every_line(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "log_lines")
    for _ in range(2):
        rejected = ingest.audit_logs(lines, str(tmp_path))
    totals = spark.read.parquet(f"{tmp_path}/totals")
    assert_rows_equal(
        totals.selectExpr("feed", "accepted + rejected AS count"),
        lines.groupBy("feed").count(),
    )
    assert_rows_equal(
        totals.selectExpr("feed", "rejected AS count"), rejected.groupBy("feed").count()
    )


def test_incremental_merge_matches_full_merge(spark, awkward_dir, tmp_path):
    ingest.store_history(
        read_events(spark, awkward_dir, "behavior_events"), str(tmp_path)
    )
    history_files = set(tmp_path.glob("events/*/*.parquet"))
    lines = read_feed(spark, awkward_dir, "behavior")
    ingest.merge_behavior(lines.where("seq < 9000"), str(tmp_path))
    assert_rows_equal(
        ingest.merge_behavior(lines, str(tmp_path)),
        query_duckdb(awkward_dir, BEHAVIOR_MERGE_SQL),
    )
    assert history_files < set(tmp_path.glob("events/*/*.parquet"))


def test_publishing_to_outbox_is_idempotent(spark, tmp_path):
    for _ in range(2):
        ingest.publish_lines(
            make_log_lines(spark, ["", "é", "é"]), str(tmp_path), topic="views"
        )
    expected = [
        (1, "views", None, b""),
        (2, "views", None, b"\xc3\xa9"),
        (3, "views", None, b"\xc3\xa9"),
    ]
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == expected


def test_lines_are_numbered_across_files_and_input_splits(spark, tmp_path):
    raw_lines = [f"line {number}" * (number % 3) for number in range(3000)]
    Path(tmp_path, "b.log").write_text("\r\n".join(raw_lines[2000:]))
    Path(tmp_path, "a.log").write_text("\n".join(raw_lines[:2000]) + "\n")
    Path(tmp_path, "ab.log").touch()
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert collect_sorted_rows(text.read_lines(spark, str(tmp_path))) == list(
            enumerate(raw_lines, 1)
        )


def test_exported_feeds_round_trip(spark, tmp_path):
    raw_lines = [f"\ufeff{number}" for number in range(30)] + [
        "",
        "",
        " padded ",
        "tab\t",
        "\u2028",
    ]
    rows = with_seq((feed, line) for line in raw_lines for feed in ("login", "order"))
    write_feeds(
        make_df(spark, reversed(rows), SCHEMAS["log_lines"]), f"{tmp_path}/logs"
    )
    expected = [
        (feed, line_no, line)
        for feed in ("login", "order")
        for line_no, line in enumerate(raw_lines, 1)
    ]
    assert collect_sorted_rows(text.read_feeds(spark, f"{tmp_path}/logs")) == expected


def test_exported_logs_are_numbered_in_seq_order(spark, shop_dir, tmp_path):
    lines = read_table(spark, shop_dir, "log_lines")
    lines = lines.where(col("feed").isin(*logs.FORMATS) & ~col("line").rlike("[\r\n]"))
    write_feeds(lines, f"{tmp_path}/logs")
    expected = lines.selectExpr(
        "feed", "row_number() OVER (PARTITION BY feed ORDER BY seq) AS line_no", "line"
    )
    assert_rows_equal(text.read_feeds(spark, f"{tmp_path}/logs"), expected)


@pytest.mark.parametrize(
    "feed, line", [("../elsewhere", "text"), ("login", "two\nlines")]
)
def test_export_rejects_rows_that_cannot_round_trip(spark, tmp_path, feed, line):
    with pytest.raises(ValueError, match="line 2 "):
        write_feeds(
            make_df(
                spark, with_seq([("login", "fine"), (feed, line)]), SCHEMAS["log_lines"]
            ),
            f"{tmp_path}/logs",
        )
    assert not list(tmp_path.iterdir())


def test_topic_stream_respects_starting_offsets(spark, awkward_dir, tmp_path):
    path = table_path(awkward_dir, "behavior_messages")
    run = Run(spark, tmp_path)
    ingest.archive_topic(streams.topic_stream(path, start={1: 100}), run)
    assert collect_sorted_rows(
        run.table("archive").read().groupBy("partition_no").agg(F.min("msg_offset"))
    ) == [(0, 0), (1, 100)]
    with pytest.raises(ValueError, match="latest"):
        streams.topic_stream(path, start="latest")


def test_kafka_and_socket_source_options_and_records(spark):
    assert streams.kafka_options("a:1,b:2", "views", {0: 42}) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "views",
        "startingOffsets": '{"views": {"0": 42}}',
    }
    assert (
        streams.kafka_options("a:1", "views", "latest")["startingOffsets"] == "latest"
    )
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = make_df(
        spark,
        [(None, "é".encode(), "views", 3, 42, datetime.fromtimestamp(9, UTC))],
        schema,
    )
    assert collect_sorted_rows(topics.decode(topics.from_kafka_source(records))) == [
        (3, 42, 9, "ok", "é")
    ]

    assert streams.socket_options("logs.example:9999") == {
        "host": "logs.example",
        "port": "9999",
        "numPartitions": "1",
    }
    socket_stream = streams.raw_text_stream("socket://logs.example:9999")(
        spark.readStream
    )
    assert socket_stream.isStreaming and socket_stream.columns == ["line", "split"]
