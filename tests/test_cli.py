"""CLI tests using plain text logs. All log lines are synthetic."""

import pytest

from shoptide.cli import COMMANDS, TopicInput, build_parser, main
from shoptide.sinks.console import print_rows
from shoptide.sinks.table import Table
from shoptide.sources import streams
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("command", [*COMMANDS, "query", "show", "held", "compact"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_job_preserves_text_file_order_across_runs(spark, tmp_path, capsys):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    command = [
        "login-pairs",
        f"--source=text://{logs_dir}",
        f"--output={tmp_path}/out",
        "--mode=catch-up",
        "--within=10",
    ]
    (logs_dir / "1.log").write_text("7,a,fail,100\n7,a,success,101\n")
    (logs_dir / "2.log").write_text("7,a,fail,102\n")
    main(command)
    (logs_dir / "3.log").write_text("7,a,fail,112\n")
    main(command)
    alerts_df = spark.read.parquet(f"{tmp_path}/out/alerts")
    assert collect_sorted_rows(alerts_df.select("first_fail_s", "last_fail_s")) == [
        (102, 112)
    ]

    main(["show", f"{tmp_path}/out/alerts"])
    stdout = capsys.readouterr().out
    assert "|alerts" in stdout and "login fail 2 times in 10s" in stdout
    main(["held", f"{tmp_path}/out"])
    assert "|last-failures" in capsys.readouterr().out


def test_reconciles_two_single_file_text_sources(spark, tmp_path):
    (tmp_path / "orders.txt").write_text("1,create,,90\n1,pay,a,100\n2,pay,b,100\n")
    (tmp_path / "receipts.txt").write_text("a,card,103\n")
    sources = [
        f"--{name}=text://{tmp_path}/{name}.txt" for name in ("orders", "receipts")
    ]
    main(["reconcile", *sources, f"--output={tmp_path}/out", "--mode=backlog"])
    assert spark.read.parquet(f"{tmp_path}/out/matched-pays").first().tx_id == "a"
    assert spark.read.parquet(f"{tmp_path}/out/unmatched-pays").first().tx_id == "b"


def test_loads_text_logs_and_saves_query_result(spark, awkward_dir, tmp_path):
    (tmp_path / "receipts.txt").write_text("a,card,103\nbroken\n")
    main(
        [
            "load-log",
            "--feed=receipt",
            f"--lines=text://{tmp_path}/receipts.txt",
            f"--output={tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected").select("seq", "line")
    ) == [(2, "broken")]
    (tmp_path / "more.txt").write_text("b,card,104\n")
    main(
        [
            "load-log",
            "--feed=receipt",
            f"--lines=text://{tmp_path}/more.txt",
            f"--output={tmp_path}/out",
        ]
    )
    (tmp_path / "last.txt").write_text("c,card,105\n")
    options = ["--first-seq=9", f"--lines=text://{tmp_path}/last.txt"]
    main(["load-log", "--feed=receipt", *options, f"--output={tmp_path}/out"])
    records_df = spark.read.parquet(f"{tmp_path}/out/records")
    assert collect_sorted_rows(records_df.select("seq", "tx_id")) == [
        (1, "a"),
        (3, "b"),
        (9, "c"),
    ]

    main(
        ["query", "feed_quality", f"--data={awkward_dir}", f"--save={tmp_path}/quality"]
    )
    assert spark.read.parquet(f"{tmp_path}/quality").count() == 7


def test_publish_lines_preserves_existing_seq_and_appends_new_lines(spark, tmp_path):
    def publish(name, text):
        (tmp_path / name).write_text(text)
        main(
            [
                "publish-lines",
                f"--lines=text://{tmp_path}/{name}",
                f"--output={tmp_path}/outbox",
            ]
        )

    publish("a.log", "same\nfirst\n")
    publish("b.log", "same\nsecond\n")
    publish("a.log", "same\nfirst\ngrown\n")
    publish("a.log", "same\nfirst\ngrown\n")
    publish("b.log", "same\nrotated\n")
    published_df = spark.read.parquet(f"{tmp_path}/outbox").selectExpr(
        "seq", "string(value)"
    )
    assert collect_sorted_rows(published_df) == list(
        enumerate(["same", "first", "same", "second", "grown", "same", "rotated"], 1)
    )


def test_show_respects_optional_limit_and_compact_merges_files(spark, tmp_path, capsys):
    for batch_id in range(2):
        Table(spark, tmp_path / "numbers").append_batch(spark.range(50), batch_id)
    for options, expected in (([], 100), (["--limit=3"], 3)):
        main(["show", f"{tmp_path}/numbers", *options])
        assert capsys.readouterr().out.count("|numbers|") == expected
    main(["compact", f"{tmp_path}/numbers", f"--save={tmp_path}/copy"])
    assert (
        spark.read.parquet(f"{tmp_path}/copy").count() == 100
        and len(list(tmp_path.glob("copy/*.parquet"))) == 1
    )


def test_passes_group_id_and_consumer_properties_to_kafka_source(monkeypatch):
    monkeypatch.setattr(
        streams,
        "topic_stream",
        lambda address, *rest: streams.kafka_options(address, *rest),
    )
    options = [
        "--source=a:1",
        "--output=out",
        "--group-id=shop",
        "--property=client.id=a=b",
    ]
    args = build_parser().parse_args(["consumer-progress", *options])
    assert TopicInput().stream(args.source, None, args).items() >= {
        ("kafka.group.id", "shop"),
        ("kafka.client.id", "a=b"),
    }


def test_console_sink_prints_all_stream_rows(spark, tmp_path, capsys):
    (tmp_path / "lines.txt").write_text("hello\n" * 50)
    query = print_rows(spark.readStream.text(str(tmp_path)), "greetings")
    try:
        query.processAllAvailable()
        assert capsys.readouterr().out.count("|greetings|hello|") == 50
    finally:
        query.stop()
