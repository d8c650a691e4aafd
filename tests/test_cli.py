"""End-to-end tests for each CLI subcommand."""

import shlex
from unittest.mock import Mock

import pytest

from tests.support import live
from tests.support.compare import assert_same_rows
from tickloom import cli
from tickloom.catalog import load_reference_sql, discover_reports
from tickloom.cli import main
from tickloom.session import KAFKA_CONNECTOR
from tickloom.sources.brokers import KafkaBroker
from tickloom.sources.http import HttpApi


@pytest.fixture
def tickloom(spark, small_tables, tmp_path, capsys):
    def run_cli(command):
        main(shlex.split(command.format(data=small_tables.path, tmp=tmp_path)), spark)
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_report(tickloom):
    assert [line.split()[0] for line in tickloom("list").splitlines()] == sorted(
        discover_reports()
    )


def test_report_saves_to_parquet(spark, tickloom, small_tables, tmp_path):
    tickloom("report fetch_health --data {data} --save {tmp}/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        small_tables.sql(load_reference_sql(discover_reports()["fetch_health"])),
    )


def test_published_lines_are_consumed_once(tickloom, tmp_path):
    (tmp_path / "typed").mkdir()
    (tmp_path / "typed" / "a.txt").write_text(
        '[{"symbol": "ABC", "price": 2}]\nhello\n'
    )
    tickloom("publish-lines {tmp}/typed --broker {tmp}/topics")
    assert "bad_json" in tickloom(
        "inspect quotes --broker {tmp}/topics --from 2020-01-01"
    )
    assert "ABC" in tickloom(
        "consume --broker {tmp}/topics --checkpoint {tmp}/progress"
    )
    assert tickloom("consume --broker {tmp}/topics --checkpoint {tmp}/progress") == ""
    tickloom(
        "rekey --broker {tmp}/topics --target {tmp}/by-symbol --checkpoint {tmp}/rekeying"
    )
    assert "ABC" in tickloom("inspect --broker {tmp}/by-symbol --strict")


def test_consume_resumes_from_group_offsets_with_all_sinks(
    spark, tickloom, small_tables, tmp_path
):
    tickloom(
        "consume --broker {data}/topic_messages.parquet --checkpoint {tmp}/progress --parquet {tmp}/rows "
        "--take-over archiver {data}/offset_commits.parquet --dashboard {tmp}/latest "
        "--database 'jdbc:derby:memory:{tmp};create=true' quotes"
    )
    unconsumed_offsets = {
        row[1:3]
        for row in live.expected_unconsumed_messages(small_tables, "archiver")
        if row[0] == "quotes"
    }
    expected = [
        quote
        for quote in live.expected_quotes_with_lineage(small_tables)
        if quote[:2] in unconsumed_offsets
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rows").drop("batch_id"), expected)


FEEDS_ARGS = "--feeds {data}/feeds.parquet"
RECORDING_ARGS = "--recording {data}/api_responses.parquet"
PRODUCER_ARGS = f"{FEEDS_ARGS} {RECORDING_ARGS} --broker {{tmp}}/topics --work {{tmp}}"
BROKER_ARGS = "--broker {data}/topic_messages.parquet"
HISTORY_ARGS = "--history {data}/quote_history.parquet"


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        (f"fetch {PRODUCER_ARGS}", "outcome"),
        (f"poll {PRODUCER_ARGS} --polls 2", "published"),
        (f"run {PRODUCER_ARGS} --polls 1", "changesPercentage"),
        (f"store {BROKER_ARGS} --out {{tmp}}/out --checkpoint {{tmp}}/progress", ""),
        (f"maintain bars {BROKER_ARGS} --out {{tmp}}/out", "open_price"),
        (f"layers {BROKER_ARGS} --out {{tmp}}/out --rebuild", "n_topics"),
        (
            f"mirror {BROKER_ARGS} --target {{tmp}}/out --checkpoint {{tmp}}/progress",
            "",
        ),
        (f"infer {RECORDING_ARGS} --save {{tmp}}/out", "inferred_type"),
        (
            f"guarded-fetch --calls {{data}}/api_responses.parquet {FEEDS_ARGS} {RECORDING_ARGS} --out {{tmp}}/out",
            "remaining",
        ),
        (
            f"enrich {BROKER_ARGS} --listings {{data}}/symbol_listings.parquet --out {{tmp}}/out",
            "sector",
        ),
        (
            f"alerts {HISTORY_ARGS} --rules {{data}}/alert_rules.parquet --out {{tmp}}/out",
            "fired_at",
        ),
        (f"validate {HISTORY_ARGS} --out {{tmp}}/out", "bad_price"),
        (f"daily-bars {HISTORY_ARGS} --out {{tmp}}/out --before 2025-03-11", "n_loads"),
    ],
    ids=lambda value: value.partition(" ")[0],
)
def test_subcommand_runs_and_writes_parquet(tickloom, tmp_path, line, shown):
    assert shown in tickloom(line)
    assert any(tmp_path.rglob("*.parquet"))


def test_compacts_then_backfills_archive(tickloom):
    assert "rows_out" in tickloom(f"compact {HISTORY_ARGS} --archive {{tmp}}/archive")
    assert "inserted" in tickloom(
        f"backfill {BROKER_ARGS} --feeds {{data}}/feeds.parquet --archive {{tmp}}/archive"
    )


def test_show_prints_responses_as_tables_without_leaking_api_key(tickloom, monkeypatch):
    def fake_get(url, timeout_seconds):
        return (
            (200, '[{"b": 1, "a": {"x": NaN}, "b": "é"}, {"c": true}]')
            if "/ok" in url
            else (403, url)
        )

    # Dummy API key, not a real credential.
    monkeypatch.setenv("QUOTE_KEY", "made-up-key")
    monkeypatch.setattr(cli, "HttpApi", lambda: HttpApi(get=fake_get, tasks=1))
    assert tickloom(
        "show https://api.invalid/ok https://api.invalid/no --key-from QUOTE_KEY"
    ).splitlines() == [
        "Answer 0",
        "+-+---------+----+",
        "|b|a        |c   |",
        "+-+---------+----+",
        '|é|{"x":NaN}|    |',
        "| |         |true|",
        "+-+---------+----+",
        "Answer 1 gives no table: status 403",
    ]


def test_rows_all_prints_every_consumed_quote(tickloom, small_tables):
    output_lines = tickloom(
        f"--rows all consume {BROKER_ARGS} --checkpoint {{tmp}}/progress"
    ).splitlines()
    quotes = [
        line
        for line in output_lines
        if line.startswith("|") and "changesPercentage" not in line
    ]
    assert len(quotes) == len(list(live.expected_quotes_with_lineage(small_tables)))


def test_inspect_follow_configures_kafka_connector_and_options(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", Mock(return_value=spark))
    monkeypatch.setattr(cli, "follow_messages", Mock())
    main(
        shlex.split(
            "inspect a --broker kafka://h:1 --follow --option kafka.x=y=z --batch-size 9 --partitions a=4"
        )
    )
    assert cli.build_session.call_args.args[-1] == {
        "spark.jars.packages": KAFKA_CONNECTOR
    }
    broker, _, topic = cli.follow_messages.call_args.args
    assert broker == KafkaBroker(
        spark, "h:1", {"maxOffsetsPerTrigger": "9", "kafka.x": "y=z"}, {topic: 4}
    )
