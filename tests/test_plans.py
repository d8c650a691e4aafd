"""Test the physical plan properties that determine how the jobs scale."""

import re
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tickloom.catalog import discover_reports
from tickloom.operators import lookups
from tickloom.producer.polling import poll_feeds
from tickloom.sources.api import RecordedApi
from tickloom.sources.brokers import open_stored_broker
from tickloom.sources.tables import read_table
from tickloom.streaming import cleaning, windows


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("kind", [cleaning.MessageQuarantine, windows.PriceBars])
def test_each_payload_is_parsed_once_without_shuffle(
    spark, small_tables, plan_of, tmp_path, kind
):
    plan = plan_of(
        kind(spark, str(tmp_path)).prepare(
            open_stored_broker(spark, small_tables.path).scan("quotes")
        )
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(topic,quotes)" in plan


@pytest.mark.parametrize(
    "name", ["inspect_topic", "extract_path", "canonical_payloads"]
)
def test_strict_decoding_parses_once_in_the_jvm(spark, small_tables, plan_of, name):
    plan = plan_of(discover_reports()[name](spark, small_tables.path))
    assert plan.count("from_json(") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "offset_gaps",
        "late_message_report",
        "feed_silences",
        "publish_reconciliation",
        "quota_usage",
        "fetch_health",
        "feed_outages",
        "list_streaks",
        "moving_average",
        "returns_after_listing",
        "market_beta",
    ],
)
def test_reports_prune_large_columns_and_use_equi_joins(
    spark, small_tables, plan_of, name
):
    plan = plan_of(discover_reports()[name](spark, small_tables.path))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schemas and not re.search(
        r"\b(msg_value|body|name):", " ".join(read_schemas)
    )
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["most_listed_daily", "http_scan"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(discover_reports()[name](spark, small_tables.path)),
    )


def test_lists_are_compared_without_grouping_by_symbol(spark, small_tables, plan_of):
    plan = plan_of(discover_reports()["list_entries_exits"](spark, small_tables.path))
    keys = re.findall(r"hashpartitioning\(.*|Aggregate\(keys=\[[^]]*", plan)
    assert keys and "symbol" not in " ".join(keys)


def test_exit_scoring_reuses_history_features_from_training(
    spark, small_tables, plan_of
):
    plan = plan_of(discover_reports()["list_exit_model"](spark, small_tables.path))
    assert "earlier_exits" in plan and "Aggregate" not in plan and "Window" not in plan


def test_each_poll_prunes_recorded_response_partitions(
    spark, small_tables, plan_of, tmp_path
):
    api = RecordedApi(
        read_table(spark, small_tables.path, "api_responses"), stored_by_poll=True
    )
    plans = {}
    stub_publisher = SimpleNamespace(
        send=lambda requests, batch_no: plans.update(
            {batch_no: plan_of(api.fetch(requests))}
        )
    )
    runs_df = api.runs(read_table(spark, small_tables.path, "feeds"))
    poll_feeds(runs_df, stub_publisher, str(tmp_path), polls=2, pause_seconds=0)
    assert re.search(r"PartitionFilters: \[[^]]*>= 2[^]]*<= 2", plans[2])


@pytest.mark.parametrize(
    "name",
    [
        "returns_after_listing",
        "price_spikes",
        "price_alerts_stream",
        "moving_average",
        "archive_backfill_merge",
        "unusual_snapshot_scores",
        "quota_usage",
        "publish_reconciliation",
        "feed_silences",
    ],
)
def test_disabling_broadcast_uses_salted_join_with_same_results(
    spark, awkward, settings, monkeypatch, name
):
    expected = collect_rows(discover_reports()[name](spark, awkward.path))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    monkeypatch.setattr(lookups, "salted_join", Mock(wraps=lookups.salted_join))
    assert_same_rows(discover_reports()[name](spark, awkward.path), expected)
    assert lookups.salted_join.called
