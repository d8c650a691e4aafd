"""Check that streaming jobs return the same result regardless of batch boundaries or crash timing."""

from collections import Counter
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import live
from tests.support.compare import assert_same_rows, group_by_key, collect_rows
from tests.support.plain import live_quotes, filter_with_symbol
from tests.support.tables import at, message, write_table
from tickloom.catalog import load_reference_sql
from tickloom.folders import AtomicDirectory
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sinks.delivery import processing_time_trigger
from tickloom.sources.brokers import FolderBroker
from tickloom.sources.tables import read_table, read_parquet_stream
from tickloom.streaming import (
    changes,
    cleaning,
    forwarding,
    layers,
    matching,
    monitoring,
)


def split_shuffled_batches(rows, n_batches=3):
    shuffled = Random(0).sample([tuple(vars(row).values()) for row in rows], len(rows))
    return [shuffled[batch_no::n_batches] for batch_no in range(n_batches)]


def split_ordered_batches(messages, n_batches=3):
    batches = [[] for _ in range(n_batches)]
    for partition in group_by_key(
        messages, lambda m: (m.topic, m.msg_partition)
    ).values():
        for position, m in enumerate(sorted(partition, key=lambda m: m.msg_offset)):
            batches[position * n_batches // len(partition)].append(
                tuple(vars(m).values())
            )
    return batches


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "input"))


@pytest.fixture
def through_crashes(tmp_path, monkeypatch):
    """Return a function that writes input batches and runs a job after each one.

    During the second batch, the job crashes and restarts after every new table write.
    """
    original_add_table = AtomicDirectory.add_table

    def add_then_crash(directory, name, *args, **kwargs):
        is_new = not directory.holds(name)
        original_add_table(directory, name, *args, **kwargs)
        if is_new:
            raise RuntimeError("planned crash")

    def run_batches(batches, run, table="topic_messages"):
        for batch_no, rows in enumerate(batches):
            write_table(tmp_path / "input" / f"wave-{batch_no}.parquet", table, rows)
            monkeypatch.setattr(
                AtomicDirectory,
                "add_table",
                add_then_crash if batch_no == 1 else original_add_table,
            )
            for n_crashes in count():
                try:
                    result = run()
                    break
                except StreamingQueryException as error:
                    assert "planned crash" in str(error) and n_crashes < 5
            assert (n_crashes > 0) == (batch_no == 1)
        return result

    return run_batches


@pytest.fixture
def restarted(spark, tmp_path, broker):
    """Return a factory for job runners that simulate a restart, using only the state in the job's directory."""

    def create_runner(job_class, **job_options):
        return lambda: job_class(
            spark, str(tmp_path / "job"), shard_hours=7, **job_options
        ).run(broker.subscribe(*job_class.topics))

    return create_runner


@pytest.mark.parametrize("kind", [changes.PriceChanges, cleaning.MessageDeduplicator])
def test_new_message_causes_only_a_small_incremental_write(
    small_tables, tmp_path, restarted, kind
):
    def run_and_count_stored_rows():
        restarted(kind)()
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "job").rglob("*.parquet")
        )

    write_table(
        tmp_path / "input" / "backlog.parquet",
        "topic_messages",
        *split_shuffled_batches(small_tables.messages(), 1),
    )
    initial_count = run_and_count_stored_rows()
    new_message = message(
        2**50,
        '[{"symbol": "ZQXA", "price": 5, "changesPercentage": 1}]',
        seconds=15 * 3600,
    )
    write_table(tmp_path / "input" / "new.parquet", "topic_messages", [new_message])
    assert 0 < run_and_count_stored_rows() - initial_count <= 8


def test_layers_recover_from_crashes_and_can_be_rebuilt_from_raw(
    spark, awkward, tmp_path, broker, through_crashes
):
    def open_layers():
        return layers.LayeredTables(spark, str(tmp_path / "layers"))

    batches = split_shuffled_batches(awkward.messages(*layers.RawMessages.topics))
    assert_same_rows(
        through_crashes(batches, lambda: open_layers().run(broker.subscribe())),
        live.expected_daily_prices(awkward),
    )
    assert_same_rows(open_layers().raw.read(), sum(batches, []))
    reason_counts = Counter(
        reason for reason, _ in live.expected_validated_quotes(awkward) if reason
    )
    assert_same_rows(
        open_layers().clean.quarantine.read().groupBy("reason").count(),
        reason_counts.items(),
    )
    assert_same_rows(open_layers().rebuild(), live.expected_daily_prices(awkward))
    assert open_layers().daily.path.endswith("daily-1")


def test_running_layers_propagate_rows_downstream(spark, tmp_path, broker):
    write_table(
        tmp_path / "input" / "a.parquet",
        "topic_messages",
        [message(0, '[{"symbol": " a", "price": 2}]')],
    )
    tables = layers.LayeredTables(spark, str(tmp_path / "layers"))
    for query in tables.start(broker.subscribe(), processing_time_trigger()):
        query.processAllAvailable()
        query.stop()
    assert collect_rows(tables.daily.read()) == [
        ("A", at().date(), 1, 1, 2.0, 2.0, at(), 2.0)
    ]


def test_price_changes_resume_from_stored_state(awkward, through_crashes, restarted):
    result_df = through_crashes(
        split_ordered_batches(awkward.messages()), restarted(changes.PriceChanges)
    )
    assert_same_rows(result_df, live.expected_price_changes(awkward))


def test_messages_are_deduplicated_across_batches(awkward, through_crashes, restarted):
    result_df = through_crashes(
        split_shuffled_batches(awkward.messages()),
        restarted(cleaning.MessageDeduplicator),
    )
    assert_same_rows(
        result_df.select("topic", "msg_key", "msg_timestamp", "msg_value"),
        live.expected_distinct_messages(awkward),
    )


def test_enrichment_neither_adds_nor_drops_quotes(
    spark, awkward, through_crashes, restarted
):
    run = restarted(
        matching.EnrichedQuotes,
        listings=read_table(spark, awkward.path, "symbol_listings"),
    )
    assert_same_rows(
        through_crashes(split_shuffled_batches(awkward.messages(), 2), run),
        live.expected_enriched_quotes(awkward),
    )


def test_each_message_is_accepted_or_rejected_once(
    spark, awkward, tmp_path, through_crashes, restarted
):
    rejects = list(live.rejects(awkward))
    assert_same_rows(
        through_crashes(
            split_shuffled_batches(awkward.messages()),
            restarted(cleaning.MessageQuarantine),
        ),
        rejects,
    )
    rejected_ids = {row[:2] for row in rejects}
    accepted = [
        quote
        for quote in live.expected_quotes_with_lineage(awkward)
        if quote[:2] not in rejected_ids
    ]
    assert_same_rows(
        cleaning.MessageQuarantine(spark, str(tmp_path / "job")).quotes.read(), accepted
    )


def test_late_arriving_earlier_match_replaces_alert(
    spark, awkward, tmp_path, through_crashes
):
    def run():
        job = matching.PriceAlerts(
            spark, str(tmp_path / "job"), read_table(spark, awkward.path, "alert_rules")
        )
        return job.run(
            read_parquet_stream(
                spark, str(tmp_path / "input"), TABLE_SCHEMAS["quote_history"]
            )
        )

    result_df = through_crashes(
        split_shuffled_batches(awkward["quote_history"]), run, table="quote_history"
    )
    assert_same_rows(
        result_df, awkward.sql(load_reference_sql(matching.price_alerts_stream))
    )


def test_late_arriving_main_quote_updates_match_in_next_shard(
    spark, tmp_path, broker, through_crashes
):
    partner_payload = '{"data": [{"ticker": "A", "last": {"px": "12"}}]}'
    batches = [
        [message(0, partner_payload, topic="quotes_partner", seconds=100)],
        [message(0, '[{"symbol": "A", "price": 10}]', seconds=-260)],
        [message(1, partner_payload, topic="quotes_partner", seconds=100.001)],
    ]
    job = matching.PartnerPriceCheck(spark, str(tmp_path / "job"))
    ratios = []

    def run():
        ratios.append(
            collect_rows(
                job.run(broker.subscribe()).orderBy("msg_offset").select("price_ratio")
            )
        )

    through_crashes(batches, run)
    assert ratios == [[(None,)], [(1.2,)], [(1.2,), (None,)]]


def test_heavy_hitters_stay_within_error_bounds_with_few_counters(
    spark, tmp_path, through_crashes, restarted
):
    rng = Random(5)
    symbols = [
        [f"S{int(rng.paretovariate(0.4))}" for _ in range(1500)] for _ in range(3)
    ]
    symbols[2] += ["LATE"] * 230
    batches = [
        [message(n, str([{"symbol": symbol} for symbol in batch]))]
        for n, batch in enumerate(symbols)
    ]
    result_df = through_crashes(
        batches, restarted(monitoring.HeavyHitterSymbols, counters=25, min_share=0.05)
    )
    counts = Counter((at().date(), symbol) for batch in symbols for symbol in batch)
    assert len(counts) > 500
    live.assert_heavy_hitters(
        collect_rows(result_df), counts, min_share=0.05, max_error=1 / 25
    )
    assert (
        monitoring.HeavyHitterSymbols(
            spark, str(tmp_path / "job"), counters=25, shard_hours=7
        )
        .table.read()
        .count()
        <= 25
    )


def test_watermark_drops_only_messages_beyond_allowed_lateness(
    through_crashes, restarted
):
    batches = [[message(0, "[]", seconds=7200)], [message(1, "[]", seconds=7201)]]
    batches.append([message(2, "[]", seconds=0), message(3, "[]", seconds=7100)])
    result_df = through_crashes(
        batches, restarted(monitoring.TopicThroughput, max_late_seconds=600)
    )
    assert_same_rows(
        result_df.select("window_start", "n_messages"), [(at(6900), 1), (at(7200), 2)]
    )


def test_rekeying_publishes_each_quote_once(
    spark, awkward, tmp_path, broker, through_crashes
):
    target = FolderBroker(spark, str(tmp_path / "target"))

    def run():
        forwarding.rekey_by_symbol(
            broker.subscribe("quotes"), target, str(tmp_path / "progress")
        ).awaitTermination()

    through_crashes(split_shuffled_batches(awkward.messages()), run)
    offsets_df = target.scan().select("msg_partition", "msg_offset")
    assert (
        offsets_df.count()
        == offsets_df.distinct().count()
        == len(filter_with_symbol(live_quotes(awkward)))
    )
