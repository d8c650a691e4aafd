"""Tests for the folder-backed broker and the options and records passed to Spark's Kafka connector."""

import json
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, message, write_table
from tickloom.schemas import MESSAGE_SCHEMA
from tickloom.sources.brokers import (
    SOURCE_TIME_HEADER,
    FolderBroker,
    KafkaBroker,
    open_broker,
)
from tickloom.sources.offsets import OFFSETS_SCHEMA
from tickloom.streaming.changes import PriceChanges
from tickloom.streaming.forwarding import rekey_by_symbol

KAFKA_RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def send(spark, broker):
    def publish(*symbols, key="feed", token=None):
        rows = [(key, json.dumps({"symbol": symbol})) for symbol in symbols]
        broker.publish(
            spark.createDataFrame(rows, "msg_key STRING, msg_value STRING"),
            "quotes",
            token,
        )

    return publish


def test_offsets_increase_after_external_files_and_empty_batches(
    broker, send, tmp_path
):
    write_table(
        tmp_path / "topics" / "copied.parquet",
        "topic_messages",
        [message(2**40, '{"symbol": "A"}')],
    )
    send("B", "C")
    send()
    send("D")
    sorted_rows = collect_rows(
        broker.scan().orderBy("msg_offset").select("msg_offset", "msg_value")
    )
    assert [json.loads(value)["symbol"] for _, value in sorted_rows] == list("ABCD")
    assert len({offset for offset, _ in sorted_rows}) == 4


def test_publish_is_idempotent_per_token(broker, send):
    for token in ("job-1", "job-1", "job-11", None, None):
        send("A", token=token)
    assert broker.scan().count() == 4


def test_failed_publish_commits_no_messages(spark, broker, send):
    send("A")
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "IF(id = 7, raise_error('planned'), 'x') AS msg_value"
    )
    with pytest.raises(Exception, match="planned"):
        broker.publish(failing_df, "quotes")
    assert broker.scan().count() == 1


def test_rejects_missing_path_and_invalid_start_positions(broker, send):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        broker.scan()
    send("A")
    with pytest.raises(ValueError, match="checkpoint"):
        broker.subscribe(start="latest")
    with pytest.raises(ValueError, match="newest"):
        broker.subscribe(start="newest")
    with pytest.raises(ValueError, match="time zone"):
        broker.scan(start=at().replace(tzinfo=None))


def test_open_broker_selects_broker_by_uri_scheme(spark):
    assert open_broker(spark, "kafka://a:9092,b:9092") == KafkaBroker(
        spark, "a:9092,b:9092"
    )
    assert open_broker(spark, "hdfs:///topics") == FolderBroker(spark, "hdfs:///topics")


class FakeKafkaReader:
    """Fake reader that records its options and returns three messages in the Kafka connector's schema."""

    def __init__(self, spark):
        records = spark.createDataFrame(
            [message(offset, "[]") for offset in range(3)], KAFKA_RECORD_SCHEMA
        )
        header = f"struct('{SOURCE_TIME_HEADER}' AS key, binary(IF(offset = 1, '1743465599999999', 'x')) AS value)"
        self.records = records.selectExpr(
            "*", f"IF(offset > 0, array({header}), NULL) AS headers"
        )

    def format(self, name):
        assert name == "kafka"
        return self

    def options(self, **options):
        self.given = options
        return self

    def load(self):
        return self.records


@pytest.fixture
def connector(spark):
    return SimpleNamespace(
        read=FakeKafkaReader(spark), readStream=FakeKafkaReader(spark)
    )


def test_kafka_seeks_to_offsets_when_partition_counts_are_known(spark, connector):
    offsets_df = spark.createDataFrame(
        [("quotes", 1, 2**33), ("other", 0, 5)], OFFSETS_SCHEMA
    )
    KafkaBroker(connector, "host:9092", partition_counts={"quotes": 2}).scan(
        "quotes", start=offsets_df, end=offsets_df
    )
    assert json.loads(connector.read.given["startingOffsets"]) == {
        "quotes": {"0": -2, "1": 2**33}
    }
    assert json.loads(connector.read.given["endingOffsets"]) == {
        "quotes": {"0": -1, "1": 2**33}
    }


def test_kafka_filters_by_offset_when_partition_counts_are_unknown(spark, connector):
    offsets_df = spark.createDataFrame([("quotes", 0, 2)], OFFSETS_SCHEMA)
    messages = KafkaBroker(connector, "host:9092").subscribe("quotes", start=offsets_df)
    assert connector.readStream.given["startingOffsets"] == "earliest"
    assert collect_rows(messages.select("msg_offset")) == [(2,)]


def test_kafka_passes_timestamp_bounds_to_connector(connector):
    KafkaBroker(connector, "host:9092").scan("quotes", start=at(), end=at(1.5))
    assert connector.read.given["startingTimestamp"] == "1743465600000"
    assert connector.read.given["endingTimestamp"] == "1743465601500"


def test_kafka_restores_source_timestamp_from_header(connector):
    timestamps_df = (
        KafkaBroker(connector, "host:9092")
        .scan("quotes")
        .select("msg_offset", "msg_timestamp")
    )
    assert_same_rows(timestamps_df, [(0, at()), (1, at(-1e-6)), (2, at())])


def test_kafka_publishes_binary_records_with_acks_all(spark, sent_to_kafka):
    messages = spark.sql(
        "SELECT 'é' AS msg_value, timestamp_micros(7) AS msg_timestamp"
    )
    KafkaBroker(spark, "host:9092").publish(messages, "quotes")
    [(options, records)] = sent_to_kafka
    assert options["kafka.acks"] == "all"
    assert records.columns == ["key", "value", "topic", "headers"]
    assert collect_rows(records) == [
        (None, "é".encode(), "quotes", [{"key": SOURCE_TIME_HEADER, "value": b"7"}])
    ]


def test_kafka_publishes_each_key_in_order_from_one_task(spark, sent_to_kafka):
    messages = (
        spark.range(200)
        .repartition(8)
        .selectExpr("id", "'feed' AS msg_key", "string(id) AS msg_value")
    )
    KafkaBroker(spark, "host:9092").publish(messages, "quotes", order=["id"])
    values, partition_ids = zip(
        *collect_rows(
            sent_to_kafka[0][1].selectExpr("int(string(value))", "spark_partition_id()")
        )
    )
    assert values == tuple(range(200)) and len(set(partition_ids)) == 1


@pytest.mark.parametrize("n_files", [1, 12])
def test_forwarding_preserves_order_within_partition(
    spark, settings, tmp_path, n_files
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    snapshots = [
        json.dumps([{"symbol": "A", "price": 2 * n + step} for step in (1, 2)])
        for n in range(200)
    ]
    shuffled = Random(0).sample(
        [message(n, text, seconds=n, partition=3) for n, text in enumerate(snapshots)],
        200,
    )
    for file_index in range(n_files):
        write_table(
            tmp_path / "source" / f"{file_index}.parquet",
            "topic_messages",
            shuffled[file_index::n_files],
        )
    source, mirror, by_symbol = (
        FolderBroker(spark, f"{tmp_path}/{name}")
        for name in ("source", "mirror", "symbols")
    )
    mirror.publish_stream(
        source.subscribe(), f"{tmp_path}/mirroring"
    ).awaitTermination()
    rekey_by_symbol(
        source.subscribe(), by_symbol, f"{tmp_path}/rekeying"
    ).awaitTermination()

    def read_payloads(broker):
        assert len(broker.scan().inputFiles()) > 4
        return [
            value.decode()
            for value, in collect_rows(
                broker.scan().orderBy("msg_offset").select("msg_value")
            )
        ]

    def compute_price_changes(broker):
        return (
            PriceChanges(spark, f"{broker.path}-changes")
            .run(broker.subscribe())
            .drop("msg_offset")
        )

    assert read_payloads(mirror) == snapshots
    assert [
        json.loads(payload)["price"] for payload in read_payloads(by_symbol)
    ] == list(range(1, 401))
    assert_same_rows(compute_price_changes(mirror), compute_price_changes(source))
