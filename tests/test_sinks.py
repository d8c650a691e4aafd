"""Test the sinks and the shared directory for intermediate results."""

import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.tables import at, write_table
from tickloom.sinks.console import ConsoleSink
from tickloom.sinks.upsert import Sharding, UpsertTable
from tickloom.workspace import (
    broadcast_if_small,
    materialize,
    get_shared_root,
    short_lived_tables,
    spread,
)


def totals(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def create_counts_table(spark, path, **options):
    sharding = Sharding("tens", F.expr("key DIV 10"))
    return UpsertTable(
        spark, str(path), "key BIGINT, n BIGINT", sharding, totals, **options
    )


def add(table, version, *keys):
    table.upsert(
        table.folder.spark.createDataFrame(
            [(key, 1) for key in keys], "key BIGINT, n BIGINT"
        ),
        version,
    )


def test_upsert_writes_only_changes_and_ignores_replays(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    assert table.read().isEmpty()
    add(table, 0, 1, 2, 11)
    snapshot_df = table.read()
    for version in (1, 1, 0):
        add(table, version, 1)
    add(table, 2)
    assert_same_rows(snapshot_df, [(1, 1), (2, 1), (11, 1)])
    assert_same_rows(
        create_counts_table(spark, tmp_path).read(), [(1, 2), (2, 1), (11, 1)]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/version=1"), [(1, 1, 0, 1)])


def test_segments_are_compacted_periodically_without_double_counting(spark, tmp_path):
    expected = Counter()
    for version in range(10):
        keys = [version % 4] + [11] * (version < 2)
        add(create_counts_table(spark, tmp_path, fan_in=3), version, *keys)
        expected.update(keys)
        assert_same_rows(create_counts_table(spark, tmp_path).read(), expected.items())
    versions_read = {
        file.split("/")[-4]
        for file in create_counts_table(spark, tmp_path).read().inputFiles()
    }
    assert versions_read == {"version=2", "version=8", "version=9"}


def test_small_upserts_do_not_rewrite_large_segment(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key BIGINT, n BIGINT",
        Sharding("all", F.lit(0)),
        totals,
        fan_in=3,
    )
    add(table, 0, *range(20_000))
    for version in range(1, 6):
        add(table, version, 0)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/version=5"), [(0, 5, 0, 1)])
    assert_same_rows(table.read().filter("key < 2"), [(0, 6), (1, 1)])


def test_writer_removes_only_its_own_obsolete_versions(spark, tmp_path):
    add(create_counts_table(spark, tmp_path), 0, 1)
    table = create_counts_table(spark, tmp_path, fan_in=3, grace_versions=1)
    for version, key in enumerate([11, 1, 1, 1, 1], start=1):
        add(table, version, key)
    assert sorted(
        version_dir.name[-1] for version_dir in tmp_path.glob("version=*")
    ) == list("01345")
    assert_same_rows(table.read(), [(1, 5), (11, 1)])


def test_table_rejects_mismatched_sharding(spark, tmp_path):
    add(create_counts_table(spark, tmp_path), 0, 1)
    with pytest.raises(ValueError, match="sharded by tens"):
        UpsertTable(
            spark,
            str(tmp_path),
            "key BIGINT, n BIGINT",
            Sharding.by_hash("key", buckets=4),
            totals,
        ).read()


@pytest.fixture
def batch(spark):
    rows = [
        (at(), None, None),
        (at(1e-6), "", math.nan),
        (at(days=9), " é\U0001f4c8 ", -math.inf),
        (at(), "x" * 70_000, 1.5),
    ]
    return spark.createDataFrame(
        rows, "msg_timestamp TIMESTAMP, name STRING, price DOUBLE"
    )


def test_console_sink_respects_max_rows(spark, capsys):
    ConsoleSink(max_rows=2)(spark.range(1000), 7)
    output = capsys.readouterr().out
    assert output.startswith("Batch: 7") and "top 2 rows" in output


def test_console_sink_prints_all_rows_without_limit(spark, capsys):
    ConsoleSink(max_rows=None)(
        spark.range(2500).selectExpr("'row ' || id AS name", "NULL AS price"), 0
    )
    output_lines = [
        line.replace(" ", "")
        for line in capsys.readouterr().out.splitlines()
        if "row" in line
    ]
    assert output_lines == [f"|row{number}|NULL|" for number in range(2500)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_max_rows(
    spark, settings, capsys, max_rows, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    partitioned_df = spark.range(
        1000, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert spread(partitioned_df) is partitioned_df


def test_temporary_table_cleanup_preserves_other_tables(spark):
    retained_df = materialize(spark.range(3), "lasting")
    with short_lived_tables(spark):
        assert materialize(spark.range(3), "passing").count() == 3
    assert retained_df.count() == 3
    assert not list(Path(get_shared_root(spark)).glob("passing-*"))
