"""Merge-on-read upserts for plain Parquet. Changes are appended, so write cost scales with batch size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.folders import AtomicDirectory
from tickloom.functions.times import HOUR, time_slot

FAN_IN = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sharding:
    """A table's sharding strategy. The shard count is bounded by the time range or the number of buckets."""

    name: str
    shard: Column
    # True if every task is likely to hold rows for every shard and would write a small file for each.
    scattered: bool = False

    @classmethod
    def by_time(cls, time_column: Column | str, hours: int) -> Sharding:
        return cls(f"period_of_{hours}h", time_slot(time_column, hours * HOUR))

    @classmethod
    def by_hash(cls, *keys: str, buckets: int) -> Sharding:
        return cls(
            f"bucket_of_{buckets}",
            F.pmod(F.xxhash64(*keys), F.lit(buckets)),
            scattered=True,
        )

    def shards_of(self, df: DataFrame) -> set[int]:
        return set(df.agg(F.collect_set(self.shard)).first()[0])


class _Segment(NamedTuple):
    version: int
    shard: int
    since: int
    size: int


class UpsertTable:
    """A table stored as `version=N/<shard>=S/since=M` segments, which `combine` reduces to one row per key.

    A segment holds a shard's changes from version M to N, and a batch adds one to each shard it touches.
    When a shard would have `fan_in` trailing segments, none much larger than all newer ones combined, they
    are compacted into one. A large segment is therefore rewritten only once later changes approach its size.

    Versions are committed atomically, so the table is always readable and a crash leaves it unchanged.
    Versions must increase; writing one at or below the latest is a no-op, which makes replays idempotent.
    A writer deletes only the versions it wrote, once they have been obsolete for `grace_versions` versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sharding: Sharding,
        combine: Transform,
        fan_in: int = FAN_IN,
        grace_versions: int = 10,
    ):
        if fan_in < 3:
            raise ValueError("fan_in must be at least 3.")
        self.folder = AtomicDirectory(spark, path)
        self.schema = schema
        self.sharding = sharding
        self.combine = combine
        self.fan_in = fan_in
        self.grace_versions = grace_versions
        self._listed: dict[int, list[_Segment]] = {}
        self._written_here: set[int] = set()

    def latest_version(self) -> int | None:
        return max(self._versions(), default=None)

    def has_applied(self, version: int) -> bool:
        latest = self.latest_version()
        return latest is not None and version <= latest

    def read(
        self,
        shards: Collection[int] | None = None,
        key_filter: Transform = lambda df: df,
    ) -> DataFrame:
        """Read the current rows of `shards` (all by default), applying `key_filter` before merging segments."""
        active_segments = _get_active_segments(self._versions().values())
        selected = [
            segments
            for shard, segments in active_segments.items()
            if shards is None or shard in shards
        ]
        compacted_df = key_filter(
            self._rows_of(segments[0] for segments in selected if len(segments) == 1)
        )
        to_merge = [
            segment
            for segments in selected
            if len(segments) > 1
            for segment in segments
        ]
        return (
            compacted_df.unionByName(self.combine(key_filter(self._rows_of(to_merge))))
            if to_merge
            else compacted_df
        )

    def matching(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the current rows that match `df` on the join `keys`, which must determine the shard."""

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            return stored_df.join(df.select(*keys).distinct(), list(keys), "left_semi")

        return self.read(
            self.sharding.shards_of(df) if self._versions() else (), filter_by_keys
        )

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Merge `updates` into the table, scanning them only once."""
        if self.has_applied(version):
            return
        candidates = map(
            _select_segments_to_compact,
            _get_active_segments(self._versions().values()).values(),
        )
        to_compact = [
            segments for segments in candidates if len(segments) >= self.fan_in - 1
        ]
        merged = self.combine(
            updates.unionByName(self._rows_of(chain(*to_compact)))
            if to_compact
            else updates
        )

        shard_column = self.sharding.name
        since = F.coalesce(
            *(
                F.when(F.col(shard_column) == oldest.shard, oldest.since)
                for oldest, *_ in to_compact
            ),
            F.lit(version),
        )
        sharded = merged.withColumn(shard_column, self.sharding.shard).withColumn(
            "since", since
        )
        if self.sharding.scattered:
            sharded = sharded.hint("rebalance", shard_column)
        self.folder.add_table(
            f"version={version}", sharded, partition_by=[shard_column, "since"]
        )
        self._written_here.add(version)
        self._discard_obsolete()

    def _rows_of(self, pieces: Iterable[_Segment]) -> DataFrame:
        paths = [
            self.folder
            / f"version={segment.version}/{self.sharding.name}={segment.shard}"
            for segment in pieces
        ]
        return (
            self.folder.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _versions(self) -> dict[int, list[_Segment]]:
        """Return the segments of each stored version, oldest first. Versions are immutable, so listings are cached."""
        version_numbers = sorted(
            int(name.removeprefix("version=")) for name in self.folder.names()
        )
        cache = self._listed
        versions = {
            number: cache[number] if number in cache else self._pieces_in(number)
            for number in version_numbers
        }
        # A reader thread may replace the cache at any time, so each caller keeps its own listing.
        self._listed = versions
        return versions

    def _pieces_in(self, version: int) -> list[_Segment]:
        entries = [name.split("=") for name in self.folder.names(f"version={version}")]
        if entries and entries[0][0] != self.sharding.name:
            raise ValueError(
                f"{self.folder.path} is sharded by {entries[0][0]}, not by {self.sharding.name}."
            )
        shard_dirs = {
            int(shard): self.folder.child(f"version={version}/{name}={shard}")
            for name, shard in entries
        }
        return [
            _Segment(
                version, shard, int(since.removeprefix("since=")), shard_dir.size()
            )
            for shard, shard_dir in shard_dirs.items()
            for since in shard_dir.names()
        ]

    def _discard_obsolete(self) -> None:
        versions = self._versions()
        past_retention = dict(
            list(versions.items())[: max(0, len(versions) - self.grace_versions)]
        )
        referenced = {
            segment.version
            for segments in _get_active_segments(past_retention.values()).values()
            for segment in segments
        }
        # Keep the latest version even if it is empty, since it is the table's high-water mark.
        for version in (
            self._written_here.intersection(past_retention)
            - referenced
            - {max(versions)}
        ):
            self.folder.discard(f"version={version}")
            self._written_here.remove(version)


def _get_active_segments(
    versions: Iterable[list[_Segment]],
) -> dict[int, list[_Segment]]:
    """Return each shard's segments that have not been superseded by compaction, oldest first."""
    active = defaultdict(list)
    for segments in versions:
        for segment in segments:
            active[segment.shard] = [
                *(
                    older
                    for older in active[segment.shard]
                    if older.version < segment.since
                ),
                segment,
            ]
    return active


def _select_segments_to_compact(pieces: list[_Segment]) -> list[_Segment]:
    """Select trailing segments, stopping before one that is more than twice the size of all newer ones combined."""
    start = len(pieces) - 1
    while start and pieces[start - 1].size <= 2 * sum(
        segment.size for segment in pieces[start:]
    ):
        start -= 1
    return pieces[start:]
