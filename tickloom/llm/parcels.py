"""Shuffle many small records efficiently by packing them into a few Spark rows.

Spark's per-row overhead dominates the cost of shuffling a record of about a dozen bytes. Each task
therefore packs its records for a shard into a shuffle block: one row holding them in compressed,
columnar form. With millions of shards a block would hold only one record, so a task partitions into
a few thousand shard ranges at most, and subsequent shuffle hops subdivide each range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tickloom.llm.arrays import changes
from tickloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

SHUFFLE_BLOCK_SCHEMA = "kind STRING, shard BIGINT, size BIGINT, content BINARY"
# A task buffers about BATCH_BYTES of records, then partitions them into at most FAN_OUT blocks.
BATCH_BYTES = 16 << 20
FAN_OUT = 8192


@dataclass(frozen=True)
class RecordType:
    """A record format, identified by `kind`, whose fields are defined by the structured `dtype`."""

    kind: str
    dtype: np.dtype

    def of(self, **columns: np.ndarray | int) -> np.ndarray:
        """Build a structured array from columns. The first column must be an array."""
        records = np.empty(len(next(iter(columns.values()))), self.dtype)
        for name in self.dtype.names:
            records[name] = columns[name]
        return records

    @property
    def addressed(self) -> RecordType:
        """This record type extended with a destination `shard` field for intermediate hops."""
        return RecordType(self.kind, np.dtype([*self.dtype.descr, ("shard", "<u4")]))

    def pack(self, records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one `SHUFFLE_BLOCK_SCHEMA` row per distinct value in `shards`."""
        shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
        order = np.argsort(shards, kind="stable")
        starts = np.flatnonzero(changes(shards[order]))
        partitions = np.split(records.take(order), starts)[1:]
        return pa.record_batch(
            {
                "kind": pa.array([self.kind] * len(partitions), pa.string()),
                "shard": shards[order[starts]].astype(np.int64),
                "size": pa.array(map(len, partitions), pa.int64()),
                "content": pa.array(map(self._compressed, partitions), pa.binary()),
            }
        )

    def unpack(self, blocks: pa.Table) -> np.ndarray:
        """Deserialize all records of this type from a table of `SHUFFLE_BLOCK_SCHEMA` rows."""
        matching_blocks = blocks.filter(pc.equal(blocks["kind"], self.kind))
        sizes = matching_blocks["size"].to_numpy()
        records = np.empty(sizes.sum(), self.dtype)
        for chunk, content in zip(
            np.split(records, np.cumsum(sizes)), matching_blocks["content"]
        ):
            self.decompress(content.as_buffer(), chunk)
        return records

    def decompress(self, content: pa.Buffer | bytes, out: np.ndarray) -> np.ndarray:
        data = np.frombuffer(pa.decompress(content, out.nbytes, "zstd"), np.uint8)
        for plane in self._planes(out):
            plane[:], data = data[: plane.size].reshape(plane.shape), data[plane.size :]
        return out

    def _compressed(self, records: np.ndarray) -> bytes:
        return pa.compress(
            b"".join(plane.tobytes() for plane in self._planes(records)),
            "zstd",
            asbytes=True,
        )

    def _planes(self, records: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a byte view of each field. Scalar fields are transposed so that equal high bytes compress together."""
        matrix = records.view(np.uint8).reshape(len(records), self.dtype.itemsize)
        for field, offset in self.dtype.fields.values():
            plane = matrix[:, offset : offset + field.itemsize]
            yield plane if field.shape else plane.T


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to `n_shards` shards in one or more shuffle hops, each splitting at most `fan_out` ways."""

    n_shards: int
    fan_out: int = FAN_OUT

    def send(
        self, record_type: RecordType, records: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        """Hash-partition records into shuffle blocks for the first hop."""
        return _pack_for_next_hop(
            record_type, records, hashes % np.uint64(self.n_shards), self._widths()[0]
        )

    def delivered(self, blocks_df: DataFrame, *record_types: RecordType) -> GroupedData:
        """Shuffle blocks of the given `record_types` through the remaining hops and group them by shard."""
        for shards_per_block in self._widths()[1:]:
            # Rebalancing lets Spark split one shard range across multiple tasks.
            rebalanced_df = blocks_df.select("kind", "shard", "size", "content").hint(
                "rebalance", "shard"
            )
            blocks_df = _forward_blocks(
                rebalanced_df.sortWithinPartitions("shard", "kind"),
                record_types,
                shards_per_block,
            )
        return blocks_df.groupBy("shard")

    def _widths(self) -> list[int]:
        """Return the number of shards per block at each hop."""
        widths = [1]
        while widths[0] * self.fan_out < self.n_shards:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def _pack_for_next_hop(
    record_type: RecordType,
    records: np.ndarray,
    shards: np.ndarray,
    shards_per_block: int,
) -> pa.RecordBatch:
    wire_type = record_type.addressed if shards_per_block > 1 else record_type
    if records.dtype != wire_type.dtype:
        records = wire_type.of(
            **{name: records[name] for name in record_type.dtype.names}, shard=shards
        )
    return wire_type.pack(records, shards // shards_per_block)


def _forward_blocks(
    blocks_df: DataFrame, record_types: Iterable[RecordType], shards_per_block: int
) -> DataFrame:
    types_by_kind = {record_type.kind: record_type for record_type in record_types}

    def repack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, kind), group in groupby(rows, lambda row: (row["shard"], row["kind"])):
            wire_type = types_by_kind[kind].addressed
            decompressed = (
                wire_type.decompress(
                    row["content"], np.empty(row["size"], wire_type.dtype)
                )
                for row in group
            )
            for records, shards in coalesce_batches(
                (records, records["shard"]) for records in decompressed
            ):
                yield _pack_for_next_hop(
                    types_by_kind[kind], records, shards, shards_per_block
                )

    return blocks_df.mapInArrow(repack_blocks, SHUFFLE_BLOCK_SCHEMA)


def coalesce_batches(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate (records, hashes) pairs into batches of about `BATCH_BYTES` to amortize per-block overhead."""
    buffer, buffered_bytes = [], 0
    for records, hashes in batches:
        buffer.append((records, hashes))
        buffered_bytes += records.nbytes
        if buffered_bytes >= BATCH_BYTES:
            combined = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))
