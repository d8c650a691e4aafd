"""Helpers for reading and writing a directory of Parquet tables without Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


@dataclass(frozen=True)
class Tables:
    folder: Path

    @property
    def path(self) -> str:
        return str(self.folder)

    def __getitem__(self, name: str) -> list[SimpleNamespace]:
        return _read(self.folder / f"{name}.parquet")

    def messages(self, *topics: str) -> list[SimpleNamespace]:
        return [
            message
            for message in self["topic_messages"]
            if not topics or message.topic in topics
        ]

    def distinct_history(self) -> list[tuple]:
        """Return `quote_history` rows, deduplicated and sorted by feed, snapshot time and list position."""
        rows_by_key = {
            (row.feed_id, row.snapshot_ts, row.list_pos): row
            for row in self["quote_history"]
        }
        return [tuple(vars(rows_by_key[key]).values()) for key in sorted(rows_by_key)]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            return pa.table(connection.sql(query))


def at(seconds: float = 0, *, hours: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on Tuesday, 1 April 2025."""
    return datetime(2025, 4, 1, tzinfo=UTC) + timedelta(
        days=days, hours=hours, seconds=seconds
    )


def message(
    offset, value, *, key="feed", seconds=0, partition=0, topic="quotes"
) -> tuple:
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    return key, value, topic, partition, offset, at(seconds), 0


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in map(str.split, TABLE_SCHEMAS[name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> Tables:
    """Write every table to `folder`. Tables with no rows supplied are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return Tables(folder)


@cache
def _read(path: Path) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in pq.read_table(path).to_pylist()]
