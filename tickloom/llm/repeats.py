"""Deduplicate long substrings using run-length Burrows-Wheeler indexes.

An index of the full corpus would not fit on one machine, so the corpus is split into passages and
partitioned by anchor, which sends identical windows to the same shard (`passages.py`):

1. Shuffle only the anchors. Passages with a unique anchor cannot contain duplicates and are pruned.
2. Shuffle the remaining passages with their bytes. Each shard indexes them (`run_index.py`), matches
   them against earlier documents, and flags ranges where the matching statistic reaches the minimum length.
3. Join the flagged ranges back to their documents and remove them.

Hashes only determine where bytes are compared, so the result is exact. Duplicates within a task's batch
are combined map-side before both shuffles, and windows with a hot anchor are spread across all shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    rebatch_by_bytes,
    changes,
    build_struct_lists,
    mixed,
    get_text_buffers,
)
from tickloom.llm.corpus import select_valid_texts
from tickloom.llm.parcels import (
    FAN_OUT,
    SHUFFLE_BLOCK_SCHEMA,
    RecordType,
    ShardRouter,
    coalesce_batches,
)
from tickloom.llm.passages import (
    ANCHOR_RECORD,
    RANGE_RECORD,
    ByteWindows,
    factorize_texts,
    merged,
)
from tickloom.shipping import pickle_module_by_value
from tickloom.workspace import materialize

pickle_module_by_value(__name__)

MIN_REPEAT_BYTES = 50
# Target size of one shard's records, which a task loads into memory at once.
SHARD_BYTES = 16 << 20
EXCERPT_BYTES = 64 << 10
# Anchors with more passages than this are spread across shards to avoid skew. The list is capped at the
# million most frequent anchors; any other anchor then has under a millionth of all passages.
HOT_ANCHOR_THRESHOLD = 4096
MAX_HOT_ANCHORS = 1_000_000


def remove_repeated_substrings(
    documents_df: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per `doc_id` with `n_bytes`, the removed `spans` (maximal byte ranges [`start`, `end`))
    and the `kept` bytes. Span boundaries may split a multibyte character. Matches are computed on the
    original input and never cross document boundaries; repeats confined to one document are retained.
    The remaining parameters tune execution and do not affect the result.

    Nothing is removed from null, empty or short texts, and very long texts are read in overlapping
    excerpts. Rows with a null id are dropped, duplicate ids resolve to the lexicographically greatest
    text, and extra columns are ignored. Empty input produces an empty result.
    """
    if min_bytes < 8 or fan_out < 2:
        raise ValueError("min_bytes must be at least 8, and fan_out at least 2.")
    windows = ByteWindows(min_bytes)
    sc = documents_df.sparkSession.sparkContext
    texts_df = select_valid_texts(documents_df).select(
        "doc_id", F.col("text").cast("binary").alias("data")
    )

    def build_router(n_records: int, record_type: RecordType) -> ShardRouter:
        return ShardRouter(
            max(
                2 * sc.defaultParallelism,
                n_records * record_type.dtype.itemsize // shard_bytes,
            ),
            fan_out,
        )

    n_passages = (
        2
        * (texts_df.agg(F.sum(F.length("data"))).first()[0] or 0)
        // windows.per_passage
    )
    full_range_df = texts_df.withColumn(
        "ranges",
        F.expr(f"array(struct(0 AS start, length(data) - {min_bytes - 1:d} AS end))"),
    )
    anchor_router = build_router(n_passages, ANCHOR_RECORD)
    shared_df = materialize(
        _find_shared_anchors(
            full_range_df, windows, anchor_router, hot_anchor_threshold
        ),
        "shared-anchors",
    )

    hot_anchors_df = (
        shared_df.filter("kind = 'crowded'")
        .orderBy(F.desc("size"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    hot_anchors, weights = (
        column.to_numpy()
        for column in hot_anchors_df.select("anchor", "size").toArrow().columns
    )
    n_shared = shared_df.filter("kind = 'total'").agg(F.sum("size")).first()[0] or 0
    passage_router = build_router(
        n_shared + int(weights.sum()) * windows.per_passage // 2, windows.passages
    )
    candidates_df = texts_df.join(
        _merge_ranges_by_document(shared_df, anchor_router, reach=0).hint(
            "shuffle_hash"
        ),
        "doc_id",
    )
    repeated_df = _find_repeated_windows(
        candidates_df, windows, passage_router, np.sort(hot_anchors).astype(np.uint32)
    )

    gaps_template = "zip_with(concat(array(0), spans.end), concat(spans.start, array(length(data))), (a, b) -> {})"
    kept_sql = gaps_template.format("string(substring(data, a + 1, b - a))")
    return (
        texts_df.join(
            _merge_ranges_by_document(
                repeated_df, passage_router, reach=min_bytes - 1
            ).hint("shuffle_hash"),
            "doc_id",
            "left",
        )
        .withColumn("spans", F.coalesce("ranges", F.array()))
        .selectExpr(
            "doc_id",
            "bigint(length(data)) AS n_bytes",
            "spans",
            f"binary(array_join({kept_sql}, '')) AS kept",
        )
    )


def _extract_excerpts(texts_df: DataFrame, windows: ByteWindows) -> DataFrame:
    """Extract bounded-size excerpts covering the windows that start in each document's `ranges`.

    A record's routing depends on the other records in its batch. Rows are sorted to keep it deterministic,
    so a task retried after executor loss sends each shard the same data as its first attempt.
    """
    return (
        texts_df.selectExpr("doc_id", "data", "inline(ranges) AS (first, end)")
        .filter("first < end")
        .withColumn(
            "start", F.expr(f"explode(sequence(first, end - 1, {EXCERPT_BYTES}))")
        )
        .withColumn(
            "size",
            F.expr(f"least(end - start, {EXCERPT_BYTES}) + {windows.length - 1:d}"),
        )
        .selectExpr("doc_id", "start", "substring(data, start + 1, size) AS data")
        .sortWithinPartitions("doc_id", "start")
    )


def _find_shared_anchors(
    texts_df: DataFrame,
    windows: ByteWindows,
    routes: ShardRouter,
    hot_anchor_threshold: int,
) -> DataFrame:
    """Return `RANGE_RECORD` shuffle blocks for passages whose anchor is not unique.

    The output also includes passage counts in `size`: one `crowded` row per hot anchor and one `total` row per shard.
    """

    def map_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passage_batches = map(
            windows.cut, rebatch_by_bytes(batches, "data", 2 * EXCERPT_BYTES)
        )
        anchor_batches = (
            (ANCHOR_RECORD.of(**batch._asdict(), weight=1), batch.anchor)
            for batch in passage_batches
        )
        for records, anchors in coalesce_batches(anchor_batches):
            weights, is_first = _sum_anchor_weights(anchors, records["weight"])
            records["weight"] = weights
            yield routes.send(
                ANCHOR_RECORD,
                records.compress(is_first),
                anchors[is_first] >> np.uint64(32),
            )
            yield _route_by_doc_id(records.compress(weights > 1), routes)

    def reduce_anchors(blocks: pa.Table) -> pa.Table:
        records = ANCHOR_RECORD.unpack(blocks)
        weights, is_first = _sum_anchor_weights(records["anchor"], records["weight"])
        newly_shared = _route_by_doc_id(
            records.compress((weights > 1) & (records["weight"] == 1)), routes
        )
        hot_rows = np.flatnonzero(is_first & (weights > hot_anchor_threshold))
        counts = {
            "kind": ["total"] + ["crowded"] * len(hot_rows),
            "size": np.append(
                weights[is_first & (weights > 1)].sum(), weights[hot_rows]
            ),
            "anchor": np.append(0, records["anchor"][hot_rows]),
        }
        range_blocks = pa.Table.from_batches(
            [newly_shared, _route_by_doc_id(RANGE_RECORD.unpack(blocks), routes)]
        )
        return pa.concat_tables(
            [range_blocks, pa.table(counts)], promote_options="default"
        )

    blocks_df = _extract_excerpts(texts_df, windows).mapInArrow(
        map_anchors, SHUFFLE_BLOCK_SCHEMA
    )
    return routes.delivered(blocks_df, ANCHOR_RECORD, RANGE_RECORD).applyInArrow(
        reduce_anchors, f"{SHUFFLE_BLOCK_SCHEMA}, anchor BIGINT"
    )


def _sum_anchor_weights(
    anchors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of each record's anchor, and a mask selecting one record per anchor."""
    order = np.argsort(anchors)
    starts = np.flatnonzero(changes(anchors[order]))
    totals = np.empty(len(order), np.int64)
    is_first = np.zeros(len(order), bool)
    totals[order] = np.repeat(
        np.add.reduceat(weights[order], starts), np.diff(starts, append=len(order))
    )
    is_first[order[starts]] = True
    return totals, is_first


def _find_repeated_windows(
    candidates_df: DataFrame,
    windows: ByteWindows,
    routes: ShardRouter,
    hot_anchors: np.ndarray,
) -> DataFrame:
    """Return `RANGE_RECORD` shuffle blocks for windows that also occur in a document with a smaller id."""

    def extract_passages(excerpts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, _ = get_text_buffers(excerpts["data"])
        batch = windows.split_crowded(windows.cut(excerpts), data, hot_anchors)
        return (
            windows.passages.of(**batch._asdict(), text=windows.texts(batch, data)),
            batch.anchor,
        )

    def map_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages, anchors in coalesce_batches(
            map(extract_passages, rebatch_by_bytes(batches, "data", 2 * EXCERPT_BYTES))
        ):
            text_ids, first_rows = factorize_texts(passages)
            min_doc_ids = passages["doc_id"][first_rows]
            np.minimum.at(min_doc_ids, text_ids, passages["doc_id"].copy())
            is_duplicate = passages["doc_id"] > min_doc_ids[text_ids]
            yield routes.send(
                windows.passages,
                passages.compress(~is_duplicate),
                anchors[~is_duplicate] >> np.uint64(32),
            )
            yield _route_by_doc_id(passages.compress(is_duplicate), routes)

    def reduce_passages(blocks: pa.Table) -> pa.Table:
        ranges = [
            RANGE_RECORD.unpack(blocks),
            *windows.repeated(windows.passages.unpack(blocks)),
        ]
        return pa.Table.from_batches([_route_by_doc_id(np.concatenate(ranges), routes)])

    blocks_df = _extract_excerpts(candidates_df, windows).mapInArrow(
        map_passages, SHUFFLE_BLOCK_SCHEMA
    )
    return routes.delivered(blocks_df, windows.passages, RANGE_RECORD).applyInArrow(
        reduce_passages, SHUFFLE_BLOCK_SCHEMA
    )


def _route_by_doc_id(places: np.ndarray, routes: ShardRouter) -> pa.RecordBatch:
    ranges = merged(places)
    return routes.send(RANGE_RECORD, ranges, mixed(ranges["doc_id"]))


def _merge_ranges_by_document(
    blocks_df: DataFrame, routes: ShardRouter, reach: int
) -> DataFrame:
    """Return the `ranges` of each `doc_id`, extended by `reach` and merged. Documents without ranges are omitted."""

    def collect_ranges(blocks: pa.Table) -> pa.Table:
        ranges = merged(RANGE_RECORD.unpack(blocks), reach)
        doc_ids, sizes = np.unique(ranges["doc_id"], return_counts=True)
        range_lists = build_struct_lists(
            sizes, start=ranges["start"].copy(), end=ranges["start"] + ranges["count"]
        )
        return pa.table({"doc_id": doc_ids, "ranges": range_lists})

    blocks_by_shard = routes.delivered(
        blocks_df.filter(F.col("kind") == RANGE_RECORD.kind), RANGE_RECORD
    )
    return blocks_by_shard.applyInArrow(
        collect_ranges, "doc_id BIGINT, ranges ARRAY<STRUCT<start INT, end INT>>"
    )
