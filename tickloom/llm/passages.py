"""Split texts into passages so that identical windows go to the same shard, regardless of position.

A window is a substring of the minimum length that counts as a duplicate. Its anchor is the minimum hash
over its substrings of about half that length, so it depends only on the window's content (Schleimer et
al., "Winnowing", 2003). Consecutive windows usually share an anchor and are grouped into one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    changes,
    sliding_uint64_windows,
    mixed,
    sizes_to_offsets,
    slice_by_size,
    get_text_buffers,
    expand_counts,
)
from tickloom.llm.parcels import RecordType
from tickloom.llm.run_index import RunIndex, TextBatch
from tickloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate number of strings indexed and queried at once, so that the index fits in the CPU cache.
INDEX_STRINGS = 8192

# Identifies `count` consecutive windows in a document, beginning at byte offset `start`.
_LOCATION_FIELDS = [("doc_id", "<i8"), ("start", "<i4"), ("count", "u1")]
ANCHOR_RECORD = RecordType(
    "anchors", np.dtype([*_LOCATION_FIELDS, ("anchor", "<u4"), ("weight", "<u4")])
)
RANGE_RECORD = RecordType(
    "ranges", np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("count", "<i4")])
)


class PassageBatch(NamedTuple):
    """Passages extracted from a batch of excerpts. `position` is each passage's offset in the batch's byte buffer."""

    doc_id: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    position: np.ndarray


@dataclass(frozen=True)
class ByteWindows:
    """Passage extraction and duplicate detection for sliding windows of `length` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        return 8 * max(1, self.length // 16)

    @property
    def per_passage(self) -> int:
        """The maximum number of windows per passage."""
        return min(255, self.length - self.anchor_bytes + 1)

    @property
    def passages(self) -> RecordType:
        text_field = ("text", "u1", (self.length + self.per_passage - 1,))
        return RecordType(
            "passages", np.dtype([*_LOCATION_FIELDS, ("anchor", "<u4"), text_field])
        )

    def cut(self, excerpts: pa.RecordBatch) -> PassageBatch:
        """Split (`doc_id`, `start`, `data`) rows into passages. Each excerpt must be at least one window long."""
        data, offsets = get_text_buffers(excerpts["data"])
        anchors = self._anchors(data)
        stops = offsets[1:] - self.length + 1
        is_boundary = np.append(changes(anchors), True)
        is_boundary[offsets[:-1]] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.repeat(
            np.arange(len(stops)), np.diff(np.searchsorted(boundaries[:-1], offsets))
        )
        run_lengths = np.diff(boundaries) * (boundaries[:-1] < stops[rows])

        run_idx, chunk_idx = expand_counts(-(-run_lengths // self.per_passage))
        position = boundaries[run_idx] + chunk_idx * self.per_passage
        rows = rows[run_idx]
        return PassageBatch(
            doc_id=excerpts["doc_id"].to_numpy()[rows],
            start=(excerpts["start"].to_numpy() - offsets[:-1])[rows] + position,
            count=np.minimum(boundaries[run_idx + 1] - position, self.per_passage),
            anchor=mixed(anchors[position]),
            position=position,
        )

    def split_crowded(
        self, batch: PassageBatch, data: np.ndarray, hot_anchors: np.ndarray
    ) -> PassageBatch:
        """Reduce skew by splitting hot-anchor passages into single windows, each anchored by its full content hash.

        `hot_anchors` must contain the low 32 bits of each hot anchor, sorted.
        """
        if not len(hot_anchors):
            return batch
        low_bits = batch.anchor.astype(np.uint32)
        is_hot = (
            hot_anchors.take(np.searchsorted(hot_anchors, low_bits), mode="clip")
            == low_bits
        )
        source_rows, window_offsets = expand_counts(np.where(is_hot, batch.count, 1))
        doc_id, start, count, anchor, position = (
            column[source_rows] for column in batch
        )
        hot_rows = np.flatnonzero(is_hot[source_rows])
        position = position + window_offsets
        words = sliding_uint64_windows(data)
        hashes = np.zeros(len(hot_rows), np.uint64)
        for offset in (*range(0, self.length - 8, 8), self.length - 8):
            hashes = mixed(hashes ^ words[position[hot_rows] + offset])
        anchor[hot_rows], count[hot_rows] = hashes, 1
        return PassageBatch(doc_id, start + window_offsets, count, anchor, position)

    def texts(self, batch: PassageBatch, data: np.ndarray) -> np.ndarray:
        """Return the bytes of each passage, zero-padded to a fixed width."""
        width = self.length + self.per_passage - 1
        texts = sliding_window_view(np.pad(data, (0, width)), width)[batch.position]
        texts[:, self.length :] *= np.arange(1, self.per_passage) < batch.count[:, None]
        return texts

    def repeated(self, passages: np.ndarray) -> Iterator[np.ndarray]:
        """Yield `RANGE_RECORD` arrays for windows in `passages` that also occur in a document with a smaller id."""
        order = np.lexsort((passages["doc_id"], passages["anchor"]))
        boundaries = np.append(
            np.flatnonzero(changes(passages["anchor"][order])), len(order)
        )
        for groups in slice_by_size(np.diff(boundaries), INDEX_STRINGS):
            yield self._repeated_in_groups(
                passages.take(order[boundaries[groups.start] : boundaries[groups.stop]])
            )

    def _repeated_in_groups(self, passages: np.ndarray) -> np.ndarray:
        """Match passages, sorted by anchor and document, against an index of those from earlier documents.

        Each anchor's distinct texts are numbered in order of appearance, and a passage must be matched
        against the first k. As in a Fenwick tree, index section s holds the (s & -s) texts preceding
        number s. Any prefix of k texts is covered by O(log k) sections, which avoids comparing all pairs.
        """
        text_ids, first_rows = factorize_texts(passages)
        is_first = np.zeros(len(passages), bool)
        is_first[first_rows] = True
        n_texts_before = sizes_to_offsets(is_first)[:-1]
        is_new_anchor = changes(passages["anchor"])
        anchor_offsets = np.maximum.accumulate(n_texts_before * is_new_anchor)
        n_earlier = (
            np.maximum.accumulate(
                n_texts_before * (is_new_anchor | changes(passages["doc_id"]))
            )
            - anchor_offsets
        )
        if not n_earlier.any():
            return np.empty(0, RANGE_RECORD.dtype)

        rows, bits = np.nonzero(
            n_earlier[:, None] >> np.arange(int(n_earlier.max()).bit_length()) & 1
        )
        query_keys, query_ids = np.unique(
            text_ids[rows] << 32 | n_earlier[rows] >> bits << bits, return_inverse=True
        )
        query_rows = first_rows[query_keys >> 32]
        sections = query_keys & 0xFFFFFFFF
        section_keys = np.unique(
            anchor_offsets[query_rows] << 32 | sections, sorted=False
        )
        bases = section_keys >> 32
        ends = section_keys & 0xFFFFFFFF
        section_idx, lookback = expand_counts(ends & -ends)
        index = RunIndex(
            self._strings(
                passages,
                first_rows[(bases + ends - 1)[section_idx] - lookback],
                ends[section_idx],
            )
        )

        match_lengths = index.matching_statistics(
            self._strings(passages, query_rows, sections)
        )
        is_full_match = match_lengths[:, : self.per_passage] >= self.length
        starts = np.flatnonzero(changes(rows))
        is_duplicate = np.logical_or.reduceat(is_full_match[query_ids], starts)
        edge_rows, edges = np.nonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        )
        source_rows = rows[starts][edge_rows[::2]]
        start = passages["start"][source_rows] + edges[::2]
        return RANGE_RECORD.of(
            doc_id=passages["doc_id"][source_rows],
            start=start,
            count=edges[1::2] - edges[::2],
        )

    def _strings(
        self, passages: np.ndarray, rows: np.ndarray, sections: np.ndarray
    ) -> TextBatch:
        return TextBatch(
            passages["text"][rows],
            passages["count"][rows].astype(np.int64) + self.length - 1,
            sections,
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        words = sliding_uint64_windows(data) * np.uint64(0x9E3779B97F4A7C15)
        words ^= words >> np.uint64(32)
        n_substrings = len(data) - self.anchor_bytes + 1
        min_hashes = np.zeros(n_substrings, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            min_hashes += words[offset : offset + n_substrings]
            min_hashes *= np.uint64(0xBF58476D1CE4E5B9)
        width = 1
        target_width = self.length - self.anchor_bytes + 1
        while step := min(width, target_width - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes


def factorize_texts(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's text id, assigned in order of appearance, and the first row of each distinct text."""
    keys = np.column_stack([passages["count"], passages["text"]])
    values = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    text_ids = values.dictionary_encode().indices.to_numpy().astype(np.int64)
    return text_ids, np.flatnonzero(changes(np.maximum.accumulate(text_ids)))


def merged(ranges: np.ndarray, end_padding: int = 0) -> np.ndarray:
    """Extend each range by `end_padding`, then merge overlapping or adjacent ranges.

    Returns a `RANGE_RECORD` array sorted by document and start offset.
    """
    doc_ids, doc_idx = np.unique(ranges["doc_id"], return_inverse=True)
    starts = doc_idx.astype(np.int64) << 32 | ranges["start"]
    starts, ends = np.sort(starts), np.sort(starts + ranges["count"] + end_padding)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]
    return RANGE_RECORD.of(
        doc_id=doc_ids[starts >> 32], start=starts & 0xFFFFFFFF, count=ends - starts
    )
