"""A run-length compressed Burrows-Wheeler transform (BWT) index for computing matching statistics.

The BWT is run-length encoded, and the suffix array is sampled only at the start and end of each run
(Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space", 2018). Patterns
are matched from right to left (Boucher et al., "PHONI: Streamed Matching Statistics
with Multi-Genome References", 2021), vectorized across thousands of patterns at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import changes, sliding_uint64_windows, sizes_to_offsets
from tickloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Byte b is encoded as symbol b + 1. Indexed texts and patterns use different terminators, so these never match.
_TEXT_END, _PATTERN_END = 0, 257
_SYMBOL_BITS = 9
_PADDING = 8


class TextBatch(NamedTuple):
    """A batch of byte strings stored as matrix rows. Strings can only match within the same section."""

    data: np.ndarray
    lengths: np.ndarray
    sections: np.ndarray

    def symbols(self, terminator: int) -> np.ndarray:
        n_rows, width = self.data.shape
        symbols = np.full((n_rows, width + _PADDING), terminator, np.uint16)
        np.add(
            self.data,
            np.uint16(1),
            out=symbols[:, :width],
            where=np.arange(width) < self.lengths[:, None],
        )
        return symbols


class RunIndex:
    """An r-index over one or more texts. Sections use disjoint alphabets, so each acts as a separate index."""

    def __init__(self, texts: TextBatch):
        symbols = texts.symbols(_TEXT_END)
        suffixes, sections = _build_suffix_array(symbols, texts)
        bwt = sections << _SYMBOL_BITS | symbols.ravel()[suffixes - 1]
        is_run_start = changes(bwt)

        self._text = sliding_uint64_windows(symbols.ravel())
        self._bounds = np.append(np.flatnonzero(is_run_start), len(bwt))
        self._heads = bwt[self._bounds[:-1]]
        self._first_samples = suffixes[self._bounds[:-1]]
        self._last_samples = suffixes[self._bounds[1:] - 1]

        self._by_head = np.sort(self._heads << 32 | np.arange(self.n_runs))
        sorted_runs = self._by_head & 0xFFFFFFFF
        # LF-mapping offset per run: adding it to a row gives the row of the preceding text position.
        self._steps = np.empty(self.n_runs, np.int64)
        self._steps[sorted_runs] = sizes_to_offsets(np.diff(self._bounds)[sorted_runs])[
            :-1
        ]
        self._steps -= self._bounds[:-1]

        self._marks = np.packbits(
            np.pad(is_run_start, (0, -len(is_run_start) % 64)), bitorder="little"
        ).view("<u8")
        self._marks_before = sizes_to_offsets(np.bitwise_count(self._marks))

    @property
    def n_runs(self) -> int:
        return len(self._heads)

    def matching_statistics(self, patterns: TextBatch) -> np.ndarray:
        """Return the length of the longest indexed substring starting at each position of each pattern."""
        longest_first = np.argsort(-patterns.lengths, kind="stable")
        patterns = TextBatch(*(field[longest_first] for field in patterns))
        symbols = patterns.symbols(_PATTERN_END)
        windows = sliding_uint64_windows(symbols.ravel())
        columns = np.ascontiguousarray(symbols.T)
        alphabet_offsets = patterns.sections << _SYMBOL_BITS
        rows, match_lengths = np.zeros((2, len(symbols)), np.int64)
        statistics = np.zeros(patterns.data.shape[::-1], np.int32)

        for column in reversed(range(patterns.data.shape[1])):
            n_active = np.count_nonzero(patterns.lengths > column)
            targets = alphabet_offsets[:n_active] | columns[column, :n_active]
            runs = self._runs_at(rows[:n_active])
            misses = np.flatnonzero(self._heads[runs] != targets)
            offsets = misses * symbols.shape[1] + column + 1
            runs[misses], rows[misses], match_lengths[misses] = self._nearest(
                targets[misses], runs[misses], windows, offsets
            )
            rows[:n_active] += self._steps[runs]
            match_lengths[:n_active] += 1
            statistics[column, :n_active] = match_lengths[:n_active]
        return statistics.T[np.argsort(longest_first)]

    def _runs_at(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        shifts = (63 - (rows & 63)).astype(np.uint64)
        return (
            self._marks_before[word_indices]
            + np.bitwise_count(self._marks[word_indices] << shifts)
            - 1
        )

    def _nearest(
        self,
        targets: np.ndarray,
        runs: np.ndarray,
        patterns: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the run, row and match length to resume from after a mismatch on each symbol in `targets`.

        The best row is the end of the symbol's previous run or the start of its next run. Both are
        sampled, so their suffixes can be compared with the pattern suffixes at `offsets`. The length
        is -1 if neither run exists.
        """
        insertion_points = np.searchsorted(self._by_head, targets << 32 | runs)
        prev_runs, next_runs = (
            self._by_head.take([insertion_points - 1, insertion_points], mode="clip")
            & 0xFFFFFFFF
        )
        samples = np.concatenate(
            [self._last_samples[prev_runs], self._first_samples[next_runs]]
        )
        prefix_lengths = _common_prefix_lengths(
            self._text, samples, patterns, np.tile(offsets, 2)
        ).reshape(2, -1)
        prefix_lengths[self._heads[[prev_runs, next_runs]] != targets] = -1
        use_prev = prefix_lengths[0] > prefix_lengths[1]
        rows = np.where(
            use_prev, self._bounds[prev_runs + 1] - 1, self._bounds[next_runs]
        )
        return (
            np.where(use_prev, prev_runs, next_runs),
            rows,
            prefix_lengths.max(axis=0),
        )


def _build_suffix_array(
    symbols: np.ndarray, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's section, using prefix doubling. Ties are broken by text order."""
    flat_symbols = symbols.ravel()
    width = symbols.shape[1]
    depth = (63 - int(texts.sections.max()).bit_length()) // _SYMBOL_BITS
    prefixes = np.repeat(texts.sections, width)[:-depth]
    for step in range(depth):
        prefixes <<= _SYMBOL_BITS
        prefixes |= flat_symbols[step : step - depth]
    suffixes = np.flatnonzero(np.arange(width) <= texts.lengths[:, None])
    suffixes = suffixes[np.argsort(prefixes[suffixes])]
    keys = prefixes[suffixes]
    sections = keys >> depth * _SYMBOL_BITS

    ranks = np.zeros(len(flat_symbols), np.int32)
    rows = np.arange(len(suffixes))
    while len(rows):
        is_group_start = changes(keys)
        ranks[suffixes[rows]] = groups = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows = rows[tied]
        positions = suffixes[rows]
        text_indices = positions // width
        in_bounds = (
            positions + depth <= text_indices * width + texts.lengths[text_indices]
        )
        keys = groups[tied] << 32 | np.where(
            in_bounds, ranks.take(positions + depth, mode="clip"), text_indices
        )
        order = np.argsort(keys)
        suffixes[rows], keys, depth = positions[order], keys[order], depth * 2
    return suffixes, sections


def _common_prefix_lengths(
    a: np.ndarray, offsets_a: np.ndarray, b: np.ndarray, offsets_b: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of offsets, comparing four symbols at a time."""
    lengths = np.zeros(len(offsets_a), np.int64)
    active = np.arange(len(offsets_a))
    while len(active):
        difference = a[offsets_a] ^ b[offsets_b]
        lengths[active] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) >> 4
        )
        equal = np.flatnonzero(difference == 0)
        active = active[equal]
        offsets_a = offsets_a[equal] + 4
        offsets_b = offsets_b[equal] + 4
    return lengths
