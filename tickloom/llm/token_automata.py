"""Compile templates with optional and replaceable regions into word-level finite automata.

The markup follows the SPDX licence templates. `<<beginOptional>>` and `<<endOptional>>` enclose optional
text and can be nested. `<<var;name="holder";words="1-12">>` matches any 1 to 12 words, and
`<<var;name="and";match="and|and or">>` matches one of the listed alternatives. All other words are required.

Words are runs of ASCII letters, digits and non-ASCII characters. ASCII case, punctuation,
comment markers and line breaks are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    changes,
    split_at_offsets,
    sizes_to_offsets,
    get_text_buffers,
    find_word_boundaries,
)
from tickloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Labels for wildcard and epsilon transitions. Neither can collide with a real word.
ANY_WORD, NO_WORD = "*", ""
DEFAULT_WORD_RANGE = "1-20"

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_UNKNOWN, _END_OF_TEXT = -1, -2


class EncodedWords:
    """A batch of texts tokenized into a flat array of vocabulary codes, with a sentinel after each text."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[str]):
        data, offsets = get_text_buffers(texts)
        data = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
        in_word = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        starts, ends = find_word_boundaries(in_word, offsets)
        words = split_at_offsets(data[in_word], sizes_to_offsets(ends - starts))
        vocab_array = pa.array([word.encode() for word in vocabulary], words.type)
        bounds = np.searchsorted(starts, offsets)

        self.code_of = {word: code for code, word in enumerate(vocabulary)}
        self.codes = np.insert(
            pc.index_in(words, vocab_array).fill_null(_UNKNOWN).to_numpy(),
            bounds[1:],
            _END_OF_TEXT,
        )
        self.counts = np.diff(bounds)
        self.text_starts = sizes_to_offsets(self.counts + 1)[:-1]

    def places_of(self, word: str) -> np.ndarray:
        positions, codes = self._known
        return positions[codes == self.code_of[word]]

    @cached_property
    def _known(self) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(self.codes >= 0)
        return positions, self.codes[positions]


@dataclass(frozen=True)
class Automaton:
    """An NFA where `transitions[state]` lists (label, later state). The first state is initial and the last accepts."""

    transitions: Sequence[Sequence[tuple[str, int]]]

    @property
    def vocabulary(self) -> set[str]:
        return {label for edges in self.transitions for label, _ in edges} - {
            ANY_WORD,
            NO_WORD,
        }

    def find(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of matches in `words` that are not contained in another match.

        The automaton runs from all positions at once. Each state holds its runs as (start, next position)
        packed into one integer. Transitions only lead forward, so each state is visited once.
        """
        pending = defaultdict(list)
        start_closure = {0}
        for state, edges in enumerate(self.transitions):
            runs = (
                np.unique(np.concatenate(pending.pop(state)))
                if state in pending
                else np.empty(0, np.int64)
            )
            for label, target in edges:
                if len(runs) and len(next_runs := _advance(runs, label, words)):
                    pending[target].append(next_runs)
                if state in start_closure and label == NO_WORD:
                    start_closure.add(target)
                elif state in start_closure:
                    positions = (
                        np.flatnonzero(words.codes != _END_OF_TEXT)
                        if label == ANY_WORD
                        else words.places_of(label)
                    )
                    pending[target].append(positions << 32 | positions + 1)
        longest_matches = runs[np.roll(changes(runs >> 32), -1)]
        starts = longest_matches >> 32
        ends = longest_matches & 0xFFFFFFFF
        is_maximal = changes(np.maximum.accumulate(ends))
        return starts[is_maximal], ends[is_maximal]


def _advance(runs: np.ndarray, label: str, words: EncodedWords) -> np.ndarray:
    if label == NO_WORD:
        return runs
    codes = words.codes[runs & 0xFFFFFFFF]
    return (
        runs[
            (
                codes != _END_OF_TEXT
                if label == ANY_WORD
                else codes == words.code_of[label]
            )
        ]
        + 1
    )


def compile_template(markup: str) -> Automaton:
    """Compile `markup` into an automaton that accepts exactly the word sequences the template allows."""
    transitions: list[list[tuple[str, int]]] = [[]]
    open_regions = []

    def get_last_state() -> int:
        return len(transitions) - 1

    def add_path(state: int, labels: Sequence[str]) -> int:
        for label in labels:
            transitions.append([])
            transitions[state].append((label, state := get_last_state()))
        return state

    def merge_branches(states: Sequence[int]) -> None:
        transitions.append([])
        for state in states:
            transitions[state].append((NO_WORD, get_last_state()))

    for i, part in enumerate(_MARKUP.split(markup)):
        start, attributes = get_last_state(), dict(_ATTRIBUTE.findall(part))
        if i % 2 == 0:
            add_path(start, split_words(part))
        elif part.startswith("beginOptional"):
            open_regions.append(start)
        elif part == "endOptional" and open_regions:
            merge_branches([open_regions.pop(), start])
        elif part.startswith("var") and "match" in attributes:
            merge_branches(
                [
                    add_path(start, split_words(option))
                    for option in attributes["match"].split("|")
                ]
            )
        elif part.startswith("var"):
            min_words, max_words = map(
                int, attributes.get("words", DEFAULT_WORD_RANGE).split("-")
            )
            merge_branches(
                range(start + min_words, add_path(start, [ANY_WORD] * max_words) + 1)
            )
        else:
            raise ValueError(f"Unexpected markup <<{part}>>.")
    if open_regions:
        raise ValueError("An optional region is never closed.")
    if get_last_state() in _states_reachable_without_literals(transitions):
        raise ValueError("A template needs some mandatory wording.")
    return Automaton(transitions)


def split_words(text: str) -> list[str]:
    return [word.encode().lower().decode() for word in _WORD.findall(text)]


def _states_reachable_without_literals(
    transitions: Sequence[Sequence[tuple[str, int]]],
) -> set[int]:
    reachable = {0}
    for state, edges in enumerate(transitions):
        if state in reachable:
            reachable.update(
                target for label, target in edges if label in (ANY_WORD, NO_WORD)
            )
    return reachable
