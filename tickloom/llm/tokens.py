"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tickloom.llm.arrays import (
    split_at_offsets,
    sizes_to_offsets,
    slice_by_size,
    get_text_buffers,
)
from tickloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 500_000
_WORDS_PER_STRING = 128
_BYTES_PER_CALL = 1 << 16
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a `tokenizers` definition file, defaulting to the byte-level tokenizer in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class BatchTokenizer:
    """Encode batches of text to the same ids as the underlying tokenizer, without adding special tokens.

    A byte-level tokenizer never merges across the whitespace or punctuation after a word, so texts
    can be split there and the ids cached per word. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        # A task has one core, and each extra thread would hold its own memory for the worker's lifetime.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        if self._token_bytes is not None:
            # Disable the model's cache: it duplicates the word cache and outlives the model.
            self._tokenizer.model._resize_cache(0)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._is_punctuation = np.isin(
            np.arange(256),
            [ord(char) for char in set(string.punctuation) - set(added_token_chars)],
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets (the start of each text, plus the final end)."""
        if self._token_bytes is None:
            ids = self._encode_whole(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        data, offsets = get_text_buffers(texts)
        is_boundary = self._between_words(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = split_at_offsets(data, boundaries).dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, new_words := words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them at safe token boundaries to amortize per-call overhead."""
        data, offsets = get_text_buffers(words)
        can_concat = self._between_words(data)[offsets]
        # Boundary detection reads two bytes on each side, which must belong to the two adjacent words.
        is_multibyte = np.pad(np.diff(offsets) > 1, 1)
        can_concat &= is_multibyte[:-1] & is_multibyte[1:]
        can_concat[::_WORDS_PER_STRING] = False
        ids = self._encode_whole(split_at_offsets(data, offsets[~can_concat])).values
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        ids = []
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = texts[batch_slice].cast(pa.large_string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.chunked_array(ids, self._ids.type).combine_chunks()

    def _between_words(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries, based only on unambiguous bytes."""
        is_space = data == ord(" ")
        is_line_feed = data == ord("\n")
        is_visible = data > ord(" ")
        is_letter = (data | 32) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_space | is_line_feed)[1:] & (
            is_visible & (data < 0x7F)
        )[:-1]
        for byte in _WHITESPACE_LEAD_BYTES:
            is_visible &= data != byte
        # A single line feed is its own token, while the last space of a run belongs to the next word.
        is_boundary[1:-1] |= is_boundary[:-2] & is_line_feed[:-1] & is_visible[1:]
        is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        after_letter = (
            np.flatnonzero(is_letter[:-1] & (is_visible & ~is_letter)[1:]) + 1
        )
        is_boundary[after_letter] = self._is_punctuation[data[after_letter]]
        return is_boundary

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    is_plain_byte_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or any(map(str.isspace, token.content))
            for token in added_tokens.values()
        )
    )
    if not is_plain_byte_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes
