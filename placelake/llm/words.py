"""Vectorized whitespace tokenization and 64-bit hashing of words and word n-grams."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from placelake.llm.batches import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    to_utf8_buffer,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64.
_GOLDEN, _INNER, _OUTER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _INNER
    mixed ^= mixed >> 27
    mixed *= _OUTER
    mixed ^= mixed >> 31
    return mixed


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the full contents of each ``values[start:end]`` span in 8-byte chunks."""
    start, length = start * values.itemsize, (end - start) * values.itemsize
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[start] & _LOW_BYTE_MASKS[length.clip(max=8)]
    ) + length.astype(np.uint64)
    long_spans = np.flatnonzero(length > 8)
    extra_chunk_counts = (length[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    extra_chunks = (
        uint64_view[start[span_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[(length[span_idx] - chunk_offsets).clip(max=8)]
    )
    np.add.at(
        hashes, span_idx, mix64(mix64(extra_chunks) + chunk_offsets.astype(np.uint64))
    )
    return mix64(hashes)


def hash_word_list(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of ``words``, consistent with ``TokenizedTexts.hashes``."""
    data, offsets = to_utf8_buffer(pa.array(list(words), pa.string()))
    return np.unique(hash_spans(data, offsets[:-1], offsets[1:]))


class TokenizedTexts:
    """A batch of non-null texts split into words on ASCII whitespace (space and U+0009 to U+000D).

    ``data`` holds the newline-terminated UTF-8 texts, and ``bounds`` their byte offsets. ``start``, ``end``, ``row``
    and ``hashes`` have one element per word. ``counts`` is each text's word count and ``first`` its first word index.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = to_utf8_buffer(texts, b"\n")
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.start, self.end = runs(self.in_word)
        self.counts = np.diff(np.searchsorted(self.start, self.bounds))
        self.first = counts_to_offsets(self.counts)
        self.row = segment_ids(self.counts)
        self.hashes = hash_spans(self.data, self.start, self.end)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.first[:-1], (self.counts - width + 1).clip(min=0))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash the ``width``-word window starting at each word. Only the values at ``window_starts`` are valid."""
        word_hashes = np.concatenate(
            [self.hashes + np.uint64(seed), np.zeros(width, np.uint64)]
        )
        hashes, current_width = word_hashes, 1
        for bit in f"{width:b}"[1:]:
            hashes = mix64(hashes[:-current_width]) + hashes[current_width:]
            current_width = 2 * current_width
            if bit == "1":
                hashes = mix64(hashes[:-1]) + word_hashes[current_width:]
                current_width = current_width + 1
        return hashes[: len(self.hashes)]

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the ``width``-word windows at ``starts``, which may be negative."""
        window_ends = np.zeros(len(self.hashes), np.int64)
        np.maximum.at(window_ends, starts.clip(min=0), starts + width)
        return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text. ``selection`` is a boolean mask or an array of word indices."""
        return np.bincount(self.row[selection], minlength=len(self.counts))
