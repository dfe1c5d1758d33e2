"""Tokenize a batch of texts into words and word shingles, represented as 64-bit hashes.

A word is a run of characters other than ASCII whitespace. A-Z is lowercased before hashing; all
other characters must match exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from classmill.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    find_run_offsets,
    mix64,
    find_true_runs,
)

SHINGLE_WORDS = 5


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and row offsets, treating null texts as empty."""
    filled = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 data to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A ragged array with one row of words per text. Starts and ends are offsets into ``data``."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, byte_offsets = utf8_bytes(texts)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        starts, ends = find_true_runs(~is_space, byte_offsets)
        is_upper = (data >= ord("A")) & (data <= ord("Z"))
        hashes = _hash_spans(
            data + is_upper * np.uint8(ord("a") - ord("A")), starts, ends
        )
        return cls(
            data,
            byte_offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingle_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``n``-word shingles as sorted 63-bit hashes, with offsets.

        A text with fewer than ``n`` words yields one shingle, or none if it has no words.
        """
        counts = self.counts
        padded_offsets = lengths_to_offsets(counts + n - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        sizes = np.maximum(counts - n + 1, counts > 0)
        shingles = (
            ngram_hashes(padded, n)[concat_ranges(padded_offsets[:-1], sizes)] >> 1
        ).view(np.int64)
        offsets = lengths_to_offsets(sizes)
        for row in np.split(shingles, offsets[1:-1]):
            row.sort()
        distinct_indices = find_run_offsets(shingles, lengths_to_row_indices(sizes))[
            :-1
        ]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte blocks."""
    lengths = ends - starts
    n_blocks = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(0, n_blocks)
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    excess_bits = 8 * np.maximum(block_offsets + 8 - np.repeat(lengths, n_blocks), 0)
    blocks = windows[np.repeat(starts, n_blocks) + block_offsets] << excess_bits.view(
        np.uint64
    )
    sums = reduce_rows(
        np.add, mix64(blocks ^ mix64(block_offsets)), lengths_to_offsets(n_blocks)
    )
    return sums + lengths.view(np.uint64)
