"""Represent texts as bags of hashed character n-grams, extracted per word."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from classmill.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    concat_ranges,
    reduce_rows,
)
from classmill.llm.batches import get_chunk_slices

_WORDS_PER_BATCH = 20_000
# A text index and a word id are packed into one integer, with the word id in the low 32 bits.
_LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class NgramBags:
    """N-gram counts per text, factored into two sparse matrices: text-by-word and word-by-n-gram.

    This way, each distinct word is split into n-grams and summed only once.
    """

    words: np.ndarray
    counts: np.ndarray
    word_bounds: np.ndarray
    ngrams: np.ndarray
    ngram_bounds: np.ndarray
    n_buckets: int

    @property
    def word_sizes(self) -> np.ndarray:
        return np.diff(self.ngram_bounds)

    def compacted(self) -> tuple[NgramBags, np.ndarray]:
        """Return the bags reindexed to only the buckets in use, and those buckets' original ids."""
        in_use = np.bincount(self.ngrams, minlength=self.n_buckets) > 0
        used_ids = np.flatnonzero(in_use)
        new_ids = np.cumsum(in_use) - 1
        return (
            replace(self, ngrams=new_ids[self.ngrams], n_buckets=len(used_ids)),
            used_ids,
        )

    def sum_by_word(self, bucket_values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, bucket_values.take(self.ngrams), self.ngram_bounds)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return reduce_rows(
            np.add, word_values.take(self.words) * self.counts, self.word_bounds
        )

    def spread_to_words(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`sum_by_text`."""
        weights = np.repeat(text_values, np.diff(self.word_bounds)) * self.counts
        return np.bincount(self.words, weights, len(self.word_sizes)).astype(float)

    def spread_to_buckets(self, word_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`sum_by_word`."""
        weights = np.repeat(word_values, self.word_sizes)
        return np.bincount(self.ngrams, weights, self.n_buckets).astype(float)


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes n-grams of the given lengths from a word's lowercased letters and boundary markers."""

    lengths: tuple[int, ...]
    n_buckets: int = 1 << 18

    def bags(self, texts: pa.Array) -> NgramBags:
        vocabulary, *term_counts = _count_words(texts)
        starts = range(0, len(vocabulary) + 1, _WORDS_PER_BATCH)
        ngrams, sizes = zip(
            *(self._ngrams(vocabulary.slice(i, _WORDS_PER_BATCH)) for i in starts)
        )
        bounds = lengths_to_offsets(np.concatenate(sizes))
        return NgramBags(
            *term_counts, np.concatenate(ngrams, dtype=np.intp), bounds, self.n_buckets
        )

    def _ngrams(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        delimited = "<" + "><".join(words.to_numpy(zero_copy_only=False)) + ">"
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        widths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        starts = lengths_to_offsets(widths)[:-1]
        sizes = [np.maximum(widths - n + 1, 0) * (widths > 2) for n in self.lengths]
        bounds = lengths_to_offsets(sum(sizes))
        ngrams = np.empty(bounds[-1], np.int32)
        write_offsets = bounds[:-1]
        for n, size in zip(self.lengths, sizes):
            hashes = ngram_hashes(code_points, n)[concat_ranges(starts, size)]
            ngrams[concat_ranges(write_offsets, size)] = hashes % self.n_buckets
            write_offsets = write_offsets + size
        return ngrams, np.diff(bounds)


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, then the per-text word ids, counts and row offsets in CSR layout."""
    chunk_vocabs = []
    packed_keys = []
    vocab_offset = 0
    for chunk in get_chunk_slices(texts) or [slice(0, 0)]:
        tokens = pc.ascii_split_whitespace(texts[chunk].fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        rows = pc.list_parent_indices(tokens).to_numpy() + chunk.start
        packed_keys.append(rows << 32 | encoded.indices.to_numpy() + vocab_offset)
        letters = pc.replace_substring_regex(encoded.dictionary, r"[^\pL\pM]+", "")
        chunk_vocabs.append(pc.utf8_lower(letters))
        vocab_offset += len(letters)

    normalized = pa.concat_arrays(chunk_vocabs).dictionary_encode()
    word_ids = normalized.indices.to_numpy()
    remapped_keys = (
        keys >> 32 << 32 | word_ids[keys & _LOW_32_MASK] for keys in packed_keys
    )
    chunk_counts = (np.unique(keys, return_counts=True) for keys in remapped_keys)
    pairs, counts = map(np.concatenate, zip(*chunk_counts))
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    return (
        normalized.dictionary,
        pairs & _LOW_32_MASK,
        counts.astype(np.float32),
        bounds,
    )
