"""Bottom-k sketches: the k smallest hashes of a text's word shingles, in ascending order.

A sketch is a uniform sample of the distinct shingles, and sampling is consistent across texts.
A sketch with fewer than k hashes contains the full set, so estimates from such sketches are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from classmill.functions.sql import quoted
from classmill.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from classmill.llm.batches import text_udf
from classmill.llm.documents import ColumnPassthrough
from classmill.llm.words import SHINGLE_WORDS, TokenizedTexts

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds, merges and compares sketches. Only sketches with the same settings are comparable."""

    k: int = 128
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle one word"
            )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Append ``sketch`` and its distinct count estimate ``n_shingles``, without a shuffle.

        A text shorter than the shingle size counts as one shingle. Null texts and texts with no
        words get an empty sketch. Identical texts get identical sketches, regardless of id.
        """
        passthrough = ColumnPassthrough(docs)
        rows = passthrough.rows.withColumn("sketch", self.sketch(col("text")))
        rows = rows.withColumn("n_shingles", self.distinct_count(col("sketch")))
        return passthrough.restore(rows, "sketch", "n_shingles")

    def sketch(self, text: Column) -> Column:
        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingles, offsets = TokenizedTexts.of(texts).shingle_sets(
                self.shingle_words
            )
            sizes = np.minimum(np.diff(offsets), self.k)
            return to_list_array(
                shingles[concat_ranges(offsets[:-1], sizes)], lengths_to_offsets(sizes)
            )

        return text_udf(compute_sketches, "array<long>")(text)

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two sets.

        Merging the sketches of a text's chunks gives the sketch of the full text, provided the
        chunks overlap by ``shingle_words - 1`` words.
        """
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_by(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one merged ``sketch`` per key, e.g. per source or per chunked document."""
        key = struct(*map(quoted, keys)).alias("key")
        hashes = sketches.select(key, explode_outer("sketch").alias("hash"))
        # Spark also applies the rank limit within each task, before the shuffle.
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("rank", rank).filter(col("rank") <= self.k)
        )
        merged = bottom_k.groupBy("key").agg(
            sort_array(collect_list("hash")).alias("sketch")
        )
        return merged.select("key.*", "sketch")

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles (unbiased, relative error about 1/sqrt(k))."""
        estimate = (self.k - 1) / (self._horizon(sketch) / _MAX_HASH)
        return when(size(sketch) < self.k, size(sketch)).otherwise(estimate)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, defined as 1 for two empty sets."""
        intersection_size = size(array_intersect(left, right))
        union_size = (
            self._seen(left, right) + self._seen(right, left) - intersection_size
        )
        return coalesce(try_divide(intersection_size, union_size), lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of ``part`` contained in ``whole``, or 1 if ``part`` is empty.

        Returns null if ``part`` is so much smaller that none of its hashes fall in the range
        sampled by ``whole``.
        """
        fraction = try_divide(
            size(array_intersect(part, whole)), self._seen(part, whole)
        )
        return when(size(part) == 0, 1.0).otherwise(fraction)

    def _horizon(self, sketch: Column) -> Column:
        """Return the sampling threshold, up to which the sketch contains every hash in its set."""
        return coalesce(get(sketch, self.k - 1), lit(_MAX_HASH))

    def _seen(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` at or below the sampling threshold of ``other``."""
        return size(F.filter(sketch, lambda value: value <= self._horizon(other)))


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string, for data stores without array support."""
    return array_join(transform(sketch, lambda h: lpad(F.hex(h), _HEX_DIGITS, "0")), "")


def from_hex(hex_string: Column) -> Column:
    hex_hashes = regexp_extract_all(hex_string, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, 10).cast("long"))
