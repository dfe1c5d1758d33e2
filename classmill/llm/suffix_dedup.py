"""Deduplicate long passages using a sparse suffix array.

Each window of ``min_words`` words selects an *anchor*: its minimizer, the short word n-gram (the
*seed*) with the smallest hash. Identical windows select the same anchor, so only suffixes that
start at an anchor are needed (about one in twenty), and only if their seed occurs more than once.
These are partitioned by seed and sorted. Comparing adjacent suffixes gives how far each match
extends to the right, and doing the same on the reversed words before the anchor gives how far it
extends to the left.

There are no false negatives. Words are compared by 32-bit hashes, so two different windows are
treated as equal with probability at most 2^-32.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct

from classmill.llm.arrays import (
    lengths_to_offsets,
    intervals_to_mask,
    flatten_lists,
    flatten_struct_lists,
    ngram_hashes,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    find_run_offsets,
    to_list_array,
    to_struct_array,
    find_true_runs,
)
from classmill.llm.batches import map_groups, map_text_chunks, text_udf
from classmill.llm.documents import DOC_ORDER, ColumnPassthrough
from classmill.llm.words import TokenizedTexts, code_point_offsets
from classmill.sources.storage import materialize, scratch_tables

# A run is the consecutive windows of a document that start at word offsets in [start, end).
_RUN_SCHEMA = "doc_key long, start long, end long"
_RESULT_SCHEMA = """text string, n_words long, n_repeated long, n_removed long,
    removed_spans array<struct<start long, end long>>"""
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class _WindowConfig:
    length: int

    @property
    def seed_words(self) -> int:
        return max(self.length // 5, 1)

    @property
    def reach(self) -> int:
        """Maximum distance, in words, from the start of a window to its anchor."""
        return self.length - self.seed_words


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, *, bucket_rows: int = 10_000
) -> DataFrame:
    """Remove every word in a passage of at least ``min_words`` words that occurred earlier.

    The earlier occurrence may be in a previous document or in the same one. Replaces ``text`` with
    the remaining text, and appends ``n_words``, ``n_repeated`` (words in any occurrence of a
    repeated passage, including the first), ``n_removed`` and ``removed_spans``, in code points of
    the original text. A null text stays null, and a full duplicate becomes blank. Duplicate rows
    and other edge cases follow the package conventions.

    A seed with more than ``bucket_rows`` suffixes is a hot key, too large to sort in one task. Its
    windows are grouped by their own hashes instead, which avoids skew and gives the same result.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    windows = _WindowConfig(min_words)
    passthrough = ColumnPassthrough(docs)
    rows = passthrough.keyed()
    rows = rows.join(
        _find_candidate_runs(rows, windows, bucket_rows), "doc_key", "left"
    )
    dedup_col = text_udf(partial(_remove_duplicate_windows, windows), _RESULT_SCHEMA)(
        "text", "suspects", "firsts"
    )
    deduped = rows.join(
        _find_first_occurrences(rows, windows), "doc_key", "left"
    ).withColumn("found", dedup_col)
    unpacked = deduped.drop("text").select("*", "found.*")
    return passthrough.restore(
        unpacked, "n_words", "n_repeated", "n_removed", "removed_spans"
    )


def _find_candidate_runs(
    rows: DataFrame, windows: _WindowConfig, bucket_rows: int
) -> DataFrame:
    """Return each document's runs of windows whose seed is not unique."""
    with scratch_tables(rows.sparkSession, "anchors") as store:
        texts = rows.select("doc_key", "text")
        schema = f"{_RUN_SCHEMA}, anchor long, seed long"
        anchors = store(
            map_text_chunks(texts, partial(_select_anchors, windows), schema)
        )
        # Materialize first: Spark does not split skewed partitions in a join with an aggregate.
        repeated_seeds = store(anchors.groupBy("seed").count().filter("count > 1"))
        run = struct(
            "start", "end", "anchor", (col("count") > bucket_rows).alias("is_common")
        )
        by_document = anchors.join(repeated_seeds, "seed").groupBy("doc_key")
        return materialize(
            by_document.agg(collect_set(run).alias("suspects")), "suspects"
        )


def _find_first_occurrences(rows: DataFrame, windows: _WindowConfig) -> DataFrame:
    """Return each document's runs of first-occurrence candidate windows, and whether they recur."""
    texts = rows.selectExpr("doc_key", f"{DOC_ORDER} AS place", "text", "suspects")
    suffix_schema = (
        f"{_RUN_SCHEMA}, place long, anchor long, seed long, codes array<int>"
    )
    suffixes = map_text_chunks(
        texts, partial(_extract_suffixes, windows), suffix_schema
    )
    firsts_by_sort = map_groups(
        suffixes,
        "seed",
        partial(_deduplicate_windows, windows),
        f"{_RUN_SCHEMA}, recurs boolean",
    )

    window_schema = "doc_key long, start long, place long, hash long"
    occurrence = struct("place", "doc_key", "start")
    firsts_by_hash = (
        map_text_chunks(texts, partial(_hash_common_windows, windows), window_schema)
        .groupBy("hash")
        .agg(F.min(occurrence).alias("head"), F.max(occurrence).alias("tail"))
        .selectExpr(
            "head.doc_key",
            "head.start",
            "head.start + 1 AS end",
            "head != tail AS recurs",
        )
    )
    firsts = collect_list(struct("start", "end", "recurs")).alias("firsts")
    return firsts_by_sort.unionByName(firsts_by_hash).groupBy("doc_key").agg(firsts)


def _select_anchors(windows: _WindowConfig, piece: pa.RecordBatch) -> dict:
    """Return the anchors in a batch of texts, each with the run of windows that selected it."""
    words = TokenizedTexts.of(piece["text"])
    seeds = ngram_hashes(words.hashes, windows.seed_words)
    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    minima = (seeds & ~_LOW_32_MASK) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while step := min(width, windows.reach + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    n_windows = np.maximum(words.counts - windows.length + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_windows)
    anchors = (minima[starts] & _LOW_32_MASK).view(np.int64)
    runs = find_run_offsets(anchors)
    row, start, anchor = (
        values[runs[:-1]]
        for values in (lengths_to_row_indices(n_windows), starts, anchors)
    )
    doc_offset = words.bounds[row]
    return {
        "doc_key": piece["doc_key"].take(row),
        "start": start - doc_offset,
        "end": start - doc_offset + np.diff(runs),
        "anchor": anchor - doc_offset,
        "seed": seeds[anchor].view(np.int64),
    }


def _unpack_candidate_runs(piece: pa.RecordBatch, *, common: bool) -> list[np.ndarray]:
    runs, row = flatten_struct_lists(piece["suspects"])
    columns = row, runs["start"], runs["end"], runs["anchor"]
    return [column[runs["is_common"] == common] for column in columns]


def _extract_suffixes(windows: _WindowConfig, piece: pa.RecordBatch) -> dict:
    """Return a batch's candidate anchors, each with the hashes of the words its windows cover."""
    words = TokenizedTexts.of(piece["text"])
    row, start, end, anchor = _unpack_candidate_runs(piece, common=False)
    doc_offset = words.bounds[row]
    lengths = end - start + windows.length - 1
    codes = words.hashes[concat_ranges(doc_offset + start, lengths)].astype(np.int32)
    return {
        "doc_key": piece["doc_key"].take(row),
        "start": start,
        "end": end,
        "place": piece["place"].take(row),
        "anchor": anchor,
        "seed": ngram_hashes(words.hashes, windows.seed_words)[
            doc_offset + anchor
        ].view(np.int64),
        "codes": to_list_array(codes, lengths_to_offsets(lengths)),
    }


def _hash_common_windows(windows: _WindowConfig, piece: pa.RecordBatch) -> dict:
    """Hash every window whose seed is too frequent to fit in one bucket."""
    row, start, end, _ = _unpack_candidate_runs(piece, common=True)
    unique_rows, row = np.unique(np.repeat(row, end - start), return_inverse=True)
    piece = piece.take(unique_rows)
    start = concat_ranges(start, end - start)
    words = TokenizedTexts.of(piece["text"])
    hashes = ngram_hashes(words.hashes, windows.length).view(np.int64)
    return {
        "doc_key": piece["doc_key"].take(row),
        "start": start,
        "place": piece["place"].take(row),
        "hash": hashes[words.bounds[row] + start],
    }


def _deduplicate_windows(windows: _WindowConfig, suffixes: pa.RecordBatch) -> dict:
    """Find the first occurrence of each window, given all suffixes for a set of seeds."""
    suffixes = suffixes.sort_by(
        [(name, "ascending") for name in ("place", "doc_key", "anchor")]
    )
    start, end, anchor = (
        suffixes[name].to_numpy() for name in ("start", "end", "anchor")
    )
    codes, code_rows = flatten_lists(suffixes["codes"])
    aligned = np.zeros((len(anchor), windows.reach + windows.length), np.int32)
    columns = concat_ranges(
        windows.reach - (anchor - start), end - start + windows.length - 1
    )
    aligned[code_rows, columns] = codes

    # Duplicate input rows emit the same suffix twice and must not count as repeats of each other.
    distinct = find_run_offsets(suffixes["doc_key"].to_numpy(), anchor)[:-1]
    n_windows = (end - start)[distinct]
    row = np.repeat(distinct, n_windows)
    window_start = concat_ranges(start[distinct], n_windows)
    anchor_offset = anchor[row] - window_start
    right_ids = _assign_prefix_ids(aligned[:, windows.reach :])[
        row, windows.length - anchor_offset
    ]
    left_ids = _assign_prefix_ids(aligned[:, windows.reach :: -1])[
        row, anchor_offset + 1
    ]
    window_keys = (anchor_offset * len(anchor) + right_ids) * len(anchor) + left_ids
    _, first_indices, counts = np.unique(
        window_keys, return_index=True, return_counts=True
    )

    capped_counts = np.zeros(len(window_start), np.int64)
    capped_counts[first_indices] = np.minimum(counts, 2)
    runs = find_run_offsets(row, capped_counts)
    is_first = capped_counts[runs[:-1]] > 0
    run_start = runs[:-1][is_first]
    run_length = np.diff(runs)[is_first]
    return {
        "doc_key": suffixes["doc_key"].take(row[run_start]),
        "start": window_start[run_start],
        "end": window_start[run_start] + run_length,
        "recurs": capped_counts[run_start] > 1,
    }


def _assign_prefix_ids(suffixes: np.ndarray) -> np.ndarray:
    """Assign ids so that two suffixes share an id in column n if their first n words match."""
    count, width = suffixes.shape
    order = np.argsort(
        np.ascontiguousarray(suffixes).view(f"V{width * suffixes.itemsize}")[:, 0]
    )
    mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
    prefix_ids = np.zeros((count, width + 1), np.int32)
    prefix_ids[order[1:], 1:] = np.logical_or.accumulate(mismatches, axis=1).cumsum(
        axis=0
    )
    return prefix_ids


def _remove_duplicate_windows(
    windows: _WindowConfig, texts: pa.Array, suspects: pa.Array, firsts: pa.Array
) -> pa.Array:
    """Remove the words of every candidate window that is not a first occurrence."""
    words = TokenizedTexts.of(texts)
    size = len(words.hashes)

    def to_start_mask(run_lists: pa.Array, flag: str | None = None) -> np.ndarray:
        runs, row = flatten_struct_lists(run_lists)
        selected = runs[flag] if flag else slice(None)
        doc_offset = words.bounds[row]
        return intervals_to_mask(
            (doc_offset + runs["start"])[selected],
            (doc_offset + runs["end"])[selected],
            size,
        )

    def to_word_mask(is_start: np.ndarray) -> np.ndarray:
        return intervals_to_mask(
            np.flatnonzero(is_start), np.flatnonzero(is_start) + windows.length, size
        )

    is_removed = to_word_mask(to_start_mask(suspects) & ~to_start_mask(firsts))
    is_repeated = is_removed | to_word_mask(to_start_mask(firsts, "recurs"))
    deduped_texts, spans = _remove_words(words, is_removed)
    return to_struct_array(
        text=deduped_texts.take(
            pa.array(np.arange(len(texts)), mask=np.array(texts.is_null()))
        ),
        n_words=words.counts,
        n_repeated=reduce_rows(np.add, is_repeated.astype(np.int64), words.bounds),
        n_removed=reduce_rows(np.add, is_removed.astype(np.int64), words.bounds),
        removed_spans=spans,
    )


def _remove_words(
    words: TokenizedTexts, is_removed: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove the masked words and their trailing whitespace; return the texts and removed spans."""
    run_starts, run_ends = find_true_runs(is_removed, words.bounds)
    span_bounds = np.searchsorted(run_starts, words.bounds)
    row = lengths_to_row_indices(np.diff(span_bounds))
    starts = words.starts[run_starts]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends], words.byte_bounds[row + 1]
    )

    text_bytes = np.delete(words.data, concat_ranges(starts, ends - starts))
    offsets = (
        words.byte_bounds - lengths_to_offsets(ends - starts)[span_bounds]
    ).astype(np.int32)
    texts = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text_bytes)
    )
    positions = code_point_offsets(
        words.data, np.array([words.byte_bounds[row], starts, ends])
    )
    spans = to_struct_array(
        start=positions[1] - positions[0], end=positions[2] - positions[0]
    )
    return texts, to_list_array(spans, span_bounds)
