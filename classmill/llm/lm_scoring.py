"""Text scoring with a maximum-entropy language model trained on the full corpus.

A word's probability is the probability of its slot given the context (see
:mod:`classmill.llm.maxent`) times its relative frequency within that slot, from exact counts. The
vocabulary is not pruned, and each slot reserves probability mass for an unseen word. Texts are
tokenised on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.

Training hash-partitions the texts into shards. Each shard streams through one task, which runs SGD
from the current weights, and the results are averaged by tree aggregation (McDonald, Hall and Mann,
"Distributed training strategies"). The model therefore depends only on the texts, not on the input
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log10, pmod

from classmill.functions.sql import literal
from classmill.llm import maxent
from classmill.llm.arrays import (
    lengths_to_row_indices,
    reduce_rows,
    find_run_offsets,
    to_list_array,
    to_struct_array,
)
from classmill.llm.batches import get_chunk_slices, text_udf
from classmill.llm.documents import DOC_KEY
from classmill.llm.maxent import ClassTree, Tokens
from classmill.sources.storage import materialize

# Additive smoothing for every token count, including one extra entry for all unseen words.
SMOOTHING = 0.1
# Maximum number of shards per training wave. Beyond this, shard size increases instead.
MAX_SHARDS = 20_000

_COUNTS_IN_MEMORY = 1 << 20
_MODELS_PER_MERGE = 4
_MODEL_SCHEMA = "shard long, size long, state binary"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` holds each training ``token`` (a hash) and its ``count``."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    slot_totals: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        slot_bits: int = 16,
        feature_bits: int = 18,
        waves: int = 2,
        shard_tokens: int = 2_000_000,
    ) -> LanguageModel:
        """Count the tokens in all texts, then train for one epoch.

        The model has 2^``slot_bits`` slots and 2^``feature_bits`` weight rows. Shards of about
        ``shard_tokens`` tokens are trained in ``waves`` sequential rounds, each starting from the
        previous round's averaged model. Duplicate rows are included, and null texts are treated as
        empty. Empty input gives a uniform distribution over slots.
        """
        n_slots = 1 << slot_bits
        partial_counts = docs.select("text").mapInArrow(
            _count_tokens, "token long, count long"
        )
        vocabulary = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        vocabulary = materialize(vocabulary, "vocabulary")
        slot_stats = vocabulary.groupBy(pmod("token", n_slots)).agg(
            F.sum("count"), count("*")
        )
        slots, token_counts, type_counts = (
            column.to_numpy() for column in slot_stats.toArrow().columns
        )
        slot_totals = np.full(n_slots, SMOOTHING)
        slot_totals[slots] += token_counts + SMOOTHING * type_counts

        tree = ClassTree.of(slot_totals)
        state = np.zeros((1 << feature_bits, maxent.BRANCHES + 1), np.float32)
        shards_per_wave = min(
            math.ceil(token_counts.sum() / shard_tokens / waves) or 1, MAX_SHARDS
        )
        sharded_docs = docs.selectExpr("text", f"{DOC_KEY} AS draw")
        sharded_docs = sharded_docs.selectExpr(
            "*", f"int(pmod(draw div {waves}, {shards_per_wave})) AS shard"
        )
        for wave in range(waves):
            state = _train(
                sharded_docs.where(f"pmod(draw, {waves}) = {wave}"),
                shards_per_wave,
                tree,
                state,
            )
        weights = np.ascontiguousarray(state[:, :-1])
        return cls(
            vocabulary,
            int(token_counts.sum()),
            int(type_counts.sum()),
            slot_totals,
            weights,
        )

    def score(self, docs: DataFrame, *, broadcast_words: int = 500_000) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

        ``n_known`` is the number of in-vocabulary tokens. Both scores are log10 probabilities of
        the full text: ``base_score`` uses smoothed unigram counts and ``score`` uses the model.
        A null or empty text is scored as a single end-of-text token.

        Counts for the ``broadcast_words`` most frequent words are broadcast, and the rest are
        looked up with a join. This keeps hot keys out of the join without affecting the results.
        """
        partial_scores = docs.selectExpr("doc_id", f"{DOC_KEY} AS doc_key", "text")
        partial_scores = partial_scores.withColumn(
            "found", self._scorer(broadcast_words)("text")
        )
        partial_scores = materialize(
            partial_scores.select("doc_id", "doc_key", "found.*"), "lm-scores"
        )
        rare_token_stats = (
            partial_scores.where("size(rare) > 0")
            .dropDuplicates(["doc_key"])
            .selectExpr("doc_key", "inline(rare)")
            .join(self.vocabulary, "token")
            .groupBy("doc_key")
            .agg(
                F.sum("uses").alias("rare_known"),
                F.sum(col("uses") * log10(col("count") / SMOOTHING + 1)).alias(
                    "rare_gain"
                ),
            )
        )
        # Every token is initially scored as unseen. The gain corrects for its training count.
        gain = "(common_gain + coalesce(rare_gain, 0))"
        unseen_log_prob = math.log10(
            SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_types + 1))
        )
        return partial_scores.join(rare_token_stats, "doc_key", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "common_known + coalesce(rare_known, 0) AS n_known",
            f"n_tokens * {literal(unseen_log_prob)} + {gain} AS base_score",
            f"as_unseen + {gain} AS score",
        )

    def _scorer(self, broadcast_words: int):
        top_tokens = (
            self.vocabulary.orderBy(desc("count"), "token")
            .limit(broadcast_words)
            .toArrow()
        )
        tables = (
            *map(np.array, top_tokens.sort_by("token").columns),
            self.slot_totals,
            self.weights,
        )
        broadcast_tables = self.vocabulary.sparkSession.sparkContext.broadcast(tables)
        tree = ClassTree.of(self.slot_totals)

        def score_batch(texts: pa.Array) -> pa.Array:
            common_hashes, common_counts, slot_totals, weights = broadcast_tables.value
            tokens = Tokens.of(texts)
            hashes = tokens.hashes.view(np.int64)
            counts = _lookup_counts(hashes, common_hashes, common_counts)
            unseen_log_probs = maxent.log10_slot_probabilities(tokens, tree, weights)
            unseen_log_probs += np.log10(SMOOTHING / slot_totals)[
                hashes % len(slot_totals)
            ]
            return to_struct_array(
                n_tokens=np.diff(tokens.bounds),
                as_unseen=reduce_rows(np.add, unseen_log_probs, tokens.bounds),
                common_known=reduce_rows(np.add, np.sign(counts), tokens.bounds),
                common_gain=reduce_rows(
                    np.add, np.log10(counts / SMOOTHING + 1), tokens.bounds
                ),
                rare=_count_tokens_per_text(hashes, tokens.bounds, counts == 0),
            )

        schema = """n_tokens long, as_unseen double, common_known long, common_gain double,
            rare array<struct<token long, uses long>>"""
        return text_udf(score_batch, schema)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, pre-aggregated within each task using a bounded buffer."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            "token", use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["token", "count"])
            .to_batches()
        )

    buffer = []
    for batch in batches:
        for chunk_slice in get_chunk_slices(batch["text"]):
            hashes = pa.array(
                Tokens.of(batch["text"][chunk_slice]).hashes.view(np.int64)
            )
            buffer.append(
                pa.record_batch(hashes.value_counts().flatten(), ["token", "count"])
            )
            if sum(map(len, buffer)) > _COUNTS_IN_MEMORY:
                buffer = merge_counts(buffer)
                if sum(map(len, buffer)) > _COUNTS_IN_MEMORY // 2:
                    yield from buffer
                    buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _train(
    sharded_docs: DataFrame, n_shards: int, tree: ClassTree, state: np.ndarray
) -> np.ndarray:
    """Run one training wave. ``state`` holds the weights plus a last column of row usage counts."""
    broadcast_state = sharded_docs.sparkSession.sparkContext.broadcast(state)
    shape = state.shape

    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = broadcast_state.value[:, :-1].copy()
        usage_counts = broadcast_state.value[:, -1].copy()
        n_rows = 0
        for batch in batches:
            maxent.run_sgd_epoch(batch["text"], tree, weights, usage_counts)
            n_rows += batch.num_rows
        if n_rows:
            yield from _serialise_for_merge(
                batch, n_rows, np.column_stack([weights, usage_counts])
            ).to_batches()

    shards = sharded_docs.repartitionById(n_shards, "shard").sortWithinPartitions(
        "draw"
    )
    models = shards.mapInArrow(train_shard, _MODEL_SCHEMA)
    while n_shards > 1:
        models = models.groupBy("shard").applyInArrow(_average_models, _MODEL_SCHEMA)
        n_shards = math.ceil(n_shards / _MODELS_PER_MERGE)
    averaged = models.toArrow()["state"]
    broadcast_state.destroy()
    return _deserialise_state(averaged[0]).reshape(shape) if len(averaged) else state


def _average_models(models: pa.Table) -> pa.Table:
    sizes = models["size"].to_pylist()
    weighted_sum = sum(
        _deserialise_state(state) * size for state, size in zip(models["state"], sizes)
    )
    return _serialise_for_merge(models, sum(sizes), weighted_sum / sum(sizes))


def _serialise_for_merge(
    shard_rows: pa.Table | pa.RecordBatch, size: int, state: np.ndarray
) -> pa.Table:
    parent_shard = shard_rows["shard"][0].as_py() // _MODELS_PER_MERGE
    return pa.table(
        {
            "shard": [parent_shard],
            "size": [size],
            "state": [state.astype("<f4").tobytes()],
        }
    )


def _deserialise_state(state: pa.Scalar) -> np.ndarray:
    return np.frombuffer(state.as_buffer(), "<f4")


def _lookup_counts(
    hashes: np.ndarray, known_hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each hash's count, or zero if absent. ``known_hashes`` must be sorted ascending."""
    codes, unique_hashes = pd.factorize(hashes)
    positions = np.searchsorted(known_hashes, unique_hashes)
    is_known = positions < np.searchsorted(known_hashes, unique_hashes, side="right")
    unique_counts = np.zeros(len(unique_hashes), np.int64)
    unique_counts[is_known] = counts[positions[is_known]]
    return unique_counts[codes]


def _count_tokens_per_text(
    hashes: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Return the distinct tokens selected by ``mask`` and their counts for each text."""
    rows = lengths_to_row_indices(np.diff(offsets))[mask]
    hashes = hashes[mask]
    hashes = hashes[np.lexsort([hashes, rows])]
    run_offsets = find_run_offsets(rows, hashes)
    token_counts = to_struct_array(
        token=hashes[run_offsets[:-1]], uses=np.diff(run_offsets)
    )
    return to_list_array(
        token_counts, np.searchsorted(rows[run_offsets[:-1]], np.arange(len(offsets)))
    )
