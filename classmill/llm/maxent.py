"""NumPy kernels for a hashed maximum-entropy language model, applied to one text chunk at a time.

Words are hashed to *slots*. The model uses a hierarchical softmax over a Huffman tree of frequency
classes, so a prediction is a few decisions among ``BRANCHES`` branches instead of one among all
slots. The logits of a decision are the classes' log unigram priors plus one hashed weight row for
each context feature (Goodman, "Classes for fast maximum entropy training"; Mikolov et al.,
"Strategies for training large scale neural network language models").
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from classmill.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64
from classmill.llm.batches import get_chunk_slices
from classmill.llm.fitting import softmax
from classmill.llm.words import TokenizedTexts

BRANCHES = 8
# Each feature uses the words at these lookback distances: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_START, _END = np.uint64(1), np.uint64(2)
_TOKENS_PER_STEP = 8192
# A weight row that has been updated n times has the learning rate _RATE / (n + _RATE_DELAY).
_RATE, _RATE_DELAY = 2.0, 40.0


@dataclass(frozen=True)
class Tokens:
    """Word hashes for a batch of texts, with an end token appended to each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = TokenizedTexts.of(texts)
        return cls(
            np.insert(words.hashes, words.bounds[1:], _END),
            lengths_to_offsets(words.counts + 1),
        )

    def contexts(self) -> np.ndarray:
        """Return the context hash for each feature and token, with shape (features, tokens)."""
        positions = concat_ranges(0, np.diff(self.bounds))
        contexts = np.empty((len(FEATURES), len(positions)), np.uint64)
        for feature_id, (context, distances) in enumerate(zip(contexts, FEATURES)):
            context[:] = feature_id
            for lag in distances:
                word = np.where(positions >= lag, np.roll(self.hashes, lag), _START)
                context[:] = mix64(context * GOLDEN_GAMMA + word)
        return contexts


@dataclass(frozen=True)
class ClassTree:
    """Huffman tree for the hierarchical softmax. Nodes are ordered slots, then classes, root last.

    ``parents`` holds each node's parent class, ``branches`` its branch index within that class, and
    ``priors`` the log prior of each branch of each class.
    """

    parents: np.ndarray
    branches: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, slot_counts: np.ndarray) -> ClassTree:
        n_slots = len(slot_counts)
        n_classes = -((1 - n_slots) // (BRANCHES - 1))
        parents, branches = np.zeros((2, n_slots + n_classes), np.int64)
        priors = np.full((n_classes, BRANCHES), -np.inf, np.float32)
        heap = sorted(zip(slot_counts.tolist(), range(n_slots)))
        for class_id in range(n_classes):
            size = len(heap) - (n_classes - 1 - class_id) * (BRANCHES - 1)
            counts, nodes = map(list, zip(*(heapq.heappop(heap) for _ in range(size))))
            parents[nodes], branches[nodes] = class_id, range(size)
            priors[class_id, :size] = np.log(np.array(counts) / sum(counts))
            heapq.heappush(heap, (sum(counts), n_slots + class_id))
        return cls(parents, branches, priors)

    @property
    def n_slots(self) -> int:
        return len(self.parents) - len(self.priors)

    def choices(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token, class and branch of every decision on the path to each token's slot."""
        nodes = (hashes % self.n_slots).view(np.int64)
        tokens = np.arange(len(hashes))
        levels = []
        while len(nodes):
            classes = self.parents[nodes]
            levels.append((tokens, classes, self.branches[nodes]))
            has_parent = classes < len(self.priors) - 1
            nodes = classes[has_parent] + self.n_slots
            tokens = tokens[has_parent]
        return tuple(map(np.concatenate, zip(*levels)))


@dataclass(frozen=True)
class _ForwardPass:
    """Tree decisions for a mini-batch, with their weight rows and branch probabilities."""

    tokens: np.ndarray
    branches: np.ndarray
    rows: np.ndarray
    chances: np.ndarray

    @property
    def taken(self) -> tuple[np.ndarray, np.ndarray]:
        return self.branches, np.arange(len(self.branches))


def log10_slot_probabilities(
    tokens: Tokens, tree: ClassTree, weights: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each token's slot given the preceding words."""
    log_probs = np.zeros(len(tokens.hashes))
    for step in _steps(tokens, tree, weights):
        np.add.at(
            log_probs, step.tokens, np.log10(step.chances[step.taken], dtype=float)
        )
    return log_probs


def run_sgd_epoch(
    texts: pa.Array, tree: ClassTree, weights: np.ndarray, update_counts: np.ndarray
) -> None:
    """Run one SGD epoch, updating ``weights`` and the per-row ``update_counts`` in place."""
    for chunk in get_chunk_slices(texts):
        for step in _steps(Tokens.of(texts[chunk]), tree, weights):
            errors = -step.chances
            errors[step.taken] += 1
            for rows in step.rows:
                _scatter_add(update_counts, rows, np.float32(1))
                learning_rates = _RATE / (update_counts.take(rows) + _RATE_DELAY)
                for column, deltas in zip(weights.T, errors * learning_rates):
                    _scatter_add(column, rows, deltas)


def _scatter_add(target: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    # Unpickled arrays, and arrays derived from them, have their own dtype instance, which sends
    # NumPy down a code path that is over ten times slower. The views avoid this.
    np.add.at(target.view(np.float32), indices, values.view(np.float32))


def _steps(
    tokens: Tokens, tree: ClassTree, weights: np.ndarray
) -> Iterator[_ForwardPass]:
    contexts = tokens.contexts().view(np.int64)
    class_hashes = mix64(np.arange(len(tree.priors))).view(np.int64)
    for start in range(0, len(tokens.hashes), _TOKENS_PER_STEP):
        indices, classes, branches = tree.choices(
            tokens.hashes[start : start + _TOKENS_PER_STEP]
        )
        rows = (contexts.take(start + indices, axis=1) + class_hashes[classes]) & (
            len(weights) - 1
        )
        logits = tree.priors.take(classes, axis=0)
        for feature_rows in rows:
            logits += weights.take(feature_rows, axis=0)
        probabilities = softmax(np.ascontiguousarray(logits.T), axis=0)
        yield _ForwardPass(start + indices, branches, rows, probabilities)
