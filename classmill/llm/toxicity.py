"""Toxicity classifier that feeds averaged character n-gram embeddings to a linear softmax layer.

The design follows Joulin et al., "Bag of tricks for efficient text classification". Words are
represented only by their n-gram embeddings, so an out-of-vocabulary misspelling shares most of its
embeddings with the word seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classmill.llm.arrays import to_struct_array
from classmill.llm.batches import text_udf
from classmill.llm.documents import with_struct_fields
from classmill.llm.fitting import Adam, SampleLimit, softmax
from classmill.llm.subwords import NgramBags, SubwordHasher

SUBWORDS = SubwordHasher(lengths=(3, 4, 5, 6), n_buckets=1 << 20)
SAMPLE_LIMIT = SampleLimit(max_rows=6000, max_bytes=16 << 20)

# Number of zero vectors included in every average, so very short texts cannot get extreme scores.
_PADDING = 500
# An n-gram's embedding stays zero unless its gradient is this many standard errors from zero.
# Toxicity depends on few words, and without this threshold the model would overfit to rare ones.
_EVIDENCE = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier with one ``embeddings`` row per entry in ``buckets``; other buckets are zero."""

    subwords: SubwordHasher
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        sample: SampleLimit = SAMPLE_LIMIT,
        subwords: SubwordHasher = SUBWORDS,
        dimensions: int = 8,
        steps: int = 60,
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Class weights are balanced. With no labels, every score is 0.5. With only one class, every
        text is assigned to that class.
        """
        valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
            "label IN (0, 1)"
        )
        texts, targets = sample.draw(docs, valid_labels)
        bags, buckets = subwords.bags(texts).compacted()
        output = (
            np.random.default_rng(sample.seed).normal(size=(dimensions, 2))
            * 4
            / dimensions
        )
        embeddings = np.zeros((len(buckets), dimensions), np.float32)
        model = cls(
            subwords, buckets, embeddings, output.astype(np.float32), np.zeros(2)
        )
        model._train(bags, targets.to_numpy(), steps)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Append a ``toxicity`` score from 0 to 1 for each full text, without a shuffle.

        Null texts and texts without letters are scored from the bias alone. Rows are scored
        independently, regardless of their IDs.
        """
        subwords = self.subwords
        bias = self.bias[1] - self.bias[0]
        bucket_margins = np.zeros(subwords.n_buckets, np.float32)
        bucket_margins[self.buckets] = self._leanings()
        margins_bc = docs.sparkSession.sparkContext.broadcast(bucket_margins)

        def score_batch(texts: pa.Array) -> pa.Array:
            bags = subwords.bags(texts)
            margins = (
                bags.sum_by_text(bags.sum_by_word(margins_bc.value))
                / _padded_sizes(bags)
                + bias
            )
            return to_struct_array(toxicity=_toxic_probability(margins))

        return with_struct_fields(
            docs, text_udf(score_batch, "toxicity double")("text")
        )

    def _leanings(self) -> np.ndarray:
        """Return each embedding's toxic minus non-toxic logit. This commutes with averaging."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])

    def _train(self, bags: NgramBags, targets: np.ndarray, steps: int) -> None:
        """Jointly fit the embeddings, output layer and bias with full-batch gradient steps."""
        weights = 1 / (2 * np.bincount(targets)[targets])
        sizes = _padded_sizes(bags)
        variances = bags.spread_to_buckets(bags.spread_to_words((weights / sizes) ** 2))
        std_devs = np.sqrt(variances / (weights @ weights))
        if bags.n_buckets:
            std_devs += 2 * np.median(std_devs)
        embedding_optimizer = Adam(self.embeddings, 3.0)
        output_optimizer = Adam(self.output, 0.03)
        bias_optimizer = Adam(self.bias, 0.1)
        for _ in range(steps):
            bucket_margins = self._leanings()
            margins = bags.sum_by_text(
                bags.sum_by_word(bucket_margins)
            ) / sizes + np.diff(self.bias)
            errors = (_toxic_probability(margins) - targets) * weights
            gradient = bags.spread_to_buckets(bags.spread_to_words(errors / sizes))
            penalty = _EVIDENCE * np.linalg.norm(errors) * std_devs
            gradient += np.where(
                bucket_margins == 0,
                np.clip(-gradient, -penalty, penalty),
                np.sign(bucket_margins) * penalty,
            )
            class_gradients = np.outer(gradient, [-1, 1]).astype(np.float32)
            output_gradient = self.embeddings.T @ class_gradients
            embedding_optimizer.step(class_gradients @ self.output.T)
            output_optimizer.step(output_gradient)
            bias_optimizer.step(errors.sum() * np.array([-1, 1]))
            embedding_optimizer.clear(bucket_margins * self._leanings() < 0)


def _padded_sizes(bags: NgramBags) -> np.ndarray:
    return bags.sum_by_text(bags.word_sizes) + _PADDING


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    return softmax(np.outer([0, 1], margins), axis=0)[1]
