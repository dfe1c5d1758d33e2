"""Shared training utilities for the text classifiers: bounded sampling and an optimiser."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from classmill.functions.sql import literal
from classmill.operators.joins import LookupTable


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the row count and total text size of a classifier's training sample."""

    max_rows: int
    max_bytes: int
    seed: int = 0

    def draw(self, docs: DataFrame, labels: DataFrame) -> tuple[pa.Array, pa.Array]:
        """Sample full texts and their labels, given a DataFrame of ``doc_id`` and ``label``.

        Classes are balanced as far as their sizes allow. Sampling is deterministic, based only on
        a hash of the id. Rows with a null id, label or text are excluded, as are texts larger than
        a tenth of ``max_bytes``. Rows are deduplicated to one text per id and label.
        """
        labels = labels.select("doc_id", "label").dropna().distinct()
        uniform_hash = (
            f"shiftrightunsigned(xxhash64({literal(self.seed)}, doc_id), 11) / {2**53}"
        )
        # The "turn" column approximates a row's rank within its class.
        sampled_ids = (
            LookupTable(labels.groupBy("label").count(), ["label"])
            .join(labels)
            .selectExpr("doc_id", "label", f"{uniform_hash} * count AS turn")
            .filter(f"turn < {2 * self.max_rows}")
            .orderBy("turn", "doc_id", "label")
            .limit(self.max_rows)
        )
        window_spec = "ORDER BY turn, doc_id, label ROWS UNBOUNDED PRECEDING"
        sample = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_ids), "doc_id")
            .filter(f"octet_length(text) <= {self.max_bytes // 10}")
            .groupBy("turn", "doc_id", "label")
            .agg(F.max("text").alias("text"))
            .selectExpr(
                "text",
                "label",
                f"sum(octet_length(text)) OVER ({window_spec}) AS filled",
            )
            .filter(f"filled <= {self.max_bytes}")
            .toArrow()
        )
        return sample["text"].combine_chunks(), sample["label"].combine_chunks()


class Adam:
    """Adam optimiser (Kingma and Ba) that updates a parameter array in place."""

    _MEMORIES = 0.9, 0.99

    def __init__(self, values: np.ndarray, learning_rate: float):
        self._values, self._rate = values, learning_rate
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        beta1, beta2 = self._MEMORIES
        self._steps += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - beta2**self._steps)) + 1e-12
        self._values -= self._rate / (1 - beta1**self._steps) * self._mean / scale

    def clear(self, rows: np.ndarray) -> None:
        """Reset the parameters and momentum of the given rows to zero."""
        self._values[rows] = self._mean[rows] = 0


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)
