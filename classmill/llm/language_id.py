"""Language identification using error-correcting output codes (ECOC).

Each language has a +1/-1 codeword with a large Hamming distance from all others. For each bit, a
logistic classifier on character n-grams separates the +1 languages from the -1 languages. The
predicted language is the one whose codeword minimises the loss on the text's margins, with each bit
weighted by its reliability for that language (Escalera, Pujol and Radeva, "Loss-weighted
decoding").
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from classmill.llm.arrays import to_struct_array
from classmill.llm.batches import text_udf
from classmill.llm.documents import with_struct_fields
from classmill.llm.fitting import Adam, SampleLimit, softmax
from classmill.llm.subwords import NgramBags, SubwordHasher

UNDETERMINED = "und"
SUBWORDS = SubwordHasher(lengths=(1, 2, 3, 4), n_buckets=1 << 17)
SAMPLE_LIMIT = SampleLimit(max_rows=4000, max_bytes=4 << 20)
MAX_BITS = 63


@dataclass(frozen=True)
class LanguageIdentifier:
    """An ECOC language classifier.

    ``codes`` and ``reliability`` have shape (n_languages, n_bits), and ``weights`` has shape
    (n_bits, n_buckets).
    """

    subwords: SubwordHasher
    languages: tuple[str, ...]
    codes: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        sample: SampleLimit = SAMPLE_LIMIT,
        subwords: SubwordHasher = SUBWORDS,
        steps: int = 20,
    ) -> LanguageIdentifier:
        """Train on a bounded sample of the documents with a non-null ``lang``."""
        texts, labels = sample.draw(docs, docs.selectExpr("doc_id", "lang AS label"))
        languages = sorted(set(labels.to_pylist()))
        bags = subwords.bags(texts)
        codes = build_codewords(len(languages))
        word_freqs = np.zeros((len(languages), len(bags.word_sizes)))
        for language_freqs, language in zip(word_freqs, languages):
            counts = bags.spread_to_words(np.array(pc.equal(labels, language)))
            language_freqs[:] = counts / max(counts.sum(), 1)

        weights = np.zeros((codes.shape[1], subwords.n_buckets), np.float32)
        reliability = np.zeros(codes.shape)
        for bit, signs in enumerate(codes.T):
            weights[bit] = _fit_bit_classifier(
                bags,
                word_freqs[signs > 0].mean(0),
                word_freqs[signs < 0].mean(0),
                steps,
            )
            margins = bags.sum_by_word(weights[bit])
            reliability[:, bit] = np.where(
                signs > 0, word_freqs @ (margins > 0), word_freqs @ (margins < 0)
            )
        reliability += 1e-6
        reliability /= reliability.sum(axis=1, keepdims=True)
        return cls(subwords, tuple(languages), codes, reliability, weights)

    def identify(self, docs: DataFrame, *, min_lead: float = 0.1) -> DataFrame:
        """Append ``lang_pred``, ``lang_score`` (0 to 1) and ``ambiguous``, without a shuffle.

        A text is ambiguous if its top two scores differ by less than ``min_lead``. Null texts and
        texts with no letters get ``und`` with score 0 and are not ambiguous. The same applies to
        all texts if the model has no languages. Each row is scored on its full text, regardless
        of id.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        subwords = self.subwords
        codes = self.codes
        reliability = self.reliability
        labels = pa.array([UNDETERMINED, *self.languages])

        def predict_languages(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(labels) + 1))
            if len(codes):
                margins = _compute_margins(
                    subwords.bags(texts), broadcast_weights.value
                )
                scores[:, 1:-1] = _decode_margins(margins, codes, reliability)
            scores[
                ~np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
            ] = 0
            second_best, best = np.sort(scores)[:, -2:].T
            return to_struct_array(
                lang_pred=labels.take(scores.argmax(axis=1)),
                lang_score=best,
                ambiguous=(best > 0) & (best - second_best < min_lead),
            )

        schema = "lang_pred string, lang_score double, ambiguous boolean"
        return with_struct_fields(docs, text_udf(predict_languages, schema)("text"))


def build_codewords(n_classes: int) -> np.ndarray:
    """Build a +1/-1 codeword for each class, such that any two differ in about half their bits.

    For up to four classes, use an exhaustive code with one bit per binary partition. For more,
    use rows of a Hadamard matrix.
    """
    rows = np.arange(n_classes)[:, None]
    if n_classes <= 4:
        return 1 - 2 * (np.arange(1, 2**n_classes // 2) >> rows & 1)
    columns = np.random.default_rng(0).permutation(
        np.arange(1, 1 << (n_classes - 1).bit_length())
    )
    return 1 - 2 * (np.bitwise_count(rows & columns[:MAX_BITS]).astype(int) & 1)


def _fit_bit_classifier(
    bags: NgramBags, pos_freqs: np.ndarray, neg_freqs: np.ndarray, steps: int
) -> np.ndarray:
    """Fit a word-level logistic regression from positive and negative class word frequencies."""
    weights = np.zeros(bags.n_buckets, np.float32)
    optimiser = Adam(weights, 0.05)
    for _ in range(steps):
        probs = (1 + np.tanh(bags.sum_by_word(weights) / 2)) / 2
        optimiser.step(
            bags.spread_to_buckets(probs * neg_freqs - (1 - probs) * pos_freqs)
        )
    return weights


def _compute_margins(bags: NgramBags, weights: np.ndarray) -> np.ndarray:
    """Return classifier margins with shape (n_texts, n_bits).

    Words are not independent, so each sum is divided by the square root of the word count.
    """
    margins = np.zeros((len(bags.word_bounds) - 1, len(weights)))
    for bit, bucket_weights in enumerate(weights):
        margins[:, bit] = bags.sum_by_text(bags.sum_by_word(bucket_weights))
    return (
        margins / np.sqrt(np.maximum(bags.sum_by_text(bags.word_sizes > 0), 1))[:, None]
    )


def _decode_margins(
    margins: np.ndarray, codes: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    losses = sum(
        np.logaddexp(0, -s * margins) @ (reliability * (codes == s)).T for s in (1, -1)
    )
    # Two codewords differ in half their bits, so their log odds are twice the mean loss difference.
    return softmax(-2 * losses)
