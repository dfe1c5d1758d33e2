import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from classmill.llm import lm_scoring, maxent
from classmill.llm.lm_scoring import LanguageModel
from classmill.llm.maxent import ClassTree, Tokens
from tests.llm.corpus import DOC_SCHEMA, EDGE_CASE_ROWS, TextGenerator, tokenize

LM_PARAMS = {"slot_bits": 9, "feature_bits": 14, "shard_tokens": 2000}


def generate_sentences(rng, count):
    """Generate synthetic sentences in which the first word determines the second and the last."""
    numbers = (rng.randrange(12) for _ in range(count))
    return " ".join(f"a{n} b{n} x{rng.randrange(40)} c{n}" for n in numbers)


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(9)
    return [
        *((i, generate_sentences(generator, 30)) for i in range(400)),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def model(frame, rows):
    return LanguageModel.fit(frame(DOC_SCHEMA, *rows), **LM_PARAMS)


def test_unigram_scores_are_exact_regardless_of_broadcast_limit(frame, rows, model):
    counts = Counter(token for _, text in rows for token in [*tokenize(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    test_rows = [
        *rows[-15:],
        (900, "A1 unseen unseen x3"),
        (901, generate_sentences(TextGenerator(1), 20_000)),
    ]
    expected = []
    for doc_id, text in test_rows:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id or 0, len(token_counts), np.count_nonzero(token_counts), base_score)
        )
    actual = [
        sorted(
            model.score(frame(DOC_SCHEMA, *test_rows), broadcast_words=limit)
            .fillna(0)
            .collect()
        )
        for limit in (3, 1000)
    ]
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    np.testing.assert_allclose(actual[0], actual[1], rtol=1e-9)
    np.testing.assert_allclose(
        [row[:4] for row in actual[0]], sorted(expected), rtol=1e-9
    )


@pytest.mark.parametrize("room", [2, 200])
def test_token_counts_are_exact_regardless_of_task_memory_limit(
    rows, monkeypatch, room
):
    monkeypatch.setattr(lm_scoring, "_COUNTS_IN_MEMORY", room)
    batches = (
        pa.record_batch({"text": pa.array([text], pa.string())}) for _, text in rows
    )
    partial_counts = pa.Table.from_batches(
        lm_scoring._count_tokens(batches)
    ).to_pandas()
    expected = Counter(token for _, text in rows for token in [*tokenize(text), None])
    assert sorted(partial_counts.groupby("token")["count"].sum()) == sorted(
        expected.values()
    )


def test_context_improves_unseen_text_score_only_for_learned_word_order(frame, model):
    generator = TextGenerator(99)
    words = generate_sentences(generator, 200).split()
    corrupted_words = [
        f"c{generator.randrange(12)}" if word[0] == "c" else word for word in words
    ]
    texts = map(" ".join, (words, corrupted_words, generator.sample(words, len(words))))
    fluent, corrupted, shuffled = sorted(
        model.score(frame(DOC_SCHEMA, *enumerate(texts))).collect()
    )
    assert 0 > fluent.score > 0.75 * fluent.base_score
    assert fluent.score > corrupted.score + 30 and shuffled.score < shuffled.base_score


def test_model_is_independent_of_row_order_and_partitioning(frame, rows, model):
    refitted_model = LanguageModel.fit(
        frame(DOC_SCHEMA, *rows[::-1]).repartition(3), **LM_PARAMS
    )
    np.testing.assert_allclose(refitted_model.weights, model.weights, atol=1e-6)


def test_conditional_slot_probabilities_sum_to_one(model):
    tree = ClassTree.of(model.slot_totals)
    context = Tokens.of(pa.array(["a1 b1"])).hashes[:2]
    hashes = np.array(
        [[*context, slot] for slot in range(tree.n_slots)], np.uint64
    ).ravel()
    tokens = Tokens(hashes, np.arange(0, len(hashes) + 1, 3))
    probabilities = (
        10 ** maxent.log10_slot_probabilities(tokens, tree, model.weights)[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_empty_training_set_gives_uniform_slot_probabilities(frame):
    scored = (
        LanguageModel.fit(frame(DOC_SCHEMA), **LM_PARAMS)
        .score(frame(DOC_SCHEMA, (1, "a b")))
        .first()
    )
    assert scored == pytest.approx((1, 3, 0, 0, -3 * math.log10(512)))
