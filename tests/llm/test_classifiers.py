"""Tests for toxicity scoring and language ID, using synthetic insults and languages."""

from itertools import combinations

import numpy as np
import pytest

from classmill.llm.fitting import SampleLimit
from classmill.llm.language_id import LanguageIdentifier, build_codewords
from classmill.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    DOC_SCHEMA,
    LANGUAGE_SYLLABLES,
    EDGE_CASE_ROWS,
    TextGenerator,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockwit", "fuzzbrain", "crudwhelp"]
MISSPELLINGS = ["BLOCKWITT", "fuzz.brainn", "crudwhe1lp"]


def generate_text_with_words(generator, extra_words):
    words = generator.words(90) + generator.choices(
        extra_words, k=4 if extra_words else 0
    )
    generator.shuffle(words)
    return " ".join(words)


def test_toxicity_generalizes_to_unseen_texts_and_misspellings(frame):
    generator = TextGenerator(2)
    rows = [
        (i, generate_text_with_words(generator, INSULTS * (i % 6 == 0)))
        for i in range(240)
    ]
    labels = [(i, int(i % 6 == 0)) for i in range(240)]
    labels += [(-1, 1), (-2, 0), (-4, None), (-5, 7), (None, 1), (999, 1), labels[0]]
    model = ToxicityModel.fit(
        frame(DOC_SCHEMA, *rows, *EDGE_CASE_ROWS), frame(LABEL_SCHEMA, *labels)
    )
    word_lists = [[], INSULTS, MISSPELLINGS]
    test_rows = [
        (i, generate_text_with_words(generator, word_lists[i]))
        for i in range(3)
        for _ in range(40)
    ]
    scored = model.score(
        frame(DOC_SCHEMA, *test_rows, (3, None), (3, ""), (3, "12 !"))
    ).toPandas()
    clean, toxic, misspelled, blank = (
        scores for _, scores in scored.groupby("doc_id").toxicity
    )
    assert clean.max() < 0.3 and toxic.min() > 0.7 and (misspelled > 0.5).mean() > 0.9
    assert blank.nunique() == 1 and 0 < blank.max() < 0.5


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_toxicity_with_too_few_labels(frame, labels, expected):
    docs = frame(DOC_SCHEMA, (1, "some words"))
    scored_df = ToxicityModel.fit(docs, frame(LABEL_SCHEMA, *labels)).score(docs)
    assert scored_df.first().toxicity == pytest.approx(expected, abs=0.05)


def test_identifies_language_of_unseen_texts(frame):
    generators = {
        lang: TextGenerator(7, syllables)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
    }
    languages = [*LANGUAGE_SYLLABLES] * 10 + ["ka"] * 100
    rows = [(i, generators[lang].text(60), lang) for i, lang in enumerate(languages)]
    rows += [(500, generators["ka"].text(60), None), (501, None, "none")]
    model = LanguageIdentifier.fit(frame(f"{DOC_SCHEMA}, lang string", *rows))
    assert model.languages == tuple(sorted(LANGUAGE_SYLLABLES))

    test_rows = [
        (lang, generator.text(n).upper())
        for lang, generator in generators.items()
        for n in (2, 9, 300)
    ]
    test_rows += [
        ("fj", f"{generators['ka'].text(500)} {generators['fj'].text(30_000)}")
    ]
    test_rows += [("und", text) for text in (None, "", "12 + 3 = 15 \U0001f331")]
    predictions = model.identify(
        frame("lang string, text string", *test_rows)
    ).toPandas()
    assert (
        list(predictions.lang_pred) == list(predictions.lang)
        and not predictions.ambiguous.any()
    )
    assert list(predictions.lang_score > 0.6) == list(predictions.lang != "und")

    unseen_script_row = model.identify(frame("text string", ("漢字",))).first()
    assert (
        unseen_script_row.ambiguous
        and unseen_script_row.lang_pred in LANGUAGE_SYLLABLES
    )

    # With one binary classifier inverted, the remaining bits still decode to the correct codeword.
    model.weights[0] *= -1
    predictions = model.identify(
        frame("lang string, text string", *test_rows)
    ).toPandas()
    assert list(predictions.lang_pred) == list(predictions.lang)


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0, False)), ("ka", ("ka", 1, False))]
)
def test_language_id_with_too_few_languages(frame, lang, expected):
    docs = frame(f"{DOC_SCHEMA}, lang string", (1, "kalo", lang))
    assert LanguageIdentifier.fit(docs).identify(docs).first()[3:] == expected


@pytest.mark.parametrize("count", [2, 3, 4, 5, 17, 200])
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(count):
    codewords = build_codewords(count)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) >= 0.3
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "lpad(id, 10) AS text", "id < 150 AS label"
    )
    texts, labels = SampleLimit(200, 10_000).draw(docs, docs)
    assert len(texts) == 200 and 80 <= sum(labels.to_pylist()) <= 120
    smaller_sample, _ = SampleLimit(200, 505).draw(
        docs.repartition(3), docs.repartition(7)
    )
    assert smaller_sample == texts[:50]


def test_sample_deduplicates_skewed_doc_id(spark):
    docs = spark.range(3000).selectExpr(
        "least(id, 49) AS doc_id", "string(id) AS text", "1 label"
    )
    texts, _ = SampleLimit(200, 10_000).draw(docs, docs)
    assert sorted(map(int, texts.to_pylist())) == [*range(49), 999]
