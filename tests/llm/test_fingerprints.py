import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import aggregate, array, col, collect_list

from classmill.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from classmill.llm.words import TokenizedTexts
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    jaccard,
    get_shingles,
    tokenize,
)

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbé\x00 \n", max_size=40), max_size=6)


@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected_tokens = [token for text in texts for token in tokenize(text)]
    assert list(tokenized.counts) == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected_tokens, tokenized.hashes)))
        == len(set(expected_tokens))
        == len(set(tokenized.hashes))
    )
    shingles, offsets = tokenized.shingle_sets(2)
    assert list(offsets[1:] - offsets[:-1]) == [
        len(get_shingles(text, 2)) for text in texts
    ]
    assert len(set(shingles)) == len(
        {s for text in texts for s in get_shingles(text, 2)}
    )


def test_estimates_are_exact_for_small_sets_and_close_for_large_ones(frame):
    words = TextGenerator(10).words(60_000)
    sketcher = BottomKSketcher(k=512)
    slice_bounds = [
        (60, 20, 100),
        (400, 100, 300),
        (3, 0, 3),
        (0, 0, 0),
        (0, 0, 9),
        (40_000, 9000, 60_000),
    ]
    pairs = [
        (" ".join(words[:a_end]), " ".join(words[b_start:b_end]))
        for a_end, b_start, b_end in slice_bounds
    ]
    sketches_df = frame("a string, b string", *pairs).select(
        "*", sketcher.sketch(col("a")).alias("x"), sketcher.sketch(col("b")).alias("y")
    )
    x, y = col("x"), col("y")
    estimate_cols = (
        sketcher.resemblance(x, y),
        sketcher.containment(x, y),
        sketcher.distinct_count(x),
    )
    for a, b, *actual in sketches_df.select("a", "b", *estimate_cols).collect():
        shingles_a = get_shingles(a)
        shingles_b = get_shingles(b)
        containment = (
            len(shingles_a & shingles_b) / len(shingles_a) if shingles_a else 1
        )
        tolerance = 0.15 if len(shingles_a) >= sketcher.k else 1e-12
        assert actual == pytest.approx(
            [jaccard(shingles_a, shingles_b), containment, len(shingles_a)],
            rel=tolerance,
        )


def test_merged_chunk_sketches_equal_full_text_sketch(frame):
    words = TextGenerator(11).words(3000)
    sketcher = BottomKSketcher()
    chunks = [
        (1, " ".join(words[start : start + 504])) for start in range(0, 3000, 500)
    ]
    sketches_df = sketcher.fingerprint(
        frame(DOC_SCHEMA, *chunks, (1, None), (2, " ".join(words)), (None, ""))
    )
    merged = dict(sketcher.merge_by(sketches_df, ["doc_id"]).collect())
    assert (
        merged[1] == merged[2] and len(merged[1]) == sketcher.k and merged[None] == []
    )
    empty_sketch = array().cast("array<long>")
    merge_expr = aggregate(
        collect_list("sketch"), empty_sketch, lambda acc, x: sketcher.merge(acc, x)
    )
    assert sketches_df.filter("doc_id = 1").agg(merge_expr).first()[0] == merged[2]


def test_sketches_round_trip_through_hex(frame):
    sketches_df = BottomKSketcher().fingerprint(
        frame(DOC_SCHEMA, (1, TextGenerator(12).text(900)), *EDGE_CASE_ROWS)
    )
    for sketch, decoded in sketches_df.select(
        "sketch", from_hex(to_hex(col("sketch")))
    ).collect():
        assert decoded == sketch == sorted(sketch)
