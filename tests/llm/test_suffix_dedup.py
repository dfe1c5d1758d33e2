import random
import re
from collections import Counter

import pytest

from classmill.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    sort_rows,
    tokenize,
)


def brute_force_suffix_dedup(rows, length):
    """Return each row's ID, deduplicated text, and total, repeated and removed word counts."""
    documents = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    windows = {}
    for row in documents:
        words = tokenize(row[1])
        windows[row] = [
            tuple(words[i : i + length]) for i in range(len(words) - length + 1)
        ]
    counts = Counter(w for doc_windows in windows.values() for w in doc_windows)
    seen = set()
    results = {}
    for doc_id, text in documents:
        repeated, removed = set(), set()
        for start, window in enumerate(windows[doc_id, text]):
            repeated.update(range(start, start + length) if counts[window] > 1 else ())
            removed.update(range(start, start + length) if window in seen else ())
            seen.add(window)
        word_indices = iter(range(len(text or "")))
        deduped_text = text and re.sub(
            r"(?a)\S+\s*", lambda m: m[0] * (next(word_indices) not in removed), text
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(tokenize(text)),
            len(repeated),
            len(removed),
        )
    return sort_rows(results[row] for row in rows)


def make_overlapping_rows(length):
    """Build rows from overlapping passage slices so that match start and end offsets vary."""
    generator = TextGenerator(length, "ka LO mi né su")
    passages = [generator.words(3 * length) for _ in range(4)]
    rows = []
    for doc_id in range(120):
        words = []
        for passage in generator.choices(passages, k=2):
            start = generator.randrange(2 * length)
            words += (
                generator.words(5)
                + passage[start : start + generator.randrange(2 * length)]
            )
        rows.append((doc_id, " " + generator.choice([" ", "\n", "  "]).join(words)))
    long_text = generator.text(30_000)
    duplicate_text = generator.text(2 * length)
    small_vocab_text = " ".join(random.Random(1).choices("ab", k=900))
    extra_texts = [long_text, long_text.upper(), "ha " * 4 * length, small_vocab_text]
    return [
        *rows,
        *enumerate(extra_texts, start=200),
        (300, duplicate_text),
        (300, duplicate_text),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "length, bucket_rows", [(50, 10_000), (12, 9), (2, 10_000), (6, 1)]
)
def test_suffix_dedup_matches_brute_force(frame, length, bucket_rows):
    rows = make_overlapping_rows(length)
    result_df = remove_repeated_passages(
        frame(DOC_SCHEMA, *rows), length, bucket_rows=bucket_rows
    )
    assert sort_rows(
        result_df.drop("removed_spans").collect()
    ) == brute_force_suffix_dedup(rows, length)


def test_keeps_passage_below_min_length_and_reports_code_point_offsets(frame):
    passage = TextGenerator(1).words(50)
    full_text = " ".join(passage)
    short_text = " ".join(passage[1:])
    rows = (
        (1, full_text),
        (2, f"\U0001f331 é {full_text} end"),
        (3, f"other {short_text} close"),
    )
    first, second, third = (
        remove_repeated_passages(frame(DOC_SCHEMA, *rows)).orderBy("doc_id").collect()
    )
    assert first[1:] == (full_text, 50, 50, 0, [])
    assert second[1:] == ("\U0001f331 é end", 53, 50, 50, [(4, 5 + len(full_text))])
    assert third[1:] == (rows[2][1], 51, 0, 0, [])
