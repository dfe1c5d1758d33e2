import math
import re

import pytest

from classmill.llm import decontamination
from classmill.llm.decontamination import find_contamination
from tests.llm.corpus import DOC_SCHEMA, EDGE_CASE_ROWS, TextGenerator, sort_rows, lower

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_decontaminate(rows, items, shingle_words, containment):
    windows = [
        (item_id, words[i : i + 10])
        for item_id, words in ((item_id, split(text)) for item_id, text in items)
        for i in range(max(len(words) - 9, bool(words)))
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split(text), set(), set()
        for item_id, window in windows:
            width = min(shingle_words, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                passage = words[start : start + len(window)]
                n_matches = sum(
                    passage[i : i + width] == window[i : i + width] for i in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, text, len(words), len(hit_positions), sorted(
            hit_positions
        ), sorted(matched_ids - {None}), bool(hit_positions)


@pytest.mark.parametrize(
    "shingle_words, containment, broadcast", [(5, 1.0, True), (2, 0.75, False)]
)
def test_contamination_matches_brute_force(
    frame, monkeypatch, shingle_words, containment, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 0)
    generator = TextGenerator(6)
    items = [
        (i, generator.text(length)) for i, length in enumerate([25, 14, 10, 9, 3, 1])
    ]
    items += [
        (10, items[0][1]),
        (1, "la " * 12),
        (None, "any ID"),
        (11, None),
        (12, "?!"),
    ]
    items += [(13, "éK"), (14, "ÉK"), items[2]]
    rows = [(100, "la, " * 15), *EDGE_CASE_ROWS]
    for doc_id in range(60):
        excerpt = generator.edited(generator.choice(items[:6])[1], doc_id % 2).split()[
            doc_id % 3 :
        ]
        words = generator.words(doc_id % 4) + excerpt + generator.words(doc_id % 5)
        rows.append((doc_id, generator.choice([" ", "_", ".\n"]).join(words).title()))
    result_df = find_contamination(
        frame(DOC_SCHEMA, *rows),
        frame(ITEM_SCHEMA, *items),
        shingle_words=shingle_words,
        containment=containment,
    )
    expected = sort_rows(
        brute_force_decontaminate(rows, items, shingle_words, containment)
    )
    assert sort_rows(result_df.collect()) == expected
    assert 10 < sum(row[-1] for row in expected) < 60


def test_flags_every_word_of_long_fully_contaminated_document(frame):
    item = TextGenerator(1).text(20)
    row = find_contamination(
        frame(DOC_SCHEMA, (1, f"{item} " * 2500)), frame(ITEM_SCHEMA, (7, item))
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (50_000, 50_000, [7])


def test_empty_benchmark_produces_no_matches(frame):
    result_df = find_contamination(frame(DOC_SCHEMA, (1, "a b")), frame(ITEM_SCHEMA))
    assert result_df.collect() == [(1, "a b", 2, 0, [], [], False)]
