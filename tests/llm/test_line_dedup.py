from classmill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import DOC_SCHEMA, EDGE_CASE_ROWS, TextGenerator, sort_rows


def brute_force_line_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        nonblank, removed = [
            i for i, line in enumerate(lines) if line.strip(" \t\r")
        ], set()
        for indices in zip(nonblank, nonblank[1:], nonblank[2:]):
            window = tuple(lines[i].strip(" \t\r") for i in indices)
            removed.update(indices if window in seen else ())
            seen.add(window)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = doc_id, deduped_text, len(nonblank), len(removed)
    return sort_rows(results[row] for row in rows)


def test_removes_only_later_occurrences_of_three_line_windows(frame):
    rows = [
        (3, "a\nb\nc\nd"),
        (5, "x\n b\r\n\nc\nd\ny"),
        (7, "a\nb\nz\nc\nd"),
        (None, "a\nb\nc"),
    ]
    result_df = remove_repeated_lines(frame(DOC_SCHEMA, *rows, rows[0]))
    assert sort_rows(result_df.collect()) == [
        (3, "a\nb\nc\nd", 4, 0),
        (3, "a\nb\nc\nd", 4, 0),
        (5, "x\n\ny", 5, 3),
        (7, "a\nb\nz\nc\nd", 5, 0),
        (None, "", 3, 3),
    ]


def test_line_dedup_matches_brute_force(frame):
    generator = TextGenerator(5)
    lines = ["", "  ", *(generator.text(3) for _ in range(7))]
    rows = [
        (i, "\n".join(generator.choices(lines, k=generator.randrange(12))))
        for i in range(150)
    ]
    rows += [(999, "\n".join(generator.words(100_000))), *EDGE_CASE_ROWS]
    assert sort_rows(
        remove_repeated_lines(frame(DOC_SCHEMA, *rows)).collect()
    ) == brute_force_line_dedup(rows)


def test_downstream_filter_does_not_duplicate_split_expression(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    filtered_df = remove_repeated_lines(docs).filter(
        "n_lines_removed < n_lines AND text != ''"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 2
    )


def test_uses_shuffled_hash_join_instead_of_sort_merge_join(spark):
    docs = spark.range(10**9).selectExpr("id AS doc_id", "string(id) AS text")
    plan = remove_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "ShuffledHashJoin" in plan and "LeftOuter, BuildRight" in plan
