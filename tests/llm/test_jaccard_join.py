import random

import pytest

from classmill.llm import group_links
from classmill.llm.batches import map_groups
from classmill.llm.components import connected_components
from classmill.llm.jaccard_join import ChosenPathJoin
from classmill.sources.storage import scratch_tables
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    sort_rows,
    jaccard,
    get_shingles,
)


def brute_force_jaccard_clusters(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    adjacency = [
        [j for j, right in enumerate(shingle_sets) if jaccard(left, right) >= 0.8]
        for left in shingle_sets
    ]
    for (doc_id, _), neighbors in zip(rows, adjacency):
        component = set(neighbors)
        while (expanded := {j for i in component for j in adjacency[i]}) != component:
            component = expanded
        ids = [rows[i][0] for i in component if rows[i][0] is not None]
        yield doc_id, min(ids, default=None), len(neighbors) - 1


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(3)
    texts = [generator.text(100) for _ in range(30)]
    texts += [
        generator.edited(text, n_edits) for text in texts[:20] for n_edits in (1, 2, 3)
    ]
    # Many variants of one text, a chain with dissimilar endpoints, and texts sharing only a passage.
    texts += [generator.edited(texts[25], i % 4) for i in range(90)]
    texts += [generator.text(100)]
    for _ in range(8):
        texts.append(generator.edited(texts[-1], 2))
    texts += [f"{texts[26]} {generator.text(30)}" for _ in range(40)]
    long_text = generator.text(20_000)
    texts += [long_text, generator.edited(long_text, 50).upper()]
    # Four of five shingles are shared, so the Jaccard similarity is exactly at the threshold.
    texts += ["a b c d e f g h", "a b c d e f g h i"]
    generator.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("cell_rows", [group_links.CELL_ROWS, 20])
def test_clusters_and_neighbor_counts_match_brute_force(
    frame, rows, monkeypatch, cell_rows
):
    monkeypatch.setattr(group_links, "CELL_ROWS", cell_rows)
    clusters_df = ChosenPathJoin().classes(frame(DOC_SCHEMA, *rows))
    assert sort_rows(clusters_df.collect()) == sort_rows(
        brute_force_jaccard_clusters(rows)
    )


def test_keep_first_returns_one_row_per_cluster(frame, rows, monkeypatch):
    monkeypatch.setattr(group_links, "CELL_ROWS", 40)
    deduplicated = (
        ChosenPathJoin()
        .keep_first(frame(DOC_SCHEMA, *rows).selectExpr("*", "7 AS doc_key"))
        .collect()
    )
    cluster_ids = {
        (cluster_id,) for _, cluster_id, _ in brute_force_jaccard_clusters(rows)
    }
    # ID -7 has two different texts, so it identifies two clusters.
    assert sort_rows(row[:1] for row in deduplicated) == sort_rows(
        [*cluster_ids, (-7,)]
    )
    assert set(map(tuple, deduplicated)) <= {(*row, 7) for row in rows}


def test_near_duplicates_and_shared_passages_avoid_quadratic_cost(frame, monkeypatch):
    generator, row_counts = TextGenerator(8), []
    original = generator.text(300)
    passage = generator.text(40)
    texts = [generator.edited(original, 1) for _ in range(1500)]
    texts += [f"{passage} {generator.text(70)}" for _ in range(1500)]

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(group_links, "CELL_ROWS", 50)
    monkeypatch.setattr(group_links, "map_groups", map_groups_spy)
    actual = sorted(
        ChosenPathJoin().classes(frame(DOC_SCHEMA, *enumerate(texts))).collect()
    )
    assert actual == [(i, 0, 1499) if i < 1500 else (i, i, 0) for i in range(3000)]
    # Tiling the near-duplicates even once would replicate each row to 60 cells.
    assert sum(row_counts) < 5 * len(texts)


def test_higher_recall_increases_runs_and_lowers_min_agreement():
    low_recall = ChosenPathJoin(recall=0.9)
    high_recall = ChosenPathJoin(recall=0.99999)
    assert low_recall.runs < ChosenPathJoin().runs < high_recall.runs
    assert high_recall.min_agreement < low_recall.min_agreement
    assert ChosenPathJoin(threshold=1).runs == 1


def test_connected_components_of_long_path_star_and_self_loop(spark, frame):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 110)),
        (900, 900),
    ]
    with scratch_tables(spark, "test") as store:
        actual = connected_components(
            frame("node long, root long", *edges), store
        ).collect()
    expected = dict.fromkeys(path, -20) | dict.fromkeys([500, *range(100, 110)], 100)
    assert sort_rows(actual) == sort_rows(expected.items())
