"""Validate queries on the sf0.001 tables against SQL, brute-force results and held-out labels."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from classmill.llm import queries, queries_sql
from tests.compare import assert_same_rows, connect
from tests.llm.corpus import sort_rows, tokenize
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup

NATIVE_QUERY_SQL = {
    queries.deduplicate_lines: queries_sql.DEDUPLICATED_LINES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.mix_sources: queries_sql.SOURCE_SIZES,
}


def of(*query_fns):
    return pytest.mark.parametrize("query", query_fns, ids=lambda query: query.__name__)


def get_fold_mask(doc_ids, fold, of):
    return [zlib.crc32(str(doc_id).encode()) % of == fold for doc_id in doc_ids]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    def run_query(query):
        result_df = query(spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        selected_queries = dict.fromkeys(
            item.callspec.params["query"] for item in module_tests
        )
        yield {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.fixture
def result(query, results):
    return results[query].result()[0].sort_by("doc_id").to_pandas()


@pytest.fixture(scope="module")
def documents(data_dir):
    return (
        connect(data_dir)
        .sql("FROM documents LEFT JOIN labels USING (doc_id) ORDER BY 1")
        .df()
    )


@of(queries.near_duplicate_classes)
def test_near_duplicate_clusters_match_brute_force(result, documents):
    expected = brute_force_jaccard_clusters(list(zip(documents.doc_id, documents.text)))
    assert list(result.itertuples(index=False)) == list(expected)


@of(*NATIVE_QUERY_SQL)
def test_native_queries_match_reference_sql(query, results, data_dir):
    (actual, plan), expected = results[query].result(), connect(data_dir).sql(
        NATIVE_QUERY_SQL[query]
    )
    assert_same_rows(actual.select(expected.columns), expected.to_arrow_table())
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@of(queries.mix_sources)
def test_source_mix_meets_targets(result):
    totals = result.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert totals.target.sum() == pytest.approx(result["size"].sum())
    assert ((totals.taken - totals.target).abs() <= totals["size"] / 2).all()
    assert (result.taken <= 3 * result["size"]).all()


@of(queries.deduplicate_passages)
def test_passage_dedup_matches_brute_force(result, documents):
    expected = brute_force_suffix_dedup(list(zip(documents.doc_id, documents.text)), 50)
    assert sort_rows(row[:5] for row in result.itertuples(index=False)) == expected


@of(queries.score_toxicity)
def test_toxicity_accuracy(result, documents):
    assert list(result.held_out) == get_fold_mask(documents.doc_id, 1, of=3)
    assert (
        list(result.predicted) == list(result.score >= 0.7)
        and result.score.between(0, 1).all()
    )
    assert (result.predicted == documents.toxic)[documents.toxic.notna()].mean() >= 0.9


@of(queries.identify_languages)
def test_language_id_accuracy(result, documents):
    assert list(result.held_out) == get_fold_mask(documents.doc_id, 0, of=5)
    assert (result.lang_pred == documents.lang)[result.held_out].mean() >= 0.97


@of(queries.scan_secrets)
def test_secret_scan_counts_and_digests(result, documents):
    assert list(result.n_hex) == [
        len(re.findall("[0-9a-f]{24,}", text)) for text in documents.text
    ]
    for row in result.itertuples():
        pattern_spans = [
            span for span in row.spans.split(",") if span and "entropy" not in span
        ]
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )


@of(queries.score_with_language_model)
def test_language_model_outperforms_unigram_baseline(result, documents):
    assert list(result.held_out) == get_fold_mask(documents.doc_id, 0, of=10)
    assert list(result.n_tokens) == [len(tokenize(text)) + 1 for text in documents.text]
    train = result[~result.held_out]
    held_out = result[result.held_out]
    assert set(result.train_tokens) == {train.n_known.sum()}
    assert (
        train.score.sum() > train.base_score.sum()
        and held_out.score.sum() > held_out.base_score.sum()
    )
