"""Test every operator against empty DataFrames, edge-case rows and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from classmill.llm.decontamination import find_contamination
from classmill.llm.documents import word_count
from classmill.llm.fingerprints import BottomKSketcher
from classmill.llm.jaccard_join import ChosenPathJoin
from classmill.llm.language_id import LanguageIdentifier
from classmill.llm.line_dedup import remove_repeated_lines
from classmill.llm.lm_scoring import LanguageModel
from classmill.llm.mixing import plan_mix, assign_schedules_round_robin
from classmill.llm.secret_scan import find_secrets
from classmill.llm.suffix_dedup import remove_repeated_passages
from classmill.llm.toxicity import ToxicityModel
from tests.llm.corpus import DOC_SCHEMA, EDGE_CASE_ROWS

# Column names that the operators use internally, and names that need quoting.
PASSTHROUGH_COLUMNS = [
    "doc_key",
    "found",
    "lines",
    "count",
    "Place",
    "queue",
    "_carried_5",
    "a.b",
    "c`d",
]
OVERWRITTEN_COLUMNS = [
    "N_WORDS",
    "n_lines",
    "secrets",
    "sketch",
    "toxicity",
    "lang_pred",
    "target",
]

COLUMN_ADDING_OPERATORS = {
    "passages": remove_repeated_passages,
    "toxicity": lambda df: ToxicityModel.fit(
        df, df.selectExpr("doc_id", "doc_id & 1 toxic")
    ).score(df),
    "mixing": lambda df: plan_mix(
        df.withColumn("size", word_count()), assign_schedules_round_robin(df, [[1]])
    ),
    "lines": remove_repeated_lines,
    "benchmark": lambda df: find_contamination(
        df, df.selectExpr("doc_id AS item_id", "*")
    ),
    "language": lambda df: LanguageIdentifier.fit(df).identify(df),
    "secrets": find_secrets,
    "sketches": BottomKSketcher().fingerprint,
}
OPERATORS = {
    "classes": ChosenPathJoin().classes,
    "scores": lambda df: LanguageModel.fit(df, slot_bits=4, feature_bits=4).score(df),
    **COLUMN_ADDING_OPERATORS,
}


@pytest.fixture(scope="module")
def results(frame):
    def run_operator(operator, rows):
        extra_cols = (
            lit("mine").alias(name)
            for name in ["lang", "source", *PASSTHROUGH_COLUMNS, *OVERWRITTEN_COLUMNS]
        )
        return operator(
            frame(DOC_SCHEMA, *rows).coalesce(2).select("*", *extra_cols)
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: [
                pool.submit(run_operator, operator, rows)
                for rows in (EDGE_CASE_ROWS, [], EDGE_CASE_ROWS[:1])
            ]
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count(results, name):
    edge_cases, empty, null_only = (future.result() for future in results[name])
    assert (edge_cases.num_rows, empty.num_rows, null_only.num_rows) == (
        len(EDGE_CASE_ROWS),
        0,
        1,
    )
    assert edge_cases.schema == empty.schema
    assert (
        len({column.lower() for column in edge_cases.column_names})
        == edge_cases.num_columns
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_preserves_passthrough_columns(results, name):
    edge_cases = results[name][0].result()
    assert {
        value
        for column in PASSTHROUGH_COLUMNS
        for value in edge_cases[column].to_pylist()
    } == {"mine"}
