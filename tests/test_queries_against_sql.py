"""Check each query that has reference SQL against the results of that SQL."""

import importlib
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from classmill import queries
from tests.compare import assert_same_rows, connect

pytestmark = pytest.mark.filterwarnings("error::UserWarning")


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "inputs_sql"
        ):
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                query = getattr(query_module, name.lower(), None)
                if (
                    name[0].isupper()
                    and getattr(query, "__module__", None) == query_module.__name__
                ):
                    yield name.lower(), (query, sql)


CASES = dict(discover_queries_with_sql())


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(query):
        result = query(spark, odd_dir)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, CASES[name][0])
            for name in (item.callspec.params["name"] for item in module_items)
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(name, results, odd_dir):
    expected = connect(odd_dir).sql(CASES[name][1]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[name].result()[0], expected)


@pytest.mark.parametrize("name", CASES)
def test_plan_has_no_cartesian_product_nested_loop_join_or_row_udf(name, results):
    _, plan = results[name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize("name", ["score_as_of"])
def test_plan_scans_readings_directly_without_window_or_sort_merge_join(name, results):
    _, plan = results[name].result()
    assert "Window" not in plan and "SortMergeJoin" not in plan
    assert re.search(r"FileScan parquet \[reading_id[^\]]*target_model", plan)
