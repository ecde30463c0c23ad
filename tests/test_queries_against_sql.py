"""Compare every query that has an exact expected result with its DuckDB SQL, on sample and edge-case data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.catalog import QUERIES
from tests.builders import LARGE_DATA_SETTINGS
from tests.oracle import assert_same_table, run_sql, get_reference_sql


@pytest.fixture(scope="module")
def runs(request, spark, data_dir, odd_dir):
    """Yield a future per selected test. Queries run concurrently because one small query leaves most cores idle."""
    large_data_spark = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_spark.conf.set(key, value)
    datasets = {"sample": (spark, data_dir), "odd": (large_data_spark, odd_dir)}

    def run_query(name, dataset):
        session, dataset_dir = datasets[dataset]
        result_df = QUERIES[name](session, dataset_dir)
        return (
            result_df,
            result_df.toArrow(),
            run_sql(dataset_dir, get_reference_sql(name)),
        )

    with ThreadPoolExecutor(6) as pool:
        selected_tests = [
            test for test in request.session.items if test.module is request.module
        ]
        yield {
            test: pool.submit(run_query, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(
    request, runs, capsys, name, dataset
):
    result_df, actual, expected = runs[request.node].result()
    assert (
        expected.num_rows
    ), f"{name} has no rows on the {dataset} data, so the comparison would prove nothing"
    assert_same_table(actual, expected)

    result_df.explain()
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", capsys.readouterr().out
    )
