"""Check that queries match their reference SQL on sample, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dishledger.queries import plain_sql
from dishledger.queries.catalog import QUERIES
from tests.builders import write_inputs
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if plain_sql.has_sql(name)]
END_TO_END_QUERIES = [
    "daily_refresh",
    "settlement_report",
    "courier_ledger",
    "settlement_increment",
]
EMPTY_INPUT_QUERIES = [
    "daily_refresh",
    "cursor_backlog",
    "linked_accounts",
    "stream_settlement",
]
CASES = [
    *[("messy", name) for name in QUERIES_WITH_REFERENCE_SQL],
    *[("sample", name) for name in END_TO_END_QUERIES],
    *[("empty", name) for name in EMPTY_INPUT_QUERIES],
]


@pytest.fixture(scope="module")
def folders(messy_dir, data_root, tmp_path_factory):
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"), [])
    return {"messy": messy_dir, "sample": str(data_root / "sf0.01"), "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since planning dominates runtime on small inputs."""

    def run_query(dataset, query_name):
        return QUERIES[query_name](spark, folders[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_agrees_with_plain_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_agrees_with_plain_sql(results, folders, data, name):
    expected = run_sql(plain_sql.statement(name), folders[data])
    assert data == "empty" or expected.num_rows > 0
    assert_same_rows(results[data, name].result(), expected)
