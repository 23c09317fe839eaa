"""Check each built-in query against its reference SQL, where one exists.

Each query runs on the sample, empty and edge-case datasets. Broadcast joins are disabled for the
edge-case dataset to exercise the join strategy used when both sides are large.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stationload.plans.lookup import discover_queries, get_reference_sql
from stationload.session import clone_session
from tests.compare import assert_same_rows, run_sql
from tests.plans import UNSCALABLE_NODES, executed_plans

QUERIES = [query for query in discover_queries().values() if get_reference_sql(query)]
DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")


@pytest.fixture(scope="module")
def runs(request, spark):
    """Start the selected queries concurrently up front, since one small query uses few cores."""
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for dataset in DATA_DIR_FIXTURES
    }
    no_broadcast_session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )

    def run_query(query, dataset):
        session = no_broadcast_session if dataset == "odd_dir" else spark
        with executed_plans(spark) as plans:
            return query(session, data_dirs[dataset]).toArrow(), plans

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(request, runs, query, tables):
    actual, plans = runs[query, tables].result()
    assert_same_rows(
        actual, run_sql(get_reference_sql(query), request.getfixturevalue(tables))
    )
    assert not [plan for plan in plans for node in UNSCALABLE_NODES if node in plan]
