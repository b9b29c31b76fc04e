"""Test each named query against its SQL specification on sample, edge case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from patronage.registry import get_named_queries
from patronage.specs import STATEMENT_FILES, load_specification
from tests.comparing import assert_same_table, run_sql

QUERIES = get_named_queries()

# These queries have no exact SQL equivalent. They are tested in test_sketches.py and test_models.py.
APPROXIMATE_QUERIES = {
    "active_customers_approx",
    "churn_prediction",
    "churn_prediction_quality",
    "clv_cutoffs_approx",
    "discount_causal_effect",
    "future_spend_prediction",
    "future_spend_quality",
    "location_forecast_quality",
    "location_revenue_forecast",
    "location_ticket_effects",
    "rfm_clusters",
    "ticket_quantiles_approx",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently and yield their futures by query name.

    The test tables are so small that a single query would leave most cores idle.
    """
    dependent_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    selected_names = {item.callspec.params["name"] for item in dependent_tests}
    with ThreadPoolExecutor(6) as pool:
        # Submit in reverse order so the slowest queries, which are listed last, start first.
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in reversed(QUERIES)
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_sql_specification(name, folder, results):
    actual = results[name].result()
    if name not in APPROXIMATE_QUERIES:
        assert_same_table(actual, run_sql(load_specification(name), folder))


def test_only_approximate_queries_lack_sql_specification():
    assert set(QUERIES) - set(STATEMENT_FILES) == APPROXIMATE_QUERIES
