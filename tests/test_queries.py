"""Test that each query with reference SQL returns exactly the same columns, types and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rxreach.queries import all_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

ORDERED_QUERIES = {
    "regional_summary",
    "regional_workload",
    "sort_by_rank",
    "sort_by_volume",
    "specialty_report",
    "specialty_summary",
    "tier_distribution",
    "tier_segmentation",
    "top_priority",
}


@pytest.fixture(scope="module", params=["delivered", "awkward", "empty"])
def comparisons(request, spark, datasets):
    """Run the selected comparisons on one dataset concurrently, since a single small query leaves most cores idle."""
    data_dir = datasets[request.param]
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name):
        query = QUERIES[name]
        assert_matches_sql(
            query(spark, data_dir),
            get_reference_sql(query),
            data_dir,
            name in ORDERED_QUERIES,
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_query_has_docstring():
    assert [name for name, query in all_queries().items() if not query.__doc__] == []
