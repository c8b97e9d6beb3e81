"""Tests that catalog queries match their reference SQL on edge cases, empty input and, for some, a larger dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tripmarts.plans.build import MARTS
from tripmarts.queries.catalog import discover_queries, get_reference_sql

QUERIES = discover_queries()
CASES = [
    *[(name, "odd_dir") for name, query in QUERIES.items() if get_reference_sql(query)],
    *[
        (name, "data_dir")
        for name in ("stg_taxi_trips", *MARTS, "demand_spikes", "route_fare_outliers")
    ],
    *[(name, "empty_dir") for name in QUERIES],
]


def check(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    sql = get_reference_sql(QUERIES[name])
    if sql is None:
        assert result_df.collect() == []
    else:
        assert_matches_sql(
            result_df.drop("loaded_at") if name == "stg_taxi_trips" else result_df,
            sql,
            folder,
        )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected case. Cases run concurrently in separate sessions, as one leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, fixture_name): pool.submit(
            check, spark.newSession(), name, request.getfixturevalue(fixture_name)
        )
        for name, fixture_name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()
