"""Check that approximate aggregates match exact results within their documented error bounds."""

import numpy as np
import pandas as pd

from tests.compare import query_to_pandas
from tests.rows import make_raw_df, trip, values
from tripmarts.operators.estimates import (
    daily_sketches,
    estimate_distinct_counts,
    frequent_routes,
)
from tripmarts.queries import estimates
from tripmarts.queries.sql_parts import IS_VALID_SQL, RAW_SQL, TRIPS_SQL
from tripmarts.schema import RAW_TRIP_KEY

VALID_ROWS = f"(FROM {RAW_SQL} WHERE {IS_VALID_SQL})"
ZONE_PAIR = ["pulocationid", "dolocationid"]


def filter_inter_zone_trips(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.dropna(subset=ZONE_PAIR).query("pulocationid != dolocationid")


def test_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    trips_by_zone = dict(
        list(
            query_to_pandas(TRIPS_SQL, any_dir)
            .fillna({"pickup_location_id": -7})
            .groupby("pickup_location_id")
        )
    )
    rows = (
        estimates.approx_trip_quantiles(spark, any_dir)
        .fillna(-7, "pickup_location_id")
        .collect()
    )
    assert (
        len({(row.pickup_location_id, row.measure) for row in rows})
        == len(rows)
        == 3 * len(trips_by_zone)
    )
    for row in rows:
        sorted_values = np.sort(trips_by_zone[row.pickup_location_id][row.measure])
        assert row.trip_count == len(sorted_values)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = (
                np.flatnonzero(np.isclose(sorted_values, estimate, rtol=1e-12, atol=0))
                + 1
            )
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.002 * len(sorted_values) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    valid_pdf = query_to_pandas(VALID_ROWS, any_dir)
    rows_by_period = {"all": valid_pdf}
    for date_format in ("%Y-%m-%d", "%Y-%m"):
        rows_by_period |= dict(
            list(
                valid_pdf.groupby(
                    valid_pdf.tpep_pickup_datetime.dt.strftime(date_format)
                )
            )
        )
    rows = estimates.approx_distinct_counts(spark, any_dir).collect()
    assert sorted(row.report_period for row in rows) == sorted(rows_by_period)
    for row in rows:
        period_pdf = rows_by_period[row.report_period]
        trip_count = len(period_pdf.drop_duplicates(list(RAW_TRIP_KEY)))
        route_count = len(
            filter_inter_zone_trips(period_pdf).drop_duplicates(ZONE_PAIR)
        )
        assert row.valid_rows == len(period_pdf)
        assert abs(row.approx_trips - trip_count) <= max(0.05 * trip_count, 2)
        assert abs(row.approx_routes - route_count) <= max(0.05 * route_count, 2)


def test_null_pickup_and_null_dropoff_zones_count_as_distinct_trips(spark):
    sketches_df = daily_sketches(
        make_raw_df(
            spark, [trip(zones=(5, None)), trip(zones=(None, 5)), trip(zones=(None, 5))]
        )
    )
    assert set(
        values(
            estimate_distinct_counts(sketches_df),
            "valid_rows",
            "approx_trips",
            "approx_routes",
        )
    ) == {(3, 2, 0)}


def assert_frequent_pair_estimates(rows, true_counts: dict) -> None:
    total = sum(true_counts.values())
    approx_counts = {
        (row.pickup_location_id, row.dropoff_location_id): row.approx_rows
        for row in rows
    }
    assert len(approx_counts) == len(rows) > 0
    assert {row.total_rows for row in rows} == {total}
    assert {
        pair for pair, count in true_counts.items() if count > 0.002 * total
    } <= set(approx_counts)
    for pair, estimate in approx_counts.items():
        assert true_counts[pair] >= 0.001 * total
        assert abs(estimate - true_counts[pair]) <= 0.001 * total


def test_frequent_routes(spark, any_dir):
    true_counts = (
        filter_inter_zone_trips(query_to_pandas(VALID_ROWS, any_dir))
        .value_counts(ZONE_PAIR)
        .to_dict()
    )
    assert_frequent_pair_estimates(
        estimates.approx_frequent_routes(spark, any_dir).collect(), true_counts
    )


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    # One route has a third of the rows, others fall just above and below the thresholds, and the rest occur once.
    zone_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 330 = 1 THEN 2 WHEN id % 495 = 2 THEN 3 WHEN id % 1485 = 5 THEN 4 END"
    raw_df = spark.range(300_000, numPartitions=5).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01 08:00' AS tpep_pickup_datetime",
        "TIMESTAMP_NTZ '2024-01-01 09:00' AS tpep_dropoff_datetime",
        *[
            f"1 AS {name}"
            for name in (
                "passenger_count",
                "trip_distance",
                "fare_amount",
                "total_amount",
            )
        ],
        "0 AS pulocationid",
        f"coalesce({zone_expr}, id + 10) AS dolocationid",
    )
    true_counts = (
        raw_df.select(*ZONE_PAIR).toArrow().to_pandas().value_counts().to_dict()
    )
    assert_frequent_pair_estimates(frequent_routes(raw_df).collect(), true_counts)
