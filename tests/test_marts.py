"""Tests for the marts and dashboard aggregations, using hand-calculated expected values."""

from datetime import date, datetime

from tests.rows import make_trips, make_staged_df, trip, values
from tripmarts.operators import dashboard, demand, marts


def make_zone_day_trips(
    day: int, zone: int | None, trip_count: int, revenue: float
) -> list[dict]:
    return make_trips(
        trip_count,
        f"2024-01-{day:02d} 08:00:00",
        zones=(zone, 99),
        total=revenue / trip_count,
    )


def test_daily_metrics_ignore_nulls_and_round_half_up(spark):
    rows = [
        trip(miles=1.0, fare=10, tip=1, total=10.01),
        trip(miles=1.01, fare=20, tip=None, total=20.015, minutes=10),
    ]
    assert values(marts.daily_trip_summary(make_staged_df(spark, rows))) == [
        (date(2024, 1, 7), 10, 2, 1.01, 1.0, 1.01, 15, 30, 1, 10, 30.03, 1, 11.25)
    ]


def test_avg_tip_percentage_is_not_weighted_by_fare(spark):
    hourly_df = marts.hourly_demand(
        make_staged_df(spark, [trip(fare=10, tip=5), trip(fare=90, tip=0)])
    )
    assert values(hourly_df, "hour_of_day", "day_of_week", "avg_tip_percentage") == [
        (8, 0, 25)
    ]


def test_unknown_payment_codes_are_separate_in_mart_and_merged_in_chart(spark):
    rows = [
        trip(fare=10 + i, payment_type=code) for i, code in enumerate((0, 5, None, 1))
    ]
    payments_df = marts.payment_analysis(make_staged_df(spark, rows))
    assert sorted(values(payments_df, "payment_method")) == [
        "Credit Card",
        "Unknown",
        "Unknown",
        "Unknown",
    ]
    assert values(dashboard.payment_distribution(payments_df)) == [
        ("Unknown", 3, 45, 75),
        ("Credit Card", 1, 15, 25),
    ]


def test_top_routes_are_directed_and_break_ties_by_lowest_zone_id(spark):
    route_counts = {(3, 1): 2, (1, 3): 1, (2, 1): 1, (1, 2): 1, (4, 4): 5, (None, 1): 5}
    trips_df = make_staged_df(
        spark,
        [
            row
            for zones, count in route_counts.items()
            for row in make_trips(count, zones=zones)
        ],
    )
    top_routes = values(
        marts.top_routes(trips_df, limit=3),
        "pickup_location_id",
        "dropoff_location_id",
        "trip_count",
    )
    assert top_routes == [(3, 1, 2), (1, 2, 1), (1, 3, 1)]


def test_location_rankings(spark):
    zone_days = [
        (1, 1, 4, 60),
        (1, 2, 4, 30),
        (1, 3, 1, 10),
        (2, 1, 2, 40),
        (2, 2, 5, 40),
        (20, 1, 1, 40),
    ]
    rankings_df = marts.location_rankings(
        make_staged_df(
            spark,
            [row for zone_day in zone_days for row in make_zone_day_trips(*zone_day)],
        )
    )
    assert values(rankings_df.orderBy("trip_date", "revenue_rank")) == [
        (datetime(2024, 1, 1), 1, 4, 60, 1, 1, 60, 4, None, None, "Stable"),
        (datetime(2024, 1, 1), 2, 4, 30, 2, 1, 30, 4, None, None, "Stable"),
        (datetime(2024, 1, 1), 3, 1, 10, 3, 3, 10, 1, None, None, "Stable"),
        (datetime(2024, 1, 2), 1, 2, 40, 1, 2, 50, 3, 60, -20, "Decline"),
        (datetime(2024, 1, 2), 2, 5, 40, 2, 1, 50, 4.5, 30, 10, "Growth"),
        (datetime(2024, 1, 20), 1, 1, 40, 1, 1, 100, 2.33, 40, 0, "Stable"),
    ]


def test_moving_average_spans_seven_rows(spark):
    trips_df = make_staged_df(
        spark,
        [
            row
            for count in range(1, 9)
            for row in make_zone_day_trips(3 * count, 1, count, 840)
        ],
    )
    assert (
        values(
            marts.location_rankings(trips_df).orderBy("trip_date"), "trips_7day_avg"
        )[-1]
        == 5
    )


def test_revenue_lag_and_share_are_computed_before_top_n_filter(spark):
    rows = (
        make_zone_day_trips(1, 1, 1, 30)
        + make_zone_day_trips(1, 2, 1, 10)
        + make_zone_day_trips(2, 2, 1, 50)
    )
    rankings_df = marts.location_rankings(make_staged_df(spark, rows), top=1).orderBy(
        "trip_date"
    )
    assert values(rankings_df, "pct_of_daily_revenue", "prev_day_revenue") == [
        (75, None),
        (100, 10),
    ]


def test_equal_revenues_tie_despite_float_error_and_null_zone_ranks_last(spark):
    rows = [
        trip(zones=(None, 1), total=0.1),
        trip(zones=(None, 2), total=0.2),
        trip(zones=(7, 1), total=0.3),
    ]
    rankings_df = marts.location_rankings(
        make_staged_df(spark, rows + make_zone_day_trips(8, None, 1, 0.3))
    )
    sorted_df = rankings_df.orderBy("trip_date", "revenue_rank")
    assert values(sorted_df, "pickup_location_id", "trend") == [
        (7, "Stable"),
        (None, "Stable"),
        (None, "Stable"),
    ]


def test_kpi_averages_are_not_weighted_by_trip_count(spark):
    daily_df = marts.daily_trip_summary(
        make_staged_df(
            spark, [trip(zones=(1, 9)), *make_trips(3, zones=(2, 9), fare=30)]
        )
    )
    assert values(dashboard.kpis(daily_df), "total_trips", "avg_fare") == [(4, 20)]


def test_kpi_labels_round_half_to_even(spark):
    rows = [
        trip(zones=(1, 9), fare=12.34, miles=3.21, total=1000),
        trip(fare=12.35, miles=3.22, total=234.5),
    ]
    kpis_df = dashboard.kpis(marts.daily_trip_summary(make_staged_df(spark, rows)))
    assert values(kpis_df) == [
        (2, 12.345, 1234.5, 3.215, "2", "$12.34", "$1,234", "3.22 mi")
    ]


def test_daily_volume_limit_can_return_partial_day_and_be_disabled(spark):
    rows = (
        make_zone_day_trips(1, 1, 1, 10)
        + make_zone_day_trips(1, 2, 2, 20)
        + make_zone_day_trips(2, 1, 4, 40)
    )
    daily_df = marts.daily_trip_summary(make_staged_df(spark, rows))
    assert values(dashboard.daily_volume(daily_df, limit=2), "total_trips") == [2, 4]
    assert values(dashboard.daily_volume(daily_df, limit=None), "total_trips") == [3, 4]


def test_heatmap_excludes_hours_without_trips(spark):
    hourly_df = marts.hourly_demand(
        make_staged_df(
            spark,
            make_trips(2, "2024-01-07 08:00:00") + make_trips(4, "2024-01-21 08:00:00"),
        )
    )
    assert values(dashboard.demand_heatmap(hourly_df)) == [
        (8, 3, None, None, None, None, None, None)
    ]


def test_tip_chart_includes_cash_trips_and_ignores_null_tips(spark):
    rows = [
        trip(tip=2),
        trip(tip=0, fare=11, payment_type=2),
        trip("2024-01-07 09:00:00", tip=None),
    ]
    assert values(
        dashboard.tip_by_hour(marts.hourly_demand(make_staged_df(spark, rows)))
    ) == [(8, 10)]


def test_hourly_feed_is_sorted_by_date_descending_then_hour(spark):
    pickup_times = [
        "2024-01-02 05:00:00",
        "2024-01-02 23:00:00",
        "2024-01-01 00:00:00",
        "2024-01-01 07:00:00",
    ]
    feed_df = dashboard.hourly_feed(
        marts.hourly_demand(make_staged_df(spark, map(trip, sorted(pickup_times))))
    )
    assert values(feed_df, "row_position", "hour_of_day") == [
        (1, 5),
        (2, 23),
        (3, 0),
        (4, 7),
    ]


def test_avg_distances_are_unrounded_and_ranked_at_nine_decimal_places(spark):
    miles_by_zone = {
        1: 1.0000004,
        2: 1.0000001,
        3: 1.0000000995,
        4: 1.0000000994,
        5: 4e-7,
    }
    ranks_df = demand.distance_ranks(
        make_staged_df(
            spark,
            [
                trip(zones=(zone, 9), miles=miles_by_zone[zone])
                for zone in miles_by_zone
            ],
        )
    )
    expected = list(zip(miles_by_zone, miles_by_zone.values(), [1, 2, 2, 3, 4]))
    assert (
        sorted(values(ranks_df, "pickup_location_id", "avg_distance", "distance_rank"))
        == expected
    )


def test_corrupt_totals_rank_first_without_dropping_revenue(spark):
    # The huge totals are deliberately corrupt.
    totals_by_zone = {1: 2e18, 2: 700, 3: 3e30}
    rows = [
        trip(zones=(zone, 9), total=total) for zone, total in totals_by_zone.items()
    ]
    trips_df = make_staged_df(spark, [*rows, trip(zones=(1, 8), total=500)])
    rankings_df = marts.location_rankings(trips_df).orderBy("revenue_rank")
    expected = [(3, 3e30, 100), (1, 2e18 + 500, 0), (2, 700, 0)]
    assert (
        values(
            rankings_df, "pickup_location_id", "daily_revenue", "pct_of_daily_revenue"
        )
        == expected
    )
    daily_df = marts.daily_trip_summary(trips_df.filter("pickup_location_id < 3"))
    assert values(dashboard.kpis(daily_df), "total_revenue") == [2e18 + 500 + 700]
