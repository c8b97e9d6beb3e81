"""Test trip flows, trends and snapshot diffs against hand-computed results."""

from datetime import date, datetime

from tests.rows import make_raw_df, make_trips, make_staged_df, trip, values
from tripmarts.operators import changes, demand, marts, routes
from tripmarts.session import literal_table


def test_district_flows_have_subtotals_and_count_unknown_zones(spark):
    zones_df = literal_table(
        spark,
        [(1, "North"), (2, "North"), (3, None)],
        "locationid long, district string",
    )
    rows = [
        trip(zones=(1, 2), total=10, miles=1),
        trip(zones=(2, 3), total=20, miles=2),
    ]
    rows.append(trip(zones=(2, 9), total=30, miles=6))
    assert set(
        values(routes.district_flows(make_staged_df(spark, rows), zones_df))
    ) == {
        ("pair", "North", "North", 1, 10, 1),
        ("pair", "North", "Unknown", 2, 50, 4),
        ("pickup", "North", None, 3, 60, 3),
        ("dropoff", None, "North", 1, 10, 1),
        ("dropoff", None, "Unknown", 2, 50, 4),
        ("all", None, None, 3, 60, 3),
    }


def test_top_destinations_break_ties_by_zone_and_report_share_of_inter_zone_trips(
    spark,
):
    rows = [
        *make_trips(2, zones=(1, 7), total=20),
        trip(zones=(1, 5)),
        trip(zones=(1, 4)),
        *make_trips(3, zones=(1, 1)),
    ]
    top_df = routes.top_destinations(make_staged_df(spark, rows), top=2).orderBy(
        "destination_rank"
    )
    assert values(top_df) == [(1, 7, 1, 2, 50, 20), (1, 4, 2, 1, 25, 15)]


def test_cumulative_net_flow_resets_at_midnight(spark):
    rows = [
        trip("2024-01-07 22:10", zones=(1, 2)),
        trip("2024-01-07 23:55", zones=(1, 2)),
    ]
    rows.append(trip("2024-01-08", zones=(1, None)))
    ten_pm = datetime(2024, 1, 7, 22)
    eleven_pm = datetime(2024, 1, 7, 23)
    midnight = datetime(2024, 1, 8)
    assert sorted(values(demand.net_flow(make_staged_df(spark, rows)))) == [
        (1, ten_pm, 1, 0, -1, -1),
        (1, eleven_pm, 1, 0, -1, -2),
        (1, midnight, 1, 0, -1, -1),
        (2, ten_pm, 0, 1, 1, 1),
        (2, midnight, 0, 1, 1, 1),
    ]


def test_calendar_trends_treat_days_without_trips_as_zero(spark):
    rows = [
        *make_trips(7, "2024-01-01", total=10),
        *make_trips(7, "2024-01-02", total=5),
    ]
    rows += make_trips(14, "2024-01-08", total=1)
    assert sorted(values(demand.calendar_trends(make_staged_df(spark, rows)))) == [
        (date(2024, 1, 1), 10, 7, 70, 1, 0, 0, "Growth"),
        (date(2024, 1, 2), 10, 7, 35, 2, 70, 0, "Decline"),
        (date(2024, 1, 8), 10, 14, 14, 3, 0, 70, "Growth"),
    ]


def test_top_routes_diff_labels_entered_left_and_stayed(spark):
    before = [
        *make_trips(3, zones=(1, 2)),
        *make_trips(2, zones=(1, 3)),
        trip(zones=(1, 4)),
    ]
    after = [*before, *make_trips(4, zones=(1, 5))]
    diff_df = changes.diff_top_routes(
        *(marts.route_totals(make_staged_df(spark, rows)) for rows in (before, after)),
        top=2
    )
    assert sorted(values(diff_df)) == [
        (1, 2, 3, 3, 1, 2, "stayed"),
        (1, 3, 2, 2, 2, 3, "left"),
        (1, 5, 0, 4, None, 1, "entered"),
    ]


def test_backfill_changes_history_only_for_affected_zone(spark):
    before = [trip(zones=(1, 9)), trip(zones=(None, 9))]
    after = [*before, trip("2023-12-20", zones=(1, 9))]
    diff_df = changes.diff_rankings(
        *(
            marts.location_rankings(make_staged_df(spark, rows))
            for rows in (before, after)
        )
    )
    assert set(values(diff_df, "pickup_location_id", "row_state")) == {
        (1, "new"),
        (1, "changed"),
        (None, "same"),
    }


def test_fare_correction_is_reported_as_removal_and_addition(spark):
    old_rows = [trip(), trip(fare=20, total=25), trip(fare=30, total=35)]
    new_rows = [
        trip(),
        trip(total=99),
        trip(fare=20, total=26),
        trip(fare=31, total=36),
    ]
    diff_df = changes.diff_trip_versions(
        make_raw_df(spark, old_rows), make_raw_df(spark, new_rows)
    )
    assert sorted(
        values(diff_df, "change_type", "old_total_amount", "new_total_amount")
    ) == [
        ("added", None, 36),
        ("changed", 25, 26),
        ("removed", 35, None),
    ]
