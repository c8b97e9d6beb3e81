"""Tests for data quality checks, audits and demand metrics, covering failures and ties."""

from datetime import date, datetime

from tests.rows import (
    FEBRUARY,
    make_edge_case_rows,
    make_raw_df,
    make_reversal,
    make_trips,
    make_staged_df,
    trip,
    values,
)
from tripmarts.operators import (
    changes,
    demand,
    marts,
    profiling,
    quality,
    raw_audits,
    revenue,
    trip_audits,
)
from tripmarts.operators.staging import valid_reports
from tripmarts.queries.inputs import read_table
from tripmarts.sources.deliveries import month_range


def test_each_check_type_reports_failures_independently(spark):
    df = spark.createDataFrame(
        [(x,) for x in (0, 10, 11, 11, 11, -1, None, None)], "x int"
    )
    checks = [
        quality.Unique("x"),
        quality.NotNull("x"),
        quality.AcceptedRange("x", 0, 10),
    ]
    report_df = quality.check_report(
        {"bad": df, "empty": df.limit(0)}, {"bad": checks, "empty": checks[:1]}
    )
    assert sorted(values(report_df)) == [
        ("bad", "x", "accepted_range", 8, 4, False),
        ("bad", "x", "not_null", 8, 2, False),
        ("bad", "x", "unique", 8, 1, False),
        ("empty", "x", "unique", 0, 0, True),
    ]


def test_twenty_quality_checks_are_declared():
    assert sum(map(len, quality.DECLARED_CHECKS.values())) == 20


def test_audits_distinguish_more_than_64_source_files(spark):
    months = month_range(date(2015, 1, 1), date(2025, 12, 1))
    raw_df = make_raw_df(
        spark, [trip(file_month=month) for month in months + months[-1:]]
    )
    assert values(raw_audits.duplicate_keys(raw_df), "n_records", "n_files") == [
        (133, 132)
    ]
    funnel = values(
        raw_audits.staging_funnel(raw_df).orderBy("file_month"),
        "repeated_rows",
        "resent_trips",
        "new_trips",
    )
    assert funnel == [(0, 0, 1)] + [(0, 1, 0)] * 130 + [(1, 1, 0)]


def test_half_cent_mismatches_round_away_from_zero(spark):
    rows = [
        trip(zones=(zone, 1), total=total)
        for zone, total in enumerate((15, 15.004, 15.005, 14.995))
    ]
    mismatches_df = trip_audits.charge_mismatches(make_staged_df(spark, rows))
    assert sorted(values(mismatches_df, "gap_cents", "pct_of_vendor_trips")) == [
        (-1, 25),
        (1, 25),
    ]


def test_near_duplicate_groups_match_pairwise_comparison(spark):
    trips = make_staged_df(spark, make_edge_case_rows()).collect()
    match_columns = (
        "pickup_location_id",
        "dropoff_location_id",
        "passenger_count",
        "fare_amount",
        "trip_distance",
    )

    def is_near_duplicate(a, b) -> bool:
        return (
            all(a[name] == b[name] for name in match_columns)
            and abs(a[1] - b[1]).total_seconds() <= 60
        )

    groups = []
    for record in trips:
        matching_groups = [
            group
            for group in groups
            if any(is_near_duplicate(record, member) for member in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [record])
        ]
    expected = {
        (
            record.trip_id,
            min(
                group, key=lambda row: (row.pickup_datetime, row.dropoff_datetime)
            ).trip_id,
            len(group),
        )
        for group in groups
        for record in group
        if len(group) > 1
    }
    actual_df = trip_audits.near_duplicates(
        valid_reports(make_raw_df(spark, make_edge_case_rows()))
    )
    assert sorted(
        values(actual_df, "trip_id", "first_trip_id", "group_size")
    ) == sorted(expected)
    assert {size for _, _, size in expected} == {2, 3}


def test_fare_at_threshold_is_not_an_outlier(spark):
    fares = [9.79, 9.8, 10.1, 10.1, 10.2, 10.2, 10.2, 10.3, 10.3, 10.6, 10.61]
    trips_df = make_staged_df(
        spark, [trip(minutes=i + 1, fare=fare) for i, fare in enumerate(fares)]
    )
    outliers = values(
        trip_audits.fare_outliers(trips_df),
        "fare_amount",
        "q1_fare",
        "q3_fare",
        "direction",
    )
    assert sorted(outliers) == [(9.79, 10.1, 10.3, "low"), (10.61, 10.1, 10.3, "high")]


def test_net_revenue_ignores_duplicate_and_unmatched_reversals(spark):
    cancelled = trip(zones=(None, 20), total=20)
    rows = [
        make_reversal(cancelled),
        make_reversal(cancelled, file_month=FEBRUARY),
        cancelled,
        trip(),
        make_reversal(trip(fare=9)),
    ]
    assert values(revenue.net_revenue(make_raw_df(spark, rows))) == [
        (date(2024, 1, 7), 2, 1, 35, 20, 15)
    ]


def test_in_progress_interval_excludes_dropoff_time(spark):
    rows = [
        trip("2024-01-05 23:00:00", minutes=3000),
        trip("2024-01-07 08:00:00", minutes=10),
        trip("2024-01-07 08:10:00", minutes=10),
    ]
    assert values(
        demand.peak_in_progress(make_staged_df(spark, rows)).orderBy("hour_start")
    ) == [
        (datetime(2024, 1, 5, 23), 1, 1, datetime(2024, 1, 5, 23)),
        (datetime(2024, 1, 7, 8), 2, 2, datetime(2024, 1, 7, 8)),
    ]


def test_demand_spike_must_strictly_exceed_threshold(spark):
    trips_df = make_staged_df(
        spark, make_trips(4, zones=(1, 2)) + make_trips(5, zones=(2, 1))
    )
    assert values(
        demand.demand_spikes(trips_df, date(2024, 1, 1), 13),
        "pickup_location_id",
        "spike_score",
    ) == [(2, 5)]


def test_feed_gaps_span_empty_hours_and_estimate_trips_from_other_weeks(spark):
    trips_df = make_staged_df(
        spark,
        make_trips(3, "2024-01-01 00:30:00") + make_trips(5, "2024-01-14 22:00:00"),
    )
    assert values(
        demand.find_feed_gaps(trips_df, date(2024, 1, 1), 14).orderBy("gap_start")
    ) == [
        (datetime(2024, 1, 1, 1), datetime(2024, 1, 14, 22), 333, 8),
        (datetime(2024, 1, 14, 23), datetime(2024, 1, 15), 1, 0),
    ]


def test_revenue_bridge_separates_volume_price_and_mix(spark):
    january = [trip(zones=(1, 2), total=10), trip(zones=(1, None), total=30)]
    february = make_trips(3, "2024-02-01 08:00:00", zones=(1, None), total=31)
    bridge_df = revenue.revenue_bridge(
        make_staged_df(spark, [*january, *february, trip("2024-04-01 08:00:00")])
    )
    assert values(bridge_df) == [(FEBRUARY, 3, 93, 53, 20, 3, 30)]


def test_surcharges_are_checked_only_when_expected_charge_is_known(spark):
    zones_df = spark.createDataFrame(
        [(1, "Airport"), (2, "Centre"), (3, "Outer")],
        "locationid long, service_area string",
    )
    rows = [
        trip(zones=(1, 2), airport_fee=0, congestion_surcharge=2.75),
        trip(zones=(3, 1), airport_fee=1.5, congestion_surcharge=None),
        trip(zones=(None, 2), airport_fee=1.5, congestion_surcharge=0),
    ]
    assert sorted(
        values(trip_audits.surcharge_errors(make_staged_df(spark, rows), zones_df))
    ) == [
        (1, "airport_fee", 2, 1, 1, 1, 1.5),
        (1, "congestion_surcharge", 2, 2, 1, 0, 0),
    ]


def test_distribution_drift_handles_all_null_measure_in_new_data(spark):
    history_df = make_staged_df(spark, [trip(fare=1), trip(fare=2)])
    new_df = make_staged_df(spark, [trip(fare=2, tip=None)])
    drift_df = profiling.distribution_drift(
        history_df, new_df, ["fare_amount", "tip_amount"]
    )
    assert sorted(values(drift_df)) == [
        ("fare_amount", 2, 1, 1.5, 2, 0.5),
        ("tip_amount", 2, 0, 2, None, None),
    ]


def test_reconciliation_distinguishes_stale_and_missing_dates(spark):
    old_rows = [trip("2024-01-01 08:00:00"), trip("2024-01-02 08:00:00")]
    new_rows = [trip("2024-01-02 08:00:00", total=14.995), trip("2024-01-03 08:00:00")]
    stored_marts = [
        build_mart(make_staged_df(spark, old_rows))
        for build_mart in (marts.daily_trip_summary, marts.hourly_demand)
    ]
    stored_marts.append(marts.payment_analysis(make_staged_df(spark, old_rows)))
    report_df = changes.reconcile_marts(
        make_staged_df(spark, old_rows + new_rows), *stored_marts
    ).orderBy("trip_date")
    assert values(report_df, "status") == ["ok", "stale", "missing"]


def test_dst_transitions_adjust_or_nullify_duration(spark):
    rows = [
        trip("2024-03-10 01:00:00", minutes=59),
        trip("2024-03-10 01:50:00", minutes=80),
        trip("2024-03-10 02:30:00", minutes=10),
        trip("2024-11-03 00:50:00", minutes=75),
    ]
    dst_trips_df = trip_audits.clock_change_trips(make_staged_df(spark, rows)).orderBy(
        "pickup_datetime"
    )
    assert values(dst_trips_df, "elapsed_minutes") == [20, None, 135]
    assert values(dst_trips_df, "fault") == [
        "spans_change",
        "skipped_time",
        "spans_change",
    ]
    assert trip_audits.clock_change_trips(make_staged_df(spark, rows), "UTC").isEmpty()


def test_store_and_forward_flag_is_normalized(spark):
    # The last flag simulates malformed device output.
    rows = [
        trip(store_and_fwd_flag=flag)
        for flag in ("N", "ｎ", " y\t", "", None, "Y#0x1F")
    ]
    late_and_invalid = trip("2023-12-31 23:59:59", fare=0, store_and_fwd_flag="Y")
    assert sorted(
        values(raw_audits.held_back_rows(make_raw_df(spark, [*rows, late_and_invalid])))
    ) == [
        (1, "garbled", 1, 0, 0, 0),
        (1, "held", 2, 1, 1, 1),
        (1, "missing", 2, 0, 0, 0),
        (1, "sent", 2, 1, 0, 0),
    ]


def test_null_file_month_counts_as_separate_file(spark):
    null_month_rows = make_trips(3, file_month=None)
    raw_df = make_raw_df(spark, [trip(), *null_month_rows, null_month_rows[1]])
    funnel_df = raw_audits.staging_funnel(raw_df).orderBy("file_month")
    assert values(funnel_df) == [
        (None, 4, 0, 1, 1, 2),
        (date(2024, 1, 1), 1, 0, 0, 0, 1),
    ]
    assert sorted(
        values(raw_audits.duplicate_keys(raw_df), "n_records", "n_files")
    ) == [(2, 1), (2, 2)]
