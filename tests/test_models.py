"""Tests for the models, using held-out trips and synthetic trips with known ground truth."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.compare import assert_same_rows
from tests.rows import MARCH, make_trips, make_staged_df, trip, values
from tripmarts.models.anomalies import anomaly_scores
from tripmarts.models.clusters import cluster_zones
from tripmarts.models.durations import backtest_durations
from tripmarts.models.forecast import forecast_next_week
from tripmarts.models.tips import backtest_tips
from tripmarts.queries.inputs import materialize_trips

CUTOFF = "2024-03-01"


def make_metered_trips(
    count: int, start_time: str = "2024-01-02", base_fare: float = 3.0
) -> list[dict]:
    """Generate trips with a realistic pace and a fare of exactly base_fare + 2 per mile + 0.5 per minute."""
    rng, rows = np.random.default_rng(1), []
    for i in range(count):
        miles = round(rng.uniform(1, 4), 2)
        minutes = round(miles * rng.uniform(4, 6))
        fare = base_fare + 2 * miles + 0.5 * minutes
        pickup_time = datetime.fromisoformat(start_time) + timedelta(minutes=i)
        rows.append(
            trip(
                pickup_time,
                minutes,
                fare=fare,
                miles=miles,
                tip=round(fare * rng.uniform(0, 0.3), 2),
            )
        )
    return rows


@pytest.mark.parametrize(
    "backtest, outcome, prediction",
    [
        (backtest_durations, "trip_duration_minutes", "predicted_minutes"),
        (backtest_tips, "tip_amount", "tip_probability"),
    ],
)
def test_backtest_has_no_target_leakage(spark, odd_dir, backtest, outcome, prediction):
    trips_df = materialize_trips(
        spark, odd_dir, ["tip_amount", "payment_type", "vendor_id"]
    )
    altered_df = trips_df.withColumn(
        outcome,
        expr(f"if(pickup_datetime < '{CUTOFF}', {outcome}, {outcome} * 0 + 99)"),
    )
    assert_same_rows(
        *(
            backtest(df, MARCH).select("trip_id", prediction)
            for df in (trips_df, altered_df)
        )
    )


@pytest.mark.parametrize("tip", [0.0, 2.0])
def test_backtests_predict_with_one_training_row_and_return_empty_with_none(spark, tip):
    holdout_rows = [trip("2024-03-02 08:00:00", zones=(None, 77), vendorid=None)]
    trips_df = make_staged_df(spark, [trip(tip=tip), *holdout_rows])
    assert values(
        backtest_durations(trips_df, MARCH), "predicted_minutes"
    ) == pytest.approx([12.5])
    assert values(backtest_tips(trips_df, MARCH), "tip_probability") == [tip / 2]
    assert backtest_durations(make_staged_df(spark, holdout_rows), MARCH).isEmpty()
    assert backtest_tips(make_staged_df(spark, holdout_rows), MARCH).isEmpty()


def test_noise_free_weekly_seasonality_is_forecast_exactly(spark):
    rows = [
        trip(datetime(2024, 1, 1 + 7 * week + zone, 9), zones=(zone, 1))
        for week in range(3)
        for zone in (1, 2)
    ]
    forecast_df = forecast_next_week(
        make_staged_df(spark, rows), date(2024, 1, 1), 3
    ).where("forecast_trips > 1e-9")
    assert sorted(values(forecast_df)) == [
        (1, datetime(2024, 1, 23, 9), 0, 1),
        (2, datetime(2024, 1, 24, 9), 0, 1),
    ]


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = [
        trip(zones=(1, 9)),
        *make_trips(5, zones=(2, 9)),
        trip("2024-01-07 22:00:00", zones=(3, 9)),
    ]
    assert sorted(values(cluster_zones(make_staged_df(spark, rows)))) == [
        (1, 1, 1, 0),
        (2, 5, 1, 0),
        (3, 1, 3, 0),
    ]


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    pickup_time = "2024-02-01 08:00:00"
    anomalies = [
        ("pace", trip(pickup_time, 1400, miles=2, fare=12)),
        ("pace", trip(pickup_time, 0.1, miles=2, fare=13)),
        ("distance", trip(pickup_time, 0.0025, miles=0.0005, fare=3, tip=0)),
        ("fare", trip(pickup_time, 10, miles=2, fare=48)),
        ("fare", trip(pickup_time, 10, miles=2, fare=0.01, tip=0)),
        ("tip", trip(pickup_time, 11, miles=2, fare=12.5, tip=200)),
        ("tip", trip(pickup_time, 9, miles=2, fare=11.5, tip=-1)),
    ]
    row_with_nulls = trip(
        pickup_time, 10, miles=2, fare=12, tip=None, ratecodeid=None, payment_type=None
    )
    scores_pdf = anomaly_scores(
        make_staged_df(
            spark,
            [*make_metered_trips(400), row_with_nulls, *(row for _, row in anomalies)],
        )
    ).toPandas()
    assert len(scores_pdf) == scores_pdf.trip_id.nunique() == 401 + len(anomalies)
    flagged_pdf = scores_pdf[scores_pdf.is_anomaly]
    assert sorted(zip(flagged_pdf.main_reason, flagged_pdf.fare_amount)) == sorted(
        (reason, row["fare_amount"]) for reason, row in anomalies
    )


def test_anomaly_scores_change_smoothly_with_rate_code_group_size(spark):
    def get_anomaly_score(group_size: int) -> float:
        flat_fare_rows = [
            row | {"ratecodeid": 2.0, "fare_amount": 70.0}
            for row in make_metered_trips(31)[:group_size]
        ]
        scores_df = anomaly_scores(
            make_staged_df(spark, make_metered_trips(400) + flat_fare_rows)
        ).where("fare_amount = 70")
        return values(
            scores_df.where(col("trip_distance") == flat_fare_rows[0]["trip_distance"]),
            "anomaly_score",
        )[0]

    assert get_anomaly_score(29) == pytest.approx(get_anomaly_score(30), rel=0.1)
