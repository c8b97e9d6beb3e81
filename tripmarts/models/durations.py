"""Trip duration prediction from distance, pickup and dropoff zones, and pickup time."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, least, lit, log

from tripmarts.models.features import TripFeatures, log_miles, split_by_cutoff
from tripmarts.schema import ROUTE_KEY
from tripmarts.session import checkpoint_with_metrics

_FEATURES = TripFeatures([*ROUTE_KEY, "hour_of_week_part"])

# Pace bounds in minutes per mile (80 mph and 2 mph). Clipping limits the effect of meters left running.
_FASTEST_PACE, _SLOWEST_PACE = 0.75, 30.0


def _clip_log_pace(log_pace: Column) -> Column:
    return least(
        greatest(log_pace, lit(math.log(_FASTEST_PACE))), lit(math.log(_SLOWEST_PACE))
    )


def fit_duration_model(
    trips: DataFrame, prior_trips: float = 3.0
) -> LinearRegressionModel | None:
    """Fit a ridge regression on log minutes per mile, or return None if there are no trips.

    ``prior_trips`` is a pseudo-count that shrinks each coefficient towards zero, stabilizing low-volume zones.
    """
    log_pace = _clip_log_pace(log("trip_duration_minutes") - log_miles())
    cells = _FEATURES.cells(trips, label=avg(log_pace)).select(
        "features", "label", "trips"
    )
    cells, metrics = checkpoint_with_metrics(cells, trips=F.sum("trips"))
    if not metrics.trips:
        return None
    return LinearRegression(
        weightCol="trips",
        regParam=prior_trips / metrics.trips,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    ).fit(cells)


def predict_durations(model: LinearRegressionModel, trips: DataFrame) -> DataFrame:
    """Add a ``predicted_minutes`` column, which is always finite and positive."""
    minutes = exp(_clip_log_pace(col("prediction")) + log_miles())
    return model.transform(_FEATURES.of(trips)).select(
        *trips.columns, minutes.alias("predicted_minutes")
    )


def backtest_durations(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips before ``cutoff`` and return actual and predicted durations for the remaining trips."""
    train_trips, test_trips = split_by_cutoff(trips, cutoff)
    model = fit_duration_model(train_trips)
    if model is None:
        scored = test_trips.filter(lit(False)).withColumn(
            "predicted_minutes", lit(None).cast("double")
        )
    else:
        scored = predict_durations(model, test_trips)
    return scored.select("trip_id", "trip_duration_minutes", "predicted_minutes")
