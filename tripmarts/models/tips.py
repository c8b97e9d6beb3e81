"""Tip probability prediction for card trips from distance, pickup zone, hour and vendor."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmarts.models.features import TripFeatures, split_by_cutoff
from tripmarts.operators.revenue import filter_card_trips
from tripmarts.session import checkpoint_with_metrics

_FEATURES = TripFeatures(["pickup_location_id", "hour_of_day", "vendor_id"])


def _has_tip() -> Column:
    return col("tip_amount") > 0


def fit_tip_model(
    trips: DataFrame, prior_trips: float = 5.0
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on card trips with a non-null tip, or return None if there are none.

    ``prior_trips`` shrinks each coefficient towards zero, stabilizing low-volume zones. Its effect
    decreases as the trip count grows.
    """
    cells = _FEATURES.cells(
        filter_card_trips(trips), _has_tip().cast("double").alias("label")
    )
    cells, metrics = checkpoint_with_metrics(
        cells.select("features", "label", "trips"), trips=F.sum("trips")
    )
    if not metrics.trips:
        return None
    return LogisticRegression(
        weightCol="trips",
        regParam=prior_trips / metrics.trips,
        standardization=False,
        tol=1e-4,
    ).fit(cells)


def predict_tips(model: LogisticRegressionModel, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability``, the probability of a tip given that the trip is paid by card."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(_FEATURES.of(trips)).select(
        *trips.columns, probability.alias("tip_probability")
    )


def backtest_tips(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on card trips before ``cutoff`` and return outcomes and predicted probabilities for the remaining ones."""
    train_trips, test_trips = split_by_cutoff(filter_card_trips(trips), cutoff)
    model = fit_tip_model(train_trips)
    if model is None:
        scored = test_trips.filter(lit(False)).withColumn(
            "tip_probability", lit(None).cast("double")
        )
    else:
        scored = predict_tips(model, test_trips)
    return scored.select("trip_id", _has_tip().alias("tipped"), "tip_probability")
