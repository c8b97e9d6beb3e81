"""Feature engineering for the duration and tip models.

Models are fitted on pre-aggregated cells rather than individual trips: one weighted row per
combination of categorical values and distance band. Trips are scanned only once, and the cost of
fitting depends on the number of cells rather than the number of trips.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, lit, log

from tripmarts.functions.clock import is_weekend, truncate_to_day
from tripmarts.functions.columns import alias_columns

# Shorter distances are meter errors rather than real trips.
_MIN_MILES = 0.1
_BANDS_PER_LOG_UNIT = 4


def split_by_cutoff(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips by pickup time into a training set (before ``cutoff``) and a test set (on or after it)."""
    is_before_cutoff = col("pickup_datetime") < truncate_to_day(lit(cutoff))
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def log_miles() -> Column:
    return log(greatest("trip_distance", lit(_MIN_MILES)))


def distance_band() -> Column:
    """Return the log-scale distance bucket index. Each bucket boundary is about 28% above the previous one."""
    return floor(log_miles() * _BANDS_PER_LOG_UNIT)


@dataclass(frozen=True)
class TripFeatures:
    """Encodes trips as a cubic polynomial in log distance plus hashed categorical features.

    A category is a staged column, 'hour_of_day', or 'hour_of_week_part', which distinguishes weekend
    hours from weekday hours. Feature hashing avoids collecting a vocabulary, and null or unseen
    values have no effect.
    """

    categories: Sequence[str]
    slots: int = 2**14

    def cells(
        self, trips: DataFrame, *extra_group_keys: Column, **aggregates: Column
    ) -> DataFrame:
        """Aggregate to one row per cell with its ``features``, its ``trips`` count and the given aggregates."""
        cells = (
            self._describe(trips)
            .groupBy(*self.categories, distance_band(), *extra_group_keys)
            .agg(
                count("*").alias("trips"),
                avg("log_miles").alias("log_miles"),
                *alias_columns(aggregates)
            )
        )
        return self._encode(cells)

    def of(self, trips: DataFrame) -> DataFrame:
        """Add a ``features`` vector column to the trips."""
        return self._encode(self._describe(trips))

    def _describe(self, trips: DataFrame) -> DataFrame:
        hour = F.hour("pickup_datetime")
        return trips.withColumns(
            {
                "hour_of_day": hour,
                "hour_of_week_part": hour
                + 24 * is_weekend("pickup_datetime").cast("int"),
                "log_miles": log_miles(),
            }
        )

    def _encode(self, df: DataFrame) -> DataFrame:
        centred = col("log_miles") - 1
        polynomial_terms = {
            "slope": centred,
            "bend": centred * centred,
            "twist": centred * centred * centred,
        }
        hasher = FeatureHasher(
            inputCols=[*self.categories, *polynomial_terms],
            categoricalCols=list(self.categories),
            outputCol="features",
            numFeatures=self.slots,
        )
        return hasher.transform(df.withColumns(polynomial_terms))
