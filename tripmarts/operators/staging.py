"""Transform raw rows into staged trips: validate, deduplicate and add derived columns."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    current_timestamp,
    isnan,
    lit,
    row_number,
)

from tripmarts.functions.amounts import tip_percentage
from tripmarts.functions.clock import minutes_between
from tripmarts.functions.columns import all_of, null_as_false
from tripmarts.functions.keys import trip_id
from tripmarts.operators.conform import align_columns, nan_to_null
from tripmarts.schema import RAW_NAMES, STAGED_COLUMNS, DEDUP_ORDER, TRIP_KEY


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for raw rows. A null or NaN fails the rule for its column."""

    fare_below: float = 1000
    distance_below: float = 100
    passengers_up_to: float = 6

    def _requirements(self) -> dict[str, Column]:
        pickup = col("tpep_pickup_datetime")
        dropoff = col("tpep_dropoff_datetime")
        fare = col("fare_amount")
        distance = col("trip_distance")
        passengers = col("passenger_count")
        total = col("total_amount")
        return {
            "no_pickup": pickup.isNotNull(),
            "no_dropoff": dropoff.isNotNull(),
            "time_order": pickup.isNull() | dropoff.isNull() | (dropoff > pickup),
            "fare": (fare > 0) & (fare < self.fare_below),
            "distance": (distance > 0) & (distance < self.distance_below),
            "passengers": (passengers > 0) & (passengers <= self.passengers_up_to),
            "total": (total > 0) & ~isnan(total),
        }

    def broken(self) -> dict[str, Column]:
        """Map each rule name to a non-null boolean column that is true when the row violates the rule."""
        return {
            name: ~null_as_false(predicate)
            for name, predicate in self._requirements().items()
        }

    def accept(self) -> Column:
        """Return a predicate that is true for valid rows, otherwise false or null. Supports Parquet pushdown."""
        return all_of(self._requirements().values())


DEFAULT_RULES = ValidationRules()


def valid_rows(raw: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows that pass all validation rules, including duplicates."""
    return align_columns(raw).filter(rules.accept())


def get_required_columns(needs: Collection[str]) -> list[str]:
    """Return the staged columns required to compute those in ``needs``, in schema order.

    A column's deduplicated value depends only on the trip key and the ``DEDUP_ORDER`` columns up to and
    including it. Later columns do not need to be read, shuffled or stored.
    """
    requested_cols = {*needs, "tip_amount"} if "tip_percentage" in needs else set(needs)
    if unknown_cols := requested_cols.difference(STAGED_COLUMNS):
        raise ValueError(f"Staged trips have no column {sorted(unknown_cols)}.")
    prefix_length = max(
        (index + 1 for index, name in enumerate(DEDUP_ORDER) if name in requested_cols),
        default=0,
    )
    return [
        name
        for name in STAGED_COLUMNS
        if name in {*TRIP_KEY, *DEDUP_ORDER[:prefix_length], *requested_cols}
    ]


def standardize(raw: DataFrame, needs: Collection[str] = STAGED_COLUMNS) -> DataFrame:
    """Select the raw columns for ``get_required_columns(needs)``, apply staged names and convert NaN to null."""
    columns = [
        name for name in get_required_columns(needs) if name in TRIP_KEY + DEDUP_ORDER
    ]
    return nan_to_null(
        raw.select(*[RAW_NAMES.get(name, name) for name in columns]).toDF(*columns)
    )


def valid_reports(
    raw: DataFrame,
    needs: Collection[str] = STAGED_COLUMNS,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all valid records with staged column names, including duplicates."""
    return standardize(valid_rows(raw, rules), needs)


def keep_survivors(reports: DataFrame, also_by: Collection[str] = ()) -> DataFrame:
    """Deduplicate by trip key, keeping the first row in ``DEDUP_ORDER`` and breaking ties by earliest load.

    Duplicates are dropped map-side, so even a heavily duplicated trip shuffles only one row per task.
    No sort is needed when there are no ordering columns other than ``total_amount``.
    If the input is already partitioned by columns derived from the key, pass them in ``also_by``
    to avoid another shuffle.
    """
    order_cols = [
        name for name in (*DEDUP_ORDER, "loaded_at") if name in reports.columns
    ]
    if not order_cols:
        return reports.distinct()
    if order_cols == ["total_amount"]:
        return reports.groupBy(*TRIP_KEY, *also_by).agg(
            F.min("total_amount").alias("total_amount")
        )
    trip_window = Window.partitionBy(*TRIP_KEY, *also_by).orderBy(
        *[asc_nulls_last(name) for name in order_cols]
    )
    return (
        reports.withColumn("place", row_number().over(trip_window))
        .filter("place = 1")
        .drop("place")
    )


def validate_and_deduplicate(
    raw: DataFrame,
    needs: Collection[str] = STAGED_COLUMNS,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one valid record per trip. Validation runs first so an invalid duplicate is never selected."""
    return keep_survivors(valid_reports(raw, needs, rules))


def add_load_timestamp(
    reports: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the same ``loaded_at`` timestamp to all rows, defaulting to the query start time."""
    return reports.withColumn(
        "loaded_at", lit(loaded_at) if loaded_at else current_timestamp()
    )


def add_derived_columns(deduplicated: DataFrame) -> DataFrame:
    """Add the trip ID, duration and, if ``tip_amount`` is present, tip percentage. Return columns in schema order.

    Existing trip IDs are reused because the ID is by far the most expensive of these to compute.
    """
    derived_cols = {
        "trip_id": (
            coalesce("trip_id", trip_id())
            if "trip_id" in deduplicated.columns
            else trip_id()
        ),
        "trip_duration_minutes": minutes_between("pickup_datetime", "dropoff_datetime"),
    }
    if "tip_amount" in deduplicated.columns:
        derived_cols["tip_percentage"] = tip_percentage("tip_amount", "fare_amount")
    trips = deduplicated.withColumns(derived_cols)
    return trips.select(*[name for name in STAGED_COLUMNS if name in trips.columns])


def to_staged_rows(
    deduplicated: DataFrame, needs: Collection[str] = STAGED_COLUMNS
) -> DataFrame:
    """Add the current load timestamp and derived columns, then select ``get_required_columns(needs)``."""
    return add_derived_columns(add_load_timestamp(deduplicated)).select(
        *get_required_columns(needs)
    )


def stage_trips(
    raw: DataFrame,
    needs: Collection[str] = STAGED_COLUMNS,
    rules: ValidationRules = DEFAULT_RULES,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Build staged trips from raw rows in one shuffle. Duplicates and input order do not affect the result.

    ``needs`` lists the non-key columns that the caller will read. Requesting fewer columns returns
    the same trips with the same values from a narrower scan and shuffle.
    """
    return add_derived_columns(
        add_load_timestamp(validate_and_deduplicate(raw, needs, rules), loaded_at)
    )
