"""Column names and types for the raw and staged trip tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

RAW_SCHEMA = (
    StructType()
    .add("vendorid", LongType())
    .add("tpep_pickup_datetime", TimestampNTZType())
    .add("tpep_dropoff_datetime", TimestampNTZType())
    .add("passenger_count", DoubleType())
    .add("trip_distance", DoubleType())
    .add("ratecodeid", DoubleType())
    .add("store_and_fwd_flag", StringType())
    .add("pulocationid", LongType())
    .add("dolocationid", LongType())
    .add("payment_type", LongType())
    .add("fare_amount", DoubleType())
    .add("extra", DoubleType())
    .add("mta_tax", DoubleType())
    .add("tip_amount", DoubleType())
    .add("tolls_amount", DoubleType())
    .add("improvement_surcharge", DoubleType())
    .add("total_amount", DoubleType())
    .add("congestion_surcharge", DoubleType())
    .add("airport_fee", DoubleType())
    .add("file_month", DateType())
)

# Maps staged column names to their raw names, where the two differ.
RAW_NAMES = {
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "vendor_id": "vendorid",
    "rate_code_id": "ratecodeid",
}

# Natural key of a trip. trip_id is a hash of these columns in this order.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "fare_amount",
    "trip_distance",
)
RAW_TRIP_KEY = tuple(RAW_NAMES.get(name, name) for name in TRIP_KEY)

# Deduplication keeps the first row per trip, sorted by these columns ascending with nulls last.
DEDUP_ORDER = (
    "total_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "payment_type",
    "vendor_id",
    "rate_code_id",
)

# The amounts that should add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# The columns of the staged table, in stored order.
STAGED_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    *ROUTE_KEY,
    "passenger_count",
    "trip_distance",
    *CHARGE_COLUMNS,
    "total_amount",
    "tip_percentage",
    "payment_type",
    "vendor_id",
    "rate_code_id",
    "loaded_at",
)

CARD_PAYMENT = 1
METERED_RATE = 1

# Time zone of the local timestamps recorded by the taxi meters.
CITY_TIME_ZONE = "America/New_York"
