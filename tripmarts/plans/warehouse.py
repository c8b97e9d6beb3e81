"""Warehouse layout: the raw table, staged trips, marts and supporting tables under one root directory."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession

from tripmarts.schema import ROUTE_KEY
from tripmarts.sources.tables import PartitionLayout, Table

RAW = "raw_taxi_trips"
STAGED = "stg_taxi_trips"

# Trip tables are partitioned by day. Summary tables are small, so they are partitioned by month.
_FILE_MONTH_LAYOUT = PartitionLayout("file_month")
_STAGED_TRIPS_LAYOUT = PartitionLayout(
    "pickup_datetime", "day", ("pickup_location_id", "pickup_datetime")
)
_PICKUP_DATE_LAYOUT = PartitionLayout("pickup_datetime", "day")
_DATE_ZONE_LAYOUT = PartitionLayout(
    "trip_date", "month", ("trip_date", "pickup_location_id")
)
_DATE_HOUR_LAYOUT = PartitionLayout("trip_date", "month", ("trip_date", "hour_of_day"))

LAYOUTS = {
    RAW: PartitionLayout("file_month", noted_column="tpep_pickup_datetime"),
    "valid_taxi_trips": _FILE_MONTH_LAYOUT,
    "quarantined_taxi_trips": _FILE_MONTH_LAYOUT,
    STAGED: _STAGED_TRIPS_LAYOUT,
    # Marts.
    "daily_trip_summary": _DATE_ZONE_LAYOUT,
    "hourly_demand": _DATE_HOUR_LAYOUT,
    "payment_analysis": PartitionLayout(
        "trip_date", "month", ("trip_date", "payment_method")
    ),
    "top_routes": PartitionLayout(sort_by=ROUTE_KEY),
    "location_rankings": PartitionLayout(
        "trip_date", "month", ("trip_date", "revenue_rank")
    ),
    # Daily pre-aggregates, used to compute multi-day metrics without scanning trips.
    "route_days": PartitionLayout("trip_date", "month", ("trip_date", *ROUTE_KEY)),
    "zone_days": _DATE_ZONE_LAYOUT,
    "daily_sketches": PartitionLayout("trip_date", "month", ("trip_date",)),
    # Reports from the latest run.
    "load_summary": PartitionLayout(),
    "load_columns": PartitionLayout(),
    "load_sample": PartitionLayout(),
    "quality_report": PartitionLayout(),
    "dashboard_values": PartitionLayout(),
    # Streaming job outputs.
    "live_hourly_demand": _DATE_HOUR_LAYOUT,
    "top_zones": PartitionLayout("trip_date", "month", ("trip_date", "revenue_rank")),
    "quarter_hour_demand": PartitionLayout(
        "quarter_start", "month", ("quarter_start", "pickup_location_id")
    ),
    "vendor_quality": PartitionLayout(),
    "reversed_trips": PartitionLayout("pickup_datetime", "month", ("pickup_datetime",)),
    "closed_days": PartitionLayout(),
    "late_rows": _FILE_MONTH_LAYOUT,
    # State tables that track the rows each streaming job has processed.
    "seen_for_live_hourly_demand": _PICKUP_DATE_LAYOUT,
    "seen_for_top_zones": _PICKUP_DATE_LAYOUT,
    "seen_for_quarter_hour_demand": _PICKUP_DATE_LAYOUT,
    "seen_for_reversed_trips": _PICKUP_DATE_LAYOUT,
    "seen_for_closed_days": _PICKUP_DATE_LAYOUT,
}


class Warehouse:
    """Tables under one root on shared storage, accessed by name: ``warehouse["hourly_demand"].read()``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables = {
            name: Table(spark, f"{self.root}/{name}", layout)
            for name, layout in LAYOUTS.items()
        }

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def existing(self) -> list[str]:
        return [name for name in LAYOUTS if self[name].exists()]

    def register_views(
        self, *names: str, months: Collection[date] | None = None
    ) -> None:
        """Register the named tables (default: all existing tables) as temporary views.

        Views of date-partitioned tables expose the partition column ``folder_date``: the pickup date for trip
        tables and the month start date otherwise. Filtering on it prunes partitions. If ``months`` is given,
        these views contain only those months.

        Each view is a snapshot of its table. Register it again to pick up later writes.
        """
        for name in names or self.existing():
            self[name].read_partitioned(months).createOrReplaceTempView(name)

    def unused_folders(self, versions_kept: int = 2) -> list[str]:
        """Return the unused folders of all existing tables; see ``Table.unused_folders``."""
        return [
            folder
            for name in self.existing()
            for folder in self[name].unused_folders(versions_kept)
        ]
