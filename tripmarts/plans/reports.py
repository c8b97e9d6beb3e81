"""Run audits, analyses and models on existing warehouse tables.

Each report returns the same result as the predefined query of the same name, without restaging the raw rows.
"""

from datetime import date

from pyspark.sql import DataFrame

from tripmarts.models import anomalies, clusters, fares
from tripmarts.operators import (
    communities,
    demand,
    estimates,
    marts,
    network,
    profiling,
    raw_audits,
    revenue,
    routes,
    trip_audits,
)
from tripmarts.operators.changes import reconcile_marts
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.sources.tables import MissingTableError, Table

_RAW_REPORTS = {
    "raw_column_profile": profiling.column_profile,
    "late_row_audit": raw_audits.late_rows_by_month,
    "held_back_rows": raw_audits.held_back_rows,
    "staging_funnel": raw_audits.staging_funnel,
    "staging_rule_impact": raw_audits.rule_impact,
    "duplicate_trip_keys": raw_audits.duplicate_keys,
    "revenue_net_of_reversals": revenue.net_revenue,
    "approx_frequent_routes": estimates.frequent_routes,
}
_TRIP_REPORTS = {
    "near_duplicate_trips": trip_audits.near_duplicates,
    "charge_mismatch_audit": trip_audits.charge_mismatches,
    "clock_change_trips": trip_audits.clock_change_trips,
    "route_fare_outliers": trip_audits.fare_outliers,
    "trip_anomaly_scores": anomalies.anomaly_scores,
    "monthly_weighted_kpis": revenue.monthly_kpis,
    "revenue_bridge": revenue.revenue_bridge,
    "monthly_fare_model": fares.monthly_tariffs,
    "card_tip_by_hour": revenue.card_tips_by_hour,
    "calendar_zone_trends": demand.calendar_trends,
    "zone_day_distance_rank": demand.distance_ranks,
    "zone_net_flow": demand.net_flow,
    "peak_trips_in_progress": demand.peak_in_progress,
    "zone_demand_clusters": clusters.cluster_zones,
    "approx_trip_quantiles": estimates.zone_quantiles,
    "route_stats": marts.route_stats,
    "top_destinations_per_zone": routes.top_destinations,
    "route_travel_times": routes.travel_times,
    "fastest_zone_paths": network.fastest_paths,
    "zone_flow_rank": network.flow_rank,
}
_TRIP_ZONE_REPORTS = {
    "unknown_zone_ids": trip_audits.unknown_zones,
    "surcharge_audit": trip_audits.surcharge_errors,
    "district_flows": routes.district_flows,
    "zone_communities": communities.zone_communities,
}
REPORTS = (*_RAW_REPORTS, *_TRIP_REPORTS, *_TRIP_ZONE_REPORTS)


def run_report(
    warehouse: Warehouse,
    name: str,
    months: list[date] | None = None,
    zones: DataFrame | None = None,
) -> DataFrame:
    """Run the named report from ``REPORTS``. Some reports require the ``zones`` lookup table.

    If ``months`` is given (as month start dates), only the matching partitions are read. Raw rows are
    selected by file month and trips by pickup month.
    """
    if name in _RAW_REPORTS:
        return _RAW_REPORTS[name](_read_months(warehouse[RAW], months))
    trips = _read_months(warehouse[STAGED], months)
    if name not in _TRIP_ZONE_REPORTS:
        return _TRIP_REPORTS[name](trips)
    if zones is None:
        raise MissingTableError(f"{name} needs the zone lookup.")
    return _TRIP_ZONE_REPORTS[name](trips, zones)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Reconcile the stored daily, hourly and payment marts against the staged trips for each date."""
    table_names = (STAGED, "daily_trip_summary", "hourly_demand", "payment_analysis")
    return reconcile_marts(*[warehouse[name].read() for name in table_names])


def _read_months(table: Table, months: list[date] | None) -> DataFrame:
    version = table.version()
    return table.read_folders(version, version.folders_in_months(months))
