"""Incremental updates to tables built from historical trips: new months, backfills and reissued files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tripmarts.functions.amounts import amount_sum
from tripmarts.operators import changes, marts, staging
from tripmarts.operators.conform import conform
from tripmarts.operators.profiling import collect_distinct_dates
from tripmarts.plans import build, merge, refresh
from tripmarts.plans.warehouse import RAW, STAGED, Warehouse
from tripmarts.queries.inputs import (
    HISTORY_TABLE,
    NEW_MONTH_TABLE,
    OLD_MONTH_TABLE,
    PAYMENT_COLUMNS,
    REISSUE_TABLE,
    TOTAL_COLUMNS,
    read_table,
    read_and_union,
    create_scratch_warehouse,
    materialize_trips,
)
from tripmarts.queries.marts import (
    DAILY_TRIP_SUMMARY_SQL,
    HOURLY_DEMAND_SQL,
    LOCATION_RANKINGS_SQL,
    PAYMENT_ANALYSIS_SQL,
    daily_sql,
    rankings_sql,
    routes_sql,
)
from tripmarts.queries.sql_parts import (
    IS_VALID_SQL,
    RAW_SQL,
    TRIPS_SQL,
    TRIPS_WITH_NEW_MONTH_SQL,
    exact_sum_sql,
    raw_rows,
    staged_trips_sql,
)

_IS_REISSUED_SQL = "file_month IN (SELECT file_month FROM reissued_trips)"


def _build_history_warehouse(
    spark: SparkSession, data_dir: str, mart: str
) -> Warehouse:
    """Build a scratch warehouse with the staged historical trips and one mart derived from them."""
    warehouse = create_scratch_warehouse(spark)
    build.build_staging(
        warehouse,
        source=read_table(spark, data_dir),
        needs=build.MART_REQUIRED_COLUMNS[mart],
    )
    refresh.refresh_marts(warehouse, [mart])
    return warehouse


def merge_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new month into the staging table and return every trip with its merge action."""
    warehouse = create_scratch_warehouse(spark)
    build.build_staging(warehouse, source=read_table(spark, data_dir))
    previous_version = warehouse[STAGED].version()
    merge.merge_trips(warehouse[STAGED], read_table(spark, data_dir, NEW_MONTH_TABLE))
    return merge.read_merge_actions(warehouse[STAGED], previous_version).drop(
        "loaded_at"
    )


MERGE_NEW_MONTH_SQL = f"""
    SELECT merged.*, CASE WHEN stored.trip_id IS NULL THEN 'inserted'
                          WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'kept' END AS action
    FROM {TRIPS_WITH_NEW_MONTH_SQL} merged LEFT JOIN {TRIPS_SQL} stored ON merged.trip_id = stored.trip_id"""


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the dates affected by the new month and return the daily mart with those dates flagged."""
    warehouse = _build_history_warehouse(spark, data_dir, "daily_trip_summary")
    affected_dates = merge.merge_trips(
        warehouse[STAGED], read_table(spark, data_dir, NEW_MONTH_TABLE)
    )
    refresh.refresh_marts(warehouse, ["daily_trip_summary"])
    mart = warehouse["daily_trip_summary"]
    return mart.read().withColumn("refreshed", mart.layout.falls_on(affected_dates))


REFRESH_DAILY_SUMMARY_SQL = f"""
    SELECT *, trip_date IN (SELECT tpep_pickup_datetime::DATE FROM {raw_rows(NEW_MONTH_TABLE)}
                            WHERE {IS_VALID_SQL}) AS refreshed
    FROM ({daily_sql(TRIPS_WITH_NEW_MONTH_SQL)})"""


def refresh_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top routes mart with the new month and return the routes that entered, left or stayed."""
    warehouse = _build_history_warehouse(spark, data_dir, "top_routes")
    before_df = warehouse["route_days"].read()
    merge.merge_trips(warehouse[STAGED], read_table(spark, data_dir, NEW_MONTH_TABLE))
    refresh.refresh_marts(warehouse, ["top_routes"])
    return changes.diff_top_routes(before_df, warehouse["route_days"].read())


def _ranked_routes_sql(trips: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id) AS place
    FROM ({routes_sql(trips)}))"""


REFRESH_TOP_ROUTES_SQL = f"""
    SELECT pickup_location_id, dropoff_location_id,
           coalesce(earlier.trip_count, 0) AS trips_before, coalesce(later.trip_count, 0) AS trips_after,
           earlier.place AS rank_before, later.place AS rank_after,
           CASE WHEN earlier.place <= 100 AND later.place <= 100 THEN 'stayed'
                WHEN later.place <= 100 THEN 'entered' ELSE 'left' END AS movement
    FROM {_ranked_routes_sql(TRIPS_SQL)} earlier
    FULL JOIN {_ranked_routes_sql(TRIPS_WITH_NEW_MONTH_SQL)} later USING (pickup_location_id, dropoff_location_id)
    WHERE least(earlier.place, later.place) <= 100"""


def backfill_location_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an earlier month and return the refreshed rankings mart with each row's change status."""
    warehouse = _build_history_warehouse(spark, data_dir, "location_rankings")
    before_df = warehouse["location_rankings"].read()
    merge.merge_trips(warehouse[STAGED], read_table(spark, data_dir, OLD_MONTH_TABLE))
    refresh.refresh_marts(warehouse, ["location_rankings"])
    return changes.diff_rankings(before_df, warehouse["location_rankings"].read())


BACKFILL_LOCATION_RANKINGS_SQL = f"""
    SELECT later.*, CASE WHEN earlier.trip_date IS NULL THEN 'new'
                         WHEN later IS DISTINCT FROM earlier THEN 'changed' ELSE 'same' END AS row_state
    FROM ({rankings_sql(staged_trips_sql(raw_rows(HISTORY_TABLE, OLD_MONTH_TABLE)))}) later
    LEFT JOIN ({LOCATION_RANKINGS_SQL}) earlier
           ON later.trip_date = earlier.trip_date
          AND later.pickup_location_id IS NOT DISTINCT FROM earlier.pickup_location_id"""


def replace_reissued_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a month's raw rows with the reissued file, refresh all tables and compare daily totals."""
    warehouse = create_scratch_warehouse(spark)
    warehouse[RAW].append(conform(read_table(spark, data_dir)))
    refresh.refresh(warehouse)

    def compute_daily_totals(suffix: str) -> DataFrame:
        return (
            warehouse[STAGED]
            .read()
            .groupBy(marts.trip_date())
            .agg(
                count("*").alias(f"trips_{suffix}"),
                amount_sum("total_amount").alias(f"revenue_{suffix}"),
            )
        )

    before_df = compute_daily_totals("before")
    refresh.replace_reissued_months(
        warehouse, read_table(spark, data_dir, REISSUE_TABLE)
    )
    comparison_df = before_df.join(
        compute_daily_totals("after"), "trip_date", "full"
    ).fillna(0)
    return comparison_df.select(
        "trip_date", "trips_before", "trips_after", "revenue_before", "revenue_after"
    )


REPLACE_REISSUED_MONTH_SQL = f"""
    WITH corrected AS (FROM {RAW_SQL} WHERE NOT {_IS_REISSUED_SQL} UNION ALL BY NAME FROM {raw_rows(REISSUE_TABLE)})
    SELECT pickup_datetime::DATE AS trip_date,
           count(*) FILTER (NOT is_after) AS trips_before, count(*) FILTER (is_after) AS trips_after,
           coalesce({exact_sum_sql("total_amount")} FILTER (NOT is_after), 0)::DOUBLE AS revenue_before,
           coalesce({exact_sum_sql("total_amount")} FILTER (is_after), 0)::DOUBLE AS revenue_after
    FROM (SELECT *, false AS is_after FROM {TRIPS_SQL} UNION ALL SELECT *, true FROM {staged_trips_sql("corrected")})
    GROUP BY ALL"""


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that a reissued file adds, removes or changes."""
    reissued_df = read_table(spark, data_dir, REISSUE_TABLE)
    is_reissued = col("file_month").isin(
        sorted(collect_distinct_dates(reissued_df, "file_month"))
    )
    return changes.diff_trip_versions(
        read_table(spark, data_dir).filter(is_reissued), reissued_df
    )


REISSUE_CHANGES_SQL = f"""
    SELECT coalesce(was.trip_id, now.trip_id) AS trip_id,
           CASE WHEN was.trip_id IS NULL THEN 'added' WHEN now.trip_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           coalesce(was.pickup_datetime, now.pickup_datetime) AS pickup_datetime,
           coalesce(was.pickup_location_id, now.pickup_location_id) AS pickup_location_id,
           was.total_amount AS old_total_amount, now.total_amount AS new_total_amount,
           was.tip_amount AS old_tip_amount, now.tip_amount AS new_tip_amount,
           was.payment_type AS old_payment_type, now.payment_type AS new_payment_type
    FROM {staged_trips_sql(f"(FROM {RAW_SQL} WHERE {_IS_REISSUED_SQL})")} was
    FULL JOIN {staged_trips_sql(raw_rows(REISSUE_TABLE))} now ON was.trip_id = now.trip_id
    WHERE was IS DISTINCT FROM now"""


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile marts built from historical trips, date by date, against staging that includes the new month."""
    mart_names = ("daily_trip_summary", "hourly_demand", "payment_analysis")
    warehouse = create_scratch_warehouse(spark)
    build.write_marts(
        materialize_trips(spark, data_dir, PAYMENT_COLUMNS), warehouse, mart_names
    )
    staged_df = staging.stage_trips(
        read_and_union(spark, data_dir, HISTORY_TABLE, NEW_MONTH_TABLE), TOTAL_COLUMNS
    )
    return changes.reconcile_marts(
        staged_df, *[warehouse[name].read() for name in mart_names]
    )


MART_RECONCILIATION_SQL = f"""
    WITH figures AS (
        SELECT 'staged' AS source, pickup_datetime::DATE AS trip_date, 1 AS trips, total_amount AS dollars
        FROM {TRIPS_WITH_NEW_MONTH_SQL}
        UNION ALL SELECT 'daily', trip_date, total_trips, total_revenue FROM ({DAILY_TRIP_SUMMARY_SQL})
        UNION ALL SELECT 'hourly', trip_date, trip_count, total_revenue FROM ({HOURLY_DEMAND_SQL})
        UNION ALL SELECT 'payment', trip_date, trip_count, total_revenue FROM ({PAYMENT_ANALYSIS_SQL})),
    dates AS (
        SELECT trip_date, coalesce(COLUMNS(* EXCLUDE (trip_date)), 0)
        FROM (PIVOT figures ON source IN ('staged', 'daily', 'hourly', 'payment')
              USING sum(trips)::BIGINT AS trips, {exact_sum_sql("dollars")}::DOUBLE AS revenue GROUP BY trip_date))
    SELECT *, CASE WHEN daily_trips + hourly_trips + payment_trips = 0 THEN 'missing'
                   WHEN [daily_trips, hourly_trips, payment_trips] = [staged_trips, staged_trips, staged_trips]
                    AND round(greatest(abs(daily_revenue - staged_revenue), abs(hourly_revenue - staged_revenue),
                                       abs(payment_revenue - staged_revenue)), 6) < 0.005 THEN 'ok'
                   ELSE 'stale' END AS status
    FROM dates"""
