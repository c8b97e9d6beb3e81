"""Revenue, demand, route and zone network analyses not covered by the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmarts.operators import communities, demand, network, revenue, routes
from tripmarts.operators.staging import stage_trips
from tripmarts.queries.inputs import (
    HISTORY_TABLE,
    KEY_ONLY,
    NEW_MONTH_TABLE,
    PAYMENT_COLUMNS,
    TOTAL_COLUMNS,
    ZONES_TABLE,
    read_table,
    read_and_union,
    read_trips,
    materialize_trips,
)
from tripmarts.queries.sql_parts import (
    RAW_SQL,
    ROUTED_TRIPS_SQL,
    TRIPS_SQL,
    TRIPS_WITH_NEW_MONTH_SQL,
    exact_sum_sql,
)

TRIPS_WITH_REVERSAL_MARK_SQL = f"""(
    SELECT *, EXISTS (
        FROM {RAW_SQL} undo
        WHERE undo.fare_amount = -trip.fare_amount AND undo.trip_distance = trip.trip_distance
          AND undo.passenger_count = trip.passenger_count
          AND tpep_pickup_datetime = pickup_datetime AND tpep_dropoff_datetime = dropoff_datetime
          AND pulocationid IS NOT DISTINCT FROM pickup_location_id
          AND dolocationid IS NOT DISTINCT FROM dropoff_location_id) AS reversed
    FROM {TRIPS_SQL} trip)"""


def monthly_weighted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip-weighted KPIs per month and overall."""
    return revenue.monthly_kpis(read_trips(spark, data_dir, TOTAL_COLUMNS))


MONTHLY_WEIGHTED_KPIS_SQL = f"""
    WITH periods AS (
        SELECT date_trunc('month', pickup_datetime) AS first_day, count(*) AS total_trips,
               coalesce({exact_sum_sql("total_amount")}, 0)::DOUBLE AS total_revenue,
               avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
        FROM {TRIPS_SQL} GROUP BY ROLLUP (first_day))
    SELECT coalesce(strftime(this.first_day, '%Y-%m'), 'all') AS report_period, this.* EXCLUDE (first_day),
           this.total_revenue / earlier.total_revenue AS revenue_ratio
    FROM periods this LEFT JOIN periods earlier ON earlier.first_day + INTERVAL 1 MONTH = this.first_day"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue changes into volume, price and mix effects, using historical and new-month trips."""
    return revenue.revenue_bridge(
        stage_trips(
            read_and_union(spark, data_dir, HISTORY_TABLE, NEW_MONTH_TABLE),
            TOTAL_COLUMNS,
        )
    )


REVENUE_BRIDGE_SQL = f"""
    WITH trips AS (SELECT date_trunc('month', pickup_datetime)::DATE AS trip_month, total_amount,
                          (pickup_location_id, dropoff_location_id)::VARCHAR AS pair
                   FROM {TRIPS_WITH_NEW_MONTH_SQL}),
         earlier AS (SELECT * REPLACE ((trip_month + INTERVAL 1 MONTH)::DATE AS trip_month) FROM trips)
    SELECT trip_month, count(*) AS trip_count, sum(total_amount) AS total_revenue,
           total_revenue - old_revenue AS revenue_change,
           (trip_count - old_trips) * old_revenue / old_trips AS volume_effect,
           coalesce(sum(total_amount - old_price), 0) AS price_effect,
           revenue_change - volume_effect - price_effect AS mix_effect
    FROM trips
    JOIN (SELECT trip_month, count(*) AS old_trips, sum(total_amount) AS old_revenue FROM earlier GROUP BY 1)
         USING (trip_month)
    LEFT JOIN (SELECT trip_month, pair, avg(total_amount) AS old_price FROM earlier GROUP BY 1, 2)
         USING (trip_month, pair)
    GROUP BY trip_month, old_trips, old_revenue"""


def revenue_net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of trips reversed by a matching negative-fare row."""
    return revenue.net_revenue(read_table(spark, data_dir))


REVENUE_NET_OF_REVERSALS_SQL = f"""
    SELECT pickup_datetime::DATE AS trip_date, count(*) AS trip_count,
           count(*) FILTER (reversed) AS reversed_trips, sum(total_amount) AS gross_revenue,
           sum(if(reversed, total_amount, 0)) AS reversed_revenue,
           sum(if(reversed, 0, total_amount)) AS net_revenue
    FROM {TRIPS_WITH_REVERSAL_MARK_SQL} GROUP BY ALL"""


def card_tip_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip statistics by hour of day for card payments only."""
    return revenue.card_tips_by_hour(read_trips(spark, data_dir, PAYMENT_COLUMNS))


CARD_TIP_BY_HOUR_SQL = f"""
    SELECT hour(pickup_datetime)::INT AS hour_of_day, count(*) AS trip_count,
           count(*) FILTER (tip_amount > 0) AS tipped_trips,
           avg(tip_percentage) AS avg_tip_percentage, median(tip_percentage) AS median_tip_percentage
    FROM {TRIPS_SQL} WHERE payment_type = 1 AND tip_amount IS NOT NULL GROUP BY ALL"""


def calendar_zone_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's moving average and day-over-day and week-over-week comparisons using calendar days."""
    return demand.calendar_trends(read_trips(spark, data_dir, TOTAL_COLUMNS))


CALENDAR_ZONE_TRENDS_SQL = f"""
    WITH zone_days AS (SELECT pickup_datetime::DATE AS trip_date, pickup_location_id, count(*) AS daily_trips,
                              {exact_sum_sql("total_amount")}::DOUBLE AS daily_revenue
                       FROM {TRIPS_SQL} GROUP BY ALL)
    SELECT *, ['Decline', 'Stable', 'Growth'][2 + sign(daily_revenue - prev_day_revenue)] AS trend
    FROM (SELECT this.*, sum(other.daily_trips) / 7 AS trips_7day_avg,
                 sum(if(this.trip_date - other.trip_date = 1, other.daily_revenue, 0)) AS prev_day_revenue,
                 coalesce(max(week_ago.daily_revenue), 0) AS prev_week_revenue
          FROM zone_days this
          JOIN zone_days other ON other.pickup_location_id IS NOT DISTINCT FROM this.pickup_location_id
                              AND this.trip_date - other.trip_date BETWEEN 0 AND 6
          LEFT JOIN zone_days week_ago ON week_ago.pickup_location_id IS NOT DISTINCT FROM this.pickup_location_id
                                      AND week_ago.trip_date = this.trip_date - 7
          GROUP BY ALL)"""


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per zone and hour to show taxi surpluses and shortages."""
    return demand.net_flow(read_trips(spark, data_dir, KEY_ONLY))


ZONE_NET_FLOW_SQL = f"""
    WITH trips AS {TRIPS_SQL}
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (cabs < 0) AS pickups, count(*) FILTER (cabs > 0) AS dropoffs,
           sum(cabs)::BIGINT AS net_inflow,
           (sum(sum(cabs)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
               AS net_inflow_today
    FROM (SELECT pickup_location_id AS location_id, pickup_datetime AS moment, -1 AS cabs FROM trips
          UNION ALL SELECT dropoff_location_id, dropoff_datetime, 1 FROM trips)
    WHERE location_id IS NOT NULL GROUP BY 1, 2"""


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per hour, measured at each pickup, to show the required fleet size."""
    return demand.peak_in_progress(read_trips(spark, data_dir, KEY_ONLY))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""
    WITH trips AS {TRIPS_SQL}
    SELECT date_trunc('hour', moment) AS hour_start, count(*) AS trip_count,
           max(under_way)::BIGINT AS peak_in_progress, first(moment ORDER BY under_way DESC, moment) AS peak_at
    FROM (SELECT *, sum(step) OVER (ORDER BY moment) AS under_way
          FROM (SELECT pickup_datetime AS moment, 1 AS step FROM trips
                UNION ALL SELECT dropoff_datetime, -1 FROM trips))
    WHERE step = 1 GROUP BY 1"""


def demand_spikes(
    spark: SparkSession, data_dir: str, first: date = date(2024, 1, 1), weeks: int = 13
) -> DataFrame:
    """Detect the hours in a quarter when a zone's pickups far exceed its baseline for that weekday and hour."""
    return demand.demand_spikes(read_trips(spark, data_dir, KEY_ONLY), first, weeks)


DEMAND_SPIKES_SQL = f"""
    SELECT *, (trip_count - expected_trips) / sqrt(expected_trips + 1) AS spike_score
    FROM (SELECT *, coalesce(sum(trip_count) OVER (
                        PARTITION BY pickup_location_id, dayofweek(hour_start), hour(hour_start)
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 0) / 12
                    AS expected_trips
          FROM (SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS hour_start,
                       count(*) AS trip_count
                FROM {TRIPS_SQL}
                WHERE pickup_datetime::DATE BETWEEN '2024-01-01' AND '2024-03-31'
                  AND pickup_location_id IS NOT NULL
                GROUP BY ALL))
    WHERE spike_score > 4"""


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent destinations for each pickup zone."""
    return routes.top_destinations(read_trips(spark, data_dir, TOTAL_COLUMNS))


TOP_DESTINATIONS_PER_ZONE_SQL = f"""
    SELECT pickup_location_id, dropoff_location_id,
           row_number() OVER (one_zone ORDER BY count(*) DESC, dropoff_location_id) AS destination_rank,
           count(*) AS trip_count, 100 * count(*) / sum(count(*)) OVER one_zone AS pct_of_zone_trips,
           avg(total_amount) AS avg_total_amount
    FROM {ROUTED_TRIPS_SQL} GROUP BY 1, 2
    WINDOW one_zone AS (PARTITION BY pickup_location_id)
    QUALIFY destination_rank <= 10"""


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff district, with subtotals and a grand total."""
    return routes.district_flows(
        read_trips(spark, data_dir, TOTAL_COLUMNS),
        read_table(spark, data_dir, ZONES_TABLE),
    )


DISTRICT_FLOWS_SQL = f"""
    SELECT ['pair', 'pickup', 'dropoff', 'all'][1 + grouping(pickup_district, dropoff_district)] AS grain,
           pickup_district, dropoff_district, count(*) AS trip_count,
           sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_distance
    FROM (SELECT trip.*, coalesce(origin.district, 'Unknown') AS pickup_district,
                 coalesce(destination.district, 'Unknown') AS dropoff_district
          FROM {TRIPS_SQL} trip
          LEFT JOIN taxi_zones origin ON origin.locationid = pickup_location_id
          LEFT JOIN taxi_zones destination ON destination.locationid = dropoff_location_id)
    GROUP BY CUBE (pickup_district, dropoff_district) HAVING trip_count > 0"""


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and p90 travel time and median speed per route and hour of day."""
    return routes.travel_times(materialize_trips(spark, data_dir, KEY_ONLY))


ROUTE_TRAVEL_TIMES_SQL = f"""
    SELECT pickup_location_id, dropoff_location_id, hour(pickup_datetime)::INT AS hour_of_day,
           count(*) AS trip_count,
           list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
           list_sort(list(trip_duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes,
           list_sort(list(60 * trip_distance / trip_duration_minutes))[(count(*) + 1) // 2] AS median_mph
    FROM {ROUTED_TRIPS_SQL} GROUP BY 1, 2, 3"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's weighted PageRank in the route network."""
    return network.flow_rank(read_trips(spark, data_dir, KEY_ONLY))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips."""
    return network.fastest_paths(materialize_trips(spark, data_dir, KEY_ONLY))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones linked by high trip volume that are at least as cohesive as the districts."""
    trips = read_trips(spark, data_dir, KEY_ONLY)
    return communities.zone_communities(trips, read_table(spark, data_dir, ZONES_TABLE))
