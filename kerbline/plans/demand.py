"""Jobs that analyse trip demand by location and time, and flows between districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import demand, flows, sharing
from kerbline.operators.trips import has_known_zones
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import TRIPS_SQL, zoned_trips_sql


def _load_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.filter_pickups_in_zones(
        inputs.load_valid_trips(spark, data_dir), inputs.zone_index(spark, data_dir)
    )


def _rename_zone_to_district(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.replace("zone", "district") for name in df.columns))


def known_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour and borough of every pickup located in a borough."""
    return _load_pickups(spark, data_dir).select("trip_id", "pickup_hour", "zone")


KNOWN_PICKUPS_SQL = f"""WITH {zoned_trips_sql()}
SELECT trip_id, pickup_hour, pickup_zone AS zone FROM zoned WHERE pickup_zone <> 'NA'"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per borough and hour of day."""
    return demand.count_hourly_pickups(_load_pickups(spark, data_dir))


HOURLY_PROFILE_SQL = f"""WITH {zoned_trips_sql()}
SELECT pickup_zone AS zone, pickup_hour, count(*) AS trips FROM zoned WHERE pickup_zone <> 'NA' GROUP BY 1, 2"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of day with the most pickups in each borough."""
    return demand.find_peak_hours(hourly_profile(spark, data_dir))


PEAK_HOURS_SQL = f"""{HOURLY_PROFILE_SQL}
QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, pickup_hour) = 1"""


def estimated_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct driver count for each borough, per day and over the whole period."""
    return demand.estimate_distinct_drivers(_load_pickups(spark, data_dir))


EXACT_DRIVERS_SQL = f"""WITH {zoned_trips_sql()}
SELECT pickup_zone AS zone, coalesce(CAST(pickup_date AS VARCHAR), 'all') AS period, count(*) AS trips,
       count(DISTINCT license) AS drivers
FROM zoned WHERE license <> 'null' AND pickup_zone <> 'NA' GROUP BY pickup_zone, ROLLUP (pickup_date)"""


def load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips in progress and their passengers at each minute boundary."""
    return demand.compute_load_curve(inputs.clean_trips(spark, data_dir))


LOAD_CURVE_SQL = f"""WITH {TRIPS_SQL}
SELECT minute_ts, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers
FROM (SELECT pickup_ts, passengers,
             unnest(range(date_trunc('minute', pickup_ts), dropoff_ts, INTERVAL 1 MINUTE)) AS minute_ts
      FROM clean)
WHERE minute_ts >= pickup_ts GROUP BY ALL"""


def heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs of clean trips per grid cell, at three zoom levels."""
    return demand.build_heatmap(inputs.clean_trips(spark, data_dir))


HEATMAP_SQL = f"""WITH {TRIPS_SQL}
SELECT cells_per_degree, CAST(floor(x * cells_per_degree) AS BIGINT) AS cell_x,
       CAST(floor(y * cells_per_degree) AS BIGINT) AS cell_y,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
FROM (SELECT *, unnest([128, 512, 2048]) AS cells_per_degree
      FROM (SELECT pickup_lon AS x, pickup_lat AS y, true AS is_pickup FROM clean
            UNION ALL SELECT dropoff_lon, dropoff_lat, false FROM clean))
WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 GROUP BY ALL"""


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells with high pickup density into connected hotspots."""
    pickups_df = demand.filter_pickups_in_zones(
        inputs.clean_trips(spark, data_dir), inputs.zone_index(spark, data_dir)
    )
    return demand.find_hotspots(pickups_df)


def frequent_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin-destination cell pairs that account for at least one in 5,000 clean trips."""
    return flows.find_frequent_corridors(inputs.load_zoned_clean_trips(spark, data_dir))


FREQUENT_CORRIDORS_SQL = f"""WITH {zoned_trips_sql()}
SELECT CAST(floor(pickup_lon * 128) AS BIGINT) AS from_x, CAST(floor(pickup_lat * 128) AS BIGINT) AS from_y,
       CAST(floor(dropoff_lon * 128) AS BIGINT) AS to_x, CAST(floor(dropoff_lat * 128) AS BIGINT) AS to_y,
       count(*) AS est_trips, CAST(sum(count(*)) OVER () AS BIGINT) AS total_trips
FROM zoned_clean WHERE 'NA' NOT IN (pickup_zone, dropoff_zone) GROUP BY 1, 2, 3, 4
QUALIFY est_trips * 5000 >= total_trips"""


def flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix between districts, with median travel times."""
    return _rename_zone_to_district(
        flows.build_flow_matrix(
            inputs.load_zoned_clean_trips(spark, data_dir, inputs.DISTRICTS)
        )
    )


FLOW_MATRIX_SQL = f"""WITH {zoned_trips_sql(inputs.DISTRICTS)}
SELECT pickup_zone AS pickup_district, dropoff_zone AS dropoff_district, count(*) AS trips,
       CAST(sum(passengers) AS BIGINT) AS passengers, median(duration_secs) AS median_secs,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS share
FROM zoned_clean GROUP BY 1, 2"""


def flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score districts by PageRank over the graph of trips between them."""
    return _rename_zone_to_district(
        flows.compute_zone_pagerank(
            inputs.load_zoned_clean_trips(spark, data_dir, inputs.DISTRICTS)
        )
    )


def travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between districts over the graph of observed trips."""
    return _rename_zone_to_district(
        flows.compute_shortest_travel_times(
            inputs.load_zoned_clean_trips(spark, data_dir, inputs.DISTRICTS)
        )
    )


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rideshare candidates from other cabs for each trip within the boroughs."""
    eligible_trips_df = (
        inputs.load_zoned_clean_trips(spark, data_dir)
        .where(has_known_zones())
        .where("medallion != ''")
    )
    return sharing.with_rideshare_partners(eligible_trips_df, "pickup_zone")
