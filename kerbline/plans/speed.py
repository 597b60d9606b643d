"""Jobs that compute speed metrics for intrazone trips, which start and end in the same zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import speed
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import SPEEDS_SQL, zoned_trips_sql

_BOROUGH_SPEEDS_SQL = f"WITH {zoned_trips_sql()}, {SPEEDS_SQL}"
_RANKED_MEANS_SQL = """count(*) AS trips, avg(speed_kmh) AS avg_speed_kmh,
    CAST(row_number() OVER (ORDER BY avg(speed_kmh) DESC, zone) AS INT) AS speed_rank FROM speeds GROUP BY zone"""


def _load_speeds(
    spark: SparkSession, data_dir: str, layer: str = inputs.BOROUGHS
) -> DataFrame:
    return speed.compute_intrazone_speeds(
        inputs.load_valid_trips(spark, data_dir),
        inputs.zone_index(spark, data_dir, layer),
    )


def local_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with non-zero distance and duration that start and end in the same borough."""
    intrazone_df = speed.filter_intrazone_trips(
        inputs.load_valid_trips(spark, data_dir), inputs.zone_index(spark, data_dir)
    )
    return intrazone_df.select("trip_id", "zone", "distance_miles", "trip_secs")


INTRAZONE_TRIPS_SQL = f"""WITH {zoned_trips_sql()}
SELECT trip_id, pickup_zone AS zone, distance_miles, trip_secs FROM zoned
WHERE distance_miles <> 0 AND trip_secs <> 0 AND pickup_zone = dropoff_zone AND pickup_zone <> 'NA'"""


def local_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed of each intra-borough trip, keeping only those under 90 km/h."""
    return _load_speeds(spark, data_dir).select("trip_id", "zone", "speed_kmh")


INTRAZONE_SPEEDS_SQL = (
    f"{_BOROUGH_SPEEDS_SQL} SELECT trip_id, zone, speed_kmh FROM speeds"
)


def mean_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by mean intra-borough speed, fastest first."""
    return speed.rank_zones(
        speed.compute_mean_speed(_load_speeds(spark, data_dir), "zone")
    )


MEAN_BY_ZONE_SQL = f"{_BOROUGH_SPEEDS_SQL} SELECT zone, {_RANKED_MEANS_SQL}"


def fastest_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten boroughs with the highest mean speed."""
    return speed.rank_zones(
        speed.compute_mean_speed(_load_speeds(spark, data_dir), "zone"), limit=10
    )


FASTEST_BOROUGHS_SQL = f"{MEAN_BY_ZONE_SQL} QUALIFY speed_rank <= 10"


def fastest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten districts with the highest mean speed."""
    mean_speeds_df = speed.compute_mean_speed(
        _load_speeds(spark, data_dir, inputs.DISTRICTS), "zone"
    )
    return speed.rank_zones(mean_speeds_df, limit=10).withColumnRenamed(
        "zone", "district"
    )


FASTEST_DISTRICTS_SQL = f"""WITH {zoned_trips_sql(inputs.DISTRICTS)}, {SPEEDS_SQL}
SELECT zone AS district, {_RANKED_MEANS_SQL} QUALIFY speed_rank <= 10"""


def overall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of all intra-borough trips."""
    return speed.compute_mean_speed(_load_speeds(spark, data_dir))


OVERALL_MEAN_SQL = f"{_BOROUGH_SPEEDS_SQL} SELECT count(*) AS trips, avg(speed_kmh) AS avg_speed_kmh FROM speeds"


def overall_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median speed of all intra-borough trips, with at most 0.1% rank error."""
    return speed.compute_approx_median(_load_speeds(spark, data_dir))


def congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's mean speed by hour, on weekdays and weekends, relative to its overall mean."""
    return speed.build_congestion_profile(_load_speeds(spark, data_dir))


CONGESTION_PROFILE_SQL = f"""{_BOROUGH_SPEEDS_SQL}
SELECT zone, isodow(pickup_ts) > 5 AS weekend, pickup_hour, count(*) AS trips, avg(speed_kmh) AS avg_speed_kmh,
       avg(speed_kmh) / nullif(any_value(zone_mean), 0) AS speed_ratio
FROM (SELECT *, avg(speed_kmh) OVER (PARTITION BY zone) AS zone_mean FROM speeds) GROUP BY 1, 2, 3"""
