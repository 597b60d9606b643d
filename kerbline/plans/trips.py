"""Jobs that parse, profile and clean taxi meter records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions import measures
from kerbline.operators import speed, trips
from kerbline.operators.trips import DROPOFF_COORDS, PICKUP_COORDS, TRIP_FIELDS
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import TRIPS_SQL

_FIELDS = ", ".join(TRIP_FIELDS)


def _load_typed_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return inputs.raw_trips(spark, data_dir).select(
        "trip_id", *trips.parse_fields(*fields)
    )


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw record into typed columns. Values that fail to parse become null."""
    return trips.parse_records(inputs.raw_trips(spark, data_dir)).select(
        "trip_id", *TRIP_FIELDS, "parsed"
    )


TYPED_RECORDS_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, {_FIELDS}, parsed FROM typed"


def typed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's pickup and drop-off timestamps: the Unix epoch if missing, null if malformed."""
    return _load_typed_fields(spark, data_dir, "pickup_ts", "dropoff_ts")


TYPED_TIMES_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, pickup_ts, dropoff_ts FROM typed"


def typed_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's distance and coordinates: 0 if missing, null if malformed."""
    return _load_typed_fields(
        spark, data_dir, "distance_miles", *PICKUP_COORDS, *DROPOFF_COORDS
    )


TYPED_DECIMALS_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, distance_miles, {', '.join(PICKUP_COORDS + DROPOFF_COORDS)} FROM typed"


def typed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's metered seconds and passenger count: 0 if missing, null if malformed."""
    return _load_typed_fields(spark, data_dir, "trip_secs", "passengers")


TYPED_COUNTS_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, trip_secs, passengers FROM typed"


def good_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips that feed every analysis: records that parse and whose licence is not empty."""
    return inputs.load_valid_trips(spark, data_dir).select("trip_id", *TRIP_FIELDS)


VALID_TRIPS_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, {_FIELDS} FROM good"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten valid trips in ingestion order."""
    return good_trips(spark, data_dir).orderBy("trip_id").limit(10)


PREVIEW_SQL = f"{VALID_TRIPS_SQL} ORDER BY trip_id LIMIT 10"


def parse_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by parse success or failure."""
    return trips.count_parse_outcomes(inputs.raw_trips(spark, data_dir))


PARSE_OUTCOME_COUNTS_SQL = (
    f"WITH {TRIPS_SQL} SELECT parsed, count(*) AS records FROM typed GROUP BY ALL"
)


def plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose duration, truncated to whole hours, is between 0 and 3."""
    return good_trips(spark, data_dir).where(trips.has_plausible_duration())


PLAUSIBLE_TRIPS_SQL = (
    f"{VALID_TRIPS_SQL} WHERE duration_secs > -3600 AND duration_secs < 14400"
)


def located_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with a plausible duration and no zero coordinates."""
    return inputs.clean_trips(spark, data_dir).select("trip_id", *TRIP_FIELDS)


LOCATED_TRIPS_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, {_FIELDS} FROM clean"


def moving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with a non-zero metered distance and time, for which speed can be computed."""
    return good_trips(spark, data_dir).where(speed.is_moving())


MOVING_TRIPS_SQL = f"{VALID_TRIPS_SQL} WHERE distance_miles <> 0 AND trip_secs <> 0"


def reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose drop-off is at least one hour before their pickup."""
    negative_duration_df = trips.find_negative_duration_trips(
        inputs.load_valid_trips(spark, data_dir)
    )
    return negative_duration_df.select(
        "trip_id", "license", "pickup_ts", "dropoff_ts", "hours"
    )


NEGATIVE_DURATION_TRIPS_SQL = f"""WITH {TRIPS_SQL}
SELECT trip_id, license, pickup_ts, dropoff_ts, duration_secs // 3600 AS hours FROM good WHERE duration_secs <= -3600"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips by duration in whole hours. Used to choose the cleaning thresholds."""
    return trips.count_trips_by_duration(inputs.load_valid_trips(spark, data_dir))


DURATION_HISTOGRAM_SQL = f"""WITH {TRIPS_SQL}
SELECT duration_secs // 3600 AS hours, count(*) AS trips FROM good GROUP BY ALL"""


def pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup hour of day for each valid trip."""
    return inputs.load_valid_trips(spark, data_dir).select("trip_id", "pickup_hour")


PICKUP_HOURS_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, pickup_hour FROM good"


def trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each valid trip, truncated to whole hours."""
    return inputs.load_valid_trips(spark, data_dir).select(
        "trip_id", trips.duration_hours().alias("trip_hours")
    )


TRIP_HOURS_SQL = (
    f"WITH {TRIPS_SQL} SELECT trip_id, duration_secs // 3600 AS trip_hours FROM good"
)


def pickup_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup date of each valid trip as days since the Unix epoch."""
    return inputs.load_valid_trips(spark, data_dir).select(
        "trip_id", measures.epoch_day("pickup_ts").alias("epoch_day")
    )


PICKUP_DAYS_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, pickup_date - DATE '1970-01-01' AS epoch_day FROM good"


def trip_kilometres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metered distance of each valid trip in kilometres."""
    distance_km = measures.miles_to_km("distance_miles").alias("distance_km")
    return inputs.load_valid_trips(spark, data_dir).select("trip_id", distance_km)


TRIP_KILOMETRES_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, distance_miles * 1.60934e0 AS distance_km FROM good"


def trip_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metered speed of each valid trip in km/h, or null if the metered time is zero."""
    return inputs.load_valid_trips(spark, data_dir).select(
        "trip_id", speed.metered_speed().alias("speed_kmh")
    )


TRIP_SPEEDS_SQL = f"WITH {TRIPS_SQL} SELECT trip_id, speed_kmh FROM good"


def measures_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid trip's duration, speed and epoch day using the SQL functions exposed to analysts."""
    measures.register_sql_functions(spark)
    return spark.sql(
        """SELECT trip_id,
                  trip_hours(pickup_ts, dropoff_ts) AS trip_hours,
                  speed_kmh(distance_miles, trip_secs) AS speed_kmh,
                  epoch_day(pickup_ts) AS epoch_day
           FROM {trips}""",
        trips=inputs.load_valid_trips(spark, data_dir),
    )


MEASURES_SQL = f"""WITH {TRIPS_SQL}
SELECT trip_id, duration_secs // 3600 AS trip_hours, speed_kmh, pickup_date - DATE '1970-01-01' AS epoch_day
FROM good"""
