"""Time, distance and speed metrics for trips.

Hours and dates are computed in UTC, regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KM_PER_MILE = 1.60934
EARTH_RADIUS_KM = 6371.0
SECS_PER_HOUR = 3600
SECS_PER_DAY = 86400

SQL_FUNCTIONS = (
    "trip_hours(pickup TIMESTAMP, dropoff TIMESTAMP) RETURNS BIGINT"
    f" RETURN (unix_seconds(dropoff) - unix_seconds(pickup)) div {SECS_PER_HOUR}",
    "speed_kmh(miles DOUBLE, secs BIGINT) RETURNS DOUBLE"
    f" RETURN try_divide(miles * {KM_PER_MILE}D, secs / {SECS_PER_HOUR}D)",
    f"epoch_day(moment TIMESTAMP) RETURNS BIGINT RETURN floor(unix_seconds(moment) / {SECS_PER_DAY}D)",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``trip_hours``, ``speed_kmh`` and ``epoch_day`` as temporary SQL functions in this session."""
    for definition in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, negative if ``end`` precedes ``start``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def trip_hours(pickup: Column | str, dropoff: Column | str) -> Column:
    """Return the trip duration in whole hours, truncated toward zero (-3599 seconds yields 0)."""
    return (seconds_between(pickup, dropoff) / SECS_PER_HOUR).cast("long")


def wait_hours(wait_secs: Column | str) -> Column:
    """Return the wait time in whole hours, rounded down (-1 second yields -1)."""
    return F.floor(_to_column(wait_secs) / SECS_PER_HOUR)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECS_PER_HOUR)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECS_PER_DAY)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(epoch_hour(timestamp), F.lit(24))


def date_of(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(epoch_day(timestamp).cast("int"))


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(date_of(timestamp)) >= 5


def as_utc(timestamp: Column | str) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )
    return F.timestamp_micros(epoch_micros)


def miles_to_km(miles: Column | str) -> Column:
    """Convert miles to kilometres."""
    return _to_column(miles) * KM_PER_MILE


def speed_kmh(miles: Column | str, secs: Column | str) -> Column:
    """Return the speed in km/h, or null if the duration is zero."""
    return F.try_divide(miles_to_km(miles), _to_column(secs) / SECS_PER_HOUR)


def great_circle_km(
    lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lon1, lat1, lon2, lat2 = map(_to_column, (lon1, lat1, lon2, lat2))
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lon_term = (
        F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(
            F.sqrt(F.abs(lat_term + lon_term)), F.sqrt(F.abs(1 - (lat_term + lon_term)))
        )
    )


def grid_cell(degrees: Column | str, cells_per_degree: int) -> Column:
    """Return the grid column or row index for a coordinate."""
    return F.floor(_to_column(degrees) * cells_per_degree)


def sum_counts_as_decimal(counts: str) -> Column:
    """Aggregate 64-bit counts into a decimal sum without intermediate overflow.

    The high and low 32 bits are summed separately, which is much faster than summing decimals.
    """
    high, low = (
        f"CAST(try_sum({counts} {operator} {2**32}) AS DECIMAL(20))"
        for operator in ("div", "%")
    )
    return F.expr(f"CAST({high} * {2**32}BD + {low} AS DECIMAL(38))")


def try_sum_counts(counts: str) -> Column:
    """Aggregate 64-bit counts into a sum, returning null if the final total overflows 64 bits.

    Extreme passenger counts therefore affect only their own group instead of failing the job.
    """
    return sum_counts_as_decimal(counts).try_cast("long")
