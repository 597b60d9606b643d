"""Parse raw meter records into typed trips, then clean and validate them.

Columns that an operator does not use, such as ``trip_id`` or ``medallion``, are passed through unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.cells import decimal_cell, integer_cell, timestamp_cell
from kerbline.functions.measures import (
    SECS_PER_HOUR,
    hour_of_day,
    seconds_between,
    trip_hours,
)
from kerbline.operators.zones import NO_ZONE, ZoneIndex
from kerbline.staging import with_expensive_columns

# Maps each raw column to its typed column name and parser, in trip CSV column order.
COLUMN_PARSERS = {
    "pickup_datetime": ("pickup_ts", timestamp_cell),
    "dropoff_datetime": ("dropoff_ts", timestamp_cell),
    "passenger_count": ("passengers", integer_cell),
    "trip_time_in_secs": ("trip_secs", integer_cell),
    "trip_distance": ("distance_miles", decimal_cell),
    "pickup_longitude": ("pickup_lon", decimal_cell),
    "pickup_latitude": ("pickup_lat", decimal_cell),
    "dropoff_longitude": ("dropoff_lon", decimal_cell),
    "dropoff_latitude": ("dropoff_lat", decimal_cell),
}
REQUIRED_RAW_COLUMNS = ("hack_license", *COLUMN_PARSERS)
TRIP_FIELDS = (
    "license",
    "pickup_ts",
    "dropoff_ts",
    "pickup_lon",
    "pickup_lat",
    "dropoff_lon",
    "dropoff_lat",
    "distance_miles",
    "trip_secs",
    "pickup_hour",
    "passengers",
)
PICKUP_COORDS = ("pickup_lon", "pickup_lat")
DROPOFF_COORDS = ("dropoff_lon", "dropoff_lat")

MAX_TRIP_HOURS = 3
TRIP_LIMIT_SECS = (MAX_TRIP_HOURS + 1) * SECS_PER_HOUR


def parse_fields(*fields: str) -> list[Column]:
    """Return parsing expressions for the given typed fields, so that only their source columns are read."""
    field_exprs = {
        field: parser(raw_col).alias(field)
        for raw_col, (field, parser) in COLUMN_PARSERS.items()
        if field in fields
    }
    return [field_exprs[field] for field in fields]


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Add the typed :data:`TRIP_FIELDS` to every record, keeping the raw columns.

    Missing values parse as zero. If a value fails to parse, its field is null, ``parsed`` is false and
    the raw column is listed in the comma-separated ``errors``.
    """
    typed_df = with_expensive_columns(
        raw_df,
        **{
            field: parser(raw_col)
            for raw_col, (field, parser) in COLUMN_PARSERS.items()
        },
    )
    failure_conditions = {
        raw_col: f"{field} IS NULL" for raw_col, (field, _) in COLUMN_PARSERS.items()
    }
    errors_sql = ", ".join(
        f"IF({condition}, '{raw_col}', NULL)"
        for raw_col, condition in failure_conditions.items()
    )
    return typed_df.withColumns(
        {
            "license": F.col("hack_license"),
            "pickup_hour": hour_of_day("pickup_ts"),
            "parsed": F.expr(f"NOT ({' OR '.join(failure_conditions.values())})"),
            "errors": F.expr(f"concat_ws(',', {errors_sql})"),
        }
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return successfully parsed records as typed trips. Empty licences are dropped; null licences are kept."""
    is_valid = F.col("parsed") & ~F.col("license").eqNullSafe("")
    return records_df.where(is_valid).drop(*REQUIRED_RAW_COLUMNS, "parsed", "errors")


def filter_failed_records(records_df: DataFrame) -> DataFrame:
    """Return the records that failed to parse, with their raw columns and ``errors``."""
    return records_df.where(~F.col("parsed")).drop(*TRIP_FIELDS, "parsed")


def parse_valid_trips(raw_df: DataFrame) -> DataFrame:
    """Parse raw records into the typed trips used by every analysis, without plausibility checks."""
    return filter_valid_records(parse_records(raw_df))


def count_parse_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count ``records`` for each value of ``parsed``."""
    return parse_records(raw_df).groupBy("parsed").agg(F.count("*").alias("records"))


def duration_secs() -> Column:
    """Return elapsed seconds from pickup to drop-off, which can differ from the metered ``trip_secs``."""
    return seconds_between("pickup_ts", "dropoff_ts")


def duration_hours() -> Column:
    """Return whole hours from pickup to drop-off, truncated toward zero."""
    return trip_hours("pickup_ts", "dropoff_ts")


def has_plausible_duration(max_hours: int = MAX_TRIP_HOURS) -> Column:
    """Check for a duration of 0 to ``max_hours`` whole hours. Negative durations under an hour truncate to 0 and pass."""
    return duration_hours().between(0, max_hours)


def has_coordinates() -> Column:
    """Check that all four coordinates are non-zero. Meters report zero when they have no position."""
    return reduce(and_, (F.col(name) != 0 for name in PICKUP_COORDS + DROPOFF_COORDS))


def clean_trips(trips_df: DataFrame, max_hours: int = MAX_TRIP_HOURS) -> DataFrame:
    """Keep trips with a plausible duration and all four coordinates."""
    return trips_df.where(has_plausible_duration(max_hours) & has_coordinates())


def find_negative_duration_trips(trips_df: DataFrame) -> DataFrame:
    """Return trips that end at least an hour before they start, with the negative duration in ``hours``."""
    return trips_df.withColumn("hours", duration_hours()).where(F.col("hours") < 0)


def count_trips_by_duration(trips_df: DataFrame) -> DataFrame:
    """Count ``trips`` by duration in whole ``hours``."""
    return trips_df.groupBy(duration_hours().alias("hours")).agg(
        F.count("*").alias("trips")
    )


def with_endpoint_zones(trips_df: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone``."""
    return zone_index.label(
        trips_df, pickup_zone=PICKUP_COORDS, dropoff_zone=DROPOFF_COORDS
    )


def has_known_zones() -> Column:
    """Check that both the pickup and drop-off of a labelled trip matched a zone."""
    return (F.col("pickup_zone") != NO_ZONE) & (F.col("dropoff_zone") != NO_ZONE)


def with_validation_result(raw_df: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Parse records, assign zones and set ``verdict`` to the first failed validation rule, or ``ok``.

    This is stricter than :func:`clean_trips`: it rejects missing values and all negative durations.
    """
    has_missing_values = reduce(
        or_, (F.isnull(raw_col) for raw_col in REQUIRED_RAW_COLUMNS)
    ) | (F.col("license") == "")
    validation_result = (
        F.when(~F.col("parsed"), "unparsable")
        .when(has_missing_values, "missing")
        .when(duration_secs() < 0, "reversed")
        .when(duration_secs() >= TRIP_LIMIT_SECS, "too_long")
        .when(~has_coordinates(), "zero_coordinate")
        .when(~has_known_zones(), "outside")
        .otherwise("ok")
    )
    return with_endpoint_zones(parse_records(raw_df), zone_index).withColumn(
        "verdict", validation_result
    )


def summarise_validation_by_vendor(validated_df: DataFrame) -> DataFrame:
    """Count ``records`` per vendor and ``verdict``, with their ``share`` of the vendor's total."""
    counts_df = validated_df.groupBy("vendor_id", "verdict").agg(
        F.count("*").alias("records")
    )
    return counts_df.withColumn(
        "share",
        F.col("records") / F.sum("records").over(Window.partitionBy("vendor_id")),
    )
