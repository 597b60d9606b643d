"""Analyse each driver's trips in time order to find waits between fares, shifts and overlaps.

Trips with a null licence are excluded. ``trip_id`` breaks ties in pickup time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import (
    SECS_PER_HOUR,
    try_sum_counts,
    great_circle_km,
    hour_of_day,
    seconds_between,
    wait_hours,
)
from kerbline.operators.series import with_lead_columns, with_lag_and_running_sums
from kerbline.operators.trips import DROPOFF_COORDS, PICKUP_COORDS, duration_secs
from kerbline.operators.zones import NO_ZONE, ZoneIndex

TRIP_ORDER = ("pickup_ts", "trip_id")

# A gap at least this long counts as an off-duty break rather than a wait.
BREAK_SECS = 4 * SECS_PER_HOUR


def _drop_null_licenses(trips_df: DataFrame) -> DataFrame:
    return trips_df.where(F.isnotnull("license"))


def with_trip_sequence(trips_df: DataFrame) -> DataFrame:
    """Return each trip's 1-based ``trip_no`` within its licence and its ``previous_trip_id``."""
    return with_lag_and_running_sums(
        _drop_null_licenses(trips_df).select("trip_id", "license", "pickup_ts"),
        ["license"],
        TRIP_ORDER,
        previous={"previous_trip_id": "trip_id"},
        running={"trip_no": F.lit(1)},
    )


def compute_waits(
    trips_df: DataFrame,
    of_next: Sequence[str] = (),
    key: Sequence[str] = ("license",),
    order: Sequence[str] = TRIP_ORDER,
) -> DataFrame:
    """Add ``wait_secs`` from each drop-off to the next pickup, dropping trips that have no next trip.

    Waits can be negative. The next trip's ``trip_id``, ``pickup_ts`` and the columns in ``of_next`` are added
    with the prefix ``next_``. A custom ``order`` must also end in ``trip_id``.
    """
    lead_cols = {f"next_{column}": column for column in (*TRIP_ORDER, *of_next)}
    paired_df = with_lead_columns(
        _drop_null_licenses(trips_df), key, order, lead_cols
    ).where(F.isnotnull("next_trip_id"))
    return paired_df.withColumn(
        "wait_secs", seconds_between("dropoff_ts", "next_pickup_ts")
    )


def filter_waits_between_fares(
    waits_df: DataFrame, break_secs: int = BREAK_SECS
) -> DataFrame:
    """Keep waits that are positive and shorter than ``break_secs``."""
    return waits_df.where((F.col("wait_secs") > 0) & (F.col("wait_secs") < break_secs))


def count_waits_by_duration(waits_df: DataFrame) -> DataFrame:
    """Count ``waits`` by duration in whole ``hours``."""
    return waits_df.groupBy(wait_hours("wait_secs").alias("hours")).agg(
        F.count("*").alias("waits")
    )


def compute_wait_stats(waits_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the count of ``waits``, ``avg_wait_secs`` and the sample ``stddev_wait_secs`` per group."""
    return waits_df.groupBy(*group_cols).agg(
        F.count("*").alias("waits"),
        F.avg("wait_secs").alias("avg_wait_secs"),
        F.stddev_samp("wait_secs").alias("stddev_wait_secs"),
    )


def compute_wait_quantiles(
    waits_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``wait_secs`` per ``zone`` and ``percentile`` within 0.1% rank error, with the zone's ``waits`` count."""
    approx_quantiles = F.percentile_approx(
        "wait_secs", [percentile / 100 for percentile in percentiles], 5000
    )
    zone_stats_df = waits_df.groupBy("zone").agg(
        F.count("*").alias("waits"), approx_quantiles.alias("estimates")
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "wait_secs")
    return zone_stats_df.select("zone", "waits", exploded_quantiles).select(
        "zone", "percentile", "waits", "wait_secs"
    )


def rank_zones_by_wait(
    waits_df: DataFrame, limit: int = 3, min_waits: int = 5
) -> DataFrame:
    """Return the known zones with the shortest mean wait per ``dropoff_hour``, ranked in ``wait_rank``."""
    known_zone_waits_df = waits_df.where(F.col("zone") != NO_ZONE)
    rank_window = Window.partitionBy("dropoff_hour").orderBy("avg_wait_secs", "zone")
    return (
        compute_wait_stats(
            known_zone_waits_df, hour_of_day("dropoff_ts").alias("dropoff_hour"), "zone"
        )
        .where(F.col("waits") >= min_waits)
        .select(
            "dropoff_hour",
            F.row_number().over(rank_window).alias("wait_rank"),
            "zone",
            "waits",
            "avg_wait_secs",
        )
        .where(F.col("wait_rank") <= limit)
    )


def aggregate_empty_moves(trips_df: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Count ``moves`` from a drop-off to the next pickup per pair of known zones, with mean wait and distance."""
    next_pickup_coords = ("next_pickup_lon", "next_pickup_lat")
    moves_df = zone_index.label(
        filter_waits_between_fares(compute_waits(trips_df, of_next=PICKUP_COORDS)),
        from_zone=DROPOFF_COORDS,
        to_zone=next_pickup_coords,
    )
    return (
        moves_df.where((F.col("from_zone") != NO_ZONE) & (F.col("to_zone") != NO_ZONE))
        .groupBy("from_zone", "to_zone")
        .agg(
            F.count("*").alias("moves"),
            F.avg("wait_secs").alias("avg_wait_secs"),
            F.avg(great_circle_km(*DROPOFF_COORDS, *next_pickup_coords)).alias(
                "avg_km"
            ),
        )
    )


def shifts(trips_df: DataFrame, break_secs: int = BREAK_SECS) -> DataFrame:
    """Sessionise trips into one row per ``license`` and ``shift_no``, splitting on gaps of at least ``break_secs``.

    ``occupancy`` is the fraction of the shift spent with passengers; overlapping trips can push it above 1.
    """
    is_same_shift = seconds_between("previous_dropoff_ts", "pickup_ts") < break_secs
    shift_trips_df = with_lag_and_running_sums(
        _drop_null_licenses(trips_df).select(
            "license", *TRIP_ORDER, "dropoff_ts", "passengers"
        ),
        ["license"],
        TRIP_ORDER,
        previous={"previous_dropoff_ts": "dropoff_ts"},
        running={"shift_no": F.when(is_same_shift, 0).otherwise(1)},
    )
    shift_secs = seconds_between("start_ts", "end_ts")
    return (
        shift_trips_df.groupBy("license", "shift_no")
        .agg(
            F.min("pickup_ts").alias("start_ts"),
            F.max("dropoff_ts").alias("end_ts"),
            F.count("*").alias("trips"),
            try_sum_counts("passengers").alias("passengers"),
            F.sum(duration_secs()).alias("occupied_secs"),
        )
        .withColumn(
            "occupancy", F.when(shift_secs > 0, F.col("occupied_secs") / shift_secs)
        )
    )


def overlaps(trips_df: DataFrame) -> DataFrame:
    """Find trips that overlap others under the same licence, with the overlap count in ``other_trips``.

    Uses a sweep line to avoid a self-join. A trip's overlap count is the number of other trips started before
    it ends, minus those ended by its start. Both are running counts over the licence's start and end events.
    """
    events_df = (
        _drop_null_licenses(trips_df)
        .where(duration_secs() > 0)
        .selectExpr(
            "trip_id",
            "license",
            "stack(2, pickup_ts, 1, dropoff_ts, 0) AS (moment, is_start)",
        )
    )
    running_counts_df = with_lag_and_running_sums(
        events_df,
        ["license"],
        ["moment", "is_start", "trip_id"],
        running={"started": F.col("is_start"), "ended": 1 - F.col("is_start")},
    )
    return (
        running_counts_df.groupBy("trip_id", "license")
        .agg(F.expr("sum(IF(is_start = 1, -ended, started)) - 1 AS other_trips"))
        .where("other_trips > 0")
    )
