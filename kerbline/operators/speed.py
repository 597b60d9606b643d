"""Traffic speed metrics for trips within a single zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import is_weekend, speed_kmh
from kerbline.operators.ranking import get_top_n
from kerbline.operators.trips import with_endpoint_zones
from kerbline.operators.zones import NO_ZONE, ZoneIndex

MAX_SPEED_KMH = 90.0


def is_moving() -> Column:
    """Check that the metered distance and duration are both non-zero. Negative values pass."""
    return (F.col("distance_miles") != 0) & (F.col("trip_secs") != 0)


def is_intrazone() -> Column:
    """Check that a labelled trip starts and ends in known zones with the same name."""
    return (F.col("pickup_zone") == F.col("dropoff_zone")) & (
        F.col("dropoff_zone") != NO_ZONE
    )


def metered_speed() -> Column:
    """Return the speed in km/h from the metered distance and duration."""
    return speed_kmh("distance_miles", "trip_secs")


def intrazone_speed(max_speed_kmh: float = MAX_SPEED_KMH) -> Column:
    """Return a labelled trip's speed, or null if :func:`compute_intrazone_speeds` would filter it out."""
    return F.when(
        is_moving() & is_intrazone() & (metered_speed() < max_speed_kmh),
        metered_speed(),
    )


def filter_intrazone_trips(trips: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Return the moving trips that start and end in the same ``zone``."""
    labelled = with_endpoint_zones(trips.where(is_moving()), zone_index)
    return (
        labelled.where(is_intrazone())
        .withColumnRenamed("pickup_zone", "zone")
        .drop("dropoff_zone")
    )


def compute_intrazone_speeds(
    trips: DataFrame, zone_index: ZoneIndex, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Add ``speed_kmh`` to the trips from :func:`filter_intrazone_trips`, keeping those strictly below the limit."""
    return (
        filter_intrazone_trips(trips, zone_index)
        .withColumn("speed_kmh", metered_speed())
        .where(F.col("speed_kmh") < max_speed_kmh)
    )


def compute_mean_speed(speeds: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``trips`` and ``avg_speed_kmh`` per group. The mean is not weighted by trip length."""
    return speeds.groupBy(*group_cols).agg(
        F.count("*").alias("trips"), F.avg("speed_kmh").alias("avg_speed_kmh")
    )


def rank_zones(zone_speeds: DataFrame, limit: int | None = None) -> DataFrame:
    """Add ``speed_rank``, fastest first, and keep the top ``limit`` zones if given. Expects one row per zone."""
    order_by = [F.desc("avg_speed_kmh"), "zone"]
    if limit is not None:
        return get_top_n(zone_speeds, limit, order_by, "speed_rank")
    return zone_speeds.withColumn(
        "speed_rank", F.row_number().over(Window.orderBy(*order_by))
    )


def compute_approx_median(speeds: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute ``trips`` and ``median_speed_kmh``, an observed speed within ``rank_error`` of the median's rank."""
    # Merging many partial summaries can exceed the nominal error, so request extra accuracy.
    median = F.percentile_approx("speed_kmh", 0.5, round(5 / rank_error))
    return speeds.agg(F.count("*").alias("trips"), median.alias("median_speed_kmh"))


def build_congestion_profile(speeds: DataFrame) -> DataFrame:
    """Compute the mean speed per zone, ``weekend`` and hour, and its ``speed_ratio`` to the zone's overall mean."""
    zone_window = Window.partitionBy("zone")
    zone_mean = F.sum(F.col("trips") * F.col("avg_speed_kmh")).over(
        zone_window
    ) / F.sum("trips").over(zone_window)
    hourly = compute_mean_speed(
        speeds, "zone", is_weekend("pickup_ts").alias("weekend"), "pickup_hour"
    )
    return hourly.withColumn("speed_ratio", F.try_divide("avg_speed_kmh", zone_mean))
