"""Reports that combine several analyses of the same trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import date_of, sum_counts_as_decimal
from kerbline.operators import demand, drivers, speed, waits
from kerbline.operators.features import set_properties
from kerbline.operators.trips import (
    has_coordinates,
    has_plausible_duration,
    with_endpoint_zones,
)
from kerbline.operators.zones import NO_ZONE, ZoneIndex, Zoning
from kerbline.staging import shuffled, stage, stage_as_parquet

FASTEST_ZONES_LIMIT = 10
ZONE_METRICS = ("pickups", "peak_hour", "avg_speed_kmh", "avg_wait_secs")


def _trip_agg_exprs() -> list[Column]:
    """Return the aggregate expressions needed to derive both the peak hour and the mean speed."""
    return [
        F.expr(sql)
        for sql in (
            "count(*) trips",
            "count(speed_kmh) timed_trips",
            "sum(speed_kmh) speed_sum",
        )
    ]


def build_standard_report(trips: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Build all four sections as one table of ``section``, ``subject``, ``pickup_hour``, ``total`` and ``mean``.

    ==========  =======  =====================  ==========================
    section     subject  total                  mean
    ==========  =======  =====================  ==========================
    licenses    all      distinct licences
    speed       zone     trips inside the zone  km/h, for the fastest ten
    peak_hour   zone     pickups in that hour
    passengers  licence  passengers             passengers per day worked
    ==========  =======  =====================  ==========================

    The trips are scanned once. A single aggregation uses grouping sets on (zone, hour) and (licence, day), and the
    sections are derived from those totals.
    """
    facts = with_endpoint_zones(trips, zone_index).select(
        F.col("pickup_zone").alias("zone"),
        "pickup_hour",
        "license",
        date_of("pickup_ts").alias("pickup_date"),
        "passengers",
        speed.intrazone_speed().alias("speed_kmh"),
    )
    zone_keys = ["zone", "pickup_hour"]
    driver_keys = ["license", "pickup_date"]
    grouped = facts.groupingSets([zone_keys, driver_keys], *zone_keys, *driver_keys)
    totals = stage(
        grouped.agg(
            *_trip_agg_exprs(), sum_counts_as_decimal("passengers").alias("passengers")
        )
    )
    hourly_totals = totals.where(F.col("zone") != NO_ZONE)
    daily_totals = totals.where(F.isnull("zone"))
    speeds = (
        hourly_totals.where("timed_trips > 0")
        .groupBy("zone")
        .agg(
            F.sum("timed_trips").alias("trips"),
            F.expr("sum(speed_sum) / sum(timed_trips) AS avg_speed_kmh"),
        )
    )
    per_driver = drivers.compute_passengers_per_active_day(
        daily_totals.where(drivers.has_driver())
    )
    sections = [
        build_section(
            "licenses", drivers.count_licenses(daily_totals), "'all'", "drivers"
        ),
        build_section(
            "speed",
            speed.rank_zones(speeds, FASTEST_ZONES_LIMIT),
            "zone",
            "trips",
            mean="avg_speed_kmh",
        ),
        build_section(
            "peak_hour",
            demand.find_peak_hours(hourly_totals),
            "zone",
            "trips",
            hour="pickup_hour",
        ),
        build_section(
            "passengers", per_driver, "license", "passengers", mean="per_day"
        ),
    ]
    return reduce(DataFrame.unionByName, sections).drop("stddev")


def build_section(
    name: str,
    df: DataFrame,
    subject: str,
    total: str,
    hour: str = "NULL",
    mean: str = "NULL",
    stddev: str = "NULL",
) -> DataFrame:
    """Project ``df`` onto the schema shared by all report sections. The column arguments are SQL expressions."""
    return df.selectExpr(
        f"'{name}' AS section",
        f"{subject} AS subject",
        f"bigint({hour}) AS pickup_hour",
        f"{total} AS total",
        f"double({mean}) AS mean",
        f"double({stddev}) AS stddev",
    )


def with_zone_metrics(trips: DataFrame, zoning: Zoning) -> DataFrame:
    """Add the :data:`ZONE_METRICS` to each zone, as columns and as properties. Metrics are aggregated by zone name."""
    facts = stage_as_parquet(
        with_endpoint_zones(trips, zoning.index()).select(
            F.col("pickup_zone").alias("zone"),
            "pickup_hour",
            speed.intrazone_speed().alias("speed_kmh"),
            (has_plausible_duration() & has_coordinates()).alias("is_clean"),
            "license",
            *waits.TRIP_ORDER,
            "dropoff_ts",
            "dropoff_zone",
        )
    )
    pickup_metrics = (
        facts.groupBy("zone", "pickup_hour")
        .agg(*_trip_agg_exprs())
        .groupBy("zone")
        .agg(
            F.sum("trips").alias("pickups"),
            F.expr("min_by(pickup_hour, struct(-trips, pickup_hour)) AS peak_hour"),
            F.expr("try_divide(sum(speed_sum), sum(timed_trips)) AS avg_speed_kmh"),
        )
    )
    short_waits = waits.filter_waits_between_fares(
        waits.compute_waits(facts.where("is_clean"))
    )
    dropoff_metrics = waits.compute_wait_stats(short_waits, "dropoff_zone").selectExpr(
        "dropoff_zone AS zone", "avg_wait_secs"
    )
    metrics = pickup_metrics.join(dropoff_metrics, "zone", "full").where(
        F.col("zone") != NO_ZONE
    )
    return set_properties(
        zoning.zones.join(shuffled(metrics), "zone", "left").fillna(0, ["pickups"]),
        ZONE_METRICS,
    )
