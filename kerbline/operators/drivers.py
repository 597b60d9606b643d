"""Passenger metrics per driver. Drivers are identified by licence, not by cab."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import try_sum_counts, date_of, sum_counts_as_decimal
from kerbline.graphs import connected_components
from kerbline.operators.ranking import compute_summary_stats, get_top_n
from kerbline.staging import stage_lookup_table, shuffled, stage

DAYS_IN_PERIOD = 31


def has_driver() -> Column:
    """Check that the licence is neither null nor the string ``null``, which some meters send as a placeholder."""
    return F.col("license") != "null"


def count_licenses(trips: DataFrame) -> DataFrame:
    """Return one row with the distinct licence count, ``drivers``. Null counts as one distinct value."""
    return trips.select("license").distinct().agg(F.count("*").alias("drivers"))


def compute_daily_totals(trips: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate ``trips`` and ``passengers`` (an exact decimal) by ``license``, ``pickup_date`` and ``group_cols``."""
    return (
        trips.where(has_driver())
        .groupBy("license", date_of("pickup_ts").alias("pickup_date"), *group_cols)
        .agg(
            F.count("*").alias("trips"),
            sum_counts_as_decimal("passengers").alias("passengers"),
        )
    )


def with_driver_mean(daily_totals: DataFrame) -> DataFrame:
    """Add ``driver_mean``, each licence's mean daily passengers, to the output of :func:`compute_daily_totals`.

    Expects one row per licence and date.
    """
    driver_window = Window.partitionBy("license")
    passengers = F.col("passengers")
    mean = F.sum(passengers).over(driver_window).cast("double") / F.count("*").over(
        driver_window
    )
    return daily_totals.withColumns(
        {"passengers": passengers.try_cast("long"), "driver_mean": mean}
    )


def compute_passengers_per_active_day(daily_totals: DataFrame) -> DataFrame:
    """Roll up :func:`compute_daily_totals` by licence into ``passengers``, ``active_days`` and their ratio ``per_day``."""
    passengers = F.sum("passengers").try_cast("long").alias("passengers")
    totals = daily_totals.groupBy("license").agg(
        passengers, F.count("*").alias("active_days")
    )
    return totals.withColumn("per_day", F.col("passengers") / F.col("active_days"))


def compute_passengers_per_calendar_day(
    trips: DataFrame, period_days: int = DAYS_IN_PERIOD
) -> DataFrame:
    """Compute each licence's total ``passengers`` and mean ``per_day`` over a fixed period, including inactive days."""
    totals = (
        trips.where(has_driver())
        .groupBy("license")
        .agg(try_sum_counts("passengers").alias("passengers"))
    )
    return totals.withColumn("per_day", F.col("passengers") / period_days)


def get_busiest_drivers(
    trips: DataFrame, limit: int = 20, period_days: int = DAYS_IN_PERIOD
) -> DataFrame:
    """Return the top rows of :func:`compute_passengers_per_calendar_day` by passengers, with a ``driver_rank``."""
    return get_top_n(
        compute_passengers_per_calendar_day(trips, period_days),
        limit,
        [F.desc("passengers"), "license"],
        "driver_rank",
    )


def compute_daily_passenger_stats(drivers: DataFrame) -> DataFrame:
    """Compute the number of ``drivers`` and the maximum, mean, exact median and minimum of ``per_day``."""
    return compute_summary_stats(drivers, "per_day").toDF(
        "drivers", "max_per_day", "mean_per_day", "median_per_day", "min_per_day"
    )


def find_fleets(trips: DataFrame) -> DataFrame:
    """Group licences into fleets, the connected components of the licence-cab graph.

    Returns one row per ``license`` with its distinct cab count (``own_cabs``), its ``fleet`` (identified by the
    minimum licence), and that fleet's ``fleet_drivers`` and ``fleet_cabs`` counts.
    """
    edges = stage(
        trips.where(has_driver() & (F.col("medallion") != ""))
        .select("license", "medallion")
        .distinct()
        .selectExpr(
            "license", "concat('L', license) AS src", "concat('M', medallion) AS dst"
        )
    )
    components = stage(connected_components(edges))
    is_license = F.col("node").startswith("L")
    fleet_sizes = components.groupBy("component").agg(
        F.substr(F.min(F.when(is_license, F.col("node"))), F.lit(2)).alias("fleet"),
        F.count_if(is_license).alias("fleet_drivers"),
        F.count_if(~is_license).alias("fleet_cabs"),
    )
    return (
        edges.groupBy("license", F.col("src").alias("node"))
        .agg(F.count("*").alias("own_cabs"))
        .join(shuffled(components), "node")
        .join(stage_lookup_table(fleet_sizes), "component")
        .select("license", "own_cabs", "fleet", "fleet_drivers", "fleet_cabs")
    )
