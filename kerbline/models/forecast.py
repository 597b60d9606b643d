"""Forecast hourly pickup demand per zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import (
    SECS_PER_HOUR,
    epoch_hour,
    hour_of_day,
    is_weekend,
)
from kerbline.models.holdout import Evaluation
from kerbline.staging import shuffled, stage

# Smoothing pseudo-count: a seasonal factor gets half weight when its training hours have this many expected trips.
PRIOR_TRIPS = 30.0


def forecast_demand(
    pickups_df: DataFrame,
    first_day: dt.date,
    training_days: int,
    forecast_days: int = 7,
) -> Evaluation:
    """Forecast pickups per ``zone`` and ``hour_start`` after the training period, alongside the actual counts.

    The zone's mean is multiplied in turn by seasonal factors for the citywide daily, per-zone daily and citywide
    weekly patterns. Each factor is shrunk toward 1 where data is sparse. The baseline is the unadjusted zone mean.
    After the first aggregation there is one row per zone and hour.
    """
    start_hour = (first_day - dt.date(1970, 1, 1)).days * 24
    split_hour = start_hour + 24 * training_days
    end_hour = start_hour + 24 * (training_days + forecast_days)
    hour = epoch_hour("pickup_ts")
    counts_df = stage(
        pickups_df.where(hour.between(start_hour, end_hour - 1))
        .groupBy("zone", hour.alias("hour"))
        .count()
    )
    is_training = F.col("hour") < split_hour
    hourly_df = (
        counts_df.where(is_training)
        .select("zone")
        .distinct()
        .selectExpr(
            "zone", f"explode(sequence({start_hour}L, {end_hour - 1}L)) AS hour"
        )
        .join(shuffled(counts_df), ["zone", "hour"], "left")
        .withColumn("hour_start", F.timestamp_seconds(F.col("hour") * SECS_PER_HOUR))
        .selectExpr("zone", "hour", "hour_start", "coalesce(count, 0) AS actual_trips")
        .withColumn(
            "zone_mean",
            F.avg(F.when(is_training, F.col("actual_trips"))).over(
                Window.partitionBy("zone")
            ),
        )
        .withColumn("forecast_trips", F.col("zone_mean"))
    )

    def apply_seasonal_factor(*partition_cols: Column | str) -> Column:
        observed, expected = (
            F.sum(F.when(is_training, F.col(name)).otherwise(0)).over(
                Window.partitionBy(*partition_cols)
            )
            for name in ("actual_trips", "forecast_trips")
        )
        return (
            F.col("forecast_trips")
            * (observed + PRIOR_TRIPS)
            / (expected + PRIOR_TRIPS)
        )

    time_of_day = hour_of_day("hour_start")
    weekend = is_weekend("hour_start")
    for partition_cols in (
        [time_of_day],
        ["zone", time_of_day, weekend],
        [F.col("hour") % (7 * 24)],
    ):
        hourly_df = hourly_df.withColumn(
            "forecast_trips", apply_seasonal_factor(*partition_cols)
        )
    return Evaluation.of(
        hourly_df.where(~is_training).drop("hour"),
        "mean squared error in trips per hour",
        F.expr("pow(actual_trips - forecast_trips, 2)"),
        F.expr("pow(actual_trips - zone_mean, 2)"),
    )
