"""Jobs that train and evaluate models on trip data."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession

from kerbline.models import (
    anomalies,
    clusters,
    duration,
    forecast,
    quick_fare,
    repositioning,
)
from kerbline.models.holdout import LAST_TRAINING_DAY, Evaluation
from kerbline.operators import demand, waits
from kerbline.operators.trips import DROPOFF_COORDS, PICKUP_COORDS, has_known_zones
from kerbline.plans import inputs
from kerbline.sources.files import publish_text
from kerbline.staging import resolve_output_dir, stage

log = logging.getLogger(__name__)

FIRST_TRAINING_DAY = dt.date(2023, 1, 1)


def _write_metrics(
    spark: SparkSession,
    output_path: str,
    metric: str,
    model_score: float | None,
    baseline_score: float | None,
) -> None:
    """Log the holdout metrics of a model and its baseline, and write them to ``errors.json``."""
    metrics_json = json.dumps(
        {"metric": metric, "model": model_score, "baseline": baseline_score}
    )
    publish_text(spark, f"{output_path}/errors.json", metrics_json)
    log.info("On held-out days: %s", metrics_json)


def _report_and_get_predictions(
    model_name: str, evaluation: Evaluation, output_dir: str | None
) -> DataFrame:
    spark = evaluation.predictions.sparkSession
    output_path = resolve_output_dir(spark, model_name, output_dir)
    _write_metrics(
        spark,
        output_path,
        evaluation.metric,
        evaluation.error,
        evaluation.baseline_error,
    )
    return evaluation.predictions


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twenty cluster centres as waiting locations and assign each clean pickup in a borough to the nearest."""
    borough_pickups_df = demand.filter_pickups_in_zones(
        inputs.clean_trips(spark, data_dir), inputs.zone_index(spark, data_dir)
    )
    pickups_df = stage(borough_pickups_df.select("trip_id", *PICKUP_COORDS))
    return clusters.with_nearest_centre(
        pickups_df, clusters.fit_centres(pickups_df)
    ).drop(*PICKUP_COORDS)


def predicted_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trip duration model on days 1 to 24 of the month and predict the durations of later trips."""
    trips_df = inputs.load_zoned_clean_trips(spark, data_dir).where(has_known_zones())
    district_index = inputs.zone_index(spark, data_dir, inputs.DISTRICTS)
    with_districts_df = district_index.label(
        trips_df, pickup_district=PICKUP_COORDS, dropoff_district=DROPOFF_COORDS
    )
    return _report_and_get_predictions(
        "trip-duration", duration.evaluate_durations(with_districts_df), output_dir
    )


def quick_fare_chances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on days 1 to 24 and predict the probability of a fare within ten minutes of each later drop-off."""
    short_waits_df = waits.filter_waits_between_fares(
        waits.compute_waits(inputs.clean_trips(spark, data_dir))
    )
    with_boroughs_df = inputs.zone_index(spark, data_dir).label(
        short_waits_df, zone=DROPOFF_COORDS
    )
    with_districts_df = inputs.zone_index(spark, data_dir, inputs.DISTRICTS).label(
        with_boroughs_df, district=DROPOFF_COORDS
    )
    return _report_and_get_predictions(
        "quick-fare", quick_fare.evaluate_quick_fares(with_districts_df), output_dir
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: dt.date = FIRST_TRAINING_DAY,
) -> DataFrame:
    """Train on 24 days of hourly pickups per borough and forecast the following week."""
    pickups_df = demand.filter_pickups_in_zones(
        inputs.load_valid_trips(spark, data_dir), inputs.zone_index(spark, data_dir)
    )
    evaluation = forecast.forecast_demand(pickups_df, first_day, LAST_TRAINING_DAY)
    return _report_and_get_predictions("demand-forecast", evaluation, output_dir).drop(
        "zone_mean"
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean trip against comparable trips to detect anomalies that the fixed cleaning thresholds miss."""
    zone_index = inputs.zone_index(spark, data_dir)
    return anomalies.score_trips(
        zone_index.label(inputs.clean_trips(spark, data_dir), zone=PICKUP_COORDS)
    )


def repositioning_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute whether a vacant taxi should stay or move, and where to, for each district and hour.

    The returned policy is fitted on all days. The reported metrics compare a policy fitted on days 1 to 24
    with a no-repositioning baseline on the held-out days.
    """
    observations = repositioning.observe(
        inputs.load_zoned_clean_trips(spark, data_dir, inputs.DISTRICTS)
    )
    output_path = resolve_output_dir(spark, "repositioning", output_dir)
    _write_metrics(
        spark,
        output_path,
        "fares per shift",
        *repositioning.evaluate_policy_on_holdout(observations),
    )
    policy_df = repositioning.compute_optimal_policy(
        repositioning.fit_city_model(observations)
    )
    return policy_df.withColumnsRenamed(
        {"zone": "district", "target": "target_district"}
    )
