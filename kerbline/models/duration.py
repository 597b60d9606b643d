"""Predict trip duration from the pickup location, drop-off location and pickup time."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import great_circle_km, hour_of_day, is_weekend
from kerbline.models.encoding import with_encoded_features
from kerbline.models.holdout import Evaluation, is_training_day
from kerbline.operators.ranking import compute_summary_stats
from kerbline.operators.trips import (
    DROPOFF_COORDS,
    PICKUP_COORDS,
    TRIP_LIMIT_SECS,
    duration_secs,
)
from kerbline.staging import stage_as_parquet

LOCATION_COLUMNS = (
    "pickup_zone",
    "dropoff_zone",
    "pickup_district",
    "dropoff_district",
)
DISTANCE_OFFSET_KM = 0.2
DEFAULT_DURATION_SECS = 600.0


def _with_features(trips: DataFrame) -> DataFrame:
    corner = (DROPOFF_COORDS[0], PICKUP_COORDS[1])
    log_manhattan_km = F.log(
        great_circle_km(*PICKUP_COORDS, *corner)
        + great_circle_km(*corner, *DROPOFF_COORDS)
        + DISTANCE_OFFSET_KM
    )
    return trips.withColumns(
        {
            "log_direct_km": F.log(
                great_circle_km(*PICKUP_COORDS, *DROPOFF_COORDS) + DISTANCE_OFFSET_KM
            ),
            "log_street_km": log_manhattan_km,
            "log_street_km_squared": log_manhattan_km**2,
            "time_slot": hour_of_day("pickup_ts")
            + 24 * is_weekend("pickup_ts").cast("int"),
        }
    )


@dataclass(frozen=True)
class DurationModel:
    """A ridge regression of log duration in seconds, so that hour and location have multiplicative effects.

    For up to a few thousand locations it is solved with the normal equations, in one pass over the trips.
    """

    regression: PipelineModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit on trips with both endpoints, :data:`LOCATION_COLUMNS`, ``pickup_ts`` and positive ``actual_secs``."""
        if trips.isEmpty():
            return cls(None)
        ridge = LinearRegression(regParam=1e-4)
        distance_cols = ("log_direct_km", "log_street_km", "log_street_km_squared")
        pipeline = with_encoded_features(
            ridge, (*LOCATION_COLUMNS, "time_slot"), distance_cols
        )
        return cls(
            pipeline.fit(
                _with_features(trips).withColumn("label", F.log("actual_secs"))
            )
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_secs``, clamped between one second and the maximum plausible trip duration."""
        if self.regression is None:
            return trips.withColumn("predicted_secs", F.lit(DEFAULT_DURATION_SECS))
        log_secs = F.least(
            F.greatest("prediction", F.lit(0.0)), F.lit(math.log(TRIP_LIMIT_SECS))
        )
        scored_df = self.regression.transform(_with_features(trips))
        return scored_df.select(*trips.columns, F.exp(log_secs).alias("predicted_secs"))


def evaluate_durations(trips: DataFrame) -> Evaluation:
    """Train on the first days of the month and evaluate on the rest. The baseline is the training median."""
    labelled_df = trips.where(duration_secs() > 0).withColumn(
        "actual_secs", duration_secs()
    )
    labelled_df = stage_as_parquet(
        labelled_df.select(
            "trip_id",
            "actual_secs",
            "pickup_ts",
            *PICKUP_COORDS,
            *DROPOFF_COORDS,
            *LOCATION_COLUMNS,
        )
    )
    train_df = labelled_df.where(is_training_day("pickup_ts"))
    test_df = labelled_df.where(~is_training_day("pickup_ts"))
    median = compute_summary_stats(train_df, "actual_secs").first()["median"]
    actual = F.col("actual_secs")
    return Evaluation.of(
        DurationModel.fit(train_df)
        .predict(test_df)
        .select("trip_id", "actual_secs", "predicted_secs"),
        "mean absolute error in seconds",
        F.abs(actual - F.col("predicted_secs")),
        F.abs(actual - F.lit(median)),
    )
