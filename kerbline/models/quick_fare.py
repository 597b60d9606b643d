"""Predict the probability of a short wait for the next fare from the drop-off location and time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import hour_of_day, is_weekend
from kerbline.models.encoding import (
    get_category_coefficients,
    sum_category_coefficients,
    with_encoded_features,
)
from kerbline.models.holdout import Evaluation, is_training_day
from kerbline.staging import stage, stage_with_metrics

QUICK_FARE_THRESHOLD_SECS = 600
FEATURE_COLUMNS = ("zone", "district", "hour", "weekend")

# Precision of the normal prior on each coefficient, in log odds. It matters only for locations with little data.
PRIOR_PRECISION = 2.0


def _with_time_features(dropoffs_df: DataFrame) -> DataFrame:
    return dropoffs_df.withColumns(
        {
            "hour": hour_of_day("dropoff_ts"),
            "weekend": is_weekend("dropoff_ts").cast("int"),
        }
    )


@dataclass(frozen=True)
class QuickFareModel:
    """A logistic regression on borough, district, hour and weekend.

    All features are categorical, so waits are pre-aggregated into counts per feature combination and label. The
    solver iterates over these weighted rows, whose number does not grow with the trip count.
    """

    intercept: float
    effects: Mapping[str, Mapping[str, float]]

    @classmethod
    def fit(cls, waits: DataFrame) -> QuickFareModel:
        """Fit on rows with ``zone``, ``district``, ``dropoff_ts`` and the ``quick`` label."""
        counts_df = (
            _with_time_features(waits)
            .groupBy(*FEATURE_COLUMNS, F.col("quick").cast("double").alias("label"))
            .count()
        )
        counts_df, metrics = stage_with_metrics(counts_df, waits=F.sum("count"))
        if not metrics["waits"]:
            return cls(0.0, {})
        classifier = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=PRIOR_PRECISION / metrics["waits"],
            standardization=False,
            tol=1e-4,
        )
        pipeline_model = with_encoded_features(classifier, FEATURE_COLUMNS).fit(
            counts_df
        )
        return cls(
            pipeline_model.stages[-1].intercept,
            get_category_coefficients(pipeline_model),
        )

    def predict(self, dropoffs_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a quick fare."""
        log_odds = self.intercept + sum_category_coefficients(self.effects)
        return _with_time_features(dropoffs_df).select(
            *dropoffs_df.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )


def evaluate_quick_fares(
    waits: DataFrame, quick_secs: int = QUICK_FARE_THRESHOLD_SECS
) -> Evaluation:
    """Train on the first days of the month and evaluate on the rest. The baseline is the training positive rate."""
    is_quick = (F.col("wait_secs") <= quick_secs).alias("quick")
    waits = stage(waits.select("trip_id", "zone", "district", "dropoff_ts", is_quick))
    train_df = waits.where(is_training_day("dropoff_ts"))
    test_df = waits.where(~is_training_day("dropoff_ts"))
    label = F.col("quick").cast("double")
    positive_rate = train_df.agg(F.avg(label)).first()[0]
    return Evaluation.of(
        QuickFareModel.fit(train_df)
        .predict(test_df)
        .select("trip_id", "quick", "probability"),
        "mean squared error of the probability",
        (label - F.col("probability")) ** 2,
        (label - F.lit(positive_rate)) ** 2,
    )
