"""Model evaluation on held-out days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.measures import date_of
from kerbline.staging import stage_with_metrics

LAST_TRAINING_DAY = 24


@dataclass(frozen=True)
class Evaluation:
    """Holdout ``predictions``, their mean ``error`` and a naive baseline's. Errors are None for an empty test set."""

    predictions: DataFrame
    metric: str
    error: float | None
    baseline_error: float | None

    @classmethod
    def of(
        cls,
        predictions_df: DataFrame,
        metric: str,
        error: Column,
        baseline_error: Column,
    ) -> Evaluation:
        """Stage the predictions and compute the mean of each per-row error expression."""
        staged_df, metrics = stage_with_metrics(
            predictions_df, error=F.avg(error), baseline=F.avg(baseline_error)
        )
        return cls(staged_df, metric, metrics["error"], metrics["baseline"])


def is_training_day(timestamp_col: str, last_day: int = LAST_TRAINING_DAY) -> Column:
    """Return whether a timestamp is in the training split: days 1 to ``last_day`` of each month."""
    return F.dayofmonth(date_of(timestamp_col)) <= last_day
