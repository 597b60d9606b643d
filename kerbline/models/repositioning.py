"""Compute a stay-or-move policy for idle drivers that maximizes the expected number of fares per shift.

The model is fitted on trips and has three parts: wait times per zone and hour, fare destinations and durations per
zone and hour, and the shortest repositioning time between any two zones. A state's value is the expected number of
fares in the rest of the shift. It is computed by backward induction from the end of the shift, running value
iteration to convergence for each hour. Spark solves the shifts for the 24 start hours in parallel. Every model
table has one row per zone or zone pair and hour, regardless of the number of trips.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import SECS_PER_HOUR, hour_of_day
from kerbline.graphs import shortest_paths
from kerbline.models.holdout import is_training_day
from kerbline.operators.trips import duration_secs, has_known_zones
from kerbline.operators.waits import (
    TRIP_ORDER,
    filter_waits_between_fares,
    compute_waits,
)
from kerbline.operators.zones import NO_ZONE
from kerbline.staging import distribute_package, shuffled, stage, stage_as_parquet

HOURS_PER_DAY = 24
SHIFT_HOURS = 8
# Pseudo-counts that shrink estimates based on few waits or fares toward the parent group's estimate.
PRIOR_WAITS = PRIOR_FARES = 10
DEFAULT_WAIT_SECS = 900.0
CONVERGENCE_TOLERANCE = 1e-7
POLICY_SCHEMA = """zone string, hour long, target string, move_secs double, wait_secs double, waits double,
    fares_per_shift double, fares_if_waiting_here double, fares_if_never_moving double"""


class TripAggregates(NamedTuple):
    """Trip aggregates, split into training and holdout days by ``is_training``.

    ``fares`` has the ``trips`` and ``total_secs`` from each ``zone`` and ``hour`` to a ``target``. ``waits`` has
    the number of ``waits`` and the total seconds ``waited`` per ``zone`` and ``hour``.
    """

    fares: DataFrame
    waits: DataFrame

    def where(self, condition: str) -> TripAggregates:
        """Filter both tables by a SQL condition."""
        return TripAggregates(self.fares.where(condition), self.waits.where(condition))

    def zones(self) -> DataFrame:
        """Return each distinct ``zone`` in which a fare starts or ends."""
        return self.fares.selectExpr("explode(array(zone, target)) AS zone").distinct()


class CityModel(NamedTuple):
    """The transition model: expected wait times, fares and repositioning times.

    ``waits`` has ``wait_secs`` and the observed number of ``waits`` for every ``zone`` and ``hour``. ``fares`` is as
    in :class:`TripAggregates`, and ``moves`` has the ``move_secs`` from each ``zone`` to every reachable ``target``.
    """

    waits: DataFrame
    fares: DataFrame
    moves: DataFrame


def observe(trips_df: DataFrame) -> TripAggregates:
    """Aggregate cleaned, zone-labelled trips into the totals used to fit the model."""
    trips_df = stage_as_parquet(
        trips_df.select(
            "license", *TRIP_ORDER, "dropoff_ts", "pickup_zone", "dropoff_zone"
        )
    )

    def build_group_keys(zone_col: str, timestamp_col: str) -> list[Column]:
        columns = {
            "zone": F.col(zone_col),
            "hour": hour_of_day(timestamp_col),
            "is_training": is_training_day(timestamp_col),
        }
        return [column.alias(name) for name, column in columns.items()]

    fares_df = (
        trips_df.where(has_known_zones() & (duration_secs() > 0))
        .groupBy(
            *build_group_keys("pickup_zone", "pickup_ts"),
            F.col("dropoff_zone").alias("target"),
        )
        .agg(F.count("*").alias("trips"), F.sum(duration_secs()).alias("total_secs"))
    )
    waits_df = (
        filter_waits_between_fares(compute_waits(trips_df))
        .where(F.col("dropoff_zone") != NO_ZONE)
        .groupBy(*build_group_keys("dropoff_zone", "dropoff_ts"))
        .agg(F.count("*").alias("waits"), F.sum("wait_secs").alias("waited"))
    )
    return TripAggregates(stage(fares_df), stage(waits_df))


def fit_city_model(
    aggregates: TripAggregates,
    zones_df: DataFrame | None = None,
    moves_df: DataFrame | None = None,
) -> CityModel:
    """Fit a city model on trip aggregates, deriving the zones and move times from them unless provided."""
    waits_df = _estimate_wait_times(
        aggregates.waits, aggregates.zones() if zones_df is None else zones_df
    )
    return CityModel(
        stage(waits_df),
        aggregates.fares.drop("is_training"),
        _estimate_move_times(aggregates.fares) if moves_df is None else moves_df,
    )


def _estimate_move_times(fares_df: DataFrame) -> DataFrame:
    """Estimate move times as shortest paths, weighting each edge by its mean fare duration over both directions."""
    bidirectional_df = fares_df.selectExpr(
        "stack(2, zone, target, target, zone) AS (src, dst)", "trips", "total_secs"
    )
    edges_df = (
        bidirectional_df.where("src != dst")
        .groupBy("src", "dst")
        .agg(F.expr("ceil(sum(total_secs) / sum(trips)) cost"))
    )
    return shortest_paths(stage(edges_df)).toDF("zone", "target", "move_secs")


def _estimate_wait_times(waits_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Estimate ``wait_secs`` for all zones and hours, applying smoothed corrections by hour, by zone, then by both."""
    totals_df = waits_df.groupBy("zone", "hour").agg(
        F.sum("waits").alias("waits"), F.sum("waited").alias("waited")
    )
    states_df = zones_df.selectExpr(
        "zone", f"explode(sequence(0L, {HOURS_PER_DAY - 1}L)) AS hour"
    )
    estimates_df = states_df.join(shuffled(totals_df), ["zone", "hour"], "left").fillna(
        0
    )
    estimates_df = estimates_df.withColumn("wait_secs", F.lit(DEFAULT_WAIT_SECS))
    estimate = F.col("wait_secs")
    for partition_cols in (["hour"], ["zone"], ["zone", "hour"]):
        window = Window.partitionBy(*partition_cols)
        prior = PRIOR_WAITS * F.avg(estimate).over(window)
        correction = (F.sum("waited").over(window) + prior) / (
            F.sum(F.col("waits") * estimate).over(window) + prior
        )
        estimates_df = estimates_df.withColumn("wait_secs", estimate * correction)
    return estimates_df.select("zone", "hour", "wait_secs", "waits")


def compute_optimal_policy(
    model: CityModel, shift_hours: int = SHIFT_HOURS
) -> DataFrame:
    """Compute the optimal action per ``zone`` and ``hour`` for a driver at the start of a shift.

    ``action`` is stay or move, ``target`` the zone to wait in, ``move_secs`` the travel time and ``wait_secs`` the
    expected wait there. ``fares_per_shift`` is the expected fare count under the policy, and ``secs_saved`` the gain
    over waiting in place, as working time. The policy is for a single cab: it ignores fleet-wide effects.
    """
    return _solve_all_shifts(model, shift_hours).selectExpr(
        "zone",
        "hour",
        "IF(target = zone, 'stay', 'move') AS action",
        "target",
        "move_secs",
        "wait_secs",
        f"{shift_hours * SECS_PER_HOUR} * (1 - try_divide(fares_if_waiting_here, fares_per_shift)) AS secs_saved",
        "fares_per_shift",
    )


def evaluate_policy_on_holdout(
    aggregates: TripAggregates, shift_hours: int = SHIFT_HOURS
) -> tuple[float | None, float | None]:
    """Return the expected fares per shift under the holdout model, for the trained policy and a never-move baseline.

    Start states are weighted by where and when drivers became free on the holdout days. Both values are None if
    there is no holdout data.
    """
    train_model = fit_city_model(aggregates.where("is_training"), aggregates.zones())
    policy_df = compute_optimal_policy(train_model, shift_hours).selectExpr(
        "zone", "hour", "target AS advice"
    )
    test_model = fit_city_model(
        aggregates.where("NOT is_training"), aggregates.zones(), train_model.moves
    )
    with_policy_df = test_model.waits.join(
        shuffled(policy_df), ["zone", "hour"], "left"
    )
    with_policy_df = with_policy_df.withColumn("advice", F.coalesce("advice", "zone"))
    state_values_df = _solve_all_shifts(
        test_model._replace(waits=with_policy_df), shift_hours
    )
    mean_exprs = (
        f"try_divide(sum(waits * {name}), sum(waits))"
        for name in ("fares_per_shift", "fares_if_never_moving")
    )
    return tuple(state_values_df.selectExpr(*mean_exprs).first())


def _solve_all_shifts(model: CityModel, shift_hours: int) -> DataFrame:
    """Solve one shift per start hour from its hourly waits and fares, the fares pooled over all hours and the moves."""
    distribute_package(model.waits.sparkSession)
    pooled_df = model.fares.groupBy("zone", "target").agg(
        *(F.sum(name).alias(name) for name in ("trips", "total_secs"))
    )
    combined_df = model.waits
    for df in (model.fares, pooled_df, model.moves):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    exploded_df = combined_df.withColumn(
        "start", F.explode(F.lit(list(range(HOURS_PER_DAY))))
    )
    shift_inputs_df = exploded_df.where(
        f"hour IS NULL OR pmod(hour - start, {HOURS_PER_DAY}) < {shift_hours}"
    )
    num_partitions = min(
        HOURS_PER_DAY, model.waits.sparkSession.sparkContext.defaultParallelism
    )
    shifts = shift_inputs_df.repartition(num_partitions, "start").groupBy("start")
    return shifts.applyInPandas(
        lambda shift_pdf: _solve_shift(shift_pdf, shift_hours), POLICY_SCHEMA
    )


def _solve_shift(shift_pdf: pd.DataFrame, shift_hours: int) -> pd.DataFrame:
    states_pdf = shift_pdf.dropna(subset="wait_secs").sort_values("zone")
    fares_pdf = shift_pdf.dropna(subset="trips")
    if fares_pdf.empty:
        return pd.DataFrame()
    zones = pd.Index(states_pdf["zone"].unique())
    zone_indices = np.arange(len(zones))

    def build_zone_matrix(pairs_pdf: pd.DataFrame, column: str) -> np.ndarray:
        totals = np.zeros((len(zones), len(zones)))
        np.add.at(
            totals,
            tuple(zones.get_indexer(pairs_pdf[key]) for key in ("zone", "target")),
            pairs_pdf[column].to_numpy(),
        )
        return totals

    def estimate_transitions(
        observed_pdf: pd.DataFrame, prior: np.ndarray
    ) -> np.ndarray:
        """Return the smoothed zone-to-target transition probabilities and the probability-weighted fare seconds."""
        totals = (
            np.array(
                [
                    build_zone_matrix(observed_pdf, "trips"),
                    build_zone_matrix(observed_pdf, "total_secs"),
                ]
            )
            + PRIOR_FARES * prior
        )
        return totals / totals[0].sum(axis=1, keepdims=True)

    move_secs = build_zone_matrix(shift_pdf.dropna(subset="move_secs"), "move_secs")
    move_secs[(move_secs == 0) & (zone_indices != zone_indices[:, None])] = np.inf
    pooled_pdf = fares_pdf[fares_pdf["hour"].isna()]
    city_totals = np.array(
        [
            build_zone_matrix(pooled_pdf, name).sum(axis=0, keepdims=True)
            for name in ("trips", "total_secs")
        ]
    )
    zone_prior = estimate_transitions(pooled_pdf, city_totals / city_totals[0].sum())

    policy_values = _ShiftValueFunction(move_secs)
    baseline_values = _ShiftValueFunction(move_secs)
    for hour in (shift_pdf["start"].iloc[0] + np.arange(shift_hours))[
        ::-1
    ] % HOURS_PER_DAY:
        hour_pdf = states_pdf[states_pdf["hour"] == hour]
        transition_probs, weighted_secs = estimate_transitions(
            fares_pdf[fares_pdf["hour"] == hour], zone_prior
        )
        demand = (
            hour_pdf["wait_secs"].to_numpy(),
            transition_probs,
            weighted_secs / np.maximum(transition_probs, 1e-300),
        )
        baseline_values.prepend_hour(*demand, advice=zone_indices)
        target = policy_values.prepend_hour(
            *demand,
            advice=(
                zones.get_indexer(hour_pdf["advice"]) if "advice" in hour_pdf else None
            ),
        )
    return hour_pdf[["zone", "hour", "waits"]].assign(
        target=zones[target],
        move_secs=move_secs[zone_indices, target],
        wait_secs=hour_pdf["wait_secs"].to_numpy()[target],
        fares_per_shift=policy_values.free[-1],
        fares_if_waiting_here=policy_values.waiting[-1],
        fares_if_never_moving=baseline_values.free[-1],
    )


class _ShiftValueFunction:
    """Expected remaining fares, indexed by whole hours left and zone, for a driver who is ``free`` or starts ``waiting``."""

    def __init__(self, move_secs: np.ndarray):
        self.move_secs = move_secs
        self.zones = np.arange(len(move_secs))
        self.free = self.waiting = np.zeros((1, len(move_secs)))

    def prepend_hour(
        self,
        wait_secs: np.ndarray,
        transition_probs: np.ndarray,
        fare_secs: np.ndarray,
        advice: np.ndarray | None,
    ) -> np.ndarray:
        """Extend the shift back one hour and return each zone's target: ``advice`` if given, else the optimal one."""
        self.free, self.waiting = (
            np.vstack([values, values[-1]]) for values in (self.free, self.waiting)
        )
        busy_secs = wait_secs[:, None] + fare_secs
        # Prorate a fare that runs past the end of the shift by the fraction of its time within the shift.
        reward = np.minimum((len(self.free) - 1) * SECS_PER_HOUR / busy_secs, 1)
        value_after_fare = self._on_arrival(busy_secs)
        value_after_move = self._on_arrival(self.move_secs)
        while True:
            self.waiting[-1] = (
                transition_probs * (reward + value_after_fare(self.free))
            ).sum(axis=1)
            action_values = value_after_move(self.waiting)
            target = action_values.argmax(axis=1) if advice is None else advice
            max_delta = np.abs(action_values[self.zones, target] - self.free[-1]).max()
            self.free[-1] = action_values[self.zones, target]
            if max_delta <= CONVERGENCE_TOLERANCE:
                return target

    def _on_arrival(self, secs: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that gives each target's value after ``secs``, interpolating between whole hours."""
        hours_left = np.maximum(len(self.free) - 1 - secs / SECS_PER_HOUR, 0)
        lower_index, upper_index = (
            round_fn(hours_left).astype(int) * len(self.zones) + self.zones
            for round_fn in (np.floor, np.ceil)
        )
        upper_weight = hours_left % 1
        lower_weight = 1 - hours_left % 1
        return lambda values: lower_weight * values.take(
            lower_index
        ) + upper_weight * values.take(upper_index)
