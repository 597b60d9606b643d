"""Tests that models beat their holdout baselines, avoid data leakage, and detect injected anomalies."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.models import (
    anomalies,
    clusters,
    duration,
    forecast,
    quick_fare,
    repositioning,
)
from kerbline.operators import trips
from kerbline.plans import inputs, models
from kerbline.plans.inputs_sql import waits_sql, zoned_trips_sql
from tests.builders import make_df, record, records, collect_sorted_tuples


def read_error_metrics(output_dir):
    return json.loads((output_dir / "errors.json").read_text())


def test_duration_model_halves_median_baseline_mae(spark, sql, data_dir, tmp_path):
    query = f"""WITH {zoned_trips_sql()} SELECT trip_id, duration_secs, day(pickup_ts) > 24 AS held_out
                FROM zoned_clean WHERE 'NA' NOT IN (pickup_zone, dropoff_zone) AND duration_secs > 0 ORDER BY 1"""
    labels = sql(query, data_dir).to_pandas()
    ids, actual, predicted = np.array(
        collect_sorted_tuples(
            models.predicted_durations(spark, data_dir, str(tmp_path))
        )
    ).T
    assert read_error_metrics(tmp_path)["model"] == pytest.approx(
        np.abs(actual - predicted).mean()
    )
    assert np.array_equal(
        [ids, actual], labels[labels.held_out][["trip_id", "duration_secs"]].T
    )
    assert predicted.min() > 0
    assert (
        np.abs(actual - predicted).mean()
        <= 0.5 * np.abs(actual - labels[~labels.held_out].duration_secs.median()).mean()
    )


def test_quick_fare_probabilities_beat_base_rate(spark, sql, data_dir):
    query = f"""WITH {zoned_trips_sql()}, {waits_sql("clean")}
                SELECT trip_id, CAST(wait_secs <= 600 AS INT) AS quick, day(dropoff_ts) > 24 AS held_out
                FROM short_waits ORDER BY 1"""
    labels = sql(query, data_dir).to_pandas()
    ids, is_quick, probability = np.array(
        collect_sorted_tuples(models.quick_fare_chances(spark, data_dir))
    ).T
    assert np.array_equal(
        [ids, is_quick], labels[labels.held_out][["trip_id", "quick"]].T
    )
    assert 0 <= probability.min() and probability.max() <= 1
    assert ((is_quick - probability) ** 2).mean() <= 0.9 * (
        (is_quick - labels[~labels.held_out].quick.mean()) ** 2
    ).mean()


def test_forecast_beats_zone_mean_baseline(spark, sql, data_dir):
    query = f"""WITH {zoned_trips_sql()}
    SELECT pickup_zone AS zone, count(*) FILTER (day(pickup_ts) <= 24) / 576 AS mean,
           count(*) FILTER (day(pickup_ts) > 24) AS later
    FROM zoned WHERE pickup_zone <> 'NA' AND pickup_date BETWEEN '2023-01-01' AND '2023-01-31'
    GROUP BY 1 HAVING mean > 0"""
    zone_stats = sql(query, data_dir).to_pandas().set_index("zone")
    predictions = models.demand_forecast(spark, data_dir).toArrow().to_pandas()
    assert (
        len(predictions)
        == len(predictions.drop_duplicates(["zone", "hour_start"]))
        == 168 * len(zone_stats)
    )
    assert (
        predictions.groupby("zone").actual_trips.sum().to_dict()
        == zone_stats.later.to_dict()
    )
    assert predictions.forecast_trips.min() >= 0
    baseline = predictions.zone.map(zone_stats["mean"])
    assert (
        (predictions.actual_trips - predictions.forecast_trips) ** 2
    ).sum() <= 0.7 * ((predictions.actual_trips - baseline) ** 2).sum()


def make_month_of_trips(spark, holdout_factor, days=range(-9, 22)):
    """Build deterministic trips, scaling durations after day 24 of the month by ``holdout_factor``."""
    rng = random.Random(1)
    rows = [
        record(
            trip_id,
            day * 86400,
            rng.randint(100, 900) * (holdout_factor if day > 14 else 1),
            dropoff_longitude=str(rng.uniform(1, 2)),
        )
        for trip_id, day in enumerate(list(days) * 4)
    ]
    location_cols = dict.fromkeys(
        (*duration.LOCATION_COLUMNS, "zone", "district"), F.expr("string(trip_id % 3)")
    )
    return trips.parse_valid_trips(records(spark, rows)).withColumns(
        {**location_cols, "wait_secs": F.col("trip_secs")}
    )


@pytest.mark.parametrize(
    "evaluate", [duration.evaluate_durations, quick_fare.evaluate_quick_fares]
)
def test_holdout_labels_do_not_leak_into_predictions(spark, evaluate):
    original, scaled = (
        evaluate(make_month_of_trips(spark, factor)) for factor in (1, 9)
    )
    assert original.error != scaled.error
    assert [
        row[2] for row in collect_sorted_tuples(original.predictions)
    ] == pytest.approx([row[2] for row in collect_sorted_tuples(scaled.predictions)])


@pytest.mark.parametrize(
    "evaluate", [duration.evaluate_durations, quick_fare.evaluate_quick_fares]
)
@pytest.mark.parametrize("training_trips", [0, 1])
def test_models_handle_empty_or_single_row_training_set(
    spark, evaluate, training_trips
):
    trips_df = make_month_of_trips(spark, 1, days=[0, 20]).where(
        f"trip_id % 2 = 1 OR trip_id < {training_trips}"
    )
    predicted = [
        row[2] for row in collect_sorted_tuples(evaluate(trips_df).predictions)
    ]
    assert len(predicted) == 4 and np.isfinite(predicted).all()


def test_holdout_pickups_do_not_leak_into_forecast(spark):
    with_holdout, without_holdout = (
        collect_sorted_tuples(
            forecast.forecast_demand(trips_df, dt.date(2023, 1, 1), 24).predictions,
            "zone",
            "hour_start",
            F.round("forecast_trips", 9),
        )
        for trips_df in (
            make_month_of_trips(spark, 1),
            make_month_of_trips(spark, 1).where("trip_id % 31 < 24"),
        )
    )
    assert with_holdout == without_holdout


def test_clusters_are_compact_and_converged(spark, sql, data_dir):
    query = f"""WITH {zoned_trips_sql()}
                SELECT trip_id, pickup_lon, pickup_lat FROM zoned_clean WHERE pickup_zone <> 'NA' ORDER BY 1"""
    pickups = sql(query, data_dir).to_pandas().to_numpy()
    assignments = np.array(
        collect_sorted_tuples(models.pickup_clusters(spark, data_dir))
    )
    assert np.array_equal(assignments[:, 0], pickups[:, 0])
    points = pickups[:, 1:]
    cluster_ids = assignments[:, 1]
    centres = np.unique(assignments[:, 2:], axis=0)
    costs = ((points - assignments[:, 2:]) ** 2).sum(axis=1)
    assert len(centres) == 20 and set(cluster_ids) == set(range(20))
    assert np.allclose(
        costs,
        ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1),
        rtol=1e-12,
        atol=0,
    )
    assert costs.sum() <= 0.1 * len(points) * points.var(axis=0).sum()
    assert (
        sum(
            (cluster_ids == n).sum() * points[cluster_ids == n].var(axis=0).sum()
            for n in range(20)
        )
        > 0.99 * costs.sum()
    )


@pytest.mark.parametrize("distinct", [3, 21])
def test_fit_centres_handles_few_closely_spaced_points(spark, distinct):
    pickups_df = make_df(
        spark,
        [(1 + 2.0**-n, 1.0) for n in range(distinct)] * 3,
        "pickup_lon double, pickup_lat double",
    )
    assert len(set(clusters.fit_centres(pickups_df))) == min(distinct, 20)


def test_injected_anomalies_are_flagged_with_correct_reason(spark, data_dir):
    # Inject each type of synthetic anomaly into 1 in 200 trips.
    bucket = F.col("trip_id") % 200
    corrupted_df = inputs.clean_trips(spark, data_dir).withColumns(
        {
            "distance_miles": F.when(
                bucket == 0, F.col("distance_miles") * 3 + 1
            ).otherwise(F.col("distance_miles")),
            "trip_secs": F.when(bucket == 1, F.col("trip_secs") + 1800).otherwise(
                F.col("trip_secs")
            ),
            "passengers": F.when(bucket == 2, 80).otherwise(F.col("passengers")),
        }
    )
    scores = (
        anomalies.score_trips(
            inputs.zone_index(spark, data_dir).label(
                corrupted_df, zone=trips.PICKUP_COORDS
            )
        )
        .toArrow()
        .to_pandas()
    )
    assert len(scores) == corrupted_df.count() and np.isfinite(scores.score).all()
    for bucket_id, reason in enumerate(
        ["detour", "meter_time_too_long", "too_many_passengers"]
    ):
        injected = scores[scores.trip_id % 200 == bucket_id]
        assert (injected.is_anomaly & (injected.reason == reason)).mean() > 0.9
    assert scores[scores.trip_id % 200 > 2].is_anomaly.mean() < 0.04


def test_policy_moves_only_when_wait_exceeds_mean_fare_cycle(spark):
    # Each tuple is (origin, destination, trip seconds, subsequent wait seconds). Fares from the outer zones return
    # to the hub and take as long as driving there empty, so staying is optimal if and only if the wait is shorter
    # than the mean trip plus wait time (about 1,300 seconds).
    trip_cycle = [
        ("hub", "hub", 300, 60),
        ("hub", "near", 300, 2400),
        ("near", "hub", 300, 60),
        ("hub", "far", 1700, 600),
        ("far", "hub", 1700, 60),
    ]
    rows, elapsed_secs = [], 0
    for trip_id, (origin, destination, trip_secs, wait_secs) in enumerate(
        trip_cycle * 300
    ):
        rows.append(
            record(
                trip_id,
                elapsed_secs,
                trip_secs,
                medallion=origin,
                vendor_id=destination,
            )
        )
        elapsed_secs += trip_secs + wait_secs
    labelled_df = trips.parse_valid_trips(records(spark, rows)).withColumnsRenamed(
        {"medallion": "pickup_zone", "vendor_id": "dropoff_zone"}
    )
    policy = repositioning.compute_optimal_policy(
        repositioning.fit_city_model(repositioning.observe(labelled_df))
    ).collect()
    assert len(policy) == 3 * 24
    assert {(row.zone, row.action, row.target) for row in policy} == {
        ("hub", "stay", "hub"),
        ("near", "move", "hub"),
        ("far", "stay", "far"),
    }
    assert all(
        row.secs_saved > 0 if row.action == "move" else row.secs_saved == 0
        for row in policy
    )


def test_policy_matches_brute_force_over_a_shift(spark):
    rng = random.Random(2)
    zones = "abcd"
    shift_hours = 3
    waits = {
        (zone, hour): rng.uniform(60, 3000) for zone in zones for hour in range(24)
    }
    # All zones share the same fare distribution, so shrinkage toward the citywide mean has no effect.
    fares = [(target, rng.uniform(1, 9), rng.uniform(200, 2000)) for target in zones]
    moves = {
        (zone, target): rng.uniform(100, 4000)
        for zone in zones
        for target in zones[1:]
        if zone != target
    }

    def compute_expected_policy(start_hour):
        free_values, wait_values = (
            {
                (zone, hours_left): 0.0
                for zone in zones
                for hours_left in range(shift_hours + 1)
            }
            for _ in range(2)
        )

        def interpolate_value(secs, values, zone):
            remaining = max(hours_left - secs / 3600, 0)
            return (1 - remaining % 1) * values[
                zone, math.floor(remaining)
            ] + remaining % 1 * values[zone, math.ceil(remaining)]

        best_targets = {}
        for hours_left in range(1, shift_hours + 1):
            for zone in zones * 60:
                transitions = [
                    (
                        waits[zone, (start_hour + shift_hours - hours_left) % 24]
                        + secs,
                        target,
                    )
                    for target, _, secs in fares
                ]
                outcomes = [
                    min(hours_left * 3600 / secs, 1)
                    + interpolate_value(secs, free_values, target)
                    for secs, target in transitions
                ]
                wait_values[zone, hours_left] = np.average(
                    outcomes, weights=[count for _, count, _ in fares]
                )
                actions = [
                    (0, zone),
                    *(
                        (secs, target)
                        for (origin, target), secs in moves.items()
                        if origin == zone
                    ),
                ]
                free_values[zone, hours_left], best_targets[zone] = max(
                    (interpolate_value(secs, wait_values, target), target)
                    for secs, target in actions
                )
        return [
            (
                zone,
                start_hour,
                best_targets[zone],
                pytest.approx(free_values[zone, shift_hours]),
            )
            for zone in zones
        ]

    states = [(*state, secs, 1) for state, secs in waits.items()]
    city_model = repositioning.CityModel(
        make_df(spark, states, "zone string, hour long, wait_secs double, waits long"),
        make_df(
            spark,
            [
                (zone, 0, target, count, count * secs)
                for zone in zones
                for target, count, secs in fares
            ],
            "zone string, hour long, target string, trips double, total_secs double",
        ),
        make_df(
            spark,
            [(*pair, secs) for pair, secs in moves.items()],
            "zone string, target string, move_secs double",
        ),
    )
    actual = collect_sorted_tuples(
        repositioning.compute_optimal_policy(city_model, shift_hours),
        "zone",
        "hour",
        "target",
        "fares_per_shift",
    )
    assert actual == sorted(
        (
            row
            for start_hour in range(24)
            for row in compute_expected_policy(start_hour)
        ),
        key=lambda row: row[:2],
    )
    assert {zone == target for zone, _, target, _ in actual} == {True, False}


def test_sample_policy_beats_stay_baseline_on_holdout(spark, data_dir, tmp_path):
    policy = models.repositioning_policy(spark, data_dir, str(tmp_path)).collect()
    assert (
        len({row[:2] for row in policy})
        == len(policy)
        == 24 * len({row.district for row in policy})
    )
    assert all(
        row.secs_saved >= 0 and (row.action == "stay") == (row.move_secs == 0)
        for row in policy
    )
    assert (
        read_error_metrics(tmp_path)["model"] > read_error_metrics(tmp_path)["baseline"]
    )


def test_peer_group_weight_increases_with_sample_size(spark):
    groups = {
        "usual": (9000, 0.0),
        **{f"{size} trips": (size, 1.0) for size in (1, 29, 30, 90)},
    }
    rows = [
        (zone, 0, 0, *[value] * 4)
        for zone, (size, value) in groups.items()
        for _ in range(size)
    ]
    schema = "zone string, length_band long, part_of_day long"
    schema += "".join(f", {signal} double" for signal in anomalies.SIGNALS)
    medians_df = anomalies.compute_peer_quartiles(
        make_df(spark, rows, schema)
    ).selectExpr("zone", "norm.pace[1]")
    assert [median for _, median in collect_sorted_tuples(medians_df)] == pytest.approx(
        [1 / 31, 29 / 59, 30 / 60, 90 / 120, 0]
    )


def test_every_clean_sample_trip_gets_a_score(spark, small_data_dir):
    scores = collect_sorted_tuples(
        models.anomaly_scores(spark, small_data_dir), "trip_id", "score"
    )
    clean_ids = collect_sorted_tuples(
        inputs.clean_trips(spark, small_data_dir), "trip_id"
    )
    assert [(trip_id,) for trip_id, score in scores if score >= 0] == clean_ids
