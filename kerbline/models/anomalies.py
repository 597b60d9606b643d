"""Anomaly scores for trips that deviate from their peer group: detours, stuck meters and invalid passenger counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import great_circle_km, miles_to_km
from kerbline.operators.trips import DROPOFF_COORDS, PICKUP_COORDS, duration_secs
from kerbline.staging import stage_lookup_table, stage_as_parquet

PEER_GROUP_COLUMNS = ("zone", "length_band", "part_of_day")
# Weight of the prior, as a pseudo-count of trips, when shrinking a group's quartiles toward its parent group's.
PRIOR_TRIPS = 30

# Signal name -> (minimum spread, reason for a low outlier, reason for a high outlier).
SIGNALS = {
    "detour": (0.08, "distance_too_short", "detour"),
    "pace": (0.1, "too_fast", "too_slow"),
    "clock_gap": (0.4, "meter_time_too_long", "meter_time_too_short"),
    "load": (0.35, "too_few_passengers", "too_many_passengers"),
}
STANDARD_NORMAL_IQR = 1.349


def with_signals(trips_df: DataFrame) -> DataFrame:
    """Compute each trip's peer group and approximately log-scaled signals. Requires the pickup ``zone``."""
    direct_km = great_circle_km(*PICKUP_COORDS, *DROPOFF_COORDS)
    # asinh behaves like a logarithm but is also defined for zero and negative readings.
    log_metered = F.asinh(miles_to_km("distance_miles") * 2)
    log_direct = F.asinh(direct_km * 2)
    return trips_df.select(
        "trip_id",
        "zone",
        F.least(F.floor(F.log2(direct_km + 1)), F.lit(5)).alias("length_band"),
        F.floor(F.col("pickup_hour") / 6).alias("part_of_day"),
        (log_metered - log_direct).alias("detour"),
        (F.asinh(duration_secs() / 120) - log_metered).alias("pace"),
        F.asinh(duration_secs() / 60 - F.col("trip_secs") / 60).alias("clock_gap"),
        F.asinh("passengers").alias("load"),
    )


def compute_peer_quartiles(signals_df: DataFrame) -> DataFrame:
    """Compute each signal's quartiles per peer group, as ``norm``. Quartiles are robust to outliers.

    Each length band is shrunk toward the global quartiles, and each peer group toward its band, with more shrinkage
    for smaller groups. Sparse groups thus fall back on trips of similar length, without a minimum group size.
    """
    quartiles = (
        F.percentile_approx(name, [0.25, 0.5, 0.75], 500).alias(name)
        for name in SIGNALS
    )
    grouped = signals_df.groupingSets(
        [PEER_GROUP_COLUMNS, ["length_band"], []], *PEER_GROUP_COLUMNS
    )
    quartiles_df = grouped.agg(
        F.count("*").alias("peers"), F.struct(*quartiles).alias("norm")
    )
    weight = F.col("peers") / (F.col("peers") + PRIOR_TRIPS)
    shrinkage_exprs = (
        F.zip_with(
            f"norm.{name}",
            f"wider.{name}",
            lambda value, prior: prior + weight * (value - prior),
        ).alias(name)
        for name in SIGNALS
    )
    shrunk_quartiles = F.struct(*shrinkage_exprs)
    # The window partitions hold at most a few rows per zone.
    global_prior = F.max(F.when(F.isnull("length_band"), F.col("norm"))).over(
        Window.partitionBy("zone")
    )
    band_prior = F.max(F.when(F.isnull("zone"), shrunk_quartiles)).over(
        Window.partitionBy("length_band")
    )
    with_prior_df = quartiles_df.withColumn("wider", global_prior).withColumn(
        "wider", band_prior
    )
    return with_prior_df.where(F.isnotnull("zone")).select(
        *PEER_GROUP_COLUMNS, shrunk_quartiles.alias("norm")
    )


def _score_signal(signal: str) -> Column:
    min_spread, low_reason, high_reason = SIGNALS[signal]
    quartiles = F.col("norm")[signal]
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / STANDARD_NORMAL_IQR, F.lit(min_spread)
    )
    z_score = (F.col(signal) - quartiles[1]) / spread
    return F.struct(
        F.abs(z_score).alias("score"),
        F.when(z_score < 0, low_reason).otherwise(high_reason).alias("reason"),
    )


def score_trips(trips_df: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return the anomaly ``score``, its ``reason`` and an ``is_anomaly`` flag for each ``trip_id``.

    The score is the largest absolute robust z-score across the signals, relative to the peer group median.
    A peer group shares a pickup zone, part of the day and length band.
    """
    signals_df = stage_as_parquet(with_signals(trips_df))
    return (
        signals_df.join(
            stage_lookup_table(compute_peer_quartiles(signals_df)),
            list(PEER_GROUP_COLUMNS),
        )
        .withColumn("worst", F.greatest(*map(_score_signal, SIGNALS)))
        .select("trip_id", "zone", "worst.*")
        .withColumn("is_anomaly", F.col("score") > threshold)
    )
