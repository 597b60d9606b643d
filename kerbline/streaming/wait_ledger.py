"""Incremental wait statistics that stay exact when trips arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.measures import date_of, epoch_day
from kerbline.operators.trips import TRIP_LIMIT_SECS
from kerbline.operators.waits import (
    BREAK_SECS,
    filter_waits_between_fares,
    compute_waits,
)
from kerbline.sources.stored_table import StoredTable
from kerbline.staging import stage_lookup_table, stage, stage_with_metrics

# Exclusive upper bound on the time between the pickups of two clean trips separated by a qualifying wait.
MAX_LOOKAROUND_SECS = TRIP_LIMIT_SECS + BREAK_SECS

TRIPS_SCHEMA = "trip_id long, license string, pickup_ts timestamp, dropoff_ts timestamp, zone string"
AGGREGATES_SCHEMA = (
    "zone string, dropoff_date date, waits long, secs long, squared_secs decimal(38,0)"
)


class IncrementalWaitAggregator:
    """Stores the trips seen so far, and the count, sum and sum of squares of their waits per zone and date.

    A late trip splits a wait that has already been aggregated. Each batch therefore retracts the waits between
    nearby stored trips, and adds the waits recomputed with the new trips included. The sums are integers, which
    makes this exact. Storing the trips in a table rather than in per-licence streaming state lets a hot key (a
    licence shared by many cabs) be spread across tasks.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(name: str, schema: str, partition: Column) -> StoredTable:
            return StoredTable(
                spark,
                f"{folder}/{name}",
                StructType.fromDDL(schema),
                partition,
                labels_kept=1,
            )

        self.trips = open_table("trips", TRIPS_SCHEMA, epoch_day("pickup_ts"))
        self.sums = open_table("wait_sums", AGGREGATES_SCHEMA, F.year("dropoff_date"))

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Ingest a batch of clean trips. Retrying the latest batch with the same label is idempotent."""
        batch_df, metrics = stage_with_metrics(
            batch_df, days=F.collect_set(epoch_day("pickup_ts"))
        )
        # Update the sums first, because the deltas are computed against the trips table as it was before this batch.
        if label not in self.sums.applied():
            stored_df = self.trips.read(
                {day + offset for day in metrics["days"] for offset in (-1, 0, 1)}
            )
            self.sums.merge(
                _compute_deltas(stored_df, batch_df),
                lambda sums_df, deltas_df: _sum_by_zone_and_date(
                    sums_df.unionByName(deltas_df)
                ),
                [label],
            )
        self.trips.append(batch_df, [label])

    def statistics(self) -> DataFrame:
        """Return ``waits``, ``avg_wait_secs`` and the sample ``stddev_wait_secs`` per ``zone`` and ``dropoff_date``."""
        variance_numerator = (
            "double(waits * squared_secs - CAST(secs AS DECIMAL(19)) * secs)"
        )
        return (
            self.sums.read()
            .where("waits > 0")
            .selectExpr(
                "zone",
                "dropoff_date",
                "waits",
                "secs / waits AS avg_wait_secs",
                f"sqrt(try_divide({variance_numerator}, waits * (waits - 1D))) AS stddev_wait_secs",
            )
        )


def _compute_deltas(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    period = F.floor(F.unix_seconds("pickup_ts") / MAX_LOOKAROUND_SECS)
    affected_keys_df = batch_df.select(
        "license", F.explode(F.sequence(period - 1, period + 1)).alias("period")
    ).distinct()
    nearby_df = stored_df.withColumn("period", period).join(
        stage_lookup_table(affected_keys_df), ["license", "period"], "left_semi"
    )
    signed_nearby_df = nearby_df.select(
        *batch_df.columns, F.explode(F.lit([-1, 1])).alias("sign")
    )
    snapshots_df = stage(
        signed_nearby_df.unionByName(batch_df.withColumn("sign", F.lit(1)))
    )
    deltas_df = filter_waits_between_fares(
        compute_waits(snapshots_df, key=("license", "sign"))
    ).select(
        "zone",
        date_of("dropoff_ts").alias("dropoff_date"),
        F.col("sign").alias("waits"),
        F.expr("sign * wait_secs AS secs"),
        F.expr("CAST(sign * wait_secs * wait_secs AS DECIMAL(38)) AS squared_secs"),
    )
    return _sum_by_zone_and_date(deltas_df)


def _sum_by_zone_and_date(df: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("waits", "secs", "squared_secs"))
    return df.groupBy("zone", "dropoff_date").agg(*totals)
