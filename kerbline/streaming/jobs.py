"""Structured Streaming jobs. Each stores its tables and checkpoints under one ``folder``.

A job can be stopped at any point and restarted without losing or duplicating rows: appends go through
Spark's file sink, and updates are labelled with their batch id in a :class:`StoredTable`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbline.functions.measures import (
    SECS_PER_HOUR,
    as_utc,
    try_sum_counts,
    epoch_day,
    miles_to_km,
)
from kerbline.operators import speed
from kerbline.operators.demand import filter_pickups_in_zones
from kerbline.operators.drivers import has_driver
from kerbline.operators.features import decode_geometry_collections, readable
from kerbline.operators.routes import route_km
from kerbline.operators.trips import (
    DROPOFF_COORDS,
    clean_trips,
    parse_valid_trips,
    filter_failed_records,
    parse_records,
)
from kerbline.operators.zones import ZoneIndex
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.tables import RAW_TRIP_COLUMNS
from kerbline.staging import stage
from kerbline.streaming.route_matcher import join_once_per_trip
from kerbline.streaming.runner import append_to
from kerbline.streaming.wait_ledger import IncrementalWaitAggregator

MAX_DELAY_HOURS = 24


@dataclass(frozen=True)
class StreamJob:
    """The ``queries`` to run, and a function that reads their current ``result`` from storage."""

    queries: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]


def is_on_time() -> Column:
    """Return whether the record was received between its pickup time and a day later, inclusive."""
    delay_micros = F.unix_micros(as_utc("received_at")) - F.unix_micros("pickup_ts")
    return delay_micros.between(0, MAX_DELAY_HOURS * SECS_PER_HOUR * 1_000_000)


def _with_watermark(on_time_df: DataFrame) -> DataFrame:
    """Add a watermark on ``pickup_ts``. Records must arrive in ``received_at`` order so no on-time trip is dropped.

    Early and late trips are filtered out first, so a meter clock that is years ahead cannot advance the watermark.
    """
    return on_time_df.withWatermark("pickup_ts", f"{MAX_DELAY_HOURS + 1} hours")


def _deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` within each Arrow batch.

    Stateful streaming has no map-side combine, so without this all rows of a hot key would be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate, df.schema)


def _build_append_job(
    df: DataFrame, folder: str, name: str, *extra_queries: DataStreamWriter
) -> StreamJob:
    reader = df.sparkSession.read.schema(df.schema)
    return StreamJob(
        [append_to(df, folder, name), *extra_queries],
        lambda: reader.parquet(f"{folder}/{name}"),
    )


def _build_foreach_batch_writer(
    df: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress/{name}"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch {batch_id}")
    )


def _build_upsert_job(
    df: DataFrame,
    folder: str,
    name: str,
    key_columns: list[str],
    partition: Column,
    *extra_queries: DataStreamWriter,
) -> StreamJob:
    table = StoredTable(
        df.sparkSession, f"{folder}/{name}", df.schema, partition, labels_kept=1
    )
    query = _build_foreach_batch_writer(
        df,
        folder,
        name,
        lambda batch_df, label: table.upsert(batch_df, key_columns, [label]),
    )
    return StreamJob([query, *extra_queries], table.read)


def ingest_trips(raw: DataFrame, folder: str) -> StreamJob:
    """Append deduplicated valid trips to ``trips``, and failed records to ``quarantine``.

    Duplicates are records that match on all fourteen raw columns. They may arrive arbitrarily late, so the state
    keeps a digest of every record and has no watermark.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*RAW_TRIP_COLUMNS)), 256))
    hashed_df = _deduplicate_within_batches(
        parse_valid_trips(raw.withColumn("digest", digest)), "digest"
    )
    deduplicated_df = hashed_df.dropDuplicates(["digest"]).drop("digest")
    return _build_append_job(
        deduplicated_df,
        folder,
        "trips",
        append_to(filter_failed_records(parse_records(raw)), folder, "quarantine"),
    )


def hourly_pickups(raw: DataFrame, zones: ZoneIndex, folder: str) -> StreamJob:
    """Upsert ``trips`` and ``passengers`` per ``zone`` and ``hour_start``. Early and late trips go to ``untimely``."""
    trips_df = parse_valid_trips(raw)
    counts_df = (
        _with_watermark(
            filter_pickups_in_zones(trips_df.where(is_on_time()), zones).select(
                "zone", "pickup_ts", "passengers"
            )
        )
        .groupBy("zone", F.window("pickup_ts", "1 hour"))
        .agg(
            F.count("*").alias("trips"),
            try_sum_counts("passengers").alias("passengers"),
        )
        .selectExpr("zone", "window.start AS hour_start", "trips", "passengers")
    )
    untimely_query = append_to(trips_df.where(~is_on_time()), folder, "untimely")
    return _build_upsert_job(
        counts_df,
        folder,
        "hourly_pickups",
        ["zone", "hour_start"],
        epoch_day("hour_start") / 7,
        untimely_query,
    )


def sliding_speeds(raw: DataFrame, zones: ZoneIndex, folder: str) -> StreamJob:
    """Upsert the mean speed per ``zone`` and ``period_start`` over one-hour windows that slide every 15 minutes."""
    speeds_df = speed.compute_intrazone_speeds(
        parse_valid_trips(raw).where(is_on_time()), zones
    ).select("zone", "pickup_ts", "speed_kmh")
    means_df = speed.compute_mean_speed(
        _with_watermark(speeds_df),
        "zone",
        F.window("pickup_ts", "60 minutes", "15 minutes"),
    )
    means_df = means_df.selectExpr(
        "zone", "window.start AS period_start", "trips", "avg_speed_kmh"
    )
    return _build_upsert_job(
        means_df,
        folder,
        "zone_speeds",
        ["zone", "period_start"],
        epoch_day("period_start") / 7,
    )


def driver_passengers(raw: DataFrame, folder: str) -> StreamJob:
    """Maintain ``trips``, ``passengers``, ``active_days`` and ``per_day`` per licence. Late records are never dropped.

    The state per licence is two counts and a set of dates, regardless of its trip count. Each batch appends only the
    drivers it updated. Reads return the latest row per driver, and compaction removes the older versions.
    """
    totals_df = (
        parse_valid_trips(raw)
        .where(has_driver())
        .groupBy("license")
        .agg(
            F.count("*").alias("trips"),
            try_sum_counts("passengers").alias("passengers"),
            F.size(F.collect_set(epoch_day("pickup_ts")))
            .cast("long")
            .alias("active_days"),
        )
        .withColumn("per_day", F.col("passengers") / F.col("active_days"))
    )

    def get_latest_records(versions_df: DataFrame) -> DataFrame:
        # Every update adds a trip, so the trip count serves as the version number of a driver's rows.
        latest_totals = F.max(
            F.struct("trips", "passengers", "active_days", "per_day")
        ).alias("figures")
        return (
            versions_df.groupBy("license")
            .agg(latest_totals)
            .select("license", "figures.*")
        )

    table = StoredTable(
        raw.sparkSession, f"{folder}/drivers", totals_df.schema, F.lit(0), labels_kept=1
    )
    query = _build_foreach_batch_writer(
        totals_df,
        folder,
        "drivers",
        lambda batch_df, label: table.append(
            stage(batch_df), [label], get_latest_records
        ),
    )
    return StreamJob([query], lambda: get_latest_records(table.read()))


def daily_waits(raw: DataFrame, zones: ZoneIndex, folder: str) -> StreamJob:
    """Maintain wait statistics per ``zone`` and ``dropoff_date`` for clean, on-time trips arriving in any order."""
    trips_df = clean_trips(parse_valid_trips(raw)).where(
        is_on_time() & F.isnotnull("license")
    )
    aggregator = IncrementalWaitAggregator(raw.sparkSession, folder)
    zoned_trips_df = zones.label(trips_df, zone=DROPOFF_COORDS).select(
        *aggregator.trips.schema.names
    )
    return StreamJob(
        [_build_foreach_batch_writer(zoned_trips_df, folder, "waits", aggregator.add)],
        aggregator.statistics,
    )


def match_routes(raw: DataFrame, routes: DataFrame, folder: str) -> StreamJob:
    """Append ``metered_km`` and ``route_km`` once for each trip that has both a meter record and a parseable route.

    The two may arrive arbitrarily far apart, so there is no watermark. Routes are reduced to their length
    before they enter the state, and a matched trip retains only one bit of state.
    """
    metered_df = parse_valid_trips(raw).select(
        "trip_id", "license", miles_to_km("distance_miles").alias("metered_km")
    )
    route_lengths_df = readable(decode_geometry_collections(routes)).select(
        "trip_id", route_km().alias("route_km")
    )
    return _build_append_job(
        join_once_per_trip(
            metered_df, _deduplicate_within_batches(route_lengths_df, "trip_id")
        ),
        folder,
        "matches",
    )
