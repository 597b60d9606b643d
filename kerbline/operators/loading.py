"""Batch jobs that load and incrementally update stored tables.

A delivery is all records received on one date. Merges track which deliveries have been applied, so they are
idempotent and can be interrupted and rerun at any time.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.measures import try_sum_counts, epoch_day
from kerbline.operators.drivers import compute_daily_totals
from kerbline.operators.trips import (
    REQUIRED_RAW_COLUMNS,
    parse_valid_trips,
    parse_records,
    parse_fields,
    with_endpoint_zones,
    with_validation_result,
)
from kerbline.operators.zones import ZoneIndex
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.tables import write_with_quarantine
from kerbline.sources.trip_csv import TripFiles, with_trip_ids
from kerbline.staging import stage_lookup_table, shuffled

log = logging.getLogger(__name__)

TRIP_VERSIONS_SCHEMA = """trip_id long, medallion string, license string, pickup_ts timestamp, dropoff_ts timestamp,
    pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double, distance_miles double,
    trip_secs long, passengers long, received_at timestamp_ntz, keyless_id long, versions long"""
DRIVER_DAYS_SCHEMA = """license string, pickup_date date, trips long, passengers decimal(38,0), deliveries long,
    last_delivery date"""
BACKFILL_STEP_BYTES = 256 * 1024**3


class NoUsableFilesError(ValueError):
    """Raised when no CSV file has all the required trip columns."""


def _validate_headers(trip_files: TripFiles) -> DataFrame:
    has_required_cols = (
        F.size(F.array_except(F.lit(list(REQUIRED_RAW_COLUMNS)), "names")) == 0
    )
    return trip_files.headers.select("file_name", has_required_cols.alias("header_ok"))


def write_records(
    trip_files: TripFiles, folder: str, zones: ZoneIndex | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write CSV records to a typed trips table and a quarantine table, and return both as stored.

    All records in a file are quarantined if its header is missing a required column. Adds ``trip_id`` if it is
    absent, and the pickup and drop-off zones if ``zones`` is given.
    """
    records = (
        trip_files.records
        if "trip_id" in trip_files.records.columns
        else with_trip_ids(trip_files.records)
    )
    errors = F.expr("concat_ws(',', IF(header_ok, NULL, 'header'), nullif(errors, ''))")
    records = parse_records(records).join(
        stage_lookup_table(_validate_headers(trip_files)), "file_name"
    )
    records = records.withColumn("errors", errors).drop("parsed", "header_ok")
    enriched = with_endpoint_zones(records, zones) if zones else records
    return write_with_quarantine(
        enriched, F.col("errors") == "", REQUIRED_RAW_COLUMNS, folder
    )


def filter_by_valid_header(trip_files: TripFiles, quarantine_folder: str) -> DataFrame:
    """Return records from files whose header has all required columns, and write the rest to ``quarantine_folder``.

    Raises :class:`NoUsableFilesError` if every file has an invalid header.
    """
    invalid_files = _validate_headers(trip_files).where("NOT header_ok")
    invalid_count, example_file = invalid_files.agg(
        F.count("*"), F.min("file_name")
    ).first()
    if not invalid_count:
        return trip_files.records
    if invalid_count == trip_files.headers.count():
        raise NoUsableFilesError(
            f"No header has all the needed columns. Are the cells of {example_file} quoted?"
        )
    invalid_files = stage_lookup_table(invalid_files)
    write_records(
        trip_files._replace(
            records=trip_files.records.join(invalid_files, "file_name", "left_semi")
        ),
        quarantine_folder,
    )
    log.warning(
        "The header of %d file(s) lacks a needed column, such as %s; see %s",
        invalid_count,
        example_file,
        quarantine_folder,
    )
    return trip_files.records.join(invalid_files, "file_name", "left_anti")


def ingest_files(trip_files: TripFiles, folder: str) -> DataFrame:
    """Run :func:`write_records` and return statistics for every file, computed from the written data."""
    trips, quarantined = write_records(trip_files, folder)
    valid_stats = trips.groupBy("file_name").agg(
        F.count("*").alias("good"),
        try_sum_counts("passengers").alias("passengers"),
        F.sum("distance_miles").alias("distance_miles"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
    )
    failed_counts = quarantined.groupBy("file_name").agg(F.count("*").alias("failed"))
    return (
        _validate_headers(trip_files)
        .join(shuffled(valid_stats), "file_name", "left")
        .join(shuffled(failed_counts), "file_name", "left")
        .fillna(0, ["good", "failed"])
        .selectExpr(
            "file_name",
            "header_ok",
            "good + failed AS records",
            "good",
            "failed",
            *valid_stats.columns[2:],
        )
    )


def validate_records(raw: DataFrame, zones: ZoneIndex, folder: str) -> DataFrame:
    """Write trips that pass strict validation as typed rows, and quarantine the rest with their raw values.

    Returns all records with their ``verdict``.
    """
    validated = with_validation_result(raw, zones).drop("parsed")
    accepted, rejected = write_with_quarantine(
        validated, F.expr("verdict = 'ok'"), REQUIRED_RAW_COLUMNS, folder
    )
    return accepted.unionByName(rejected.drop("raw"))


def delivery_date() -> Column:
    """Return the date on which a record was received."""
    return F.col("received_at").cast("date")


def list_delivery_dates(raw: DataFrame) -> list[dt.date]:
    """Return the distinct delivery dates in ascending order. Collects at most one row per calendar day."""
    return sorted(day for (day,) in raw.select(delivery_date()).distinct().collect())


def _get_pending_deliveries(
    table: StoredTable, raw: DataFrame, deliveries: Sequence[dt.date]
) -> tuple[DataFrame | None, list[str]]:
    """Return the records and labels of the given deliveries that have not yet been applied to the table."""
    applied = table.applied()
    pending_days = sorted(
        day for day in set(deliveries) if day.isoformat() not in applied
    )
    if not pending_days:
        return None, []
    # The range predicate is pushed down to the Parquet reader so it can skip older deliveries.
    start_date = pending_days[0]
    end_date = pending_days[-1] + dt.timedelta(days=1)
    in_range = f"received_at >= TIMESTAMP_NTZ '{start_date}' AND received_at < TIMESTAMP_NTZ '{end_date}'"
    return raw.where(in_range).where(delivery_date().isin(pending_days)), [
        day.isoformat() for day in pending_days
    ]


def trip_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table holding the latest version of each trip, partitioned by pickup day."""
    return StoredTable(
        spark, path, StructType.fromDDL(TRIP_VERSIONS_SCHEMA), epoch_day("pickup_ts")
    )


def merge_trip_versions(
    table: StoredTable, raw: DataFrame, deliveries: Sequence[dt.date]
) -> None:
    """Upsert deliveries into a :func:`trip_table`.

    Records are deduplicated by medallion, licence and pickup time, keeping the most recently received
    version. A record with a null in any of these key columns is treated as a separate trip.
    """
    records, labels = _get_pending_deliveries(table, raw, deliveries)
    if not labels:
        return
    keyless_id_expr = "IF(medallion IS NULL OR hack_license IS NULL OR pickup_datetime IS NULL, trip_id, NULL) AS keyless_id"
    updates = parse_valid_trips(
        records.selectExpr("*", keyless_id_expr, "1L AS versions")
    ).select(*table.schema.names)
    key_cols = ["medallion", "license", "pickup_ts", "keyless_id"]
    order_cols = ["received_at", "trip_id"]
    value_cols = [
        name
        for name in table.schema.names
        if name not in (*key_cols, *order_cols, "versions")
    ]

    def get_latest_versions(grouped: GroupedData) -> DataFrame:
        merged = grouped.agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("winner"),
            F.sum("versions").alias("versions"),
        )
        return merged.select("*", "winner.*")

    table.merge_groups(
        updates,
        records.select(parse_fields("pickup_ts")).dropna(),
        key_cols,
        get_latest_versions,
        labels,
    )


def driver_day_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of totals per driver and pickup date, partitioned by that date."""
    return StoredTable(
        spark, path, StructType.fromDDL(DRIVER_DAYS_SCHEMA), F.unix_date("pickup_date")
    )


def add_driver_days(
    table: StoredTable, raw: DataFrame, deliveries: Sequence[dt.date]
) -> None:
    """Merge deliveries into a :func:`driver_day_table`. Late-arriving records update their pickup date's totals."""
    records, labels = _get_pending_deliveries(table, raw, deliveries)
    if not labels:
        return
    delivery_totals = compute_daily_totals(
        parse_valid_trips(records), delivery_date().alias("last_delivery")
    )
    updates = delivery_totals.selectExpr("*", "1L AS deliveries")

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy("license", "pickup_date")
            .agg(
                F.sum("trips").alias("trips"),
                F.sum("passengers").alias("passengers"),
                F.sum("deliveries").alias("deliveries"),
                F.max("last_delivery").alias("last_delivery"),
            )
        )

    table.merge(updates, merge_totals, labels)


def write_zoned_trips(trips: DataFrame, zones: ZoneIndex, path: str) -> StoredTable:
    """Write trips and their zones partitioned by pickup day, copying zones to ``first_*_zone`` for later comparison."""
    zoned_trips = with_endpoint_zones(trips, zones).selectExpr(
        "*", "pickup_zone AS first_pickup_zone", "dropoff_zone AS first_dropoff_zone"
    )
    table = StoredTable(
        trips.sparkSession, path, zoned_trips.schema, epoch_day("pickup_ts")
    )
    table.append(zoned_trips, ["first load"])
    return table


def backfill_zones(
    table: StoredTable,
    zones: ZoneIndex,
    revision: str,
    step_bytes: int = BACKFILL_STEP_BYTES,
) -> None:
    """Backfill the zones in a :func:`write_zoned_trips` table to a named ``revision`` of the zone boundaries.

    Scans the coordinates and rewrites only the daily partitions in which a trip changes zone. Progress is
    recorded after each batch of about ``step_bytes`` of stored trips.
    """

    def recompute_zones(days: Sequence[int]) -> DataFrame:
        stored_trips = table.read(days).selectExpr(
            "*", "array(pickup_zone, dropoff_zone) AS stored_zones"
        )
        return with_endpoint_zones(stored_trips, zones)

    applied = table.applied()
    partition_bytes = table.partition_bytes()
    pending_days = [
        day for day in table.partitions() if f"{revision}/{day}" not in applied
    ]
    batch_ids = (
        offset // step_bytes
        for offset in accumulate(
            (partition_bytes[day] for day in pending_days), initial=0
        )
    )
    for _, batch in groupby(zip(batch_ids, pending_days), itemgetter(0)):
        days = [day for _, day in batch]
        changed_trips = recompute_zones(days).where(
            "array(pickup_zone, dropoff_zone) != stored_zones"
        )
        (changed_days,) = changed_trips.agg(F.collect_set(table.partition)).first()
        table.replace(
            changed_days,
            recompute_zones(changed_days),
            [f"{revision}/{day}" for day in days],
        )


def count_zone_changes(zoned_trips: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` by ``old_zone`` (as originally stored) and ``new_zone``."""
    endpoints_expr = """stack(2, first_pickup_zone, pickup_zone, true, first_dropoff_zone, dropoff_zone, false)
              AS (old_zone, new_zone, is_pickup)"""
    return (
        zoned_trips.selectExpr(endpoints_expr)
        .groupBy("old_zone", "new_zone")
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .withColumn("changed", F.expr("old_zone != new_zone"))
    )
