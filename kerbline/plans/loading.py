"""Jobs that write tables to ``output_dir``, which defaults to a new directory whose path is logged.

Incremental jobs resume where they left off when rerun with the same directory.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.measures import miles_to_km
from kerbline.operators import loading, trips
from kerbline.operators.trips import COLUMN_PARSERS, REQUIRED_RAW_COLUMNS
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import TRIPS_SQL, labelled_sql, zoned_trips_sql
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.tables import RAW_TRIP_COLUMNS, read_table, write_table
from kerbline.sources.trip_csv import restore_trip_csv
from kerbline.staging import resolve_output_dir

log = logging.getLogger(__name__)

DELIVERIES_PER_RUN = 14


def scan_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV files and read them as one table of string columns, matched by header name."""
    output_path = resolve_output_dir(spark, "trip-csv", output_dir)
    return restore_trip_csv(
        read_table(spark, data_dir, "trip_lines"), output_path
    ).records


_CSV_CTES_SQL = f"""
filled_lines AS (
    SELECT file_name, string_split(line, ',') AS cells,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS place
    FROM (SELECT *, regexp_replace(line_text, chr(13) || '$', '') AS line FROM trip_lines) WHERE trim(line, ' ') <> ''),
headers AS (SELECT file_name, [trim(name, ' ') FOR name IN cells] AS names FROM filled_lines WHERE place = 1),
csv_records AS (
    SELECT file_name, {", ".join(f"nullif(cells[list_position(names, '{column}')], '') AS {column}" for column in RAW_TRIP_COLUMNS)}
    FROM filled_lines JOIN headers USING (file_name) WHERE place > 1)"""
CSV_RECORDS_SQL = f"WITH {_CSV_CTES_SQL} SELECT * FROM csv_records"


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files into a typed table and a quarantine table, and return an audit row per file."""
    output_path = resolve_output_dir(spark, "trip-ingest", output_dir)
    csv_source = restore_trip_csv(
        read_table(spark, data_dir, "trip_lines"), f"{output_path}/csv"
    )
    return loading.ingest_files(csv_source, f"{output_path}/trips")


FILE_AUDIT_SQL = f"""WITH {_CSV_CTES_SQL}, raw_trips AS (FROM csv_records), {TRIPS_SQL},
checked AS (
    SELECT *, coalesce(list_has_all(names, {list(REQUIRED_RAW_COLUMNS)}), false) AS header_ok, parsed AND header_ok AS ok
    FROM (SELECT DISTINCT file_name FROM trip_lines)
    LEFT JOIN headers USING (file_name) LEFT JOIN typed USING (file_name))
SELECT file_name, header_ok, count(parsed) AS records, count(*) FILTER (ok) AS good,
       count(parsed) - count(*) FILTER (ok) AS failed,
       CAST(sum(passengers) FILTER (ok) AS BIGINT) AS passengers, sum(distance_miles) FILTER (ok) AS distance_miles,
       min(pickup_ts) FILTER (ok) AS first_pickup, max(pickup_ts) FILTER (ok) AS last_pickup
FROM checked GROUP BY file_name, header_ok"""


def quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unparseable records in full to a quarantine table and return the parse errors for each."""
    failed_df = trips.filter_failed_records(
        trips.parse_records(inputs.raw_trips(spark, data_dir))
    )
    first_error = F.substring_index("errors", ",", 1)
    first_bad_text = F.coalesce(
        *(F.when(first_error == column, F.col(column)) for column in COLUMN_PARSERS)
    )
    quarantine_df = write_table(
        failed_df, resolve_output_dir(spark, "quarantine", output_dir)
    )
    return quarantine_df.select(
        "trip_id", "errors", first_bad_text.alias("first_bad_text")
    )


_INVALID_COLUMNS_SQL = ", ".join(
    f"IF({field} IS NULL, '{column}', NULL)"
    for column, (field, _) in COLUMN_PARSERS.items()
)
_INVALID_VALUES_SQL = ", ".join(
    f"IF({field} IS NULL, {column}, NULL)"
    for column, (field, _) in COLUMN_PARSERS.items()
)
QUARANTINE_SQL = f"""WITH {TRIPS_SQL}
SELECT trip_id, concat_ws(',', {_INVALID_COLUMNS_SQL}) AS errors, coalesce({_INVALID_VALUES_SQL}) AS first_bad_text
FROM typed WHERE NOT parsed"""


def clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the analysis table: clean trips with their boroughs, duration and distance in kilometres."""
    clean_df = inputs.load_zoned_clean_trips(spark, data_dir).select(
        "trip_id",
        "license",
        "pickup_ts",
        "dropoff_ts",
        trips.duration_secs().alias("duration_secs"),
        "passengers",
        miles_to_km("distance_miles").alias("distance_km"),
        "pickup_zone",
        "dropoff_zone",
    )
    return write_table(clean_df, resolve_output_dir(spark, "clean-trips", output_dir))


CLEAN_TABLE_SQL = f"""WITH {zoned_trips_sql()}
SELECT trip_id, license, pickup_ts, dropoff_ts, duration_secs, passengers, distance_miles * 1.60934e0 AS distance_km,
       pickup_zone, dropoff_zone
FROM zoned_clean"""


def validation_by_vendor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run strict validation, write accepted and rejected records, and count the outcomes per meter vendor."""
    raw_df = inputs.raw_trips(spark, data_dir)
    zone_index = inputs.zone_index(spark, data_dir)
    return trips.summarise_validation_by_vendor(
        loading.validate_records(
            raw_df, zone_index, resolve_output_dir(spark, "validation", output_dir)
        )
    )


VALIDATION_BY_VENDOR_SQL = f"""WITH {zoned_trips_sql()},
checked AS (
    SELECT vendor_id, CASE
        WHEN NOT parsed THEN 'unparsable'
        WHEN license = '' OR {" OR ".join(f"{column} IS NULL" for column in REQUIRED_RAW_COLUMNS)} THEN 'missing'
        WHEN duration_secs < 0 THEN 'reversed'
        WHEN duration_secs >= 14400 THEN 'too_long'
        WHEN 0 IN (pickup_lon, pickup_lat, dropoff_lon, dropoff_lat) THEN 'zero_coordinate'
        WHEN 'NA' IN (pickup_zone, dropoff_zone) THEN 'outside'
        ELSE 'ok' END AS verdict
    FROM typed LEFT JOIN (SELECT trip_id, pickup_zone, dropoff_zone FROM zoned) USING (trip_id))
SELECT vendor_id, verdict, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS share
FROM checked GROUP BY vendor_id, verdict"""


def _merge_pending_deliveries(
    table: StoredTable,
    raw_df: DataFrame,
    merge_batch: Callable[[StoredTable, DataFrame, Sequence[dt.date]], None],
    deliveries_per_run: int,
) -> DataFrame:
    """Merge unapplied deliveries into the table in order. Two or more are always split into multiple batches."""
    applied_dates = table.applied()
    pending_dates = [
        day
        for day in loading.list_delivery_dates(raw_df)
        if day.isoformat() not in applied_dates
    ]
    for batch_dates in batched(
        pending_dates, min(deliveries_per_run, math.ceil(len(pending_dates) / 2)) or 1
    ):
        log.info(
            "Merging the deliveries from %s to %s", batch_dates[0], batch_dates[-1]
        )
        merge_batch(table, raw_df, batch_dates)
    return table.read()


def latest_trip_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_per_run: int = DELIVERIES_PER_RUN,
) -> DataFrame:
    """Upsert new deliveries into the trip table, keeping the latest version of each trip."""
    table = loading.trip_table(
        spark, resolve_output_dir(spark, "trip-table", output_dir)
    )
    merged_df = _merge_pending_deliveries(
        table,
        inputs.raw_trips(spark, data_dir),
        loading.merge_trip_versions,
        deliveries_per_run,
    )
    return merged_df.select(
        "trip_id",
        "medallion",
        "license",
        "pickup_ts",
        "dropoff_ts",
        "passengers",
        "versions",
    )


LATEST_TRIP_VERSIONS_SQL = f"""WITH {TRIPS_SQL}
SELECT trip_id, medallion, license, pickup_ts, dropoff_ts, passengers, count(*) OVER trip AS versions FROM good
WINDOW trip AS (PARTITION BY medallion, license, pickup_ts,
                IF(medallion IS NULL OR license IS NULL OR pickup_datetime IS NULL, trip_id, NULL))
QUALIFY row_number() OVER (trip ORDER BY received_at DESC, trip_id DESC) = 1"""


def incremental_driver_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_per_run: int = DELIVERIES_PER_RUN,
) -> DataFrame:
    """Incrementally aggregate new deliveries into trip and passenger totals per driver and day."""
    table = loading.driver_day_table(
        spark, resolve_output_dir(spark, "driver-days", output_dir)
    )
    merged_df = _merge_pending_deliveries(
        table,
        inputs.raw_trips(spark, data_dir),
        loading.add_driver_days,
        deliveries_per_run,
    )
    return merged_df.withColumn("passengers", F.col("passengers").try_cast("long"))


INCREMENTAL_DRIVER_DAYS_SQL = f"""WITH {TRIPS_SQL}
SELECT license, pickup_date, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers,
       count(DISTINCT CAST(received_at AS DATE)) AS deliveries, CAST(max(received_at) AS DATE) AS last_delivery
FROM good WHERE license <> 'null' GROUP BY ALL"""


def rezoning_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips with their boroughs, backfill for revised boundaries and count reassigned pickups and drop-offs."""
    valid_df = inputs.load_valid_trips(spark, data_dir).select(
        "trip_id", *trips.TRIP_FIELDS
    )
    output_path = resolve_output_dir(spark, "zoned-trips", output_dir)
    table = loading.write_zoned_trips(
        valid_df, inputs.zone_index(spark, data_dir), output_path
    )
    loading.backfill_zones(
        table,
        inputs.zone_index(spark, data_dir, inputs.REVISED_BOROUGHS),
        inputs.REVISED_BOROUGHS,
    )
    return loading.count_zone_changes(table.read())


ZONE_CHANGES_SQL = f"""WITH {zoned_trips_sql()}, {labelled_sql(inputs.REVISED_BOROUGHS, "rezoned")}
SELECT old_zone, new_zone, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       old_zone <> new_zone AS changed
FROM (SELECT unnest([o.pickup_zone, o.dropoff_zone]) AS old_zone, unnest([n.pickup_zone, n.dropoff_zone]) AS new_zone,
             unnest([true, false]) AS is_pickup
      FROM zoned o JOIN rezoned n USING (trip_id))
GROUP BY old_zone, new_zone"""
