"""Jobs that replay stored records through the streaming jobs and return their final output tables.

Records arrive in a landing directory in several batches. The queries stop after each batch and restart from
their checkpoints, as they do when a scheduler runs them. Everything is written to ``output_dir``, which defaults to
a new directory whose path is logged. A job resumes where it left off when rerun with the same directory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.measures import as_utc, try_sum_counts, date_of
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import (
    ROUTES_SQL,
    SPEEDS_SQL,
    TRIPS_SQL,
    great_circle_sql,
    waits_sql,
    zoned_trips_sql,
)
from kerbline.sources.tables import RAW_TRIP_COLUMNS, read_table, get_table_size_bytes
from kerbline.staging import resolve_output_dir
from kerbline.streaming import jobs
from kerbline.streaming.runner import run_until_caught_up, read_landing_stream, replay

NUM_BATCHES = 3

# Target range of stored input per state partition, since each partition adds fixed overhead to every batch.
MIN_PARTITION_BYTES = 2 * 1024**2
MAX_PARTITION_BYTES = 1024**3

_ON_TIME_FILTER_SQL = "received_at BETWEEN pickup_ts AND pickup_ts + INTERVAL 24 HOUR"


def _estimate_state_partitions(spark: SparkSession, data_dir: str) -> int:
    size_bytes = get_table_size_bytes(spark, data_dir, "raw_trips")
    preferred_partitions = min(
        math.ceil(size_bytes / MIN_PARTITION_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return max(preferred_partitions, math.ceil(size_bytes / MAX_PARTITION_BYTES), 1)


def _replay_streams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    build_job: Callable[..., jobs.StreamJob],
    *job_args: object,
    tables: Sequence[str] = ("raw_trips",),
) -> DataFrame:
    """Replay ``tables`` through the job ``build_job(*streams, *job_args, output_path)`` and return its result."""
    output_path = resolve_output_dir(spark, "stream", output_dir)
    # Routes have no arrival timestamp. Ordering by hash makes some arrive before their trip and some after.
    sort_keys = {
        "raw_trips": F.unix_micros(as_utc("received_at")),
        "trip_routes": F.hash("trip_id"),
    }
    landing_dirs = {name: f"{output_path}/landing/{name}" for name in tables}
    feeds = [
        replay(
            read_table(spark, data_dir, name),
            landing_dirs[name],
            sort_keys[name],
            NUM_BATCHES,
        )
        for name in tables
    ]
    num_partitions = _estimate_state_partitions(spark, data_dir)
    job = None
    for _ in zip(*feeds):
        if job is None:
            job = build_job(
                *(
                    read_landing_stream(spark, landing_dirs[name], name)
                    for name in tables
                ),
                *job_args,
                output_path,
            )
        run_until_caught_up(spark, job.queries, num_partitions)
    return job.result()


def ingested_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate the records, then count the stored trips and passengers per date."""
    ingested_df = _replay_streams(spark, data_dir, output_dir, jobs.ingest_trips)
    by_date = ingested_df.groupBy(date_of("pickup_ts").alias("pickup_date"))
    return by_date.agg(
        F.count("*").alias("trips"), try_sum_counts("passengers").alias("passengers")
    )


INGESTED_TRIPS_SQL = f"""WITH {TRIPS_SQL}
SELECT pickup_date, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers
FROM (SELECT DISTINCT {", ".join(RAW_TRIP_COLUMNS)}, pickup_date, passengers FROM good) GROUP BY ALL"""


def hourly_pickups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count pickups and passengers per borough in hourly tumbling windows, using only on-time records."""
    return _replay_streams(
        spark,
        data_dir,
        output_dir,
        jobs.hourly_pickups,
        inputs.zone_index(spark, data_dir),
    )


HOURLY_PICKUPS_SQL = f"""WITH {zoned_trips_sql()}
SELECT pickup_zone AS zone, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS trips,
       CAST(sum(passengers) AS BIGINT) AS passengers
FROM zoned WHERE pickup_zone <> 'NA' AND {_ON_TIME_FILTER_SQL} GROUP BY ALL"""


def sliding_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each borough's mean speed over a one-hour window that slides every 15 minutes."""
    return _replay_streams(
        spark,
        data_dir,
        output_dir,
        jobs.sliding_speeds,
        inputs.zone_index(spark, data_dir),
    )


SLIDING_SPEEDS_SQL = f"""WITH {zoned_trips_sql()}, {SPEEDS_SQL}
SELECT zone, time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(earlier) AS period_start, count(*) AS trips,
       avg(speed_kmh) AS avg_speed_kmh
FROM (SELECT zone, pickup_ts, speed_kmh, unnest([0, 15, 30, 45]) AS earlier FROM speeds WHERE {_ON_TIME_FILTER_SQL})
GROUP BY ALL"""


def driver_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each driver's running average of passengers per active day."""
    return _replay_streams(spark, data_dir, output_dir, jobs.driver_passengers)


DRIVER_PASSENGERS_SQL = f"""WITH {TRIPS_SQL}
SELECT license, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers,
       count(DISTINCT pickup_date) AS active_days, sum(passengers) / count(DISTINCT pickup_date) AS per_day
FROM good WHERE license <> 'null' GROUP BY ALL"""


def daily_waits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate wait times between fares per borough and day, handling trips that arrive out of order."""
    return _replay_streams(
        spark,
        data_dir,
        output_dir,
        jobs.daily_waits,
        inputs.zone_index(spark, data_dir),
    )


DAILY_WAITS_SQL = f"""WITH {zoned_trips_sql()}, {waits_sql(f"(FROM zoned_clean WHERE {_ON_TIME_FILTER_SQL})")}
SELECT dropoff_zone AS zone, CAST(dropoff_ts AS DATE) AS dropoff_date, count(*) AS waits,
       avg(wait_secs) AS avg_wait_secs, stddev_samp(wait_secs) AS stddev_wait_secs
FROM short_waits GROUP BY ALL"""


def matched_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a stream-stream join of trips and routes to compare metered and driven distance."""
    return _replay_streams(
        spark,
        data_dir,
        output_dir,
        jobs.match_routes,
        tables=("raw_trips", "trip_routes"),
    )


MATCHED_ROUTES_SQL = f"""WITH {TRIPS_SQL}, {ROUTES_SQL},
routes AS (SELECT trip_id FROM route_members
           UNION SELECT trip_id FROM trip_routes
           WHERE CAST(json_extract(IF(json_valid(geojson), geojson, NULL), '$.geometries') AS VARCHAR) = '[]')
SELECT trip_id, license, distance_miles * 1.60934e0 AS metered_km,
       coalesce(sum({great_circle_sql("x1", "y1", "x2", "y2")}), 0) AS route_km
FROM good JOIN routes USING (trip_id) LEFT JOIN route_steps USING (trip_id) GROUP BY 1, 2, 3"""
