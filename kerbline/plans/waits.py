"""Jobs that sequence each driver's clean trips and analyse the waits between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions import measures
from kerbline.operators import waits
from kerbline.operators.trips import DROPOFF_COORDS
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import (
    TRIPS_SQL,
    great_circle_sql,
    waits_sql,
    zoned_trips_sql,
)

WAIT_COLUMNS = ("trip_id", "next_trip_id", "license", "zone", "wait_secs")

_SERIES_SQL = "(PARTITION BY license ORDER BY pickup_ts, trip_id)"
_WAITS_SQL = f"WITH {TRIPS_SQL}, {waits_sql('clean')}"
_ZONED_WAITS_SQL = f"WITH {zoned_trips_sql()}, {waits_sql('zoned_clean')}"


def _load_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return waits.compute_waits(inputs.clean_trips(spark, data_dir))


def _load_short_waits(
    spark: SparkSession, data_dir: str, layer: str = inputs.BOROUGHS
) -> DataFrame:
    return inputs.zone_index(spark, data_dir, layer).label(
        waits.filter_waits_between_fares(_load_waits(spark, data_dir)),
        zone=DROPOFF_COORDS,
    )


def trip_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's per-driver sequence number and previous trip ID."""
    sequenced_df = waits.with_trip_sequence(inputs.clean_trips(spark, data_dir))
    return sequenced_df.select(
        "trip_id", "license", "pickup_ts", "trip_no", "previous_trip_id"
    )


TRIP_SEQUENCE_SQL = f"""WITH {TRIPS_SQL}
SELECT trip_id, license, pickup_ts, row_number() OVER series AS trip_no, lag(trip_id) OVER series AS previous_trip_id
FROM clean WHERE license IS NOT NULL WINDOW series AS {_SERIES_SQL}"""


def all_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wait between a drop-off and the same driver's next pickup, with the drop-off borough."""
    return (
        inputs.zone_index(spark, data_dir)
        .label(_load_waits(spark, data_dir), zone=DROPOFF_COORDS)
        .select(*WAIT_COLUMNS)
    )


ALL_WAITS_SQL = f"{_ZONED_WAITS_SQL} SELECT trip_id, next_trip_id, license, dropoff_zone AS zone, wait_secs FROM waits"


def waits_between_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive waits under four hours, which excludes overlapping trips and off-duty time."""
    return _load_short_waits(spark, data_dir).select(*WAIT_COLUMNS)


WAITS_BETWEEN_FARES_SQL = f"{ALL_WAITS_SQL} WHERE wait_secs > 0 AND wait_secs < 14400"


def wait_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wait in seconds and in whole hours, rounded down."""
    return _load_waits(spark, data_dir).select(
        "trip_id", "wait_secs", measures.wait_hours("wait_secs").alias("wait_hours")
    )


WAIT_HOURS_SQL = f"""{_WAITS_SQL}
SELECT trip_id, wait_secs, CAST(floor(wait_secs / 3600) AS BIGINT) AS wait_hours FROM waits"""


def wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waits by duration in whole hours, to show the cutoff between waiting and off-duty time."""
    return waits.count_waits_by_duration(_load_waits(spark, data_dir))


WAIT_HISTOGRAM_SQL = f"SELECT wait_hours AS hours, count(*) AS waits FROM ({WAIT_HOURS_SQL}) GROUP BY ALL"


def stats_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the wait for the next fare per drop-off borough."""
    return waits.compute_wait_stats(_load_short_waits(spark, data_dir), "zone")


STATS_BY_ZONE_SQL = f"""{_ZONED_WAITS_SQL}
SELECT dropoff_zone AS zone, count(*) AS waits, avg(wait_secs) AS avg_wait_secs,
       stddev_samp(wait_secs) AS stddev_wait_secs
FROM short_waits GROUP BY ALL"""


def quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of wait time per borough."""
    return waits.compute_wait_quantiles(_load_short_waits(spark, data_dir))


def best_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three districts with the shortest mean wait for each hour of the day."""
    return waits.rank_zones_by_wait(
        _load_short_waits(spark, data_dir, inputs.DISTRICTS)
    ).withColumnRenamed("zone", "district")


BEST_DISTRICTS_SQL = f"""WITH {zoned_trips_sql(inputs.DISTRICTS)}, {waits_sql("zoned_clean")}
SELECT dropoff_hour,
       CAST(row_number() OVER (PARTITION BY dropoff_hour ORDER BY avg_wait_secs, district) AS INT) AS wait_rank,
       district, waits, avg_wait_secs
FROM (SELECT hour(dropoff_ts) AS dropoff_hour, dropoff_zone AS district, count(*) AS waits,
             avg(wait_secs) AS avg_wait_secs
      FROM short_waits WHERE dropoff_zone <> 'NA' GROUP BY 1, 2 HAVING count(*) >= 5)
QUALIFY wait_rank <= 3"""


def empty_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean duration and mean distance of moves without a passenger per borough pair."""
    return waits.aggregate_empty_moves(
        inputs.clean_trips(spark, data_dir), inputs.zone_index(spark, data_dir)
    )


EMPTY_MOVES_SQL = f"""{_ZONED_WAITS_SQL}
SELECT w.dropoff_zone AS from_zone, n.pickup_zone AS to_zone, count(*) AS moves, avg(wait_secs) AS avg_wait_secs,
       avg({great_circle_sql("w.dropoff_lon", "w.dropoff_lat", "n.pickup_lon", "n.pickup_lat")}) AS avg_km
FROM short_waits w JOIN zoned n ON n.trip_id = w.next_trip_id
WHERE 'NA' NOT IN (w.dropoff_zone, n.pickup_zone) GROUP BY ALL"""


def shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's trips into shifts and compute the occupancy rate of each shift."""
    return waits.shifts(inputs.clean_trips(spark, data_dir))


SHIFTS_SQL = f"""WITH {TRIPS_SQL},
paused AS (
    SELECT *, date_diff('second', lag(dropoff_ts) OVER {_SERIES_SQL}, pickup_ts) AS pause
    FROM clean WHERE license IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause >= 14400) OVER {_SERIES_SQL} AS shift_no
    FROM paused)
SELECT license, shift_no, min(pickup_ts) AS start_ts, max(dropoff_ts) AS end_ts, count(*) AS trips,
       CAST(sum(passengers) AS BIGINT) AS passengers, CAST(sum(duration_secs) AS BIGINT) AS occupied_secs,
       IF(end_ts > start_ts, occupied_secs / date_diff('second', start_ts, end_ts), NULL) AS occupancy
FROM numbered GROUP BY 1, 2"""


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that overlap in time under the same licence, a sign of shared licences or meter faults."""
    return waits.overlaps(inputs.clean_trips(spark, data_dir))


OVERLAPPING_TRIPS_SQL = f"""WITH {TRIPS_SQL}, forward AS (FROM clean WHERE duration_secs > 0)
SELECT a.trip_id, a.license, count(*) AS other_trips
FROM forward a JOIN forward b
  ON a.license = b.license AND a.trip_id <> b.trip_id AND a.pickup_ts < b.dropoff_ts AND b.pickup_ts < a.dropoff_ts
GROUP BY ALL"""
