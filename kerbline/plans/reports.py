"""Jobs that combine several analyses into one report."""

from __future__ import annotations

import sys
from contextlib import redirect_stdout
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import features, prepared, report, trips
from kerbline.operators.zones import Zoning
from kerbline.plans import demand, drivers, inputs, speed
from kerbline.plans.inputs_sql import SPEEDS_SQL, waits_sql, zoned_trips_sql
from kerbline.sources.tables import read_table
from kerbline.sources.trip_csv import restore_trip_csv
from kerbline.staging import resolve_output_dir, stage

PREVIEW_ROWS = 10


def build_report(raw_df: DataFrame, zoning: Zoning) -> DataFrame:
    """Build the standard report from raw meter records and one zone layer.

    Previews a few valid trips on stderr first, so that incorrect input is noticed early.
    """
    valid_df = trips.parse_valid_trips(raw_df)
    with redirect_stdout(sys.stderr):
        valid_df.select(*trips.TRIP_FIELDS).show(PREVIEW_ROWS)
    return report.build_standard_report(valid_df, zoning.index())


def taxi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence count, speed and peak hour per borough, and passengers per driver and day in one pass."""
    return build_report(
        inputs.raw_trips(spark, data_dir), inputs.zoning(spark, data_dir)
    )


TAXI_REPORT_SQL = f"""
SELECT 'licenses' AS section, 'all' AS subject, CAST(NULL AS BIGINT) AS pickup_hour, drivers AS total,
       CAST(NULL AS DOUBLE) AS mean
FROM ({drivers.LICENSE_COUNT_SQL})
UNION ALL SELECT 'speed', zone, NULL, trips, avg_speed_kmh FROM ({speed.FASTEST_BOROUGHS_SQL})
UNION ALL SELECT 'peak_hour', zone, pickup_hour, trips, NULL FROM ({demand.PEAK_HOURS_SQL})
UNION ALL SELECT 'passengers', license, NULL, passengers, per_day FROM ({drivers.PER_ACTIVE_DAY_SQL})"""


def stored_analyses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files and index the boroughs once, then run all four analyses on the persisted data."""
    output_path = resolve_output_dir(spark, "prepared-trips", output_dir)
    csv_source = restore_trip_csv(
        read_table(spark, data_dir, "trip_lines"), f"{output_path}/csv"
    )
    prepared.prepare(csv_source, inputs.zoning(spark, data_dir), output_path)
    return reduce(
        DataFrame.unionByName,
        (prepared.analyse(spark, output_path, name) for name in prepared.ANALYSES),
    )


def district_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the districts as one FeatureCollection with demand, speed and wait metrics as properties."""
    districts = inputs.zoning(spark, data_dir, inputs.DISTRICTS)
    metrics_df = stage(
        report.with_zone_metrics(inputs.load_valid_trips(spark, data_dir), districts)
    )
    output_path = resolve_output_dir(spark, "district-map", output_dir)
    features.ChunkedCollections.of_features(metrics_df, "layer", "zone_rank").write(
        output_path
    )
    encoded_df = features.encode_features(metrics_df)
    return encoded_df.selectExpr(
        "zone_rank", "zone AS district", *report.ZONE_METRICS, "geojson"
    )


# The district_map metrics, with each district's input feature as `source` instead of the published feature.
DISTRICT_METRICS_SQL = f"""WITH {zoned_trips_sql(inputs.DISTRICTS)}, {SPEEDS_SQL}, {waits_sql("zoned_clean")}
SELECT zone_rank, z.zone AS district,
       (SELECT count(*) FROM zoned WHERE pickup_zone = z.zone) AS pickups,
       (SELECT pickup_hour FROM zoned WHERE pickup_zone = z.zone
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS peak_hour,
       (SELECT avg(speed_kmh) FROM speeds s WHERE s.zone = z.zone) AS avg_speed_kmh,
       (SELECT avg(wait_secs) FROM short_waits WHERE dropoff_zone = z.zone) AS avg_wait_secs,
       CAST(element AS VARCHAR) AS source
FROM zones z WHERE layer = 'district' ORDER BY zone_rank"""
