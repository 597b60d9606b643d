"""Parse and label trips once, and analyse the stored tables as often as needed.

A prepared directory contains ``trips`` (the typed, labelled trips and the quarantined records), the ranked ``zones``
and their ``zone_index``. Analyses read only the columns they need and skip CSV parsing and point-in-polygon tests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators import demand, drivers, speed, waits
from kerbline.operators.loading import write_records
from kerbline.operators.report import build_section
from kerbline.operators.trips import DROPOFF_COORDS, clean_trips
from kerbline.operators.zones import NO_ZONE, ZoneIndex, Zoning, load_zones
from kerbline.sources.geojson_files import read_boundary_files
from kerbline.sources.trip_csv import TripFiles, read_trip_csv

STORED_TRIPS_SCHEMA = """trip_id long, license string, pickup_ts timestamp, dropoff_ts timestamp, pickup_lon double,
    pickup_lat double, dropoff_lon double, dropoff_lat double, distance_miles double, trip_secs long,
    pickup_hour long, passengers long, pickup_zone string, dropoff_zone string, table string"""
# Ids generated at load time depend on the input splits, so they only break ties between otherwise equivalent trips.
WAIT_ORDER = ("pickup_ts", "dropoff_ts", *DROPOFF_COORDS, "trip_id")


def prepare(
    trip_files: TripFiles, zoning: Zoning, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the trips, zones and zone index to ``output_dir``. Return the stored trips and the quarantined records."""
    index = zoning.index()
    zoning.zones.write.parquet(f"{output_dir}/zones")
    index.cells.write.parquet(f"{output_dir}/zone_index")
    return write_records(trip_files, f"{output_dir}/trips", index)


def load_published_files(
    spark: SparkSession,
    trips_path: str,
    boundaries_path: str,
    output_dir: str,
    quoted: bool = False,
    label_property: str = "name",
    priority_property: str = "cartodb_id",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build a prepared directory from third-party trip and boundary files, and return every stored record.

    ``extra`` lists additional CSV columns to keep; one named ``trip_id`` is used as the record id. Records that are
    not ``parsed`` have only those columns populated. Raises if the boundaries contain no usable zone.
    """
    zoning = load_zones(
        read_boundary_files(spark, boundaries_path, "zones"),
        label_property,
        priority_property,
    ).required()
    records, headers = read_trip_csv(spark, trips_path, quoted=quoted, extra=extra)
    if "trip_id" in extra:
        records = records.withColumn("trip_id", F.col("trip_id").try_cast("long"))
    trips, quarantined = prepare(TripFiles(records, headers), zoning, output_dir)
    unparsed = quarantined.select(*extra, F.lit(False).alias("parsed"))
    return trips.withColumn("parsed", F.lit(True)).unionByName(
        unparsed, allowMissingColumns=True
    )


def read_prepared_trips(spark: SparkSession, prepared_dir: str) -> DataFrame:
    """Read the accepted trips from a prepared directory, including ``pickup_zone`` and ``dropoff_zone``."""
    return (
        spark.read.schema(STORED_TRIPS_SCHEMA)
        .parquet(f"{prepared_dir}/trips")
        .where("table = 'accepted'")
        .drop("table")
    )


def read_zone_index(spark: SparkSession, prepared_dir: str) -> ZoneIndex:
    """Read the zone index from a prepared directory, for labelling additional points."""
    return ZoneIndex.of(spark.read.parquet(f"{prepared_dir}/zone_index"))


def _build_speed_section(trips: DataFrame) -> DataFrame:
    speeds = trips.select(
        F.col("pickup_zone").alias("zone"), speed.intrazone_speed().alias("speed_kmh")
    ).dropna()
    return build_section(
        "speed",
        speed.compute_mean_speed(speeds, "zone"),
        "zone",
        "trips",
        mean="avg_speed_kmh",
    )


def _build_peak_hour_section(trips: DataFrame) -> DataFrame:
    pickups = trips.withColumnRenamed("pickup_zone", "zone").where(
        F.col("zone") != NO_ZONE
    )
    return build_section(
        "peak_hour",
        demand.find_peak_hours(demand.count_hourly_pickups(pickups)),
        "zone",
        "trips",
        hour="pickup_hour",
    )


def _build_passengers_section(trips: DataFrame) -> DataFrame:
    per_driver = drivers.compute_passengers_per_active_day(
        drivers.compute_daily_totals(trips)
    )
    return build_section(
        "passengers", per_driver, "license", "passengers", mean="per_day"
    )


def _build_wait_section(trips: DataFrame) -> DataFrame:
    short_waits = waits.filter_waits_between_fares(
        waits.compute_waits(clean_trips(trips), order=WAIT_ORDER)
    )
    wait_stats = waits.compute_wait_stats(short_waits, "dropoff_zone")
    return build_section(
        "wait",
        wait_stats,
        "dropoff_zone",
        "waits",
        mean="avg_wait_secs",
        stddev="stddev_wait_secs",
    )


ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "speed": _build_speed_section,
    "peak_hour": _build_peak_hour_section,
    "passengers": _build_passengers_section,
    "wait": _build_wait_section,
}


def analyse(spark: SparkSession, prepared_dir: str, analysis: str) -> DataFrame:
    """Run one of the :data:`ANALYSES` using only a prepared directory, and return it as a report section."""
    return ANALYSES[analysis](read_prepared_trips(spark, prepared_dir))
