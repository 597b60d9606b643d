"""Jobs that process boundary files and assign trips to pickup and drop-off zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import demand, places, trips
from kerbline.operators.zones import load_zones
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import (
    ZONES_SQL,
    edges_sql,
    segment_distance_sql,
    zoned_trips_sql,
)
from kerbline.sources.tables import read_documents
from kerbline.staging import resolve_output_dir

_PLAUSIBLE_SQL = "duration_secs > -3600 AND duration_secs < 14400"


def priority_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the zones of all layers with the rank used to resolve overlaps.

    Rejected files are logged, and listed with their rejection reason in ``output_dir``.
    """
    zoning = load_zones(
        read_documents(spark, data_dir, "boundary_files"),
        **inputs.zone_properties(spark, data_dir),
    )
    zoning.rejected.write.parquet(
        resolve_output_dir(spark, "rejected-boundaries", output_dir)
    )
    return zoning.zones.select(
        "file_name", "feature_pos", "layer", "zone", "priority", "area", "zone_rank"
    )


PRIORITY_ORDER_SQL = f"""WITH {ZONES_SQL}
SELECT file_name, pos AS feature_pos, layer, zone, priority, area, zone_rank FROM zones"""


def pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup borough of each valid trip, or ``NA`` if none matches."""
    pickups_df = inputs.load_valid_trips(spark, data_dir).select(
        "trip_id", *trips.PICKUP_COORDS
    )
    return inputs.zone_index(spark, data_dir).label(
        pickups_df, zone=trips.PICKUP_COORDS
    )


PICKUP_ZONES_SQL = f"WITH {zoned_trips_sql()} SELECT trip_id, pickup_lon, pickup_lat, pickup_zone AS zone FROM zoned"


def endpoint_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and drop-off boroughs of each valid trip."""
    zoned_df = trips.with_endpoint_zones(
        inputs.load_valid_trips(spark, data_dir), inputs.zone_index(spark, data_dir)
    )
    return zoned_df.select("trip_id", "pickup_zone", "dropoff_zone")


ENDPOINT_ZONES_SQL = (
    f"WITH {zoned_trips_sql()} SELECT trip_id, pickup_zone, dropoff_zone FROM zoned"
)


def trips_outside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips of plausible duration that end outside all boroughs, a sign of bad coordinates or boundary gaps."""
    plausible_df = inputs.load_valid_trips(spark, data_dir).where(
        trips.has_plausible_duration()
    )
    unmatched_df = demand.filter_dropoffs_outside_zones(
        plausible_df, inputs.zone_index(spark, data_dir)
    )
    return unmatched_df.select("trip_id", "license", *trips.DROPOFF_COORDS)


TRIPS_OUTSIDE_SQL = f"""WITH {zoned_trips_sql()}
SELECT trip_id, license, dropoff_lon, dropoff_lat FROM zoned WHERE {_PLAUSIBLE_SQL} AND dropoff_zone = 'NA'"""


def dropoffs_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per borough, both including and excluding trips with a zero coordinate."""
    plausible_df = inputs.load_valid_trips(spark, data_dir).where(
        trips.has_plausible_duration()
    )
    return demand.count_dropoffs_by_zone(
        plausible_df, inputs.zone_index(spark, data_dir)
    )


DROPOFFS_PER_ZONE_SQL = f"""WITH {zoned_trips_sql()}
SELECT dropoff_zone AS zone, count(*) AS dropoffs,
       count(*) FILTER (0 NOT IN (pickup_lon, pickup_lat, dropoff_lon, dropoff_lat)) AS clean_dropoffs
FROM zoned WHERE {_PLAUSIBLE_SQL} GROUP BY ALL"""


def nearest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest borough for clean trips with an unmatched drop-off, to separate GPS noise from true outliers."""
    return places.find_nearest_zones(
        inputs.clean_trips(spark, data_dir), inputs.zoning(spark, data_dir)
    )


NEAREST_ZONES_SQL = f"""WITH {zoned_trips_sql()},
borders AS MATERIALIZED ({edges_sql("(FROM zones WHERE layer = 'borough')", "zone_rank, zone")}),
gaps AS (
    SELECT trip_id, zone_rank, zone, min({segment_distance_sql(*trips.DROPOFF_COORDS)}) AS gap
    FROM (FROM zoned_clean WHERE dropoff_zone = 'NA') LEFT JOIN borders ON true GROUP BY ALL)
SELECT trip_id, arg_min(zone, zone_rank) AS nearest_zone, min(gap) AS distance
FROM (FROM gaps QUALIFY gap IS NULL OR gap <= min(gap) OVER (PARTITION BY trip_id) + 1e-10) GROUP BY ALL"""


def district_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent districts with the length of their shared border."""
    adjacency_df = places.find_adjacent_zones(
        inputs.zoning(spark, data_dir, inputs.DISTRICTS).zones
    )
    return adjacency_df.withColumnsRenamed(
        {"zone_a": "district_a", "zone_b": "district_b"}
    )
