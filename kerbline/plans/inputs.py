"""Input loaders shared by most jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators import features, trips
from kerbline.operators.zones import ZoneIndex, Zoning, load_zones
from kerbline.sources.files import exists, read_text
from kerbline.sources.tables import read_documents, read_table, get_table_size_bytes

BOROUGHS = "borough"
REVISED_BOROUGHS = "borough_revised"
DISTRICTS = "district"

# The zone label and priority property names come from this file in the data directory; Spark settings override it.
ZONE_PROPERTIES_FILE = "zone_properties.json"
ZONE_PROPERTY_SETTINGS = {
    "label": "spark.kerbline.zoneLabel",
    "priority": "spark.kerbline.zonePriority",
}
REQUIRE_ZONES_SETTING = "spark.kerbline.requireZones"

TRIP_BYTES_PER_CELL = 700
MAX_INDEX_CELLS = 200_000


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw meter records as unparsed strings."""
    return read_table(spark, data_dir, "raw_trips")


def load_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed trips, dropping records that fail to parse or have an empty licence."""
    return trips.parse_valid_trips(raw_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips with a plausible duration and non-zero coordinates."""
    return trips.clean_trips(load_valid_trips(spark, data_dir))


def zone_properties(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return any custom ``label`` and ``priority`` property names for loading the zones in ``data_dir``."""
    path = f"{data_dir}/{ZONE_PROPERTIES_FILE}"
    file_config = json.loads(read_text(spark, path)) if exists(spark, path) else {}
    overrides = {
        option: spark.conf.get(conf_key, None)
        for option, conf_key in ZONE_PROPERTY_SETTINGS.items()
    }
    return file_config | {
        option: property_name
        for option, property_name in overrides.items()
        if property_name
    }


def zoning(spark: SparkSession, data_dir: str, layer: str = BOROUGHS) -> Zoning:
    """Load the ranked zones for one layer of the boundary files."""
    files_df = read_table(spark, data_dir, "boundary_files").where(
        F.col("layer") == layer
    )
    layer_zoning = load_zones(files_df, **zone_properties(spark, data_dir))
    return (
        layer_zoning.required()
        if spark.conf.get(REQUIRE_ZONES_SETTING, "false") == "true"
        else layer_zoning
    )


def zone_index(spark: SparkSession, data_dir: str, layer: str = BOROUGHS) -> ZoneIndex:
    """Build the spatial index for one layer, scaling the grid resolution with the size of the trip table."""
    target_cells = (
        get_table_size_bytes(spark, data_dir, "raw_trips") // TRIP_BYTES_PER_CELL
    )
    return zoning(spark, data_dir, layer).index(
        min(max(target_cells, 1), MAX_INDEX_CELLS)
    )


def load_zoned_clean_trips(
    spark: SparkSession, data_dir: str, layer: str = BOROUGHS
) -> DataFrame:
    """Load clean trips with ``pickup_zone`` and ``dropoff_zone``."""
    return trips.with_endpoint_zones(
        clean_trips(spark, data_dir), zone_index(spark, data_dir, layer)
    )


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode map features, dropping unreadable ones."""
    return features.readable(
        features.decode_features(read_documents(spark, data_dir, "map_features"))
    )


def geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode geofences, dropping unreadable ones."""
    return features.readable(
        features.decode_geometries(read_documents(spark, data_dir, "geofences"))
    )


def load_decoded_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load routes, deduplicate them by ``trip_id`` and decode them, keeping unreadable ones."""
    deduplicated_df = read_documents(spark, data_dir, "trip_routes").dropDuplicates(
        ["trip_id"]
    )
    return features.decode_geometry_collections(deduplicated_df)
