"""Jobs that read and write GeoJSON. ``output_dir`` defaults to a new directory whose path is logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions import shapes
from kerbline.functions.geojson import encode_properties
from kerbline.functions.json_values import (
    json_boolean,
    json_integer,
    json_kind,
    json_number,
    json_string,
)
from kerbline.operators import features
from kerbline.operators.features import ChunkedCollections, PropertySpec
from kerbline.operators.normalising import (
    normalise_collections,
    normalise_spatial_references,
)
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import (
    AREA_SQL,
    FEATURES_SQL,
    FENCES_SQL,
    ROUTES_SQL,
    string_sql,
    whole_number_sql,
)
from kerbline.sources.geojson_files import (
    quarantine_unreadable_rows,
    write_geojson_lines,
)
from kerbline.sources.tables import read_documents
from kerbline.staging import resolve_output_dir, stage

MAP_PROPERTIES = (
    PropertySpec("name", json_string, required=True),
    PropertySpec("cartodb_id", json_integer, required=True),
    PropertySpec("kind", json_string),
    PropertySpec("height_m", json_number),
    PropertySpec("lit", json_boolean),
)


def _geometry_summary_columns() -> list[Column]:
    return [
        F.col("geometry.type").alias("geometry_type"),
        shapes.vertex_count().alias("vertices"),
    ]


def _position_columns(prefix: str, index: int) -> list[Column]:
    position = F.element_at(shapes.positions(), index)
    return [position[0].alias(f"{prefix}_x"), position[1].alias(f"{prefix}_y")]


def _property_count() -> Column:
    return F.array_size(F.map_keys("properties")).alias("property_count")


def fence_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode geofences into one row per vertex. Unreadable geofences are logged and quarantined."""
    decoded_df = features.decode_geometries(
        read_documents(spark, data_dir, "geofences")
    )
    fences_df = quarantine_unreadable_rows(
        decoded_df, resolve_output_dir(spark, "unreadable-geofences", output_dir)
    )
    vertices_df = features.explode_vertices(
        fences_df.selectExpr("*", "geometry.type AS geometry_type", "geometry.srid")
    )
    return vertices_df.select(
        "fence_id",
        "member_pos",
        "ring_pos",
        "vertex_pos",
        "geometry_type",
        "x",
        "y",
        "srid",
    )


FENCE_VERTICES_SQL = f"""WITH {FENCES_SQL}
SELECT fence_id, CAST(m - 1 AS INT) AS member_pos, CAST(r - 1 AS INT) AS ring_pos, CAST(v - 1 AS INT) AS vertex_pos,
       geometry_type, point[1] AS x, point[2] AS y, 4326 AS srid
FROM (SELECT * EXCLUDE (path), generate_subscripts(path, 1) AS v, unnest(path) AS point
FROM (SELECT * EXCLUDE (paths), generate_subscripts(paths, 1) AS r, unnest(paths) AS path
FROM (SELECT fence_id, geometry_type, generate_subscripts(parts, 1) AS m, unnest(parts) AS paths FROM fences)))"""


def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, properties, geometry type and ``readable`` flag of every map feature."""
    return features.decode_features(
        read_documents(spark, data_dir, "map_features")
    ).select(
        "feature_id",
        "readable",
        F.when(F.col("readable"), json_kind(F.col("id"))).alias("id_kind"),
        F.col("id").alias("id_json"),
        _property_count(),
        encode_properties().alias("properties_json"),
        *_geometry_summary_columns(),
    )


def scan_feature_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode uploaded collections into one row per feature, in file order. Rejected files are logged and quarantined."""
    files_df = read_documents(spark, data_dir, "feature_files")
    return features.explode_features(
        files_df, "file_id", resolve_output_dir(spark, "unreadable-files", output_dir)
    ).select(
        "file_id",
        "feature_pos",
        json_string(F.col("properties")["name"]).alias("name"),
        *_geometry_summary_columns(),
        *_position_columns("first", 1),
        F.col("id").alias("id_json"),
        encode_properties().alias("properties_json"),
    )


def route_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode routes into one row per member geometry, in order. Rejected routes are logged and quarantined."""
    decoded_df = inputs.load_decoded_routes(spark, data_dir)
    routes_df = quarantine_unreadable_rows(
        decoded_df, resolve_output_dir(spark, "unreadable-routes", output_dir)
    )
    return features.explode_geometries(routes_df).select(
        "trip_id",
        "geometry_pos",
        *_geometry_summary_columns(),
        *_position_columns("first", 1),
        *_position_columns("last", -1),
    )


ROUTE_MEMBERS_SQL = f"""WITH {ROUTES_SQL}
SELECT trip_id, pos AS geometry_pos, geometry_type, vertices, positions[1][1] AS first_x, positions[1][2] AS first_y,
       positions[-1][1] AS last_x, positions[-1][2] AS last_y
FROM route_members"""


def typed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the standard map feature properties as typed columns, listing invalid ones in ``errors``."""
    properties_df = features.extract_properties(
        inputs.map_features(spark, data_dir), MAP_PROPERTIES
    )
    return properties_df.select(
        "feature_id", *(spec.name for spec in MAP_PROPERTIES), "errors"
    )


TYPED_PROPERTIES_SQL = f"""WITH {FEATURES_SQL}
SELECT feature_id, {string_sql("n")} AS name, {whole_number_sql("c")} AS cartodb_id, {string_sql("k")} AS kind,
       IF(json_type(h) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(h AS DOUBLE), NULL) AS height_m,
       IF(json_type(l) = 'BOOLEAN', TRY_CAST(l AS BOOLEAN), NULL) AS lit,
       concat_ws(',', IF(name IS NULL, 'name', NULL), IF(cartodb_id IS NULL, 'cartodb_id', NULL),
                 IF(kind IS NULL AND json_type(k) <> 'NULL', 'kind', NULL),
                 IF(height_m IS NULL AND json_type(h) <> 'NULL', 'height_m', NULL),
                 IF(lit IS NULL AND json_type(l) <> 'NULL', 'lit', NULL)) AS errors
FROM (SELECT feature_id, properties -> 'name' AS n, properties -> 'cartodb_id' AS c, properties -> 'kind' AS k,
             properties -> 'height_m' AS h, properties -> 'lit' AS l FROM features)"""


def feature_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar area of every readable map feature, in square degrees."""
    return inputs.map_features(spark, data_dir).select(
        "feature_id",
        F.col("geometry.type").alias("geometry_type"),
        shapes.area().alias("area"),
    )


FEATURE_AREAS_SQL = f"WITH {FEATURES_SQL} SELECT feature_id, geometry_type, {AREA_SQL} AS area FROM features"


def export_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode every readable geofence as plain 2D GeoJSON."""
    encoded_df = features.encode_geometries(inputs.geofences(spark, data_dir))
    return encoded_df.select("fence_id", *_geometry_summary_columns(), "geojson")


def export_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readable map features as line-delimited GeoJSON, and return the encoded rows."""
    documents_df = features.encode_features(
        inputs.map_features(spark, data_dir)
    ).select(
        "feature_id",
        F.isnotnull("id").alias("has_id"),
        _property_count(),
        shapes.vertex_count().alias("vertices"),
        "geojson",
    )
    documents_df = stage(documents_df)
    write_geojson_lines(documents_df, resolve_output_dir(spark, "features", output_dir))
    return documents_df


def _load_sheet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.map_features(spark, data_dir).where(F.isnotnull("sheet_id"))


def export_sheet_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each map sheet as one FeatureCollection file, and return the documents."""
    sheets = ChunkedCollections.of_features(
        _load_sheet_features(spark, data_dir), "sheet_id", "feature_id"
    )
    sheets.write(resolve_output_dir(spark, "sheet-features", output_dir))
    return sheets.documents().withColumnRenamed("elements", "features")


def export_sheet_geometries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each map sheet's geometries as one GeometryCollection file, and return the documents."""
    sheets = ChunkedCollections.of_geometries(
        _load_sheet_features(spark, data_dir), "sheet_id", "feature_id"
    )
    sheets.write(resolve_output_dir(spark, "sheet-geometries", output_dir))
    return sheets.documents().withColumnRenamed("elements", "geometries")


def publish_sheet_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one FeatureCollection file per map sheet, regardless of size, and return only the counts."""
    sheets = ChunkedCollections.of_features(
        _load_sheet_features(spark, data_dir), "sheet_id", "feature_id"
    )
    sheets.write(resolve_output_dir(spark, "sheet-features", output_dir))
    return sheets.sizes.selectExpr("sheet_id", "elements AS features", "vertices")


def publish_sheet_geometries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one GeometryCollection file per map sheet, regardless of size, and return only the counts."""
    sheets = ChunkedCollections.of_geometries(
        _load_sheet_features(spark, data_dir), "sheet_id", "feature_id"
    )
    sheets.write(resolve_output_dir(spark, "sheet-geometries", output_dir))
    return sheets.sizes.selectExpr("sheet_id", "elements AS geometries", "vertices")


def normalise_fence_references(
    documents_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Normalise and summarise geofence documents (``fence_id``, ``geojson``) that may declare a spatial reference."""
    normalised_df = normalise_spatial_references(
        documents_df,
        resolve_output_dir(documents_df.sparkSession, "references", output_dir),
    )
    return normalised_df.select(
        "fence_id",
        "geometry.srid",
        *_geometry_summary_columns(),
        *_position_columns("first", 1),
        "geojson",
    )


def normalise_feature_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise the uploaded collections, and verify that the normalisation is idempotent."""
    files_df = read_documents(spark, data_dir, "feature_files")
    return normalise_collections(
        files_df, "file_id", resolve_output_dir(spark, "normalised-files", output_dir)
    )
