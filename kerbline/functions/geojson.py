"""Parse GeoJSON into typed columns and serialize it back.

All six geometry types share one schema, with coordinates nested to the depth of a MultiPolygon::

    geometry = struct<type: string, parts: array<array<array<array<double>>>>, srid: int>
    feature  = struct<id: string, properties: map<string, string>, geometry: geometry>

The nesting order of ``parts`` is member, path, position, ``[x, y]``. A Point is one member with one path of one
position, and a polygon's first path is its exterior ring. Z coordinates and unknown fields are dropped. The id
and property values are stored as raw JSON text so they round-trip unchanged. The parsers return null for
malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.json_parts import make_array_reader, make_object_reader
from kerbline.functions.sql_text import let

WGS84 = 4326
FEATURE_COLLECTION_START = '{"type":"FeatureCollection","features":['
GEOMETRY_COLLECTION_START = '{"type":"GeometryCollection","geometries":['
COLLECTION_END = "]}"

# CRS name patterns for EPSG codes and for CRS84 (WGS 84 with longitude first).
EPSG_NAME = r"^(?:EPSG:|urn:ogc:def:crs:EPSG:[0-9.]*:)([0-9]+)\z"
CRS84_NAME = r"^urn:ogc:def:crs:OGC:[0-9.]*:CRS84\z"

# Readers that split documents into raw JSON fields, and their output schemas.
GEOMETRY_READER = make_object_reader({})
GEOMETRY_PARTS = "struct<type: string, coordinates: string, crs: string>"
FEATURE_READER = make_object_reader(
    {"properties": make_object_reader({}), "geometry": GEOMETRY_READER}
)
FEATURE_PARTS_SCHEMA = (
    f"struct<id: string, properties: map<string, string>, geometry: {GEOMETRY_PARTS}>"
)
GEOMETRIES_READER = make_object_reader(
    {"geometries": make_array_reader(GEOMETRY_READER)}
)
GEOMETRIES_PARTS_SCHEMA = f"struct<geometries: array<{GEOMETRY_PARTS}>>"


def parse_geometry(parts: str, use_declared_crs: bool = False) -> Column:
    """Parse a :data:`GEOMETRY_PARTS` column into a typed geometry.

    The ``srid`` defaults to WGS 84, as the standard requires. With ``use_declared_crs`` it is read from the ``crs``
    field if present, and is null if the CRS name is unrecognized. Coordinates are never reprojected.
    """
    return F.expr(_parse_geometry_sql(parts, use_declared_crs))


def parse_feature(parts: str) -> Column:
    """Parse a :data:`FEATURE_PARTS_SCHEMA` column. The id is optional; properties and a valid geometry are required."""
    return F.expr(_parse_feature_sql(parts))


def parse_geometries(parts: str) -> Column:
    """Parse the geometries in a :data:`GEOMETRIES_PARTS_SCHEMA` column in order; return null if any is malformed."""
    geometries = (
        f"transform({parts}.geometries, element -> {_parse_geometry_sql('element')})"
    )
    return F.expr(
        let(
            "elements",
            geometries,
            "IF(forall(elements, one -> one IS NOT NULL), elements, NULL)",
        )
    )


def _declared_srid_sql(crs: str) -> str:
    crs_name = f"IF(get_json_object({crs}, '$.type') = 'name', get_json_object({crs}, '$.properties.name'), NULL)"
    epsg_code = f"try_cast(regexp_extract({crs_name}, r'{EPSG_NAME}') AS INT)"
    return (
        f"IF({crs} IS NULL OR {crs_name} RLIKE r'{CRS84_NAME}', {WGS84}, {epsg_code})"
    )


def _parse_geometry_sql(value: str, use_declared_crs: bool = False) -> str:
    source = f"named_struct('type', get_json_object({value}.type, '$'), 'text', {value}.coordinates)"
    nested_coords = r"""CASE
        WHEN NOT source.text RLIKE r'^[-+.,\[\]0123456789eE]*\z' OR contains(source.text, '[]') THEN NULL
        WHEN source.type = 'Point' THEN concat('[[[', source.text, ']]]')
        WHEN source.type = 'MultiPoint' THEN concat('[[', replace(source.text, '],[', ']]],[[['), ']]')
        WHEN source.type = 'LineString' THEN concat('[[', source.text, ']]')
        WHEN source.type = 'MultiLineString' THEN concat('[', replace(source.text, ']],[[', ']]],[[['), ']')
        WHEN source.type = 'Polygon' THEN concat('[', source.text, ']')
        WHEN source.type = 'MultiPolygon' THEN source.text END"""
    # Adding zero normalizes -0.0 to 0.0, so equal positions serialize identically.
    parts = f"""transform(from_json({nested_coords}, 'array<array<array<array<double>>>>'), member ->
        transform(member, path -> transform(path, at -> array(at[0] + 0D, get(at, 1) + 0D))))"""
    is_valid = """forall(flatten(parts), path ->
        forall(flatten(path), ordinate -> abs(ordinate) < double('Infinity')) AND CASE
            WHEN endswith(source.type, 'Polygon') THEN size(path) >= 4 AND path[0] = element_at(path, -1)
            WHEN endswith(source.type, 'LineString') THEN size(path) >= 2
            ELSE true END)"""
    srid = _declared_srid_sql(f"{value}.crs") if use_declared_crs else WGS84
    geometry = f"IF({is_valid}, named_struct('type', source.type, 'parts', parts, 'srid', {srid}), NULL)"
    return let("source", source, let("parts", parts, geometry))


def _parse_feature_sql(value: str) -> str:
    feature = f"""named_struct(
        'id', {value}.id, 'properties', {value}.properties, 'geometry', {_parse_geometry_sql(f"{value}.geometry")})"""
    return let(
        "read",
        feature,
        "IF(read.properties IS NULL OR read.geometry IS NULL, NULL, read)",
    )


def encode_geometry(geometry: str = "geometry", with_crs: bool = False) -> Column:
    """Serialize a geometry as single-line GeoJSON. ``with_crs`` adds its ``srid``, or yields null if it has none."""
    crs = f"""concat(',"crs":{{"type":"name","properties":{{"name":"EPSG:', {geometry}.srid, '"}}}}')"""
    return F.expr(
        _encode_geometry_sql(geometry, crs)
        if with_crs
        else _encode_geometry_sql(geometry)
    )


def encode_properties(properties: str = "properties") -> Column:
    """Serialize a feature's properties as a JSON object."""
    return F.expr(_encode_properties_sql(properties))


def encode_feature(
    feature_id: str = "id", properties: str = "properties", geometry: str = "geometry"
) -> Column:
    """Serialize a feature as single-line GeoJSON. A missing id is omitted; a JSON null id is preserved."""
    return F.expr(_encode_feature_sql(feature_id, properties, geometry))


def _encode_geometry_sql(geometry: str, extra_fields: str = "''") -> str:
    geometry_type = f"{geometry}.type"
    parts = f"{geometry}.parts"
    coordinates = f"""CASE
        WHEN {geometry_type} = 'Point' THEN to_json({parts}[0][0][0])
        WHEN {geometry_type} IN ('MultiPoint', 'LineString') THEN to_json(flatten(flatten({parts})))
        WHEN {geometry_type} IN ('MultiLineString', 'Polygon') THEN to_json(flatten({parts}))
        ELSE to_json({parts}) END"""
    return f"""concat('{{"type":"', {geometry_type}, '","coordinates":', {coordinates}, {extra_fields}, '}}')"""


def _encode_properties_sql(properties: str) -> str:
    entries = f"""transform(map_entries({properties}), member -> concat('"', member.key, '":', member.value))"""
    return f"concat('{{', array_join({entries}, ','), '}}')"


def _encode_feature_sql(feature_id: str, properties: str, geometry: str) -> str:
    return f"""concat('{{"type":"Feature"', coalesce(',"id":' || {feature_id}, ''),
        ',"properties":', {_encode_properties_sql(properties)}, ',"geometry":', {_encode_geometry_sql(geometry)}, '}}')"""
