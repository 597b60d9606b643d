"""DuckDB SQL for the job inputs, used to build the ``*_SQL`` reference queries defined next to each job.

The algorithms deliberately differ from the library's, so that comparing the results is an independent check.
"""

from __future__ import annotations

from kerbline.operators.trips import COLUMN_PARSERS
from kerbline.plans.inputs import BOROUGHS


def _timestamp_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN {column} IS NULL THEN TIMESTAMP '1970-01-01'
        WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} AND year({parsed}) > 0 THEN {parsed} END"""


def _integer_sql(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 0
        WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN TRY_CAST({column} AS BIGINT) END"""


def _decimal_sql(column: str) -> str:
    parsed = f"TRY_CAST(trim({column}) AS DOUBLE)"
    return f"""CASE WHEN {column} IS NULL THEN 0e0
        WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite({parsed}) THEN {parsed} END"""


# Defines the CTEs `typed`, `good` and `clean`.
TRIPS_SQL = f"""
cast_cells AS (
    SELECT *, hack_license AS license,
           {_timestamp_sql("pickup_datetime")} AS pickup_ts,
           {_timestamp_sql("dropoff_datetime")} AS dropoff_ts,
           {_integer_sql("passenger_count")} AS passengers,
           {_integer_sql("trip_time_in_secs")} AS trip_secs,
           {_decimal_sql("trip_distance")} AS distance_miles,
           {_decimal_sql("pickup_longitude")} AS pickup_lon,
           {_decimal_sql("pickup_latitude")} AS pickup_lat,
           {_decimal_sql("dropoff_longitude")} AS dropoff_lon,
           {_decimal_sql("dropoff_latitude")} AS dropoff_lat
    FROM raw_trips),
typed AS (
    SELECT *, hour(pickup_ts) AS pickup_hour, CAST(pickup_ts AS DATE) AS pickup_date,
           date_diff('second', pickup_ts, dropoff_ts) AS duration_secs,
           distance_miles * 1.60934e0 / nullif(trip_secs / 3600e0, 0) AS speed_kmh,
           {" AND ".join(f"{field} IS NOT NULL" for field, _ in COLUMN_PARSERS.values())} AS parsed
    FROM cast_cells),
good AS MATERIALIZED (SELECT * FROM typed WHERE parsed AND license IS DISTINCT FROM ''),
clean AS (
    SELECT * FROM good
    WHERE duration_secs > -3600 AND duration_secs < 14400
      AND 0 NOT IN (pickup_lon, pickup_lat, dropoff_lon, dropoff_lat))"""


def geometry_sql(source: str, name: str) -> str:
    """Build the CTE ``name``: the rows of ``source`` with a parseable JSON ``geometry``, plus a ``parts`` column."""
    return rf"""
{name}_text AS (
    SELECT *, geometry ->> 'type' AS geometry_type, CAST(geometry -> 'coordinates' AS VARCHAR) AS numbers
    FROM {source}),
{name}_parts AS MATERIALIZED (
    SELECT *, CASE geometry_type
        WHEN 'Point' THEN [[[TRY_CAST(json(numbers) AS DOUBLE[])]]]
        WHEN 'MultiPoint' THEN [[[p]] FOR p IN TRY_CAST(json(numbers) AS DOUBLE[][])]
        WHEN 'LineString' THEN [[TRY_CAST(json(numbers) AS DOUBLE[][])]]
        WHEN 'MultiLineString' THEN [[p] FOR p IN TRY_CAST(json(numbers) AS DOUBLE[][][])]
        WHEN 'Polygon' THEN [TRY_CAST(json(numbers) AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN TRY_CAST(json(numbers) AS DOUBLE[][][][]) END AS parts
    FROM {name}_text WHERE regexp_full_match(numbers, '[-+.,0-9eE\[\]]+') AND NOT contains(numbers, '[]')),
{name} AS (
    SELECT *, flatten(flatten(parts)) AS positions, CAST(len(flatten(flatten(parts))) AS INT) AS vertices
    FROM {name}_parts
    WHERE NOT contains(CAST(parts AS VARCHAR), 'NULL')
      AND list_min([len(p) FOR p IN flatten(flatten(parts))]) >= 2
      AND list_bool_and([CASE WHEN geometry_type LIKE '%Polygon' THEN len(p) >= 4 AND p[1][1:2] = p[-1][1:2]
                              WHEN geometry_type LIKE '%LineString' THEN len(p) >= 2
                              ELSE true END FOR p IN flatten(parts)]))"""


def elements_sql(source: str, array_field: str) -> str:
    """Build a query that explodes an array in ``geojson`` into ``element``, ``pos`` and ``elements`` (its length)."""
    items = (
        f"json_extract(IF(json_valid(geojson), geojson, NULL), '$.{array_field}[*]')"
    )
    return f"""SELECT * EXCLUDE (geojson, items), unnest(items) AS element,
                      CAST(generate_subscripts(items, 1) - 1 AS INT) AS pos, len(items) AS elements
               FROM (SELECT *, {items} AS items FROM {source})"""


# Area expression for a row produced by geometry_sql.
AREA_SQL = """IF(geometry_type NOT LIKE '%Polygon', 0e0, list_sum(flatten([list_transform(polygon, lambda r, n:
    IF(n = 1, 0.5e0, -0.5e0) * abs(list_sum(list_transform(list_zip(r[:-2], r[2:], [r[1] FOR p IN r[2:]]), lambda e:
        (e[1][1] - e[3][1]) * (e[2][2] - e[3][2]) - (e[2][1] - e[3][1]) * (e[1][2] - e[3][2])))))
    FOR polygon IN parts])))"""


def edges_sql(source: str, keys: str) -> str:
    """Build a query that explodes ``parts`` into edges (x1, y1, x2, y2) per ``member`` and ``ring``."""
    return f"""SELECT {keys}, member, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
        FROM (SELECT {keys}, member, ring, unnest(path[:-2]) AS a, unnest(path[2:]) AS b
        FROM (SELECT {keys}, member, generate_subscripts(paths, 1) AS ring, unnest(paths) AS path
        FROM (SELECT {keys}, generate_subscripts(parts, 1) AS member, unnest(parts) AS paths FROM {source})))"""


def containment_sql(points: str, geometries: str, key: str) -> str:
    """Build a point-in-polygon join by ray casting: each distinct x, y with the ``key`` of every containing polygon."""
    polygons = f"(SELECT * FROM {geometries} WHERE geometry_type LIKE '%Polygon')"
    return f"""
    WITH strips AS (
        SELECT *, unnest(generate_series(CAST(floor(least(y1, y2) * 2048) AS BIGINT),
                                         CAST(floor(greatest(y1, y2) * 2048) AS BIGINT))) AS strip
        FROM ({edges_sql(polygons, key)})),
    rings AS (
        SELECT x, y, {key}, member, ring,
               count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1 AS inside,
               bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
        FROM (SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
              FROM (SELECT DISTINCT x, y FROM {points}) JOIN strips ON floor(y * 2048) = strip
              WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2))
        GROUP BY ALL),
    members AS (
        SELECT x, y, {key}, member, bool_or(on_ring) AS on_ring,
               bool_or(inside AND ring = 1) AND NOT bool_or(inside AND ring > 1) AS inside
        FROM rings GROUP BY x, y, {key}, member)
    SELECT x, y, {key} FROM members GROUP BY x, y, {key} HAVING bool_or(inside) AND NOT bool_or(on_ring)"""


def whole_number_sql(value: str) -> str:
    """Build SQL that casts a JSON value to INT if it is a whole number that fits in 32 bits, else null."""
    number = f"TRY_CAST({value} AS DOUBLE)"
    is_integral = (
        f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {number} % 1 = 0"
    )
    return f"IF({is_integral}, TRY_CAST({number} AS INT), NULL)"


def string_sql(value: str) -> str:
    """Build SQL that extracts a JSON value as text if it is a string, else null."""
    return (
        f"IF(json_type({value}) = 'VARCHAR', json_extract_string({value}, '$'), NULL)"
    )


# Defines the CTE `zones`.
ZONES_SQL = f"""
boundaries AS (
    SELECT *, element -> 'geometry' AS geometry,
           {string_sql("json_extract(element, '$.properties.name')")} AS zone,
           {whole_number_sql("json_extract(element, '$.properties.cartodb_id')")} AS priority
    FROM ({elements_sql("boundary_files", "features")})),
{geometry_sql("boundaries", "boundary_shapes")},
zones AS MATERIALIZED (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY layer ORDER BY priority, area DESC, file_name, pos) AS INT) AS zone_rank
    FROM (SELECT *, {AREA_SQL} AS area FROM boundary_shapes WHERE zone IS NOT NULL AND priority IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY file_name) = elements))"""


def zoned_trips_sql(layer: str = BOROUGHS) -> str:
    """Build the CTEs of :data:`TRIPS_SQL` and :data:`ZONES_SQL`, plus zone-labelled ``zoned`` and ``zoned_clean``."""
    return f"""{TRIPS_SQL}, {ZONES_SQL}, {labelled_sql(layer, "zoned")},
zoned_clean AS (SELECT * FROM zoned SEMI JOIN clean USING (trip_id))"""


def labelled_sql(layer: str, name: str) -> str:
    """Build the CTE ``name``: valid trips with their ``pickup_zone`` and ``dropoff_zone`` in ``layer``."""
    points = "(SELECT pickup_lon AS x, pickup_lat AS y FROM good UNION ALL SELECT dropoff_lon, dropoff_lat FROM good)"
    return f"""
{name}_points AS MATERIALIZED (
    SELECT x, y, arg_min(zone, zone_rank) AS zone
    FROM ({containment_sql(points, f"(SELECT * FROM zones WHERE layer = '{layer}')", "zone_rank, zone")}) GROUP BY x, y),
{name} AS MATERIALIZED (
    SELECT good.*, coalesce(p.zone, 'NA') AS pickup_zone, coalesce(d.zone, 'NA') AS dropoff_zone
    FROM good LEFT JOIN {name}_points p ON p.x = pickup_lon AND p.y = pickup_lat
              LEFT JOIN {name}_points d ON d.x = dropoff_lon AND d.y = dropoff_lat)"""


def segment_distance_sql(x: str, y: str) -> str:
    """Build SQL for the distance from a point to the segment (x1, y1, x2, y2), by projecting the point onto it."""
    projection = f"(({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1)) / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0)"
    fraction = f"least(greatest(coalesce({projection}, 0), 0), 1)"
    return f"sqrt(({x} - x1 - {fraction} * (x2 - x1)) ** 2 + ({y} - y1 - {fraction} * (y2 - y1)) ** 2)"


def great_circle_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Build SQL for the haversine distance between two points, in kilometres."""
    return f"""2 * 6371 * asin(sqrt(sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2))"""


def waits_sql(source: str) -> str:
    """Build the CTEs ``waits`` (``source`` rows with a next trip) and ``short_waits`` (positive, under four hours)."""
    return f"""
waits AS (
    SELECT *, lead(trip_id) OVER series AS next_trip_id,
           date_diff('second', dropoff_ts, lead(pickup_ts) OVER series) AS wait_secs
    FROM {source} WHERE license IS NOT NULL
    WINDOW series AS (PARTITION BY license ORDER BY pickup_ts, trip_id)
    QUALIFY next_trip_id IS NOT NULL),
short_waits AS (FROM waits WHERE wait_secs > 0 AND wait_secs < 14400)"""


# Defines the CTE `speeds`: the trips in `zoned` that count toward a zone's speed.
SPEEDS_SQL = """
speeds AS (
    SELECT *, pickup_zone AS zone FROM zoned
    WHERE distance_miles <> 0 AND pickup_zone = dropoff_zone AND pickup_zone <> 'NA' AND speed_kmh < 90)"""

_DOCUMENT_SQL = "CAST(IF(json_valid(geojson), geojson, NULL) AS JSON)"

# Defines the CTE `fences`: the geofences that parse successfully.
FENCES_SQL = geometry_sql(
    f"(SELECT fence_id, kind, {_DOCUMENT_SQL} AS geometry FROM geofences)", "fences"
)

# Defines the CTE `features`: the map features that parse successfully.
FEATURES_SQL = geometry_sql(
    f"""(SELECT feature_id, sheet_id, document -> 'properties' AS properties, document -> 'geometry' AS geometry
         FROM (SELECT *, {_DOCUMENT_SQL} AS document FROM map_features) WHERE json_type(properties) = 'OBJECT')""",
    "features",
)

# Defines the CTEs `route_members` (member geometries of parseable routes) and `route_steps` (their line segments).
ROUTES_SQL = f"""
route_elements AS ({elements_sql("(SELECT DISTINCT * FROM trip_routes)", "geometries")}),
{geometry_sql("(SELECT *, element AS geometry FROM route_elements)", "route_shapes")},
route_members AS (FROM route_shapes QUALIFY count(*) OVER (PARTITION BY trip_id) = elements),
route_steps AS ({edges_sql("(FROM route_members WHERE geometry_type LIKE '%LineString')", "trip_id")})"""
