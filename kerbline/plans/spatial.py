"""Jobs that run spatial joins between geofences, map features, districts, trips and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.json_values import json_string
from kerbline.operators import features, places, roads, routes
from kerbline.operators.trips import PICKUP_COORDS
from kerbline.plans import inputs
from kerbline.plans.inputs_sql import (
    FEATURES_SQL,
    FENCES_SQL,
    ROUTES_SQL,
    TRIPS_SQL,
    containment_sql,
    edges_sql,
    segment_distance_sql,
    string_sql,
)
from kerbline.sources.tables import read_documents
from kerbline.spatial import relations
from kerbline.spatial.distance import join_within_distance
from kerbline.spatial.nearest import find_nearest_shape
from kerbline.spatial.validity import validate_polygons

# About ten metres.
NEARBY_DEGREES = 0.0001


def _load_fences_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        inputs.geofences(spark, data_dir).select("fence_id", "geometry"),
        inputs.map_features(spark, data_dir).select("feature_id", "geometry"),
    )


def _join_by_relation(
    spark: SparkSession, data_dir: str, relation: str, *extra_exprs: str
) -> DataFrame:
    pairs_df = relations.spatial_join(
        *_load_fences_and_features(spark, data_dir), relation
    )
    return pairs_df.selectExpr("fence_id", "feature_id", *extra_exprs)


def relation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DE-9IM matrix of each intersecting geofence and map feature. Any relation can be derived from it."""
    return _join_by_relation(spark, data_dir, "intersects", "matrix")


def fences_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each geofence to the map features it contains."""
    return _join_by_relation(spark, data_dir, "contains")


def fences_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each geofence to the map features it lies within."""
    return _join_by_relation(spark, data_dir, "within")


def fences_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join geofences and map features of equal dimension that overlap without either containing the other."""
    return _join_by_relation(spark, data_dir, "overlaps", "a_dimension AS dimension")


def fences_touching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join geofences and map features that intersect but have disjoint interiors."""
    return _join_by_relation(spark, data_dir, "touches")


def fences_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join geofences and map features that cross, such as a street through a closure."""
    return _join_by_relation(spark, data_dir, "crosses")


def disjoint_fence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the geofences disjoint from each map feature, and flag features that intersect none."""
    counts_df = relations.count_disjoint(*_load_fences_and_features(spark, data_dir))
    return counts_df.withColumnRenamed("disjoint", "disjoint_fences")


def fences_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join geofences and map features within about ten metres of each other, with their distance in degrees."""
    return join_within_distance(
        *_load_fences_and_features(spark, data_dir), NEARBY_DEGREES
    )


def polygon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded polygon, since areas and spatial relations are only reliable for valid ones."""
    features_df = features.explode_features(
        read_documents(spark, data_dir, "feature_files"), "file_id"
    )
    return validate_polygons(features_df.select("file_id", "feature_pos", "geometry"))


def features_at_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all map features that contain each valid trip's pickup point, numbered in file order."""
    name_col = json_string(F.col("properties")["name"]).alias("name")
    features_df = inputs.map_features(spark, data_dir).select(
        "feature_id", name_col, "geometry"
    )
    matches_df = places.join_pickups_to_features(
        inputs.load_valid_trips(spark, data_dir), features_df
    )
    return matches_df.select("trip_id", "feature_id", "match_no", "name")


FEATURES_AT_PICKUPS_SQL = f"""WITH {TRIPS_SQL}, {FEATURES_SQL},
pickups AS (SELECT trip_id, pickup_lon AS x, pickup_lat AS y FROM good)
SELECT trip_id, feature_id, CAST(row_number() OVER (PARTITION BY trip_id ORDER BY feature_id) AS INT) AS match_no,
       {string_sql("json_extract(properties, '$.name')")} AS name
FROM pickups JOIN ({containment_sql("pickups", "features", "feature_id")}) USING (x, y)
JOIN features USING (feature_id)"""


def fence_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups, drop-offs and distinct drivers inside each polygon geofence."""
    return places.compute_geofence_activity(
        inputs.load_valid_trips(spark, data_dir), inputs.geofences(spark, data_dir)
    )


FENCE_ACTIVITY_SQL = f"""WITH {TRIPS_SQL}, {FENCES_SQL},
trip_ends AS (SELECT pickup_lon AS x, pickup_lat AS y, true AS is_pickup, license, pickup_ts FROM good
              UNION ALL SELECT dropoff_lon, dropoff_lat, false, NULL, NULL FROM good),
fenced AS (FROM trip_ends JOIN ({containment_sql("trip_ends", "fences", "fence_id")}) USING (x, y))
SELECT fence_id, kind, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       count(DISTINCT license) AS drivers, max(pickup_ts) AS last_pickup
FROM fences LEFT JOIN fenced USING (fence_id) WHERE geometry_type LIKE '%Polygon' GROUP BY ALL"""


def nearest_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest taxi stand to each clean trip's pickup, and its distance in degrees."""
    stands_df = (
        inputs.geofences(spark, data_dir)
        .where(F.col("kind") == "stand")
        .select("fence_id", "geometry")
    )
    return find_nearest_shape(
        inputs.clean_trips(spark, data_dir),
        stands_df,
        "trip_id",
        PICKUP_COORDS,
        "fence_id",
    )


NEAREST_STANDS_SQL = f"""WITH {TRIPS_SQL}, {FENCES_SQL},
stands AS (FROM fences WHERE kind = 'stand'),
pickups AS (SELECT trip_id, pickup_lon AS x, pickup_lat AS y FROM clean),
pieces AS (
    SELECT fence_id, x1, y1, x2, y2 FROM ({edges_sql("stands", "fence_id")})
    UNION SELECT fence_id, p[1], p[2], p[1], p[2] FROM (SELECT fence_id, unnest(positions) AS p FROM stands)),
inside AS ({containment_sql("pickups", "stands", "fence_id")}),
gaps AS (
    SELECT trip_id, fence_id, min({segment_distance_sql("x", "y")}) AS gap
    FROM pickups LEFT JOIN pieces ON true GROUP BY ALL
    UNION ALL SELECT trip_id, fence_id, 0 FROM pickups JOIN inside USING (x, y))
SELECT trip_id, min(fence_id) AS fence_id, min(gap) AS distance
FROM (FROM gaps QUALIFY gap IS NULL OR gap <= min(gap) OVER (PARTITION BY trip_id) + 1e-10) GROUP BY ALL"""


def areas_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area of each polygon map feature that lies in each district."""
    districts = inputs.zoning(spark, data_dir, inputs.DISTRICTS).zones
    areas_df = places.compute_areas_by_zone(
        inputs.map_features(spark, data_dir), districts
    )
    return areas_df.withColumnRenamed("zone", "district")


def busiest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 road segments by distinct trip count."""
    return routes.find_busiest_segments(
        features.readable(inputs.load_decoded_routes(spark, data_dir))
    )


BUSIEST_SEGMENTS_SQL = f"""WITH {ROUTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT trip_id) DESC, a, b) AS INT) AS segment_rank,
       a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2, count(DISTINCT trip_id) AS trips
FROM (SELECT trip_id, least([x1, y1], [x2, y2]) AS a, greatest([x1, y1], [x2, y2]) AS b FROM route_steps)
WHERE a <> b GROUP BY a, b QUALIFY segment_rank <= 100"""


def route_length_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance driven in each borough, including through traffic."""
    routes_df = features.readable(inputs.load_decoded_routes(spark, data_dir))
    return routes.compute_length_by_zone(routes_df, inputs.zoning(spark, data_dir))


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's length with the shortest path between its endpoints, on the road graph of all routes."""
    return roads.compute_detours(
        features.readable(inputs.load_decoded_routes(spark, data_dir))
    )
