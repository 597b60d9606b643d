"""Spatial joins of trip endpoints to features, geofences and zones, plus zone adjacency and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.shapes import area, is_polygonal, shape_digest
from kerbline.operators.demand import filter_dropoffs_outside_zones
from kerbline.operators.trips import DROPOFF_COORDS, PICKUP_COORDS
from kerbline.operators.zones import Zoning
from kerbline.spatial.containment import join_points_to_polygons
from kerbline.spatial.nearest import find_nearest_shape
from kerbline.spatial.overlay import compute_intersection_areas
from kerbline.spatial.relations import relation_predicate, relate
from kerbline.staging import stage_lookup_table, shuffled, stage


def _deduplicate_polygons(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the polygon rows with ``geometry`` replaced by a ``digest``, and a lookup of one geometry per digest."""
    hashed_polygons = stage(
        shapes.where(is_polygonal()).withColumn("digest", shape_digest())
    )
    return hashed_polygons.drop("geometry"), hashed_polygons.select(
        "digest", "geometry"
    ).dropDuplicates(["digest"])


def join_pickups_to_features(trips: DataFrame, features: DataFrame) -> DataFrame:
    """Join each ``trip_id`` to every feature containing its pickup, with ``match_no`` ordered by ``feature_id``.

    Geometries are deduplicated first, so a point is tested only once per distinct polygon.
    """
    attributes, polygons = _deduplicate_polygons(features)
    matches = join_points_to_polygons(
        trips.select("trip_id", *PICKUP_COORDS), polygons, at=PICKUP_COORDS
    ).select("trip_id", "digest")
    match_window = Window.partitionBy("trip_id").orderBy("feature_id")
    matched_features = matches.join(stage_lookup_table(attributes), "digest").drop(
        "digest"
    )
    return matched_features.withColumn("match_no", F.row_number().over(match_window))


def compute_geofence_activity(trips: DataFrame, geofences: DataFrame) -> DataFrame:
    """Compute ``pickups``, ``dropoffs``, distinct ``drivers`` and ``last_pickup`` for each polygonal geofence.

    Metrics are computed once per distinct geometry.
    """
    attributes, polygons = _deduplicate_polygons(geofences)
    endpoints = trips.selectExpr(
        """stack(2, pickup_lon, pickup_lat, license, pickup_ts, dropoff_lon, dropoff_lat, NULL, NULL)
           AS (x, y, license, pickup_ts)"""
    )
    activity = (
        join_points_to_polygons(endpoints, polygons)
        .groupBy("digest")
        .agg(
            F.count("pickup_ts").alias("pickups"),
            F.count_if(F.isnull("pickup_ts")).alias("dropoffs"),
            F.count_distinct("license").alias("drivers"),
            F.max("pickup_ts").alias("last_pickup"),
        )
    )
    return (
        attributes.join(shuffled(activity), "digest", "left")
        .fillna(0, ["pickups", "dropoffs", "drivers"])
        .drop("digest")
    )


def find_nearest_zones(trips: DataFrame, zoning: Zoning) -> DataFrame:
    """Find the ``nearest_zone`` and its ``distance`` in degrees for each ``trip_id`` that ends outside all zones."""
    zones = zoning.zones
    unmatched_trips = filter_dropoffs_outside_zones(trips, zoning.index())
    nearest = find_nearest_shape(
        unmatched_trips,
        zones.select("zone_rank", "geometry"),
        "trip_id",
        DROPOFF_COORDS,
        "zone_rank",
    )
    zone_names = stage_lookup_table(
        zones.selectExpr("zone_rank", "zone AS nearest_zone")
    )
    return nearest.join(zone_names, "zone_rank", "left").select(
        "trip_id", "nearest_zone", "distance"
    )


def find_adjacent_zones(zones: DataFrame) -> DataFrame:
    """Find pairs of zones that touch (``rank_a`` < ``rank_b``), with the ``shared_length`` of their boundary."""
    polygons = zones.where(is_polygonal()).select(
        F.struct("zone_rank", "zone"), "geometry"
    )
    pairs = relate(
        polygons.toDF("one", "geometry"),
        polygons.toDF("other", "geometry"),
        may_pair="{a} < {b}",
    )
    return (
        pairs.where(relation_predicate("touches"))
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "shared_length"
        )
        .select("a.zone_rank", "b.zone_rank", "a.zone", "b.zone", "shared_length")
        .toDF("rank_a", "rank_b", "zone_a", "zone_b", "shared_length")
    )


def compute_areas_by_zone(features: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the intersection ``area`` per polygon ``feature_id`` and zone, and its ``share`` of the feature's area."""
    features_with_area = features.select(
        "feature_id", area().alias("whole_area"), "geometry"
    )
    # Snap to the full area so that a feature entirely within one zone is unaffected by floating-point error.
    area_expr = "IF(shared_area > whole_area * (1 - 1e-12), whole_area, shared_area)"
    return compute_intersection_areas(
        features_with_area, zones.select("zone_rank", "zone", "geometry")
    ).selectExpr(
        "feature_id",
        "zone_rank",
        "zone",
        f"{area_expr} AS area",
        f"try_divide({area_expr}, whole_area) AS share",
    )
