"""Operators on driven routes: DataFrames of ``trip_id`` and the decoded ``geometries`` of a GeometryCollection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import great_circle_km
from kerbline.operators.ranking import get_top_n
from kerbline.operators.zones import Zoning
from kerbline.spatial.overlay import split_at_zone_boundaries
from kerbline.spatial.segments import SEGMENT_COLUMNS, segments, reverse_segments_where


def route_lines() -> Column:
    """Return a route's lines in document order, each as an array of positions."""
    return F.expr(
        "flatten(flatten(filter(geometries, member -> member.type LIKE '%LineString').parts))"
    )


def route_km() -> Column:
    """Return the total great-circle length of a route's lines, excluding gaps between them."""

    def segment_lengths(line: Column) -> Column:
        num_segments = F.size(line) - 1
        return F.zip_with(
            F.slice(line, 1, num_segments),
            F.slice(line, 2, num_segments),
            lambda a, b: great_circle_km(a[0], a[1], b[0], b[1]),
        )

    return F.aggregate(
        F.flatten(F.transform(route_lines(), segment_lengths)),
        F.lit(0.0),
        lambda acc, km: acc + km,
    )


def extract_route_segments(routes: DataFrame) -> DataFrame:
    """Explode routes into non-zero-length segments with their ``trip_id``, ordering the endpoints by (x, y)."""
    route_segments = segments(
        routes.select("trip_id", F.explode(route_lines()).alias("path"))
    ).where("x1 != x2 OR y1 != y2")
    return reverse_segments_where(
        route_segments, "x1 > x2 OR (x1 = x2 AND y1 > y2)"
    ).select("trip_id", *SEGMENT_COLUMNS)


def find_busiest_segments(routes: DataFrame, limit: int = 100) -> DataFrame:
    """Return the segments used by the most distinct ``trips``, ranked in ``segment_rank``."""
    trip_counts = (
        extract_route_segments(routes)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.count_distinct("trip_id").alias("trips"))
    )
    return get_top_n(
        trip_counts, limit, [F.desc("trips"), *SEGMENT_COLUMNS], "segment_rank"
    ).select("segment_rank", *SEGMENT_COLUMNS, "trips")


def compute_length_by_zone(
    routes: DataFrame, zoning: Zoning, min_length: float = 1e-9
) -> DataFrame:
    """Compute the driven ``route_length`` in degrees per ``zone``, including ``NA``, and its ``share`` of the total.

    Each distinct segment is split at zone boundaries only once, however often it was driven. A subsegment that runs
    along a boundary is assigned to neither adjacent zone.
    """
    segment_counts = (
        extract_route_segments(routes)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.count("*").alias("passes"))
    )
    subsegments = split_at_zone_boundaries(segment_counts, zoning.zones, "zone_rank")
    return (
        zoning.index()
        .label(subsegments, skipped_ranks="along", zone=("x", "y"))
        .groupBy("zone")
        .agg(F.expr("sum(passes * length) AS route_length"))
        .withColumn(
            "share",
            F.try_divide(
                "route_length", F.sum("route_length").over(Window.partitionBy())
            ),
        )
        .where(F.col("route_length") > min_length)
    )
