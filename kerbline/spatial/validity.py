"""Exact polygon validation, using a self-join of edges and the spatial relations between rings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.shapes import is_polygonal
from kerbline.graphs import connected_components
from kerbline.spatial.boxes import StagedBoxes, join_overlapping_boxes
from kerbline.spatial.relations import relation_predicate, relate
from kerbline.spatial.segments import (
    find_segment_intersections,
    paths,
    segment_bounds,
    segments,
    find_touch_points,
    remove_repeated_points,
)
from kerbline.staging import shuffled, stage, stage_with_metrics


def validate_polygons(shapes: DataFrame) -> DataFrame:
    """Return each Polygon and MultiPolygon row without ``geometry``, with a ``valid`` flag and a ``reason`` if invalid.

    Rings must enclose an area, must not cross or touch themselves, and may touch each other only at points.
    Holes must lie inside their shell and outside each other, and leave the interior connected. The members of a
    MultiPolygon must not overlap.
    """
    polygons = stage(
        shapes.where(is_polygonal()).withColumn(
            "polygon", F.monotonically_increasing_id()
        )
    )
    rings = paths(
        polygons.selectExpr(
            "polygon", "size(flatten(geometry.parts)) > 1 AS has_siblings", "geometry"
        )
    )
    rings = remove_repeated_points(rings).withColumn("edges", F.size("path") - 1)
    degenerate_ring_errors = rings.where("edges < 3").selectExpr(
        "polygon", "'a ring encloses no area' AS reason"
    )
    rings = rings.where("edges >= 3")

    edges = StagedBoxes.of(
        segments(rings.drop("has_siblings")).withColumns(segment_bounds())
    )
    is_ordered_pair = "array(a.member_pos, a.ring_pos, a.segment_pos) < array(b.member_pos, b.ring_pos, b.segment_pos)"
    intersections = find_segment_intersections(
        join_overlapping_boxes(edges, edges, ["polygon"]).where(is_ordered_pair)
    ).withColumn(
        "in_one_ring", F.expr("a.member_pos = b.member_pos AND a.ring_pos = b.ring_pos")
    )
    intersections = stage(
        intersections.where(
            "NOT (in_one_ring AND overlap = 0 AND b.segment_pos - a.segment_pos IN (1, a.edges - 1))"
        )
    )

    error_dfs = [
        degenerate_ring_errors,
        _find_edge_errors(intersections),
        _find_nesting_errors(rings.where("has_siblings")),
        *_find_disconnected_interiors(intersections),
    ]
    ranked_errors = (
        df.withColumn("check", F.lit(priority)) for priority, df in enumerate(error_dfs)
    )
    first_error = (
        reduce(DataFrame.union, ranked_errors)
        .groupBy("polygon")
        .agg(F.expr("min(struct(check, reason)) AS fault"))
    )
    passthrough_columns = (name for name in shapes.columns if name != "geometry")
    validated = polygons.join(shuffled(first_error), "polygon", "left")
    return validated.select(
        *passthrough_columns, F.isnull("fault").alias("valid"), "fault.reason"
    )


def _find_edge_errors(intersections: DataFrame) -> DataFrame:
    reason = """CASE WHEN in_one_ring AND is_crossing THEN 'a ring crosses itself'
                     WHEN in_one_ring THEN 'a ring touches itself'
                     WHEN is_crossing THEN 'two rings cross'
                     WHEN overlap > 0 THEN 'two rings share a stretch' END"""
    return intersections.selectExpr("polygon", f"{reason} AS reason").where(
        "reason IS NOT NULL"
    )


def _find_nesting_errors(rings: DataFrame) -> DataFrame:
    """Treat each ring as a polygon and check which others contain it. Identical rings are reported as edge errors."""
    ring_polygons = rings.selectExpr(
        "polygon",
        "member_pos",
        "ring_pos",
        "named_struct('type', 'Polygon', 'parts', array(array(path))) AS geometry",
    )
    other_ring_polygons = ring_polygons.withColumnsRenamed(
        {"member_pos": "other_member", "ring_pos": "other_ring"}
    )
    ring_relations = relate(
        ring_polygons, other_ring_polygons, on=["polygon"], may_pair="{a} != {b}"
    ).withColumns(
        {
            "lies_in": relation_predicate("within"),
            "overlaps": relation_predicate("overlaps"),
        }
    )
    reason = """CASE
        WHEN bool_or(overlaps) THEN 'two rings cross'
        WHEN ring_pos > 0 AND count_if(lies_in AND other_member = member_pos AND other_ring = 0) = 0
            THEN 'a hole lies outside its shell'
        WHEN count_if(lies_in AND other_member = member_pos AND other_ring > 0) > 0 THEN 'a ring lies in a hole'
        WHEN ring_pos = 0 AND sum(IF(lies_in AND other_member != member_pos, IF(other_ring = 0, 1, -1), 0)) > 0
            THEN 'two members overlap' END"""
    return (
        ring_polygons.drop("geometry")
        .unionByName(ring_relations, allowMissingColumns=True)
        .groupBy("polygon", "member_pos", "ring_pos")
        .agg(F.expr(reason).alias("reason"))
        .where("reason IS NOT NULL")
        .select("polygon", "reason")
    )


def _find_disconnected_interiors(intersections: DataFrame) -> list[DataFrame]:
    """Find polygons with a disconnected interior by detecting cycles in the graph of rings and touch points."""
    graph_edges, metrics = stage_with_metrics(
        find_touch_points(
            intersections.where("NOT in_one_ring AND a.member_pos = b.member_pos")
        )
        .selectExpr("*", "explode(array(a.ring_pos, b.ring_pos)) AS ring_pos")
        .selectExpr(
            "polygon",
            "to_json(struct(polygon, a.member_pos, ring_pos)) AS src",
            "to_json(struct(polygon, a.member_pos, x, y)) AS dst",
        )
        .distinct(),
        links=F.count("*"),
    )
    if not metrics["links"]:
        return []
    return [
        graph_edges.join(
            shuffled(
                connected_components(graph_edges).withColumnRenamed("node", "src")
            ),
            "src",
        )
        .groupBy("polygon", "component")
        .agg(
            F.expr("count(*) >= count(DISTINCT src) + count(DISTINCT dst) AS has_cycle")
        )
        .where("has_cycle")
        .selectExpr("polygon", "'the interior is not connected' AS reason")
    ]
