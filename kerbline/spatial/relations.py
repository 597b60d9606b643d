"""Spatial relations between two shape tables, based on the DE-9IM matrix of each intersecting pair.

The matrix gives the dimension of the intersection of a shape's interior, boundary and exterior with those
of the other (Clementini, Di Felice and van Oosterom, 1993). It is built from local topology:

* At a *node*, a vertex of one shape that lies on the other, the incident segments determine which
  parts of the shapes intersect there.
* At a *crossing* of two segments away from any vertex, the entries depend only on the shapes' dimensions.
* A path with neither lies entirely inside or outside the other shape, as determined by its *marker*.

Each contribution to the matrix is one bit, so they merge with an ordinary partial aggregation. No intersection
point is ever computed, and the result is exact for the coordinates as doubles. Polygons must be valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import planar
from kerbline.functions.sql_text import prefix_scan
from kerbline.spatial.pairs import (
    LINE_END,
    LINE_JOINT,
    LONE_POINT,
    MARK_KINDS,
    RING_START,
    ShapePairs,
)
from kerbline.spatial.segments import find_segment_intersections, find_touch_points
from kerbline.staging import (
    shuffled,
    run_branches_concurrently,
    stage,
    with_expensive_columns,
)

INTERIOR, BOUNDARY, EXTERIOR = range(3)

# Standard DE-9IM patterns for each relation of the left shape to the right, as predicates on relate() output.
RELATIONS = {
    "intersects": "true",
    "contains": "matrix RLIKE '^[012].....FF.'",
    "within": "matrix RLIKE '^[012].F..F...'",
    "touches": "matrix LIKE 'F%'",
    "overlaps": """a_dimension = b_dimension AND startswith(matrix, string(a_dimension))
                   AND matrix RLIKE '^..[012]...[012]..'""",
    "crosses": """CASE WHEN a_dimension < b_dimension THEN matrix RLIKE '^[012].[012]......'
                       WHEN a_dimension > b_dimension THEN matrix RLIKE '^[012].....[012]..'
                       ELSE a_dimension = 1 AND matrix LIKE '0%' END""",
}

# Dimension and bounding box prefilters for each relation. Pairs that fail them skip the matrix computation.
_COVERS = "{a}.xmin <= {b}.xmin AND {a}.ymin <= {b}.ymin AND {a}.xmax >= {b}.xmax AND {a}.ymax >= {b}.ymax"
_PRECONDITIONS = {
    "contains": _COVERS,
    "within": _COVERS.format(a="{b}", b="{a}"),
    "overlaps": "{a}.dimension = {b}.dimension",
    "crosses": "{a}.dimension != {b}.dimension OR {a}.dimension = 1",
}

# The parts of a shape, as (location, dimension), at and around each kind of marker.
_PARTS_BY_MARKER_KIND = {
    LONE_POINT: [(INTERIOR, 0)],
    LINE_JOINT: [(INTERIOR, 1)],
    LINE_END: [(BOUNDARY, 0), (INTERIOR, 1)],
    RING_START: [(BOUNDARY, 1), (INTERIOR, 2), (EXTERIOR, 2)],
}
# The parts hit when crossing a line or polygon segment. Lines omit the exterior: more of the line may be adjacent.
_SEGMENT_PARTS_BY_DIMENSION = {
    1: _PARTS_BY_MARKER_KIND[LINE_JOINT],
    2: _PARTS_BY_MARKER_KIND[RING_START],
}

_GREATEST = "greatest({own}, {earlier})"
_PAIR_KEYS = ("a_shape", "b_shape")
# Columns that count, per side and kind, the markers located on or inside the other shape.
_LOCATED_MARKER_COLUMNS = {
    (side, kind): f"{side}_placed_{kind}" for side, kind in product("ab", MARK_KINDS)
}


def relate(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    may_pair: str | None = None,
) -> DataFrame:
    """Return one row per pair of shapes that intersect and match on the join keys ``on``.

    The result has all input columns except ``geometry``, plus the nine-character ``matrix``, ``a_dimension``,
    ``b_dimension`` and the ``shared_length`` of overlapping segments. For ``may_pair``, see
    :class:`ShapePairs`.
    """
    pairs = ShapePairs(left, right, on, may_pair)
    intersection_topology, containment_topology = run_branches_concurrently(
        left.sparkSession,
        lambda: _compute_intersection_topology(pairs),
        lambda: _compute_containment_topology(pairs.enclosed_marks()),
    )
    topology = intersection_topology.unionByName(
        containment_topology, allowMissingColumns=True
    )
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("crossings", "shared_length", *_LOCATED_MARKER_COLUMNS.values())
    )
    aggregated = topology.groupBy(*_PAIR_KEYS).agg(
        F.expr("coalesce(bit_or(facts), 0) AS facts"), *map(F.expr, sum_exprs)
    )

    # Markers not located on or inside the other shape are in its exterior.
    exterior_bits = (
        f"IF({count_column} < get({side}_mark_counts, {kind}), {_marker_matrix_bits(side, kind, EXTERIOR)}, 0)"
        for (side, kind), count_column in _LOCATED_MARKER_COLUMNS.items()
    )
    crossing_bits = (
        f"IF(crossings > 0 AND a_dimension = {a} AND b_dimension = {b}, {_crossing_matrix_bits(a, b)}, 0)"
        for a, b in product(_SEGMENT_PARTS_BY_DIMENSION, _SEGMENT_PARTS_BY_DIMENSION)
    )
    matrix_bits = " | ".join(
        ["facts", _matrix_bit(EXTERIOR, EXTERIOR, 2), *crossing_bits, *exterior_bits]
    )
    # Each matrix cell is three bits (one octal digit), and its highest set bit gives the cell's dimension.
    matrix = f"translate(reverse(conv({matrix_bits}, 10, 8)), '01234567', 'F0112222')"
    dimensions = (f"{side}_outline.dimension AS {side}_dimension" for side in "ab")
    related = with_expensive_columns(
        pairs.with_rows(aggregated).selectExpr("*", *dimensions), matrix=F.expr(matrix)
    )
    return related.select(
        *pairs.row_columns(), "matrix", "a_dimension", "b_dimension", "shared_length"
    )


def relation_predicate(relation: str) -> Column:
    """Return the predicate that tests one of :data:`RELATIONS` on the output of :func:`relate`."""
    return F.expr(RELATIONS[relation])


def spatial_join(left: DataFrame, right: DataFrame, relation: str) -> DataFrame:
    """Return the rows of :func:`relate` that satisfy ``relation``."""
    condition = relation_predicate(relation)
    return relate(left, right, may_pair=_PRECONDITIONS.get(relation)).where(condition)


def count_disjoint(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each right row with its count of ``disjoint`` left shapes, flagged ``isolated`` if it intersects none.

    Nearly all pairs are disjoint, so the intersecting pairs are counted and subtracted from the total.
    """
    pairs = ShapePairs(left, right)
    intersecting_pairs = find_segment_intersections(pairs.nearby_pieces()).select(
        *_PAIR_KEYS
    )
    intersection_counts = (
        intersecting_pairs.unionByName(pairs.enclosed_marks().select(*_PAIR_KEYS))
        .distinct()
        .join(
            shuffled(pairs.shapes.selectExpr("shape AS a_shape", "copies")), "a_shape"
        )
        .groupBy("b_shape")
        .agg(F.sum("copies").alias("met"))
    )
    (left_count,) = (
        pairs.shapes.where("is_left").selectExpr("coalesce(sum(copies), 0)").first()
    )
    return (
        pairs.rows("b")
        .join(shuffled(intersection_counts), "b_shape", "left")
        .selectExpr(
            *pairs.columns["b"],
            f"{left_count}L - coalesce(met, 0) AS disjoint",
            "met IS NULL AS isolated",
        )
    )


def _matrix_bit(a_location: int | str, b_location: int | str, dimension: int) -> str:
    """Build SQL for the bit indicating that the two locations intersect in the given dimension."""
    return f"shiftleft(1, 9 * {a_location} + 3 * {b_location} + {dimension})"


def _marker_matrix_bits(side: str, kind: int, other_location: int) -> str:
    parts = _PARTS_BY_MARKER_KIND[kind]
    return " | ".join(
        (
            _matrix_bit(location, other_location, dim)
            if side == "a"
            else _matrix_bit(other_location, location, dim)
        )
        for location, dim in parts
    )


def _crossing_matrix_bits(a_dimension: int, b_dimension: int) -> str:
    """Build SQL for a crossing's matrix bits. In the plane, crossing parts intersect in dimension a + b - 2."""
    parts = product(
        _SEGMENT_PARTS_BY_DIMENSION[a_dimension],
        _SEGMENT_PARTS_BY_DIMENSION[b_dimension],
    )
    return " | ".join(
        _matrix_bit(a_location, b_location, a_part_dim + b_part_dim - 2)
        for (a_location, a_part_dim), (b_location, b_part_dim) in parts
    )


def _compute_intersection_topology(pairs: ShapePairs) -> DataFrame:
    intersections = stage(
        find_segment_intersections(pairs.nearby_pieces(mark_kinds=MARK_KINDS))
    )
    return _compute_node_topology(_build_nodes(intersections)).unionByName(
        _compute_segment_metrics(intersections), allowMissingColumns=True
    )


def _compute_segment_metrics(intersections: DataFrame) -> DataFrame:
    crossings_and_overlaps = intersections.where("is_crossing OR overlap > 0")
    return crossings_and_overlaps.selectExpr(
        *_PAIR_KEYS, "int(is_crossing) AS crossings", "overlap AS shared_length"
    )


def _compute_containment_topology(markers: DataFrame) -> DataFrame:
    marker_conditions = {
        (side, kind): f"of_a = {side == 'a'} AND kind = {kind}"
        for side, kind in _LOCATED_MARKER_COLUMNS
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {_marker_matrix_bits(*key, INTERIOR)}"
        for key, condition in marker_conditions.items()
    )
    count_exprs = (
        f"int({condition}) AS {_LOCATED_MARKER_COLUMNS[key]}"
        for key, condition in marker_conditions.items()
    )
    return markers.selectExpr(
        *_PAIR_KEYS, f"CASE {when_clauses} END AS facts", *count_exprs
    )


def _build_nodes(intersections: DataFrame) -> DataFrame:
    """Return one row per shape pair and node (``x``, ``y``), with its outgoing ``rays`` and coincident markers.

    Two segments can also pass through a node that is a vertex of a third. They are found by testing the nodes in a
    segment's interior against the segments that cross or overlap it. ``absorbed`` counts such crossings.
    One of the two passes through a vertex of its own shape, so only shapes flagged ``may_touch_itself`` are checked.
    """
    touch_points = find_touch_points(intersections).select(
        *_PAIR_KEYS, "a", "b", "is_crossing", "x", "y"
    )
    both_orderings = "stack(2, a, b, b, a) AS (host, guest)"
    interior_nodes = (
        touch_points.selectExpr("x", "y", both_orderings)
        .where("guest.may_touch_itself")
        .where(planar.is_not_endpoint(*planar.ends("host"), ("x", "y")))
        .selectExpr("host.piece", "guest.shape", "x", "y")
    )
    pass_through_points = (
        intersections.where("is_crossing OR overlap > 0")
        .selectExpr("*", both_orderings)
        .where("guest.may_touch_itself")
        .selectExpr("*", "host.piece", "guest.shape")
        .join(shuffled(interior_nodes), ["piece", "shape"])
        .where(planar.in_segment_interior(*planar.ends("guest"), ("x", "y")))
    )
    # Only endpoints that differ from the node produce a ray.
    rays = {
        f"{side}_{direction}": F.expr(
            f"""IF({x} = x AND {y} = y, NULL,
            struct({side == "a"} AS of_a, {x} AS x, {y} AS y, {side}.inner_side = {left_sign} AS opens))"""
        )
        for side in "ab"
        for direction, (x, y), left_sign in zip(
            ("back", "ahead"), planar.ends(side), (-1, 1)
        )
    }
    return (
        touch_points.unionByName(pass_through_points.select(*touch_points.columns))
        .withColumns(rays)
        .groupBy(*_PAIR_KEYS, "x", "y")
        .agg(
            F.concat(*map(F.collect_set, rays)).alias("rays"),
            *(F.expr(f"bool_or({side}.is_area) AS {side}_is_area") for side in "ab"),
            *(
                F.expr(f"max(int({side}.mark <=> {kind})) AS {name}")
                for (side, kind), name in _LOCATED_MARKER_COLUMNS.items()
            ),
            F.expr(
                "size(collect_set(IF(is_crossing, array(a.piece, b.piece), NULL))) AS absorbed"
            ),
        )
    )


def _compute_node_topology(nodes: DataFrame) -> DataFrame:
    """Sort the rays around each node by angle, then locate the node, each ray and the following sector in both shapes.

    A ray's ``opens`` is true if its shape's interior lies counterclockwise of it. Coincident rays share an angle rank.
    """
    rays = """transform(rays, ray -> struct(
        ray.of_a AS of_a, ray.x AS x, ray.y AS y, ray.opens AS opens, atan2(ray.y - y, ray.x - x) AS bearing))"""

    def compare_rays(ray: str, other: str) -> str:
        # Compare floating-point bearings when they clearly differ, and fall back to the exact orientation test.
        bearing_diff = f"{ray}.bearing - {other}.bearing"
        orientation = planar.orientation(
            ("x", "y"), (f"{other}.x", f"{other}.y"), (f"{ray}.x", f"{ray}.y")
        )
        return f"IF(abs({bearing_diff}) > 1e-9, int(signum({bearing_diff})), coalesce({orientation}, 0))"

    # A ray's angle rank is the 1-based index of the first ray that coincides with it.
    run_starts = f"transform(rays, (ray, n) -> IF(n = 0 OR {compare_rays('rays[n - 1]', 'ray')} != 0, n + 1, 0))"
    # Track each shape's most recent ray, encoded as twice its angle rank, plus 1 unless the shape's interior follows.
    encoded_rays = "transform(rays, (ray, n) -> IF(ray.of_a = {}, 2 * angles[n] + int(NOT ray.opens), 0))"
    latest_ray_exprs = (
        f"{prefix_scan(encoded_rays.format(side == 'a'), _GREATEST)} AS {side}_latest"
        for side in "ab"
    )
    # Label each angle per shape: 2 if the shape has no ray at that angle, plus 1 if its interior follows.
    label_exprs = (
        f"""CASE WHEN {side}_latest[n] > 0 THEN IF({side}_latest[n] div 2 = angles[n], 1, 3) - {side}_latest[n] % 2
                 WHEN element_at({side}_latest, -1) > 0 THEN 3 - element_at({side}_latest, -1) % 2
                 ELSE 2 END AS {side}"""
        for side in "ab"
    )
    angle_labels = f"""filter(transform(angles, (angle, n) -> struct({", ".join(label_exprs)})),
        (view, n) -> NOT angles[n] <=> get(angles, n + 1))"""
    edge_locations = {
        side: f"IF({side}_is_area, {BOUNDARY}, {INTERIOR})" for side in "ab"
    }
    sector_locations = {
        side: f"IF(seen.{side} % 2 = 1, {INTERIOR}, {EXTERIOR})" for side in "ab"
    }
    ray_locations = (
        f"IF(seen.{side} < 2, {edge_locations[side]}, {sector_locations[side]})"
        for side in "ab"
    )
    node_locations = (
        f"IF({_LOCATED_MARKER_COLUMNS[side, LINE_END]} > 0, {BOUNDARY}, {edge_locations[side]})"
        for side in "ab"
    )
    matrix_bits = f"""aggregate({angle_labels}, {_matrix_bit(*node_locations, 0)},
        (facts, seen) -> facts | {_matrix_bit(*ray_locations, 1)} | {_matrix_bit(*sector_locations.values(), 2)})"""
    return (
        nodes.withColumn(
            "rays",
            F.expr(
                f"array_sort({rays}, (one, other) -> {compare_rays('one', 'other')})"
            ),
        )
        .selectExpr("*", f"{prefix_scan(run_starts, _GREATEST)} AS angles")
        .selectExpr("*", *latest_ray_exprs)
        .selectExpr(
            *_PAIR_KEYS,
            f"{matrix_bits} AS facts",
            "-absorbed AS crossings",
            *_LOCATED_MARKER_COLUMNS.values(),
        )
    )
