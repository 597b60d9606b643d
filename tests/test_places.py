"""Tests for point lookups, nearest-shape search, overlays and polygon validity against brute-force references."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.operators import places, routes
from kerbline.operators.zones import load_zones
from kerbline.plans import spatial
from kerbline.plans import zones as zone_jobs
from kerbline.plans.inputs_sql import ZONES_SQL, edges_sql
from kerbline.sources.tables import SCHEMAS
from kerbline.spatial import nearest
from kerbline.spatial.boxes import StagedBoxes, join_overlapping_boxes
from kerbline.spatial.containment import join_points_to_polygons
from kerbline.spatial.overlay import compute_intersection_areas
from kerbline.spatial.validity import validate_polygons
from kerbline.staging import BROADCAST_LIMIT_SETTING
from tests import brute_force as exact
from tests.builders import (
    box,
    feature_collection,
    feature,
    make_df,
    box_ring,
    shape,
    shapes,
    collect_sorted_tuples,
    zone_index,
    zoning,
)

POINTS_SCHEMA = "point long, x double, y double"


def numbered(spark, positions):
    return make_df(
        spark,
        [(point_id, *position) for point_id, position in enumerate(positions)],
        POINTS_SCHEMA,
    )


def to_fractions(position):
    return tuple(map(Fraction, position))


def circle(x, y, radius, num_vertices):
    vertices = [
        [
            x + radius * math.cos(math.tau * k / num_vertices),
            y + radius * math.sin(math.tau * k / num_vertices),
        ]
        for k in range(num_vertices)
    ]
    return shape("Polygon", [vertices + vertices[:1]])


@pytest.mark.parametrize(
    "broadcast_limit, cells",
    [(2**26, 20_000), (0, 1)],
    ids=["fine", "coarse and shuffled"],
)
def test_containment_and_labels_match_brute_force(
    spark, setting, broadcast_limit, cells
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(broadcast_limit)
    # Invalid polygons are included, and sizes differ enough to need several grid resolutions.
    polygons = [
        box(2, 2, 2.0001, 2.0001),
        *(exact.random_polygon(rng) for _ in range(10)),
        circle(3, 3, 3, 60),
        box(-900, -900, 5, 900),
    ]
    positions = [(x / 3, y / 2) for x in range(-1, 20) for y in range(-1, 14)] + [
        (2.00005, 2.00005),
        (1e300, -1e300),
    ]
    expected_pairs = [
        (point_id, polygon_id)
        for point_id, position in enumerate(positions)
        for polygon_id, polygon in enumerate(map(exact.Shape, polygons))
        if polygon.locate(to_fractions(position)) == exact.INTERIOR
    ]
    points_df = numbered(spark, positions)
    assert (
        collect_sorted_tuples(
            join_points_to_polygons(points_df, shapes(spark, polygons, "polygon")),
            "point",
            "polygon",
        )
        == expected_pairs
    )

    index = zoning(
        spark,
        [(str(polygon_id), polygon) for polygon_id, polygon in enumerate(polygons)],
    ).index(cells)
    first_match_by_point = dict(reversed(expected_pairs))
    assert len(index.scales) > 1
    labels = collect_sorted_tuples(
        index.label(points_df, zone=("x", "y")), "point", "zone"
    )
    assert labels == [
        (point_id, str(first_match_by_point.get(point_id, "NA")))
        for point_id in range(len(positions))
    ]


def test_invalid_and_boundary_points_match_no_zone(spark):
    index = zone_index(
        spark,
        [
            ("west", box(-1, -1, 1, 1)),
            ("east", box(1, -1, 3, 1)),
            ("road", shape("LineString", box_ring(-5, -5, 5, 5))),
        ],
    )
    positions = [
        (0.0, 0.0),
        (2.0, 0.0),
        (1.0, 0.0),
        (4.0, 4.0),
        (None, 0.0),
        (math.nan, 0.0),
        (0.0, math.inf),
    ]
    labels = collect_sorted_tuples(
        index.label(numbered(spark, positions), zone=("x", "y")), "point", "zone"
    )
    assert [zone for _, zone in labels] == ["west", "east", *["NA"] * 5]


def test_load_zones_ranks_zones_and_rejects_invalid_files_entirely(spark):
    vertices = [[0.1, 0.3], [7.7, 0.9], [5.3, 6.1], [2.9, 4.7], [0.7, 5.9]]
    reversed_ring = vertices[2::-1] + vertices[:1:-1]
    valid_geojson = feature_collection(
        feature(shape("Polygon", [reversed_ring]), title="twin b", order=2),
        feature(shape("Polygon", [vertices + vertices[:1]]), title="twin a", order=2.0),
        feature(box(0, 0, 9, 9), title="large", order=2),
        feature(box(0, 0, 1, 1), title="urgent", order=-1),
    )
    files = {
        "good": valid_geojson,
        "empty": feature_collection(),
        "cut off": valid_geojson[:-5],
        "no label": feature_collection(
            feature(box(0, 0, 1, 1), title="fine", order=1),
            feature(box(0, 0, 1, 1), title=7, order=1),
        ),
        "fraction": feature_collection(feature(box(0, 0, 1, 1), title="x", order=1.5)),
        "too large": feature_collection(
            feature(box(0, 0, 1, 1), title="x", order=2**31)
        ),
    }
    zoning = load_zones(
        make_df(
            spark,
            [(name, "a", text) for name, text in files.items()],
            SCHEMAS["boundary_files"],
        ),
        "title",
        "order",
    )
    assert collect_sorted_tuples(zoning.zones, "zone_rank", "zone") == [
        (1, "urgent"),
        (2, "large"),
        (3, "twin b"),
        (4, "twin a"),
    ]
    assert collect_sorted_tuples(zoning.rejected, "file_name") == [
        ("cut off",),
        ("fraction",),
        ("no label",),
        ("too large",),
    ]


@pytest.mark.parametrize(
    "counts", [(300, 300), (600, 50)], ids=["shuffled", "broadcast"]
)
def test_box_join_finds_each_overlapping_pair_once(spark, counts):
    rng = random.Random(2)

    def make_random_box(box_id):
        x = rng.randint(-20, 20) / 4
        y = rng.randint(-20, 20) / 4
        return (
            box_id,
            x,
            y,
            x + rng.choice([0, 1e-7, 0.01, 0.25, 3, 500]),
            y + rng.choice([0, 0, 0.25, 2]),
        )

    left, right = (
        [make_random_box(box_id) for box_id in range(count)] for count in counts
    )
    left_boxes, right_boxes = (
        StagedBoxes.of(
            make_df(
                spark,
                side,
                "id long, xmin double, ymin double, xmax double, ymax double",
            )
        )
        for side in (left, right)
    )
    expected = [
        (p[0], q[0])
        for p in left
        for q in right
        if p[1] <= q[3] and q[1] <= p[3] and p[2] <= q[4] and q[2] <= p[4]
    ]
    assert (
        collect_sorted_tuples(
            join_overlapping_boxes(left_boxes, right_boxes), "a.id", "b.id"
        )
        == expected
    )


def test_nearest_shape_matches_brute_force(spark, setting, monkeypatch):
    setting(BROADCAST_LIMIT_SETTING, 0)
    monkeypatch.setattr(nearest, "FEW_PER_GROUP", 60)
    rng = random.Random(3)
    offsets = [(rng.randint(0, 4) * 9, rng.randint(0, 4) * 9) for _ in range(25)] + [
        (900, 900)
    ]
    sites = [
        exact.transform_geometry(
            exact.random_geometry(rng), lambda x, y: (x + dx, y + dy)
        )
        for dx, dy in offsets
    ]
    sites += sites[:3]
    positions = [
        (rng.randint(-10, 100) / 2, rng.randint(-10, 100) / 2) for _ in range(200)
    ] + [(-4000.0, 17.0)] * 2
    expected = []
    exact_shapes = [exact.Shape(site) for site in sites]
    for point_id, position in enumerate(positions):
        distances = [
            exact.point_distance(to_fractions(position), exact_shape)
            for exact_shape in exact_shapes
        ]
        nearest_id = next(
            site_id
            for site_id, distance in enumerate(distances)
            if distance <= min(distances) + 1e-10
        )
        expected.append(
            (point_id, nearest_id, pytest.approx(min(distances), rel=1e-12, abs=0))
        )
    result_df = nearest.find_nearest_shape(
        numbered(spark, positions),
        shapes(spark, sites, "site"),
        "point",
        ("x", "y"),
        "site",
    )
    assert collect_sorted_tuples(result_df) == expected


def random_valid_polygons(rng, count):
    polygons = []
    while len(polygons) < count:
        polygons += [
            polygon
            for polygon in [exact.random_polygon(rng)]
            if exact.is_valid(exact.Shape(polygon))
        ]
    return polygons


def test_intersection_areas_match_brute_force_far_from_origin(spark):
    rng = random.Random(4)
    left, right = (
        [
            exact.transform_geometry(
                polygon, lambda x, y: (x / 2**14 - 41.25, y / 2**14 + 33.5)
            )
            for polygon in random_valid_polygons(rng, 15)
        ]
        for _ in "lr"
    )
    areas = {
        (i, j): exact.shared_area(exact.Shape(a), exact.Shape(b))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
    }
    actual = {
        (i, j): area
        for i, j, area in compute_intersection_areas(
            shapes(spark, left, "i"), shapes(spark, right, "j")
        ).collect()
    }
    assert actual == pytest.approx(
        {pair: area for pair, area in areas.items() if area > 1e-14}, rel=1e-10, abs=0
    )


def test_area_shares_sum_to_one_for_features_on_land(spark, data_dir):
    shares = [
        total
        for _, total in spatial.areas_by_district(spark, data_dir)
        .groupBy("feature_id")
        .sum("share")
        .collect()
    ]
    assert max(shares) < 1 + 1e-9
    assert np.mean(np.isclose(shares, 1, rtol=0, atol=1e-10)) > 0.9


def test_route_lengths_match_brute_force(spark):
    rng = random.Random(5)
    polygons = [
        box(1, 1, 3, 3),
        shape("Polygon", [[[0, 0], [6, 3], [6, 0], [0, 0]]]),
        *random_valid_polygons(rng, 4),
    ]
    lines = [
        shape("LineString", [[rng.randint(-1, 7), rng.randint(0, 6)] for _ in range(4)])
        for _ in range(40)
    ]
    lines += [
        lines[0],
        shape("MultiLineString", [[[-2, -1], [8, 4]], [[1, 0], [1, 0], [1, 5]]]),
        shape("Point", [2, 2]),
    ]
    zone_shapes = [exact.Shape(polygon) for polygon in polygons]
    expected = Counter()
    for segment in (
        segment for line in lines for segment in exact.Shape(line).segments
    ):
        split_points = set(segment).union(
            *(
                exact.intersect_segments(segment, edge)
                for zone_shape in zone_shapes
                for edge in zone_shape.segments
            )
        )
        for start, end in pairwise(sorted(split_points)):
            containing_zones = (
                str(n)
                for n, zone_shape in enumerate(zone_shapes)
                if zone_shape.locate(exact.midpoint(start, end)) == exact.INTERIOR
            )
            expected[next(containing_zones, "NA")] += math.dist(start, end)
    routes_df = shapes(spark, lines, "trip_id").select(
        "trip_id", F.array("geometry").alias("geometries")
    )
    actual = routes.compute_length_by_zone(
        routes_df,
        zoning(spark, [(str(n), polygon) for n, polygon in enumerate(polygons)]),
    ).collect()
    assert {row.zone: row.route_length for row in actual} == pytest.approx(expected)
    assert sum(row.share for row in actual) == pytest.approx(1)


def test_adjacent_zones_share_edges_or_vertices_but_no_area(spark):
    extra_vertex = shape(
        "Polygon", [[[2, 0], [2, 0.5], [2, 3], [4, 3], [4, 0], [2, 0]]]
    )
    layer = [
        ("a", box(0, 0, 2, 2)),
        ("b", extra_vertex),
        ("a", box(4, 3, 5, 4)),
        ("over a", box(-1, -1, 1, 1)),
    ]
    assert collect_sorted_tuples(
        places.find_adjacent_zones(zoning(spark, layer).zones)
    ) == [(1, 2, "a", "b", 2.0), (2, 3, "b", "a", 0.0)]


def test_districts_sharing_an_edge_are_adjacent(spark, sql, small_data_dir):
    edges = sql(
        f"WITH {ZONES_SQL} {edges_sql("(FROM zones WHERE layer = 'district')", 'zone_rank')}",
        small_data_dir,
    )
    ranks_by_edge, shared_lengths = {}, Counter()
    for edge in edges.to_pylist():
        ranks_by_edge.setdefault(
            tuple(sorted([(edge["x1"], edge["y1"]), (edge["x2"], edge["y2"])])), set()
        ).add(edge["zone_rank"])
    for endpoints, ranks in ranks_by_edge.items():
        shared_lengths.update(
            dict.fromkeys(combinations(sorted(ranks), 2), math.dist(*endpoints))
        )
    actual = {
        (row.rank_a, row.rank_b): row.shared_length
        for row in zone_jobs.district_adjacency(spark, small_data_dir).collect()
    }
    assert shared_lengths and all(
        actual[pair] >= length - 1e-12 for pair, length in shared_lengths.items()
    )


def test_polygon_validity_matches_brute_force(spark):
    shell = box_ring(0, 0, 6, 6)
    polygons_by_reason = {
        None: shape(
            "MultiPolygon",
            [
                [shell, box_ring(1, 1, 5, 5)],
                [box_ring(2, 2, 3, 3)],
                [box_ring(6, 6, 7, 7)],
            ],
        ),
        "a ring encloses no area": shape("Polygon", [[[0, 0], [1, 1], [1, 1], [0, 0]]]),
        "a ring crosses itself": shape(
            "Polygon", [[[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]]]
        ),
        "a ring touches itself": shape(
            "Polygon", [[[0, 0], [4, 0], [4, 4], [2, 0], [0, 4], [0, 0]]]
        ),
        "two rings share a stretch": shape(
            "MultiPolygon", [[shell], [box_ring(6, 1, 7, 2)]]
        ),
        "two rings cross": shape(
            "Polygon", [shell, [[6, 2], [7, 3], [6, 4], [5, 3], [6, 2]]]
        ),
        "a hole lies outside its shell": shape(
            "Polygon", [shell, box_ring(7, 7, 8, 8)]
        ),
        "a ring lies in a hole": shape(
            "Polygon", [shell, box_ring(1, 1, 5, 5), box_ring(2, 2, 3, 3)]
        ),
        "two members overlap": shape("MultiPolygon", [[shell], [box_ring(2, 2, 3, 3)]]),
        "the interior is not connected": shape(
            "Polygon",
            [shell, [[0, 3], [3, 3], [2, 4], [0, 3]], [[3, 3], [6, 3], [4, 4], [3, 3]]],
        ),
    }
    three_touching_rings = shape(
        "Polygon",
        [shell, [[3, 0], [1, 2], [2, 2], [3, 0]], [[3, 0], [4, 2], [5, 2], [3, 0]]],
    )
    rng = random.Random(6)
    polygons = [
        *polygons_by_reason.values(),
        three_touching_rings,
        *(exact.random_polygon(rng) for _ in range(1500)),
    ]
    actual = collect_sorted_tuples(
        validate_polygons(shapes(spark, [*polygons, shape("Point", [0, 0])], "number"))
    )
    assert [reason for *_, reason in actual[: len(polygons_by_reason)]] == list(
        polygons_by_reason
    )
    assert [valid for _, valid, _ in actual] == [
        exact.is_valid(exact.Shape(polygon)) for polygon in polygons
    ]
